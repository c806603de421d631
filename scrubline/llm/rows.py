"""DataFrame and Arrow helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from scrubline.operators.joins import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def use_small_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    Spark's default of 10,000 rows can be tens of megabytes of text, and the JVM and Python each hold several copies.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, 4 * 2**20)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def decodable_text() -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8, which Spark allows and Python rejects, with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash the columns to a uniform value in (0, 1) that is stable across runs and retries."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / 2.0**52


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns and nest the input row in a ``row`` struct to avoid column name collisions."""
    return df.select(
        *[value.alias(name) for name, value in columns.items()],
        struct("*").alias("row")
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append the given columns, replacing input columns with the same names."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    passthrough_cols = [col("row")[name].alias(name) for name in names]
    # In a single select, a name inside a lambda would resolve to an earlier unwrapped column (lateral column alias).
    return df.select(
        "row", *[value.alias(name) for name, value in columns.items()]
    ).select(*passthrough_cols, *columns)


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep the row with the greatest ``content_col`` value for each id. All rows with a null id are preserved.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    counts = df.select(col(id_col).alias("id")).dropna().groupBy("id").count()
    duplicate_ids = counts.filter(col("count") > 1)
    if duplicate_ids.isEmpty():
        return df
    with_counts = Lookup(duplicate_ids, ["id"]).join(
        wrap_rows(df, id=col(id_col), content=col(content_col))
    )
    max_row = max_by("row", struct("content", to_json("row"))).alias("row")
    deduplicated = (
        with_counts.filter(col("count").isNotNull()).groupBy("id").agg(max_row)
    )
    return unwrap_rows(
        with_counts.filter(col("count").isNull())
        .select("row")
        .union(deduplicated.select("row"))
    )


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices of about ``target_bytes``, without splitting individual texts."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes,
        return_index=True,
        return_counts=True,
    )
    return (
        texts.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` boundary offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(parts: Sequence[np.ndarray], values: pa.Array) -> pa.ListArray:
    """Group the flattened ``values`` into lists matching the lengths of the original ``parts``."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, parts)]).astype(np.int32), values
    )
