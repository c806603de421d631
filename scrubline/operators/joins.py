"""Many-to-one joins that handle skewed join keys."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from scrubline.functions.text import ColumnOrName, as_column
from scrubline.session import get_shuffle_partitions
from scrubline.sources.scratch import materialize
from scrubline.sources.sizes import fits_broadcast, measure_size_bytes

HOT_KEY_SAMPLE = 0.01
HOT_ENTRY_BYTES = 64 * 2**20

_log = logging.getLogger(__name__)


class Lookup:
    """A lookup table with one or a few rows per key, prepared for joining to much larger DataFrames.

    The table is materialized once and broadcast if it is small enough. Otherwise, only rows with non-hot
    keys are shuffled; rows with hot keys use a broadcast join, or a salted join if their lookup entries
    are still too large. Keys are compared null-safely. Set ``stored`` to skip materialization when the
    table is already a plain scan. ``uses`` names a column holding the number of rows each entry will
    match; without it, hot keys are detected by sampling.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        stored: bool = False,
        uses: str | None = None,
    ):
        self.table = table if stored else materialize(table)
        self._key, self._uses = list(key), uses
        self._hidden_key = [f"_lookup_{name}" for name in key]
        self._is_small = fits_broadcast(self.table)

    def join(
        self,
        df: DataFrame,
        on: Sequence[ColumnOrName] = (),
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join the table's non-key columns onto ``df``. The join key ``on`` defaults to the table's key names."""
        join_key = [as_column(col) for col in on or self._key]
        key_conditions = [
            col.eqNullSafe(F.col(name))
            for col, name in zip(join_key, self._hidden_key, strict=True)
        ]
        keys_match = reduce(operator.and_, key_conditions)
        condition = keys_match if where is None else keys_match & where
        table = self.table.withColumnsRenamed(
            dict(zip(self._key, self._hidden_key, strict=True))
        )
        if self._is_small:
            return df.join(broadcast(table), condition, how).drop(*self._hidden_key)

        # Equal keys only hash to the same value if their types match.
        key_types = [table.schema[name].dataType for name in self._hidden_key]
        key_hash = xxhash64(
            *[
                col.try_cast(dtype)
                for col, dtype in zip(join_key, key_types, strict=True)
            ]
        )
        if self._uses:
            key_counts = self.table.select(
                xxhash64(*self._key).alias("hash"), F.col(self._uses).alias("count")
            )
        else:
            key_counts = materialize(
                df.sample(HOT_KEY_SAMPLE, seed=0)
                .groupBy(key_hash.alias("hash"))
                .count()
            )
        hot_hashes = _find_hot_key_hashes(key_counts)
        _log.info(
            "the lookup by %s is too large to broadcast; %d keys are hot",
            self._key,
            len(hot_hashes),
        )
        if not hot_hashes:
            return df.join(table.hint("merge"), condition, how).drop(*self._hidden_key)
        hot_rows = df.filter(key_hash.isin(hot_hashes))
        hot_entries = table.filter(xxhash64(*self._hidden_key).isin(hot_hashes))
        if measure_size_bytes(hot_entries) <= HOT_ENTRY_BYTES:
            hot_joined = hot_rows.join(broadcast(hot_entries), condition, how)
        else:
            hot_joined = _salted_join(hot_rows, hot_entries, condition, how)
        non_hot_joined = df.filter(~key_hash.isin(hot_hashes)).join(
            table.hint("merge"), condition, how
        )
        return non_hot_joined.union(hot_joined).drop(*self._hidden_key)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Salt ``df`` by row hash to spread it across partitions, and join it to ``lookup_df`` replicated per salt."""
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(F.hash("*"), num_salts))
    replicated = lookup_df.withColumn(
        "_copy", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(
        replicated.hint("merge"), condition & (F.col("_salt") == F.col("_copy")), how
    ).drop("_salt", "_copy")


def _find_hot_key_hashes(key_counts: DataFrame) -> list[int]:
    """Return the hashes of keys that exceed half an average shuffle partition (at most two per partition).

    The hashes only select the join strategy for a row; they do not affect the result.
    """
    avg_partition_rows = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(key_counts.sparkSession)
    return [
        row.hash
        for row in key_counts.filter(F.col("count") > avg_partition_rows / 2).collect()
    ]


def lookup_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key onto ``df``; see :class:`Lookup`."""
    return Lookup(table, key).join(df, how=how)


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, replacing any columns with the same names.

    Avoids a window function, which would shuffle each entire group to a single task.
    """
    aggregated = df.groupBy(*key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df.drop(*aggregates), aggregated, key)
