"""Data quality checks between tiers: quarantine invalid rows and verify that copies match their source."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
)

from scrubline.functions.hashing import row_hash
from scrubline.functions.text import concat_matching_names
from scrubline.session import run_in_parallel
from scrubline.sources.scratch import materialize
from scrubline.sources.writers import publishing, write_split

_HASH_SHIFTS = (0, 16, 32, 48)


class CopyMismatchError(RuntimeError):
    """Raised when the rows of a written copy don't match its source."""


class Checksum(NamedTuple):
    """A table's row count and the sum of its row hashes."""

    rows: int
    hash_sum: int

    def __str__(self) -> str:
        return f"{self.rows}-{self.hash_sum:016x}"


def _hash_sums(hashes: Column) -> list[Column]:
    """Sum the hashes in 16-bit chunks, which cannot overflow below 2**47 rows."""
    return [
        F.sum(shiftrightunsigned(hashes, shift).bitwiseAND(0xFFFF))
        for shift in _HASH_SHIFTS
    ]


def checksum(df: DataFrame) -> Checksum:
    """Compute a checksum in one scan. Duplicates affect it; row order and partitioning do not."""
    hashed_df = df.select(row_hash(*df.columns).alias("hash"))
    count, *sums = hashed_df.agg(F.count("*"), *_hash_sums(col("hash"))).first()
    return Checksum(
        count,
        sum(
            (total or 0) << shift
            for total, shift in zip(sums, _HASH_SHIFTS, strict=True)
        )
        % 2**64,
    )


def verify_copy_totals(
    source_df: DataFrame,
    target_df: DataFrame,
    group_column: str,
    totals: Sequence[Column],
    target_name: str,
) -> DataFrame:
    """Return the target's ``totals`` per group, verifying in the same scan that each group matches the source."""

    def summarize(df: DataFrame, *aggregates: Column) -> DataFrame:
        group_checksum = array(F.count("*"), *_hash_sums(col("_hash"))).alias("_proof")
        return materialize(
            df.withColumn("_hash", row_hash(*source_df.columns))
            .groupBy(group_column)
            .agg(group_checksum, *aggregates)
        )

    expected_df, actual_df = run_in_parallel(
        target_df.sparkSession,
        lambda: summarize(source_df),
        lambda: summarize(target_df, *totals),
    )
    checksum_counts_df = (
        expected_df.union(actual_df.select(group_column, "_proof"))
        .groupBy(group_column, "_proof")
        .count()
    )
    if mismatch := checksum_counts_df.filter(col("count") == 1).first():
        raise CopyMismatchError(
            f"{target_name} differs from its source where {group_column} is {mismatch[group_column]}"
        )
    return actual_df.drop("_proof")


def require_same_rows(
    source_df: DataFrame, target_df: DataFrame, target_name: str
) -> None:
    """Raise :class:`CopyMismatchError` unless the target contains exactly the source's rows."""
    expected, actual = run_in_parallel(
        source_df.sparkSession,
        lambda: checksum(source_df),
        lambda: checksum(target_df.select(*source_df.columns)),
    )
    if actual != expected:
        raise CopyMismatchError(
            f"{target_name} differs from its source: rows and checksum are {actual}, not {expected}"
        )


def count_violations(
    df: DataFrame, key: str, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per failure condition, with its ``violations`` count and the lowest failing key as ``example``."""

    def summarize_check(name: str, condition: Column) -> Column:
        example = F.min(when(condition, col(key))).alias("example")
        return struct(count_if(condition).alias("violations"), example).alias(name)

    results_df = df.agg(
        *[
            summarize_check(name, condition)
            for name, condition in failure_conditions.items()
        ]
    )
    return results_df.unpivot(
        [], list(failure_conditions), "check_name", "outcome"
    ).select("check_name", "outcome.*")


def check_numbering(df: DataFrame, key: str) -> DataFrame:
    """Count the ``repeated`` and ``skipped`` values of a sequential id, one row each as in :func:`count_violations`.

    The ids are packed into 64-bit bitmaps to avoid shuffling individual rows.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int")
    )
    buckets = df.dropna(subset=key).groupBy(shiftright(key, 6))
    bucket_stats_df = buckets.agg(
        bit_count(bit_or(bit_mask)).alias("different"),
        F.count("*").alias("rows"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    counts_df = bucket_stats_df.agg(
        (F.sum("rows") - F.sum("different")).alias(f"repeated_{key}"),
        (F.max("highest") - F.min("lowest") + 1 - F.sum("different")).alias(
            f"skipped_{key}"
        ),
    )
    return counts_df.fillna(0).unpivot(
        [], counts_df.columns, "check_name", "violations"
    )


def quarantine(
    df: DataFrame,
    columns: Sequence[str],
    failure_conditions: Mapping[str, Column],
    folder: str,
    replace: bool = False,
) -> DataFrame:
    """Split the rows by named failure conditions in one pass, and return the quarantined ones.

    Three tables are published to ``folder`` atomically: ``accepted``, ``quarantined`` with all ``reasons``
    that apply to each row, and ``reason_counts``. Accepted rows have empty ``reasons``.
    """
    spark = df.sparkSession
    checked_df = df.select(
        *columns, concat_matching_names(failure_conditions).alias("reasons")
    )
    destination = when(col("reasons") == "", "accepted").otherwise("quarantined")
    reader = spark.read.schema(checked_df.schema)
    with publishing(spark, folder, replace) as staging_dir:
        write_split(checked_df, staging_dir, destination, ["accepted", "quarantined"])
        reasons_df = reader.parquet(f"{staging_dir}/quarantined").select(
            explode(split("reasons", ",")).alias("reason")
        )
        reasons_df.groupBy("reason").agg(F.count("*").alias("rows")).write.parquet(
            f"{staging_dir}/reason_counts"
        )
    return reader.parquet(f"{folder}/quarantined")
