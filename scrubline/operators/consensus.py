"""Merge duplicate records by taking the most frequent value of each column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from scrubline.functions.hashing import row_hash
from scrubline.functions.text import fold
from scrubline.operators.cells import cells


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, their number of ``copies`` and whether those ``differ``. Shuffles hashes, not rows."""
    hashed = df.select(key, row_hash(*df.columns).alias("hash"))
    key_stats = hashed.groupBy(key).agg(
        count("*").alias("copies"), (F.min("hash") != F.max("hash")).alias("differ")
    )
    return key_stats.filter(col("copies") > 1)


def vote_by_column(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    folded: bool = False,
    recency: str | None = None,
) -> DataFrame:
    """Return each string column's most frequent non-null value per key, and the number of ``disputed`` columns.

    With ``folded``, values that differ only in case or trailing spaces are counted together. The row with
    the highest ``recency`` breaks ties and determines the spelling; without it, the smallest string is used.
    Counts are partially aggregated before the shuffle, so a key can have any number of duplicates.
    """
    unpivoted = cells(
        df.withColumn("_recency", col(recency) if recency else lit(0)),
        columns,
        [key, "_recency"],
    )
    value_counts = unpivoted.groupBy(key, "column_name", "cell").agg(
        count("*").alias("votes"), F.max("_recency").alias("latest")
    )
    age = (-col("latest")).alias("age")
    if folded:
        canonical_value = F.min(struct(age, "cell"))["cell"]
        value_counts = value_counts.groupBy(key, "column_name", fold("cell")).agg(
            F.sum("votes").alias("votes"),
            F.max("latest").alias("latest"),
            canonical_value.alias("cell"),
        )
    sort_key = struct((-col("votes")).alias("rarity"), age, "cell")

    def candidate_sort_key(name: str) -> Column:
        return when((col("column_name") == name) & isnotnull("cell"), sort_key)

    modes = [F.min(candidate_sort_key(name))["cell"].alias(name) for name in columns]
    conflict_count = sum(
        (count(candidate_sort_key(name)) > 1).cast("int") for name in columns
    )
    return value_counts.groupBy(key).agg(*modes, conflict_count.alias("disputed"))
