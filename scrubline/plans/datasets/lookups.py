"""Discover approximate functional dependencies between columns, for lookup-based imputation."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from scrubline.functions.hashing import hash_if_long
from scrubline.functions.text import fold, null_if_placeholder
from scrubline.operators.joins import Lookup
from scrubline.plans.cafe.rules import PLACEHOLDERS
from scrubline.plans.postings.rules import NO_VALUE
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load_repartitioned
from scrubline.sources.scratch import materialize
from scrubline.tasks import bounded_tasks

_PAIR_SCHEMA = pa.schema(
    {
        "one": pa.int32(),
        "other": pa.int32(),
        "determinant": pa.string(),
        "dependent": pa.string(),
    }
)
# Replaces values that occur only once in a column. It can't collide with real data, as empty strings become null.
_SINGLETON_MARKER = ""


def _build_pair_struct(*fields: Column) -> Column:
    return struct(
        *[
            field.alias(name)
            for field, name in zip(
                fields, ("one", "other", "key", "value"), strict=True
            )
        ]
    )


def _mark_singleton_values(df: DataFrame, column: str) -> DataFrame:
    """Replace values that occur once with a shared marker, so ID columns don't create one group per row."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("_copies"))
    joined_df = Lookup(
        counts_df.filter(col("_copies") > 1), [column], uses="_copies"
    ).join(df)
    is_singleton = isnotnull(column) & isnull("_copies")
    return materialize(
        joined_df.withColumn(
            column, when(is_singleton, _SINGLETON_MARKER).otherwise(col(column))
        ).drop("_copies")
    )


def _compute_pair_stats(df: DataFrame) -> DataFrame:
    """Compute counts for each ordered pair of column indices (``one``, ``other``) with co-occurring non-null values."""
    indices = range(len(df.columns))
    pair_structs = [
        _build_pair_struct(lit(i), lit(j), df[i], df[j])
        for i, j in combinations(indices, 2)
    ]
    counts_df = (
        df.select(inline(array(*pair_structs)))
        .groupBy("one", "other", "key", "value")
        .count()
    )

    def override_if_singleton(
        column: Column, default: Column, override: Column | int
    ) -> Column:
        return when(column == _SINGLETON_MARKER, override).otherwise(default)

    left_idx, right_idx, key, value, count = map(col, counts_df.columns)
    ordered_pairs = inline(
        array(
            _build_pair_struct(left_idx, right_idx, key, value),
            _build_pair_struct(right_idx, left_idx, value, key),
        )
    )
    non_null_count = when(value.isNotNull(), count)
    by_key = (
        counts_df.select(ordered_pairs, count)
        .dropna(subset="key")
        .groupBy(left_idx, right_idx, key)
    )
    mode_count = F.max(override_if_singleton(value, non_null_count, 1)).alias(
        "agreeing"
    )
    key_stats_df = by_key.agg(
        F.sum(non_null_count).alias("rows"), mode_count, F.sum(count).alias("all_rows")
    )
    pair_rows = col("rows")
    return (
        key_stats_df.dropna(subset="rows")
        .groupBy(left_idx, right_idx)
        .agg(
            F.sum(pair_rows).alias("pair_rows"),
            F.sum(override_if_singleton(key, lit(1), pair_rows)).alias(
                "determinant_values"
            ),
            F.sum(override_if_singleton(key, pair_rows - col("agreeing"), 0)).alias(
                "violations"
            ),
            F.sum(override_if_singleton(key, col("all_rows") - pair_rows, 0)).alias(
                "fillable_cells"
            ),
            F.max(override_if_singleton(key, pair_rows, 1)).alias("commonest"),
        )
    )


def discover_lookups(raw_df: DataFrame, placeholders: Sequence[str]) -> DataFrame:
    """Measure how well the ``determinant`` predicts the ``dependent`` for each ordered pair of string columns.

    ``pair_rows`` counts rows with both values, and ``violations`` counts those that differ from the most
    frequent dependent for their determinant. ``strength`` excludes each determinant's first row, which can't
    be a violation. Compare it with ``baseline``, the accuracy of always predicting the most frequent dependent.
    Each unordered pair of cells is counted once, before any shuffle, and reused for both directions.
    """
    columns = [name for name, data_type in raw_df.dtypes if data_type == "string"]
    if len(columns) < 2:
        raise ValueError("finding lookups needs two text columns or more")
    indices = range(len(columns))
    normalized_cols = [
        hash_if_long(fold(null_if_placeholder(f"`{name}`", [*placeholders, ""])))
        for name in columns
    ]
    df = raw_df.select(*normalized_cols).toDF(*map(str, indices))
    row_count, *cardinalities = raw_df.agg(
        F.count("*"), *[approx_count_distinct(f"`{name}`") for name in columns]
    ).first()
    with bounded_tasks(raw_df.sparkSession, row_count):
        # Approximate cardinality only decides where marking singletons is worthwhile; results are exact either way.
        for column, cardinality in zip(df.columns, cardinalities, strict=True):
            if cardinality > row_count / 2:
                df = _mark_singleton_values(df, column)
        stats_df = materialize(_compute_pair_stats(df))

    pair_records = [
        dict(zip(_PAIR_SCHEMA.names, (i, j, columns[i], columns[j]), strict=True))
        for i, j in permutations(indices, 2)
    ]
    all_pairs_df = raw_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(pair_records, _PAIR_SCHEMA)
    )
    left_idx, right_idx = col("one"), col("other")
    # A pair's most frequent dependent is the most frequent determinant of the reversed pair.
    mode_count_sum = F.sum("commonest").over(
        Window.partitionBy(least(left_idx, right_idx), greatest(left_idx, right_idx))
    )
    tested_count = col("pair_rows") - col("determinant_values")
    report_df = all_pairs_df.join(stats_df, ["one", "other"], "left").fillna(0)
    return report_df.select(
        "determinant",
        "dependent",
        "pair_rows",
        "determinant_values",
        "violations",
        try_divide(tested_count - col("violations"), tested_count).alias("strength"),
        try_divide(mode_count_sum - col("commonest"), "pair_rows").alias("baseline"),
        "fillable_cells",
    )


def dataset_discover_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column dependencies in the transactions and postings, and how many missing values each could impute."""
    placeholders = {
        "cafe_transactions": PLACEHOLDERS,
        "job_postings": [*PLACEHOLDERS, NO_VALUE],
    }

    def profile_table(table: str) -> DataFrame:
        lookups_df = discover_lookups(
            load_repartitioned(spark, data_dir, table), placeholders[table]
        )
        return lookups_df.select(lit(table).alias("table_name"), "*")

    transactions_df, postings_df = run_in_parallel(
        spark, *[partial(profile_table, table) for table in placeholders]
    )
    return transactions_df.union(postings_df)
