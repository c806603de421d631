"""Row numbers, running totals and null filling over ordered data too large for a single task.

Rows are range-partitioned evenly, regardless of group size. Each partition is processed
independently, and state from other partitions comes from one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from scrubline.functions.hashing import row_hash
from scrubline.operators.joins import lookup_join
from scrubline.session import get_shuffle_partitions
from scrubline.sources.scratch import materialize

_SLICES_PER_PARTITION = 4


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows, adding the partition id ``_range`` and a ``_place`` that is consecutive within it.

    Range bounds come from sampling, so the result is materialized to prevent recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _with_carry(
    partitioned: DataFrame,
    by: Sequence[str],
    summary_aggs: list[Column],
    carry_cols: dict[str, Column],
) -> DataFrame:
    """Add ``carry_cols``, computed over the per-partition ``summary_aggs`` of each group that spans partitions.

    At most two groups cross a partition's boundaries, which limits the broadcast size.
    """
    summaries = partitioned.groupBy(*by, "_range").agg(*summary_aggs)
    join_key = struct(*by, "_range").alias("_stretch")
    partition_count = count("*").over(Window.partitionBy(*by)).alias("_spans")
    carry_df = summaries.select(
        join_key,
        partition_count,
        *[expr.alias(name) for name, expr in carry_cols.items()],
    )
    spanning_groups = carry_df.filter(col("_spans") > 1).drop("_spans")
    if len(partitioned.inputFiles()) <= 1:
        # One file means one partition, so no group spans partitions. limit(0) lets Spark skip the summaries.
        spanning_groups = spanning_groups.limit(0)
    return (
        partitioned.select("*", join_key)
        .join(broadcast(spanning_groups), "_stretch", "left")
        .drop("_stretch")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows 1..N in ascending order, nulls first. ``order_by`` must form a unique key."""
    partitioned = _range_partition(df, order_by)
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = sizes.select(
        "_range", (cumulative_count - col("last_place")).alias("_shift")
    )
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    ``by`` and ``order_by`` together must form a unique key. ``total`` names an optional column for the group total.
    """
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {
        "_earlier": F.sum("_weight").over(preceding_partitions),
        "_overall": F.sum("_weight").over(Window.partitionBy(*by)),
    }
    partitioned = _with_carry(
        _range_partition(df, [*by, *order_by]),
        by,
        [F.sum(weight).alias("_weight")],
        carry_cols,
    )
    local_window = Window.partitionBy(*by, "_range")
    running_window = local_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    new_cols = [
        (F.sum(weight).over(running_window) + coalesce("_earlier", lit(0))).alias(
            output_col
        )
    ]
    if total:
        new_cols.append(
            coalesce("_overall", F.sum(weight).over(local_window)).alias(total)
        )
    return partitioned.select(*df.columns, *new_cols)


def number_within(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1."""
    return with_running_total(df, order_by, lit(1), output_col, by)


def rank_within(
    df: DataFrame, by: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``measure``, nulls last. Ties share a rank and leave gaps, as in SQL RANK.

    Only distinct values are sorted, so neither a large group nor a heavily tied value ends up in a single task.
    """
    value_counts = df.groupBy(*by, measure).agg(count("*").alias("_tied"))
    running_totals = with_running_total(
        value_counts, [measure], col("_tied"), "_at_most", by, total="_all"
    )
    ranks = running_totals.select(
        *by, measure, (col("_all") - col("_at_most") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*by, measure])


def number_by_key(df: DataFrame, key: str, salt: str, output_col: str) -> DataFrame:
    """Number all rows 1..N ascending by a low-cardinality key, such as a date. A null key raises an error.

    Rows with equal keys are bucketed by the ``salt`` column, which must be deterministic and is
    dropped from the output. Bucket counts determine each bucket's starting offset, so the rows
    themselves are shuffled once and never materialized.
    """
    columns = [column for column in df.columns if column != salt]
    num_buckets = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = df.select(*columns, pmod(F.hash(salt), num_buckets).alias("_slice"))
    checked_key = coalesce(
        key, raise_error(lit(f"cannot number rows whose {key} is null"))
    )
    sizes = bucketed.groupBy(key, "_slice").count().withColumn(key, checked_key)
    running_totals = with_running_total(
        sizes, [key, "_slice"], col("count"), "_rows_so_far"
    )
    offsets = running_totals.select(
        key, "_slice", (col("_rows_so_far") - col("count")).alias("_offset")
    )
    # Order each bucket by row hash so that numbering is deterministic across task retries.
    row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(row_hash(*columns))
    )
    numbered = bucketed.withColumn("_place", row_number).join(offsets, [key, "_slice"])
    return numbered.select((col("_offset") + col("_place")).alias(output_col), *columns)


def fill_from_nearest(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any leading nulls."""
    summary_window = Window.partitionBy(*by).orderBy("_range")
    preceding_partitions = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_aggs, carry_cols = [], {}
    for name in columns:
        non_null_position = when(col(name).isNotNull(), col("_place"))
        summary_aggs.append(min_by(name, non_null_position).alias(f"_first_{name}"))
        summary_aggs.append(max_by(name, non_null_position).alias(f"_last_{name}"))
        carry_cols[f"_before_{name}"] = last(f"_last_{name}", ignorenulls=True).over(
            preceding_partitions
        )
        carry_cols[f"_earliest_{name}"] = F.first(
            f"_first_{name}", ignorenulls=True
        ).over(all_partitions)
    partitioned = _with_carry(
        _range_partition(df, [*by, *order_by]), by, summary_aggs, carry_cols
    )

    local_window = Window.partitionBy(*by, "_range").orderBy("_place")
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # For leading nulls, the next non-null value is the group's first non-null value.
    def fill_nulls(name: str) -> Column:
        previous = last(name, ignorenulls=True).over(running_window)
        first = F.first(name, ignorenulls=True).over(full_window)
        return coalesce(previous, f"_before_{name}", f"_earliest_{name}", first).alias(
            name
        )

    return partitioned.select(
        *[fill_nulls(name) if name in columns else name for name in df.columns]
    )
