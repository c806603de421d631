"""Compare two deliveries of any table column by column to detect schema or format drift before cleaning."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from scrubline.functions.choices import commonest, first_match
from scrubline.functions.hashing import hash_if_long
from scrubline.functions.text import fold, shape, null_if_placeholder
from scrubline.operators.cells import count_cell_values
from scrubline.plans.cafe.rules import PLACEHOLDERS
from scrubline.sources.readers import load_raw
from scrubline.sources.scratch import materialize
from scrubline.tasks import bounded_tasks

_SIDES = ("old", "new")


def _count_raw_values(delivery: DataFrame, side: str) -> DataFrame:
    strings = delivery.select(
        *[
            col(f"`{name}`").cast("string").alias(name.lower())
            for name in delivery.columns
        ]
    )
    return count_cell_values(
        strings, [f"`{name}`" for name in strings.columns]
    ).withColumnRenamed("cells", side)


def _get_declared_types(old: DataFrame, new: DataFrame) -> DataFrame:
    old_types, new_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (old, new)
    )
    rows = [
        {
            "column_name": name,
            "old_type": old_types.get(name),
            "new_type": new_types.get(name),
        }
        for name in old_types | new_types
    ]
    return old.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def compare_deliveries(
    old: DataFrame, new: DataFrame, placeholders: Sequence[str], tolerance: float = 0.1
) -> DataFrame:
    """Compare the missing rates, values and shapes of each column in either delivery, and flag drift in ``alert``.

    A metric is null if it depends on an absent column or has no values to measure. An alert is raised
    on a schema change, or if the missing rate or shape distribution shifts by more than ``tolerance``.
    """
    with bounded_tasks(old.sparkSession, old.count() + new.count()):
        return materialize(_build_drift_report(old, new, placeholders, tolerance))


def _build_drift_report(
    old: DataFrame, new: DataFrame, placeholders: Sequence[str], tolerance: float
) -> DataFrame:
    raw_counts = (
        _count_raw_values(old, "old")
        .unionByName(_count_raw_values(new, "new"), allowMissingColumns=True)
        .fillna(0)
    )
    cleaned_cell = null_if_placeholder("cell", [*placeholders, ""])
    value_and_shape = hash_if_long(fold(cleaned_cell)).alias("value"), shape(
        cleaned_cell
    ).alias("shape")
    counts = materialize(raw_counts.select("column_name", *value_and_shape, *_SIDES))
    sums = [F.sum(side).alias(side) for side in _SIDES]

    def agg_per_side(suffix: str, metric: Callable[[Column], Column]) -> list[Column]:
        return [metric(col(side)).alias(f"{side}_{suffix}") for side in _SIDES]

    def count_non_null(cell_count: Column) -> Column:
        return F.sum(when(isnotnull("value"), cell_count).otherwise(0))

    missing_rates = agg_per_side(
        "missing", lambda n: try_divide(F.sum(n) - count_non_null(n), F.sum(n))
    )
    totals = broadcast(
        counts.groupBy("column_name").agg(
            *missing_rates, *agg_per_side("filled", count_non_null)
        )
    )
    values, shapes = (
        counts.dropna().groupBy("column_name", key).agg(*sums)
        for key in ("value", "shape")
    )
    unseen = try_divide(
        F.sum(when(col("old") == 0, col("new")).otherwise(0)), F.sum("new")
    ).alias("unseen")
    by_value = values.groupBy("column_name").agg(
        *agg_per_side("distinct", lambda n: count_if(n > 0)), unseen
    )

    # A common denominator makes the gains in share integers, so ties compare exactly.
    old_non_null, new_non_null = (
        col(f"{side}_filled").cast("decimal(18)") for side in _SIDES
    )
    gain = col("new") * old_non_null - col("old") * new_non_null
    distance = F.sum(
        try_divide(F.abs(gain).cast("double"), 2 * old_non_null * new_non_null)
    ).alias("shape_distance")
    rising_shape = commonest(when(gain > 0, col("shape")), gain).alias("rising_shape")
    by_shape = (
        shapes.join(totals, "column_name")
        .groupBy("column_name")
        .agg(distance, rising_shape)
    )

    report = _get_declared_types(old, new)
    for metrics in (totals, by_value, by_shape):
        report = report.join(metrics, "column_name", "left")
    old_type = col("old_type")
    new_type = col("new_type")
    change_conditions = {
        "added": old_type.isNull(),
        "dropped": new_type.isNull(),
        "retyped": old_type != new_type,
    }
    schema_change = first_match(change_conditions.items())
    drift = greatest(
        "shape_distance", F.abs(col("new_missing") - col("old_missing")), lit(0)
    )
    return report.select(
        "column_name",
        coalesce(schema_change, lit("none")).alias("schema_change"),
        "old_missing",
        "new_missing",
        when(old_type.isNotNull(), coalesce("old_distinct", lit(0))).alias(
            "old_distinct"
        ),
        when(new_type.isNotNull(), coalesce("new_distinct", lit(0))).alias(
            "new_distinct"
        ),
        when(old_type.isNotNull(), col("unseen")).alias("unseen_share"),
        "shape_distance",
        "rising_shape",
        (schema_change.isNotNull() | (drift > tolerance + 1e-6)).alias("alert"),
    )


def dataset_compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two raw deliveries of the cafe transactions and flag the columns that have drifted."""
    old, new = (
        load_raw(spark, data_dir, table)
        for table in ("cafe_transactions", "cafe_redelivery")
    )
    return compare_deliveries(old, new, PLACEHOLDERS)
