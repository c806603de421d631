"""Exact quantiles per group, without holding any group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from scrubline.operators.ordering import with_running_total


def _with_cumulative_counts(
    rows: DataFrame, by: Sequence[str], value: str, weight: str | None
) -> DataFrame:
    """Return each distinct non-null value with its frequency, cumulative frequency and group size."""
    frequency = F.sum(weight) if weight else count("*")
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(frequency.alias("_copies"))
    )
    return with_running_total(
        value_counts, [value], col("_copies"), "_last", by, total="_size"
    )


def _value_at(value: str, position: Column) -> Column:
    return F.min(when(col("_last") >= position, col(value)))


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Return each group's ``size`` and, for each named probability p, the value at position ceil(size * p)."""
    quantiles = [
        _value_at(value, ceil(col("_size") * p)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        _with_cumulative_counts(rows, by, value, None)
        .groupBy(*by)
        .agg(F.max("_size").alias("size"), *quantiles)
    )


def exact_median(
    rows: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return the median as ``value`` for each group with non-null values, averaging the middle two for even counts."""
    lower = _value_at(value, ceil(col("_size") / 2))
    upper = _value_at(value, floor(col("_size") / 2) + 1)
    return (
        _with_cumulative_counts(rows, by, value, weight)
        .groupBy(*by)
        .agg(((lower + upper) / 2).alias(value))
    )
