"""Reporting helpers: totals by label or month, percentage shares and percentage changes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, try_divide

from scrubline.functions.dates import month_label, month_start, outside_month
from scrubline.functions.numbers import MONEY_DECIMALS, money_sum, format_percent
from scrubline.functions.text import fold


def totals_by_label(
    df: DataFrame, label: str, sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ``rows`` count and named sums per normalized label, displayed as its smallest raw value.

    Grouping by the raw label first keeps the full scan a plain hash aggregation.
    """
    sums = sums or {}
    raw_totals = df.groupBy(label).agg(
        count("*").alias("rows"),
        *[money_sum(source).alias(name) for name, source in sums.items()]
    )
    normalized_totals = raw_totals.groupBy(fold(label).alias("_folded")).agg(
        F.min(label).alias(label),
        F.sum("rows").alias("rows"),
        *[money_sum(name).alias(name) for name in sums]
    )
    return normalized_totals.drop("_folded")


def totals_by_month(
    df: DataFrame, date_col: str, *aggregates: Column, without: date | None = None
) -> DataFrame:
    """Aggregate by ``month``. If ``without`` is set, exclude that date's month and rows with a null date."""
    if without:
        df = df.filter(outside_month(date_col, without))
    return (
        df.groupBy(month_start(date_col).alias("month"))
        .agg(*aggregates)
        .withColumn("month", month_label("month"))
    )


def percent_of_total(totals: DataFrame, measure: str) -> Column:
    """Return each row's percentage of the total. A scalar subquery avoids moving all rows to one partition."""
    return format_percent(measure, totals.agg(money_sum(measure)).scalar())


def percent_from_mean(measure: str) -> Column:
    """Return each period's percentage difference from the mean. The global window has only one row per period."""
    all_periods = Window.partitionBy()
    mean = try_divide(
        F.round(F.sum(measure).over(all_periods), MONEY_DECIMALS),
        count(measure).over(all_periods),
    )
    return format_percent(col(measure) - mean, mean)


def percent_from_previous(measure: str, period: str) -> Column:
    """Return the percentage change from the previous available period. The global window has only one row per period."""
    previous = lag(measure).over(Window.orderBy(period))
    return format_percent(col(measure) - previous, previous)
