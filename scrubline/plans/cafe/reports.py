"""The four standard reports over the published orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from scrubline.functions.numbers import money_sum
from scrubline.operators.totals import (
    percent_from_mean,
    percent_from_previous,
    percent_of_total,
    totals_by_label,
    totals_by_month,
)
from scrubline.plans.cafe.rules import DEFAULT_RULES
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize


def monthly_report(
    orders: DataFrame, unknown_date: date = DEFAULT_RULES.fallback_date
) -> DataFrame:
    """Return monthly revenue and its changes, excluding the ``unknown_date`` month, which holds all undated orders."""
    sales = "total_monthly_sales"
    months = totals_by_month(
        orders,
        "transaction_date",
        money_sum("total_spent").alias(sales),
        without=unknown_date,
    )
    return months.withColumns(
        {
            "avg_difference": percent_from_mean(sales),
            "monthly_change": percent_from_previous(sales, "month"),
        }
    )


def item_contribution(orders: DataFrame) -> DataFrame:
    """Return quantity, revenue and revenue share per item, sorted by descending revenue."""
    sales = "item_total_sales"
    items = materialize(
        totals_by_label(
            orders, "item", {"item_quantity": "quantity", sales: "total_spent"}
        )
    )
    report = items.select(
        "item",
        "item_quantity",
        sales,
        percent_of_total(items, sales).alias("percentage_of_total"),
    )
    return report.orderBy(desc_nulls_last(sales), "item")


def _distribution(orders: DataFrame, label_column: str, count_column: str) -> DataFrame:
    counts = totals_by_label(orders, label_column).withColumnRenamed(
        "rows", count_column
    )
    return counts.withColumn("percent_of_total", percent_of_total(counts, count_column))


def location_distribution(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per location."""
    return _distribution(orders, "location", "total_location")


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per payment method."""
    return _distribution(orders, "payment_method", "total_method")


def cafe_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with its percentage difference from the monthly average and the previous month."""
    return monthly_report(load(spark, data_dir, "cafe_ledger"))


def cafe_item_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's quantity, revenue and share of total revenue, sorted by descending revenue."""
    return item_contribution(load(spark, data_dir, "cafe_ledger"))


def cafe_location_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of orders per location."""
    return location_distribution(load(spark, data_dir, "cafe_ledger"))


def cafe_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of orders per payment method."""
    return payment_distribution(load(spark, data_dir, "cafe_ledger"))
