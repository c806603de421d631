"""Export orders as CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, count_if, greatest, length, lit

from scrubline.functions.dates import month_label
from scrubline.functions.text import fold
from scrubline.operators.ordering import number_within
from scrubline.operators.sampling import stratified_sample
from scrubline.operators.validation import verify_copy_totals
from scrubline.plans.cafe.publishing import control_totals
from scrubline.plans.cafe.rules import LABEL_COLUMNS
from scrubline.sources.csv import read_csv, write_csv
from scrubline.sources.readers import load
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import export_csv, publishing


def export_by_month(orders: DataFrame, folder: str) -> DataFrame:
    """Export orders as CSV partitioned by ``month``, and return control totals computed from the written files.

    An existing export is replaced only after the new files have been read back and verified to match the orders.
    """
    spark = orders.sparkSession
    by_month = orders.withColumn("month", month_label("transaction_date"))
    labels = [col(name) for name in LABEL_COLUMNS]
    aggregates = [
        *control_totals(),
        sum(count_if(label.isNull()) for label in labels).alias("null_labels"),
        sum(count_if(label == "") for label in labels).alias("empty_labels"),
        F.sum(length(concat_ws("", *labels))).alias("label_chars"),
    ]
    with publishing(spark, folder, replace=True) as staging_dir:
        write_csv(by_month, staging_dir, ["month"])
        return verify_copy_totals(
            by_month,
            read_csv(spark, staging_dir, by_month.schema),
            "month",
            aggregates,
            "the CSV export",
        )


def cafe_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as verified monthly CSV files, and return control totals computed from those files."""
    folder = f"{resolve_output_folder(spark, output_dir)}/cleaned/cafe_orders_csv"
    return export_by_month(load(spark, data_dir, "cafe_ledger"), folder)


def ledger_review_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Export a stratified sample of 1% of each item's orders (at least five) as a CSV for manual review.

    The sample is deterministic for a given seed, regardless of row order or partitioning.
    """

    def get_sample_size(group_size: Column) -> Column:
        return greatest(lit(5), ceil(group_size / 100))

    columns = ["id", "total_spent", "transaction_date"]
    orders = load(spark, data_dir, "cafe_ledger").select(
        fold("item").alias("item_key"), *columns
    )
    numbered = number_within(
        stratified_sample(orders, "item_key", "id", get_sample_size, seed),
        ["item_key"],
        ["id"],
        "draw_no",
    )
    sample = numbered.select(
        "item_key", "draw_no", col("group_size").alias("group_orders"), *columns
    )
    export_csv(
        sample,
        f"{resolve_output_folder(spark, output_dir)}/reports/order_sample",
        replace=True,
    )
    return sample
