"""Publish the typed orders table and the reports from the raw tier."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    from_json,
    lit,
    to_json,
    when,
)

from scrubline.functions.dates import date_literal, to_date
from scrubline.functions.numbers import money_sum
from scrubline.functions.text import ColumnOrName, as_column, fold
from scrubline.operators.missing import with_required_columns
from scrubline.operators.ordering import number_by_key
from scrubline.operators.totals import totals_by_month
from scrubline.operators.validation import CopyMismatchError, checksum
from scrubline.plans.cafe.cleaning import describe_repair_steps, repair_transactions
from scrubline.plans.cafe.reports import (
    item_contribution,
    location_distribution,
    monthly_report,
    payment_distribution,
)
from scrubline.plans.cafe.rules import DEFAULT_RULES, CafeRules
from scrubline.plans.notes import write_notes
from scrubline.session import run_in_parallel
from scrubline.sources.files import Location
from scrubline.sources.readers import (
    conform_to_schema,
    list_input_files,
    load,
    row_salt,
)
from scrubline.sources.schemas import SCHEMAS, TRANSACTION_COLUMNS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import publish_if_stale, publishing, write_split

CLEANED_FOLDER = "cleaned/cafe"
_QUARANTINE_REASON = "bad_date"


def published_order_columns(transaction_date: Column) -> list[Column]:
    """Return the columns of a repaired transaction, aliased to their published names."""
    return [
        col("new_item").alias("item"),
        col("item_price"),
        col("new_quantity").alias("quantity"),
        col("new_total_spent").alias("total_spent"),
        col("new_payment_method").alias("payment_method"),
        col("new_location").alias("location"),
        transaction_date.alias("transaction_date"),
    ]


def build_numbered_orders(
    raw: DataFrame, rules: CafeRules, salt: ColumnOrName
) -> DataFrame:
    """Return the repaired rows whose date is parseable or missing, typed and numbered by date."""
    repaired_df = repair_transactions(raw.withColumn("salt", as_column(salt)), rules)
    valid_df = with_required_columns(
        repaired_df, day=to_date("new_transaction_date")
    ).select(*published_order_columns(col("day")), "salt")
    return conform_to_schema(
        number_by_key(valid_df, "transaction_date", "salt", "id"),
        SCHEMAS["cafe_ledger"],
        "orders",
    )


def get_quarantined_rows(raw: DataFrame, rules: CafeRules) -> DataFrame:
    """Return the raw rows with unparseable dates, which :func:`build_numbered_orders` excludes."""
    invalid_df = repair_transactions(raw, rules).filter(
        to_date("new_transaction_date").isNull()
    )
    return invalid_df.select(
        *TRANSACTION_COLUMNS, lit(_QUARANTINE_REASON).alias("reasons")
    )


def publish_orders(
    raw: DataFrame,
    folder: str,
    replace: bool = False,
    rules: CafeRules = DEFAULT_RULES,
    salt: ColumnOrName = "transaction_id",
) -> DataFrame:
    """Write ``orders`` and, for rows with unparseable dates, ``quarantined``; return the orders.

    Both tables are published to ``folder`` atomically, and only if they account for every raw row.
    """
    with publishing(raw.sparkSession, folder, replace) as staging_dir:
        _write_orders(raw, rules, salt, staging_dir)
    return _read_orders(raw.sparkSession, folder)


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["cafe_ledger"]).parquet(f"{folder}/orders")


def _build_orders_with_quarantine(
    raw: DataFrame, rules: CafeRules, salt: ColumnOrName
) -> DataFrame:
    """Return the same rows as :func:`build_numbered_orders`, followed by the packed quarantined rows.

    A write can have only one schema, so quarantined rows are packed into the order schema. ``item`` holds
    their serialized raw bytes, and a sentinel date sorts them last, which keeps the order ids gapless.
    """
    repaired_df = repair_transactions(raw.withColumn("salt", as_column(salt)), rules)
    dated_df = repaired_df.withColumn("day", to_date("new_transaction_date"))
    raw_payload = to_json(
        array(*[col(name).cast("binary") for name in TRANSACTION_COLUMNS])
    )
    packed_df = dated_df.withColumn(
        "new_item", when(col("day").isNull(), raw_payload).otherwise(col("new_item"))
    )
    output_df = packed_df.select(
        *published_order_columns(coalesce("day", date_add(date_literal(date.max), 1))),
        "salt",
    )
    return conform_to_schema(
        number_by_key(output_df, "transaction_date", "salt", "id"),
        SCHEMAS["cafe_ledger"],
        "orders",
    )


def _unpack_quarantined_rows(packed_df: DataFrame) -> DataFrame:
    raw_columns = [
        col("cells")[index].cast("string").alias(name)
        for index, name in enumerate(TRANSACTION_COLUMNS)
    ]
    parsed_df = packed_df.select(from_json("item", "array<binary>").alias("cells"))
    return parsed_df.select(*raw_columns, lit(_QUARANTINE_REASON).alias("reasons"))


def _write_orders(
    raw: DataFrame, rules: CafeRules, salt: ColumnOrName, draft: str
) -> None:
    """Write ``orders`` and ``quarantined`` in one pass over the raw columns, preceded only by a count of the dates."""
    spark = raw.sparkSession
    packed_path = f"{draft}/parcels"
    destination = when(
        col("transaction_date") > date_literal(date.max), "parcels"
    ).otherwise("orders")
    write_split(
        _build_orders_with_quarantine(raw, rules, salt),
        draft,
        destination,
        ["orders", "parcels"],
    )

    def write_quarantine() -> int:
        quarantined_df = _unpack_quarantined_rows(
            spark.read.schema(SCHEMAS["cafe_ledger"]).parquet(packed_path)
        )
        quarantined_df.write.parquet(f"{draft}/quarantined")
        Location(spark, packed_path).delete()
        return (
            spark.read.schema(quarantined_df.schema)
            .parquet(f"{draft}/quarantined")
            .count()
        )

    orders_df = _read_orders(spark, draft)
    published_count, quarantined_count, raw_count = run_in_parallel(
        spark, orders_df.count, write_quarantine, raw.count
    )
    if published_count + quarantined_count != raw_count:
        raise CopyMismatchError(
            f"{published_count} published and {quarantined_count} quarantined of {raw_count} rows"
        )
    steps = [
        *describe_repair_steps(rules).values(),
        "Rows with unreadable dates are held; `id` numbers the rest by date.",
    ]
    write_notes(
        spark,
        draft,
        "Cafe orders",
        steps,
        {"read": raw_count, "published": published_count, "held": quarantined_count},
    )


def control_totals() -> list[Column]:
    """Return the aggregates used to reconcile a set of orders."""
    return [
        count("*").alias("orders"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        coalesce(money_sum("total_spent"), lit(0.0)).alias("revenue"),
    ]


def cafe_publish_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the cleaned orders as the typed table that reports read; return its monthly control totals."""
    folder = f"{resolve_output_folder(spark, output_dir)}/{CLEANED_FOLDER}"
    raw_df = load(spark, data_dir, "cafe_transactions")
    orders_df = publish_orders(raw_df, folder, replace, rules, salt=row_salt(raw_df))
    return totals_by_month(orders_df, "transaction_date", *control_totals())


def standard_reports(rules: CafeRules) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the four report builders for the published orders, keyed by dimension."""
    return {
        "month": partial(monthly_report, unknown_date=rules.fallback_date),
        "item": item_contribution,
        "location": location_distribution,
        "payment_method": payment_distribution,
    }


def run_reporting_pipeline(
    raw: DataFrame, output_dir: str, rules: CafeRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Process a full raw table into ``cleaned/`` and ``reports/`` under ``output_dir``; return the reports.

    Each stage's folder is published atomically with a fingerprint of its inputs: the raw files (or the rows
    of a view) and the rules. A rerun skips the stages whose fingerprint is unchanged, and
    replaces the others.
    """
    spark = raw.sparkSession
    cleaned_dir = f"{output_dir}/{CLEANED_FOLDER}"
    fingerprint = f"input {checksum(list_input_files(raw) or raw)}\n{rules}\n"
    publish_if_stale(
        spark,
        cleaned_dir,
        fingerprint,
        partial(_write_orders, raw, rules, row_salt(raw)),
    )
    orders_df = _read_orders(spark, cleaned_dir)

    def publish_report(
        name: str, build_report: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        folder = f"{output_dir}/reports/{name}"
        publish_if_stale(
            spark,
            folder,
            fingerprint,
            lambda staging_dir: build_report(orders_df).write.parquet(staging_dir),
        )
        return spark.read.parquet(folder)

    report_builders = standard_reports(rules)
    report_dfs = run_in_parallel(
        spark,
        *[
            partial(publish_report, name, build_report)
            for name, build_report in report_builders.items()
        ],
    )
    return dict(zip(report_builders, report_dfs, strict=True))


def cafe_raw_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean, publish and write all four reports in one restartable run; return their key metrics."""
    reports = run_reporting_pipeline(
        load(spark, data_dir, "cafe_transactions"),
        resolve_output_folder(spark, output_dir),
        rules,
    )
    metric_by_report = {
        "month": "total_monthly_sales",
        "item": "item_total_sales",
        "location": "total_location",
        "payment_method": "total_method",
    }
    summary_dfs = [
        reports[name].select(
            lit(name).alias("report"),
            fold(name).alias("label"),
            col(metric).cast("double").alias("amount"),
        )
        for name, metric in metric_by_report.items()
    ]
    return reduce(DataFrame.union, summary_dfs)
