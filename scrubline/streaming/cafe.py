"""Streaming jobs for cafe transactions, CSV deliveries and order corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, isnull, lit, trim, when

from scrubline.functions.choices import first_match
from scrubline.functions.dates import outside_month, to_date
from scrubline.functions.hashing import digest
from scrubline.functions.numbers import money_sum
from scrubline.operators.totals import totals_by_month
from scrubline.plans.cafe.cleaning import CLEANED_COLUMNS, repair_transactions
from scrubline.plans.cafe.intake import with_line_status
from scrubline.plans.cafe.rules import DEFAULT_RULES, CafeRules
from scrubline.plans.ledger.maintenance import build_change_record, is_valid_change
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load
from scrubline.sources.schemas import TRANSACTION_COLUMNS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.store import TableStore
from scrubline.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    apply_batches,
    load_stream,
    run_query,
    upsert_aggregates,
)

SEEN = "seen"
MONTHLY_REVENUE = "monthly_revenue"
FILE_AUDIT = "file_audit"
ORDER_STATES = "order_states"
PUBLISHED_TOTALS = "published_totals"
QUARANTINED = "quarantined"


def stream_cafe_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Repair transactions as their files arrive, and append them to the cleaned table exactly once."""
    output_root = resolve_output_folder(spark, output_dir)
    table_path = f"{output_root}/cleaned/cafe_transactions"
    repaired_df = repair_transactions(
        load_stream(spark, data_dir, "cafe_transactions", pace), rules
    )
    cleaned_df = repaired_df.select("transaction_id", *CLEANED_COLUMNS)
    writer = cleaned_df.writeStream.format("parquet").option("path", table_path)
    run_query(writer, f"{output_root}/_checkpoints/cafe_transactions", pace)
    return spark.read.schema(cleaned_df.schema).parquet(table_path)


def stream_cafe_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally aggregate monthly revenue, deduplicating redelivered rows and counting late rows by transaction date."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_monthly_revenue"
    )

    def upsert_monthly_revenue(batch_df: DataFrame) -> None:
        dated_df = batch_df.filter(
            outside_month(to_date("transaction_date"), rules.fallback_date)
        )
        # Prefix the key with the date so a batch scans stored data only for the dates it contains.
        dedup_key = concat(
            trim("transaction_date").cast("binary"), digest(*TRANSACTION_COLUMNS)
        )
        new_df = store.append_unseen(
            SEEN, dated_df.distinct().withColumn("identity", dedup_key), "identity"
        )
        batch_totals_df = totals_by_month(
            repair_transactions(new_df, rules).withColumn(
                "day", to_date("transaction_date")
            ),
            "day",
            count("*").alias("orders"),
            count_if(isnull("recorded_total")).alias("imputed_orders"),
            money_sum("new_total_spent").alias("revenue"),
        )
        by_month = store.with_stored(MONTHLY_REVENUE, batch_totals_df, "month").groupBy(
            "month"
        )
        totals_df = by_month.agg(
            F.sum("orders").alias("orders"),
            F.sum("imputed_orders").alias("imputed_orders"),
            money_sum("revenue").alias("revenue"),
        )
        store.upsert(MONTHLY_REVENUE, totals_df, ["month"])

    apply_batches(
        load_stream(spark, data_dir, "cafe_transactions", pace),
        store,
        upsert_monthly_revenue,
        pace,
    )
    return store.read(MONTHLY_REVENUE)


def stream_csv_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Audit each incoming CSV file, rejecting it if it has no valid records or over 10% of its lines are malformed."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_file_audit"
    )
    status = col("status")
    record_count = count_if(status == "ok")
    malformed_count = count_if(status == "malformed")
    is_rejected = (record_count == 0) | (malformed_count * 10 > count("*"))
    by_file = with_line_status(
        load_stream(spark, data_dir, "cafe_csv_lines", pace)
    ).groupBy("file_name")
    audit_df = by_file.agg(
        record_count.alias("records"),
        count_if(status == "header").alias("headers"),
        count_if(status == "blank").alias("blank_lines"),
        malformed_count.alias("malformed_lines"),
        F.min(when(status == "malformed", col("line_no"))).alias("first_bad_line"),
        when(is_rejected, "reject").otherwise("accept").alias("verdict"),
    )
    return upsert_aggregates(audit_df, store, FILE_AUDIT, ["file_name"], pace)


def stream_order_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each corrected order's current state and published total, handling late and duplicate changes.

    The ledger is assumed to be static. Its totals are copied once, range-partitioned by order ID, for per-batch lookups.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_order_states"
    )
    published_df = load(spark, data_dir, "cafe_ledger").select(
        col("id").alias("order_id"),
        col("total_spent").alias("ledger_total"),
        lit(True).alias("in_ledger"),
    )

    def upsert_order_states(batch_df: DataFrame) -> None:
        if PUBLISHED_TOTALS not in store:
            store.upsert(
                PUBLISHED_TOTALS,
                published_df.repartitionByRange("order_id"),
                ["order_id"],
            )
        new_df = store.append_unseen(SEEN, batch_df.distinct(), "change_id")
        changes_by_order = new_df.filter(is_valid_change()).groupBy("order_id")
        batch_states_df = changes_by_order.agg(
            count("*").alias("changes"),
            F.max(build_change_record("total_spent")).alias("winner"),
        )
        states_by_order = store.with_stored(
            ORDER_STATES, batch_states_df, "order_id"
        ).groupBy("order_id")
        states_df = states_by_order.agg(
            F.sum("changes").alias("changes"), F.max("winner").alias("winner")
        )
        enriched_df = states_df.join(
            store.read_matching(PUBLISHED_TOTALS, new_df, "order_id"),
            "order_id",
            "left",
        )
        run_in_parallel(
            spark,
            lambda: store.upsert(ORDER_STATES, enriched_df, ["order_id"]),
            lambda: store.append(QUARANTINED, new_df.filter(~is_valid_change())),
        )

    apply_batches(
        load_stream(spark, data_dir, "cafe_corrections", pace),
        store,
        upsert_order_states,
        pace,
    )
    is_deleted = col("winner.deletes")
    return store.read(ORDER_STATES).select(
        "order_id",
        "changes",
        col("winner.change_id").alias("winning_change_id"),
        first_match(
            [("deleted", is_deleted), ("updated", col("in_ledger"))], "inserted"
        ).alias("order_state"),
        when(~is_deleted, col("winner.total_spent")).alias("total_spent"),
        "ledger_total",
    )
