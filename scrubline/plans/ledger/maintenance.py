"""Incremental updates to the published order table: new deliveries, corrections and monthly restatements.

Each job works on its own copy of the ledger in a :class:`TableStore`. Input batches are identified by
checksum, so redelivering a batch or restarting an interrupted job is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from scrubline.functions.dates import date_literal, month_label, to_date
from scrubline.functions.hashing import digest
from scrubline.functions.numbers import revenue_sum
from scrubline.functions.text import fold
from scrubline.operators.joins import lookup_join
from scrubline.operators.ordering import number_rows
from scrubline.operators.totals import totals_by_month
from scrubline.operators.validation import checksum
from scrubline.plans.cafe.cleaning import repair_transactions
from scrubline.plans.cafe.publishing import published_order_columns
from scrubline.plans.cafe.rules import DEFAULT_RULES, CafeRules
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load
from scrubline.sources.schemas import ORDER_COLUMNS, TRANSACTION_COLUMNS
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.sizes import with_join_hint
from scrubline.sources.store import TableStore
from scrubline.tasks import bounded_tasks

ORDERS = "orders"
APPENDED = "appended_transactions"
HIGHEST_ID = "highest_id"
APPLIED_CHANGES = "applied_changes"
MONTHLY_TOTALS = "monthly_totals"
RESTATEMENTS = "restatements"
QUARANTINED = "quarantined"

_DELETED = "deleted"


def _deduplicate_transactions(delivery: DataFrame, rules: CafeRules) -> DataFrame:
    """Keep and clean the earliest dated row per transaction id, falling back to an undated row."""
    day = to_date("transaction_date")
    sort_key = struct(
        day.isNull().alias("undated"), day.alias("day"), *TRANSACTION_COLUMNS[1:]
    )
    rows_with_id = delivery.dropna(subset="transaction_id").select(
        "transaction_id", sort_key.alias("row")
    )
    deduplicated = (
        rows_with_id.groupBy("transaction_id")
        .agg(F.min("row").alias("row"))
        .select("transaction_id", "row.*")
    )
    order_date = coalesce("day", date_literal(rules.fallback_date))
    return repair_transactions(deduplicated, rules).select(
        "transaction_id", *published_order_columns(order_date)
    )


def _get_highest_id(store: TableStore) -> int:
    """Return the highest order id, or 0 if there is none. Only the first delivery has to scan the orders."""
    return (
        store.read(HIGHEST_ID if HIGHEST_ID in store else ORDERS)
        .agg(F.max("id"))
        .first()[0]
        or 0
    )


def _find_new_rows_without_id(delivery: DataFrame, store: TableStore) -> DataFrame:
    rows_without_id = delivery.filter(isnull("transaction_id")).withColumn(
        "identity", digest(*TRANSACTION_COLUMNS)
    )
    if QUARANTINED not in store:
        return rows_without_id
    new_hashes = store.unseen(
        QUARANTINED, rows_without_id.select("identity").distinct(), "identity"
    )
    return lookup_join(rows_without_id, new_hashes, ["identity"], "left_semi")


def _append_orders(
    delivery: DataFrame,
    store: TableStore,
    batch_id: str,
    highest_id: int,
    rules: CafeRules,
) -> None:
    new_orders = store.unseen(
        APPENDED, _deduplicate_transactions(delivery, rules), "transaction_id"
    )
    rows_without_id = _find_new_rows_without_id(delivery, store).withColumn(
        "delivery", lit(batch_id)
    )
    numbered = number_rows(new_orders, ["transaction_date", "transaction_id"], "id")
    numbered = numbered.withColumns(
        {"id": col("id") + highest_id, "delivery": lit(batch_id)}
    )
    append_log = numbered.select("id", "transaction_id", "transaction_date", "delivery")
    with store.transaction(batch_id):
        run_in_parallel(
            store.spark,
            lambda: store.append(ORDERS, numbered.select("id", *ORDER_COLUMNS)),
            lambda: store.append(APPENDED, append_log, order="transaction_id"),
            lambda: store.append(QUARANTINED, rows_without_id, order="identity"),
            lambda: store.replace(
                HIGHEST_ID,
                numbered.agg(greatest(F.max("id"), lit(highest_id)).alias("id")),
            ),
        )


def append_delivery(
    delivery: DataFrame, store: TableStore, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Append one order per new transaction id, and return the transactions appended by this delivery."""
    fingerprint, highest_id = run_in_parallel(
        store.spark, lambda: checksum(delivery), lambda: _get_highest_id(store)
    )
    batch_id = f"delivery-{fingerprint}"
    if not store.has_applied(batch_id):
        with bounded_tasks(store.spark, fingerprint.rows):
            _append_orders(delivery, store, batch_id, highest_id, rules)
    return store.read(APPENDED).filter(col("delivery") == batch_id).drop("delivery")


def ledger_append_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Append a raw delivery to the ledger, continuing its order id sequence, and list the appended orders."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/ledger_with_deliveries"
    )
    if ORDERS not in store:
        with store.transaction():
            store.replace(ORDERS, load(spark, data_dir, "cafe_ledger"))
    return append_delivery(load(spark, data_dir, "cafe_transactions"), store, rules)


def is_valid_change() -> Column:
    """Check that a correction has an order id and a timestamp and is an upsert or a delete; never null."""
    is_valid_type = coalesce(fold("change_type").isin("upsert", "delete"), lit(False))
    return isnotnull("order_id") & isnotnull("changed_at") & is_valid_type


def build_change_record(*columns: str) -> Column:
    """Build a change struct whose maximum is the latest change, with ties broken by the highest change id."""
    return struct(
        "changed_at",
        "change_id",
        (fold("change_type") == "delete").alias("deletes"),
        *columns,
    )


class _Changes(NamedTuple):
    """Accepted changes: the ``ids`` of all affected orders, with a join hint, and the rows to upsert."""

    ids: DataFrame
    upserts: DataFrame


def _accept_changes(corrections: DataFrame, store: TableStore) -> _Changes:
    """Quarantine invalid changes, and return the latest valid change for each order.

    The store tracks applied changes, so a stale change that arrives in a later run is ignored.
    """
    valid = corrections.filter(is_valid_change())
    latest = valid.groupBy(col("order_id").alias("id")).agg(
        F.max(build_change_record(*ORDER_COLUMNS)).alias("change")
    )
    invalid = corrections.filter(~is_valid_change()).distinct()
    version = struct("change.changed_at", "change.change_id")
    if APPLIED_CHANGES in store:
        latest = materialize(latest)
        with_applied = latest.join(
            store.read_matching(APPLIED_CHANGES, latest, "id"), "id", "left"
        )
        latest = with_applied.filter(
            isnull("applied") | (version > col("applied"))
        ).drop("applied")
    latest, _ = run_in_parallel(
        store.spark,
        lambda: materialize(latest),
        lambda: store.append_unseen(QUARANTINED, invalid, "change_id"),
    )
    store.upsert(APPLIED_CHANGES, latest.select("id", version.alias("applied")), ["id"])
    upserts = latest.filter(~col("change.deletes")).select(
        "id", *[f"change.{name}" for name in ORDER_COLUMNS]
    )
    return _Changes(with_join_hint(latest.select("id")), upserts)


def _merge_changes(orders: DataFrame, changes: _Changes) -> DataFrame:
    """Apply the changes and add each order's ``origin``. Orders are not shuffled if the changed ids can be broadcast."""
    unchanged = orders.join(changes.ids, "id", "left_anti").withColumn(
        "origin", lit("kept")
    )
    matched_ids = orders.join(changes.ids, "id", "left_semi").select(
        "id", lit("updated").alias("origin")
    )
    return unchanged.unionByName(
        changes.upserts.join(matched_ids, "id", "left").fillna({"origin": "inserted"})
    )


def _build_changed_orders(store: TableStore, changes: _Changes) -> DataFrame:
    """Build a new row for each changed order. Deleted orders get a tombstone that hides their previous row."""
    existing = materialize(
        store.read_matching(ORDERS, changes.ids, "id").filter(col("origin") != _DELETED)
    )
    tombstones = existing.join(changes.upserts, "id", "left_anti").select(
        "id", lit(_DELETED).alias("origin")
    )
    return _merge_changes(existing.select("id", *ORDER_COLUMNS), changes).unionByName(
        tombstones, allowMissingColumns=True
    )


def read_corrected_orders(store: TableStore) -> DataFrame:
    """Read the current orders, excluding tombstones, each with the ``delivery`` and ``origin`` of its last write."""
    return store.read(ORDERS).filter(col("origin") != _DELETED)


def merge_corrections(
    ledger: DataFrame, corrections: DataFrame, store: TableStore
) -> DataFrame:
    """Merge corrections into the stored orders, and return the result with this batch's action in ``origin``.

    The first merge copies ``ledger``. Later merges read and write only the changed orders.
    """
    batch_id = f"corrections-{checksum(corrections)}"
    if not store.has_applied(batch_id):
        with store.transaction(batch_id):
            changes = _accept_changes(corrections, store)
            orders = (
                _build_changed_orders(store, changes)
                if ORDERS in store
                else _merge_changes(ledger, changes)
            )
            store.upsert(ORDERS, orders.withColumn("delivery", lit(batch_id)), ["id"])
    origin = when(col("delivery") == batch_id, col("origin")).otherwise("kept")
    return read_corrected_orders(store).select(
        "id", *ORDER_COLUMNS, origin.alias("origin")
    )


def ledger_merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update, insert and delete orders according to their latest correction, even if corrections arrive out of order."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/ledger_corrected"
    )
    return merge_corrections(
        load(spark, data_dir, "cafe_ledger"),
        load(spark, data_dir, "cafe_corrections"),
        store,
    )


def _compute_monthly_totals(orders: DataFrame) -> DataFrame:
    aggregates = [
        count("*").alias("orders"),
        revenue_sum("total_spent").alias("revenue"),
    ]
    return totals_by_month(orders, "transaction_date", *aggregates)


def _write_months(
    store: TableStore, orders: DataFrame, months_to_replace: list[str]
) -> None:
    store.replace_parts(
        ORDERS, orders, month_label("transaction_date"), months_to_replace
    )


def store_by_month(ledger: DataFrame, store: TableStore) -> None:
    """Initialize a store with the orders partitioned by month, and their monthly totals."""
    with store.transaction():
        run_in_parallel(
            store.spark,
            lambda: _write_months(store, ledger, []),
            lambda: store.replace(MONTHLY_TOTALS, _compute_monthly_totals(ledger)),
        )


def _find_affected_months(orders: DataFrame, changes: _Changes) -> list[str]:
    """Return the old and new months of the changed orders. Distinct months are few enough to collect safely."""
    old_dates = orders.join(changes.ids, "id", "left_semi").select("transaction_date")
    new_dates = changes.upserts.select("transaction_date")
    months = (
        old_dates.union(new_dates)
        .select(month_label("transaction_date").alias("month"))
        .distinct()
    )
    return [row.month for row in months.collect()]


def restate_months(corrections: DataFrame, store: TableStore) -> DataFrame:
    """Rewrite only the month partitions affected by the corrections, and return their totals before and after."""
    batch_id = f"corrections-{checksum(corrections)}"
    if not store.has_applied(batch_id):
        with store.transaction(batch_id):
            changes = _accept_changes(corrections, store)
            months = _find_affected_months(store.read(ORDERS), changes)
            unchanged = store.read(ORDERS, months).join(changes.ids, "id", "left_anti")
            _write_months(store, unchanged.union(changes.upserts), months)

            totals = store.read(MONTHLY_TOTALS)
            is_affected = col("month").isin(months)
            restated = _compute_monthly_totals(store.read(ORDERS, months))
            new_totals = store.replace(
                MONTHLY_TOTALS, totals.filter(~is_affected).union(restated)
            )
            before = totals.filter(is_affected).toDF(
                "month", "orders_before", "revenue_before"
            )
            after = new_totals.filter(is_affected).toDF(
                "month", "orders_after", "revenue_after"
            )
            store.append(
                RESTATEMENTS,
                before.join(after, "month", "full")
                .fillna(0)
                .withColumn("cause", lit(batch_id)),
            )
    report = store.read(RESTATEMENTS).filter(col("cause") == batch_id)
    return report.select(
        "month", "orders_before", "orders_after", "revenue_before", "revenue_after"
    )


def ledger_restate_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to a ledger partitioned by month, without rewriting unaffected partitions."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/ledger_by_month"
    )
    if ORDERS not in store:
        store_by_month(load(spark, data_dir, "cafe_ledger"), store)
    return restate_months(load(spark, data_dir, "cafe_corrections"), store)
