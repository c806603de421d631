"""Reconcile a redelivery of the cafe transactions with the original, and use it to replay quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from scrubline.functions.choices import first_non_null, first_match
from scrubline.functions.dates import to_date
from scrubline.functions.numbers import to_number
from scrubline.functions.text import (
    fold,
    is_missing,
    matching_names_array,
    null_if_placeholder,
)
from scrubline.operators.cells import cells
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.operators.ordering import number_rows
from scrubline.operators.validation import checksum
from scrubline.plans.cafe.cleaning import repair_transactions
from scrubline.plans.cafe.publishing import (
    get_quarantined_rows,
    build_numbered_orders,
    published_order_columns,
)
from scrubline.plans.cafe.rules import (
    AMOUNT_COLUMNS,
    DATE_FORMATS,
    DEFAULT_RULES,
    PLACEHOLDERS,
    CafeRules,
)
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load, row_salt
from scrubline.sources.schemas import ORDER_COLUMNS, TRANSACTION_COLUMNS
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.store import TableStore

ORDERS_TABLE = "orders"
QUARANTINED_TABLE = "quarantined"
RELEASED_TABLE = "released"

_MISSING_VALUES = [*PLACEHOLDERS, ""]
_OLD, _NEW = 1, 2


def _drop_missing_ids(delivery: DataFrame) -> DataFrame:
    return delivery.filter(~is_missing("transaction_id", _MISSING_VALUES))


def _normalize_cell(name: str) -> Column:
    """Normalize a number, date or label to a canonical string for comparison, or null if it is missing."""
    text = concat(lit("text "), fold(null_if_placeholder(name, _MISSING_VALUES)))
    # Adding zero turns -0 into 0.
    typed = {amount: to_number(amount) + 0.0 for amount in AMOUNT_COLUMNS}
    typed["transaction_date"] = to_date("transaction_date", DATE_FORMATS)
    return coalesce(typed[name].cast("string"), text) if name in typed else text


def reconcile_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each transaction id's row count per delivery and the columns whose value sets differ.

    The sets are never collected: they differ if any value appears in only one delivery.
    """
    key, *columns = TRANSACTION_COLUMNS
    side, side_mask = col("side"), col("sides")
    old_df, new_df = (_drop_missing_ids(df).select(key, *columns) for df in (old, new))
    df = old_df.withColumn("side", lit(_OLD)).union(
        new_df.withColumn("side", lit(_NEW))
    )
    counts = count_if(side == _OLD).alias("old_copies"), count_if(side == _NEW).alias(
        "new_copies"
    )
    copies = materialize(df.groupBy(key).agg(*counts, count("*").alias("copies")))

    shared_keys = Lookup(
        copies.filter("old_copies > 0 AND new_copies > 0"),
        [key],
        stored=True,
        uses="copies",
    )
    normalized = shared_keys.join(df, how="left_semi").withColumns(
        {name: _normalize_cell(name) for name in columns}
    )
    by_value = cells(normalized, columns, [key, "side"]).groupBy(
        key, "column_name", "cell"
    )
    value_masks = by_value.agg(bit_or(when(isnotnull("cell"), side)).alias("sides"))

    def classify_change(name: str) -> Column:
        column_mask = when(col("column_name") == name, side_mask)
        any_mask = bit_or(column_mask)
        all_mask = bit_and(column_mask)
        outcomes = {
            "recovered": any_mask == _NEW,
            "lost": any_mask == _OLD,
            "changed": all_mask != any_mask,
        }
        return first_match(outcomes.items()).alias(name)

    kinds = ("changed", "recovered", "lost")
    diffs = {
        f"{kind}_columns": matching_names_array(
            {name: col(name) == kind for name in columns}
        )
        for kind in kinds
    }
    statuses = {"only_old": col("new_copies") == 0, "only_new": col("old_copies") == 0}
    statuses |= {kind: size(f"{kind}_columns") > 0 for kind in kinds}
    report = copies.join(
        value_masks.groupBy(key).agg(*map(classify_change, columns)), key, "left"
    ).withColumns(diffs)
    return report.select(
        key,
        first_match(statuses.items(), "same").alias("status"),
        "old_copies",
        "new_copies",
        *diffs,
    )


def cafe_reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the redelivery adds, omits or changes each transaction, and which columns differ."""
    return reconcile_deliveries(
        load(spark, data_dir, "cafe_transactions"),
        load(spark, data_dir, "cafe_redelivery"),
    )


def _retry_date_parsing(quarantined: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Add ``day`` from an alternative date format or the latest parseable redelivery, and its source as ``outcome``."""
    day = to_date("transaction_date", DATE_FORMATS)
    undated_ids = quarantined.filter(day.isNull()).select("transaction_id").distinct()
    redelivered = lookup_join(
        _drop_missing_ids(redelivery), undated_ids, ["transaction_id"], "left_semi"
    ).withColumn("day", day)
    latest = max_by("day", when(isnotnull("day"), col("record_id"))).alias("resent_day")
    resolved_day = first_non_null({"reparsed": day, "redelivered": col("resent_day")})
    salted = quarantined.withColumn("salt", row_salt(quarantined))
    joined = lookup_join(
        salted, redelivered.groupBy("transaction_id").agg(latest), ["transaction_id"]
    )
    return joined.withColumns(
        {"day": resolved_day.value, "outcome": resolved_day.source}
    )


def replay_quarantine(
    store: TableStore, redelivery: DataFrame, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Move quarantined rows whose date can now be resolved to the orders table in a single commit.

    Returns every row that was ever quarantined, with its ``outcome`` and, if it was released, its order.
    """
    batch_id = f"redelivery-{checksum(redelivery)}"
    raw_date = col("transaction_date").alias("raw_date")
    if not store.has_applied(batch_id):
        quarantined = store.read(QUARANTINED_TABLE)
        retried = materialize(_retry_date_parsing(quarantined, redelivery))
        repaired = repair_transactions(retried.dropna(subset="day"), rules)
        orders = repaired.select(
            "transaction_id",
            raw_date,
            "outcome",
            "salt",
            *published_order_columns(col("day")),
        )
        numbered = number_rows(
            orders,
            ["transaction_date", "transaction_id", "raw_date", "total_spent", "salt"],
            "id",
        )
        numbered = numbered.withColumn(
            "id",
            col("id") + (store.read(ORDERS_TABLE).agg(F.max("id")).first()[0] or 0),
        )
        released = numbered.select(
            "transaction_id",
            "raw_date",
            "outcome",
            "transaction_date",
            "id",
            "total_spent",
        )
        with store.transaction(batch_id):
            run_in_parallel(
                store.spark,
                lambda: store.append(
                    ORDERS_TABLE, numbered.select("id", *ORDER_COLUMNS)
                ),
                lambda: store.append(RELEASED_TABLE, released),
                lambda: store.replace(
                    QUARANTINED_TABLE,
                    retried.filter(isnull("day")).select(*quarantined.columns),
                ),
            )
    unresolved = store.read(QUARANTINED_TABLE).select(
        "transaction_id", raw_date, lit("held").alias("outcome")
    )
    return store.read(RELEASED_TABLE).unionByName(unresolved, allowMissingColumns=True)


def cafe_replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CafeRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the orders on the first run, then release quarantined rows with a reparsed or redelivered date."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/orders_with_releases"
    )
    if ORDERS_TABLE not in store:
        raw = load(spark, data_dir, "cafe_transactions")
        with store.transaction():
            run_in_parallel(
                spark,
                lambda: store.replace(
                    ORDERS_TABLE, build_numbered_orders(raw, rules, row_salt(raw))
                ),
                lambda: store.replace(
                    QUARANTINED_TABLE, get_quarantined_rows(raw, rules)
                ),
            )
    return replay_quarantine(store, load(spark, data_dir, "cafe_redelivery"), rules)
