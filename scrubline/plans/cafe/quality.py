"""Data quality metrics for the raw transactions, and reliability checks for the imputations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    median,
    when,
)

from scrubline.functions.choices import commonest, first_match
from scrubline.functions.dates import UNDATED, to_date
from scrubline.functions.numbers import is_plain_decimal, revenue_sum, to_number
from scrubline.functions.text import fold, fold_literal, is_missing, lookup
from scrubline.operators.missing import with_required_columns
from scrubline.operators.profiling import profile_columns
from scrubline.operators.totals import totals_by_month
from scrubline.plans.cafe.cleaning import (
    item_for_price,
    unit_price_candidates,
    repair_transactions,
    with_recorded_amounts,
)
from scrubline.plans.cafe.rules import (
    AMBIGUOUS_ITEMS,
    AMOUNT_COLUMNS,
    DEFAULT_RULES,
    HALF_CENT,
    LABEL_COLUMNS,
    PLACEHOLDERS,
    CafeRules,
)
from scrubline.sources.readers import load
from scrubline.sources.schemas import TRANSACTION_COLUMNS


def cafe_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, placeholder, blank, unparseable and distinct valid values in each raw column."""
    column = col("column_name")
    cell = col("folded")
    invalid_amount = column.isin(*AMOUNT_COLUMNS) & ~is_plain_decimal(cell)
    invalid_date = (column == "transaction_date") & to_date(cell).isNull()
    categories = {
        "null": cell.isNull(),
        **{
            placeholder: cell == placeholder
            for placeholder in map(fold_literal, PLACEHOLDERS)
        },
        "blank": cell == "",
        "unreadable": invalid_amount | invalid_date,
    }
    profile = profile_columns(
        load(spark, data_dir, "cafe_transactions"), TRANSACTION_COLUMNS, categories
    )
    counts = [col(f"{name}_cells") for name in [*categories, "good"]]
    return profile.select(
        "column_name", sum(counts).alias("total_rows"), *counts, "distinct_good"
    )


def cafe_imputation_audit(
    spark: SparkSession, data_dir: str, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Report the order count and revenue for each combination of imputation rules."""
    repaired = repair_transactions(load(spark, data_dir, "cafe_transactions"), rules)
    sources = ["price_source", "quantity_source", "total_source"]
    combinations = repaired.groupBy(*sources).agg(
        count("*").alias("orders"), revenue_sum("new_total_spent").alias("revenue")
    )
    # There are at most 24 combinations, so an unpartitioned window is safe.
    share = col("orders") / F.sum("orders").over(Window.partitionBy())
    return combinations.select(
        *sources, "orders", share.alias("share_of_orders"), "revenue"
    )


def cafe_revenue_bridge(
    spark: SparkSession, data_dir: str, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each month's published revenue into recorded and imputed amounts.

    Cleaning keeps duplicate rows, so their revenue is reported as well.
    Rows that publishing quarantines because of their date appear under the month ``quarantined``.
    """
    raw = load(spark, data_dir, "cafe_transactions")
    distinct = raw.groupBy(*TRANSACTION_COLUMNS).agg(count("*").alias("copies"))
    copies = col("copies")
    total = col("new_total_spent")
    recorded = col("recorded_total")
    monthly_totals = totals_by_month(
        repair_transactions(distinct, rules).withColumn(
            "day", to_date("new_transaction_date")
        ),
        "day",
        F.sum(copies).alias("orders"),
        revenue_sum(recorded * copies).alias("recorded_revenue"),
        revenue_sum(when(recorded.isNull(), total * copies)).alias("imputed_revenue"),
        revenue_sum(total * copies).alias("revenue"),
        F.sum(copies - 1).alias("repeated_orders"),
        revenue_sum(total * (copies - 1)).alias("repeated_revenue"),
    )
    return monthly_totals.replace(UNDATED, "quarantined", "month")


def cafe_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of price-based item imputation on transactions whose item is known."""
    labeled = with_recorded_amounts(
        load(spark, data_dir, "cafe_transactions").filter(
            ~is_missing("item", PLACEHOLDERS)
        )
    )
    priced = labeled.withColumn(
        "price",
        coalesce(*unit_price_candidates().values(), lit(DEFAULT_RULES.fallback_price)),
    )
    outcomes = priced.groupBy(
        item_for_price(col("price")).alias("guess"), fold("item").alias("truth")
    ).count()

    menu_items = {
        fold_literal(item): [fold_literal(item)] for item in DEFAULT_RULES.menu
    }
    items_by_label = menu_items | {
        label: [label, *items] for label, items in AMBIGUOUS_ITEMS.items()
    }
    is_correct = coalesce(
        array_contains(lookup("guess", items_by_label), col("truth")), lit(False)
    )
    orders = F.sum("count")
    correct_orders = F.sum(when(is_correct, col("count")).otherwise(0))
    return outcomes.groupBy(coalesce("guess", lit("none")).alias("inferred_item")).agg(
        orders.alias("orders"),
        correct_orders.alias("correct_orders"),
        (correct_orders / orders).alias("accuracy"),
        commonest(when(~is_correct, col("truth")), col("count")).alias(
            "top_wrong_item"
        ),
    )


def cafe_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that do not match quantity times unit price, and classify each mismatch."""
    raw = load(spark, data_dir, "cafe_transactions")
    complete = with_required_columns(
        raw, **{name: to_number(name) for name in AMOUNT_COLUMNS}
    )
    amounts = complete.withColumn(
        "expected_total", col("quantity") * col("price_per_unit")
    )
    total = col("total_spent")
    expected = col("expected_total")
    matches_by_factor = {
        factor: F.abs(total - factor * expected) <= HALF_CENT for factor in (1, 10, 100)
    }
    mismatch_conditions = {
        "zero_quantity": col("quantity") == 0,
        "zero_total": total == 0,
        "decimal_slip": matches_by_factor[10] | matches_by_factor[100],
        "undercharged": F.abs(total) < F.abs(expected),
    }
    kind = first_match(mismatch_conditions.items(), "overcharged")
    mismatches = amounts.filter(~matches_by_factor[1])
    return mismatches.select(
        "transaction_id", "item", expected, total, kind.alias("kind")
    )


def cafe_quality_drift(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 30,
    max_excess: float = 0.100001,
) -> DataFrame:
    """Flag months in which a column's missing rate exceeds its median monthly rate by more than ``max_excess``."""
    columns = [*LABEL_COLUMNS, *AMOUNT_COLUMNS]
    raw = load(spark, data_dir, "cafe_transactions")
    missing_counts = [
        count_if(is_missing(name, PLACEHOLDERS)).alias(name) for name in columns
    ]
    dated = raw.withColumn("day", to_date("transaction_date"))
    monthly = totals_by_month(
        dated, "day", count("day").alias("orders"), *missing_counts
    ).filter(col("orders") > 0)
    unpivoted = monthly.unpivot(
        ["month", "orders"], columns, "column_name", "missing_cells"
    )

    rate = col("missing_cells") / col("orders")
    median_rate = median(rate).over(Window.partitionBy("column_name"))
    alert = (col("orders") >= min_orders) & (
        col("missing_rate") - col("usual_rate") > max_excess
    )
    rates = unpivoted.select(
        "month", "column_name", "orders", "missing_cells", rate.alias("missing_rate")
    )
    return rates.withColumn("usual_rate", median_rate).withColumn("alert", alert)
