"""Breakdowns of the published orders beyond the standard reports.

Each job aggregates the ledger once up front; windows and joins run only on the aggregated result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lag,
    lit,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
)

from scrubline.functions.choices import first_match
from scrubline.functions.dates import (
    date_literal,
    month_label,
    month_start,
    outside_month,
)
from scrubline.functions.numbers import money_sum, revenue_sum
from scrubline.functions.text import fold, lookup, concat_matching_names
from scrubline.operators.joins import lookup_join, with_group_aggregates
from scrubline.operators.ordering import rank_within
from scrubline.operators.quantiles import exact_quantiles
from scrubline.plans.cafe.rules import (
    AMBIGUOUS_ITEMS,
    DEFAULT_RULES,
    LABEL_COLUMNS,
    PAIR_BY_ITEM,
)
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize

_FENCE_TOLERANCE = 0.001


def _order_and_revenue_aggregates() -> list[Column]:
    return [count("*").alias("orders"), revenue_sum("total_spent").alias("revenue")]


def ledger_item_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's monthly revenue, share, rank and growth over the previous calendar month.

    The number of mistyped labels grows with order volume, so no single task processes all items of a month.
    Each window partition holds only one item's months.
    """
    dated_orders = load(spark, data_dir, "cafe_ledger").filter(
        outside_month("transaction_date", DEFAULT_RULES.fallback_date)
    )
    by_item = dated_orders.groupBy(
        month_start("transaction_date").alias("start"), fold("item").alias("item_key")
    )
    item_totals = materialize(by_item.agg(*_order_and_revenue_aggregates()))
    with_month_revenue = with_group_aggregates(
        item_totals, ["start"], month_revenue=F.round(F.sum("revenue"), 2)
    )
    item_window = Window.partitionBy("item_key").orderBy("start")
    is_consecutive_month = add_months(lag("start").over(item_window), 1) == col("start")
    trend = rank_within(
        with_month_revenue, ["start"], "revenue", "revenue_rank"
    ).select(
        month_label("start").alias("month"),
        "item_key",
        "orders",
        "revenue",
        try_divide("revenue", "month_revenue").alias("month_share"),
        "revenue_rank",
        when(is_consecutive_month, lag("revenue").over(item_window)).alias(
            "previous_revenue"
        ),
    )
    return trend.withColumn("growth_factor", try_divide("revenue", "previous_revenue"))


def ledger_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue for every combination of item, location and payment method, with all subtotals."""
    dimensions = sorted(LABEL_COLUMNS)
    by_raw_labels = load(spark, data_dir, "cafe_ledger").groupBy(*dimensions)
    by_raw_labels = by_raw_labels.agg(
        count("*").alias("orders"), money_sum("total_spent").alias("spent")
    )
    totals = materialize(
        by_raw_labels.withColumns({name: fold(name) for name in dimensions})
    )
    grouped_by = nullif(
        concat_matching_names({name: grouping(name) == 0 for name in dimensions}),
        lit(""),
    )
    cube = totals.cube(*dimensions).agg(
        coalesce(grouped_by, lit("all")).alias("grouped_by"),
        F.sum("orders").alias("orders"),
        revenue_sum("spent").alias("revenue"),
    )
    share = col("orders") / totals.agg(F.sum("orders")).scalar()
    return cube.select(
        "grouped_by", *dimensions, "orders", "revenue", share.alias("share_of_orders")
    )


def ledger_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per location, with rolling 7-day and month-to-date metrics."""
    ledger = load(spark, data_dir, "cafe_ledger")
    day = col("transaction_date")
    dated_orders = ledger.filter(day != date_literal(DEFAULT_RULES.fallback_date))
    by_day = dated_orders.groupBy(
        fold("location").alias("location_key"), day.alias("order_day")
    )
    daily_totals = materialize(by_day.agg(*_order_and_revenue_aggregates()))

    date_range = daily_totals.agg(
        struct(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    ).scalar()
    locations = (
        daily_totals.select("location_key").distinct().withColumn("span", date_range)
    )
    date_spine = locations.select(
        "location_key", explode(sequence("span.first", "span.last")), lit(0), lit(0.0)
    )
    by_calendar_day = daily_totals.union(date_spine).groupBy(
        "location_key", "order_day"
    )
    series = by_calendar_day.agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )

    week_window = (
        Window.partitionBy("location_key").orderBy("order_day").rowsBetween(-6, 0)
    )
    month_window = Window.partitionBy("location_key", month_start("order_day")).orderBy(
        "order_day"
    )
    week_revenue = F.round(F.sum("revenue").over(week_window), 2)
    return series.withColumns(
        {
            "week_revenue": week_revenue,
            "week_mean": week_revenue / count("*").over(week_window),
            "month_to_date": F.round(F.sum("revenue").over(month_window), 2),
        }
    )


def ledger_allocate_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the revenue of "juice or cake" and "smoothie or sandwich" to the individual items.

    Allocation is proportional to each item's unambiguous order count in the same month and location.
    """
    items_by_label = {label: list(items) for label, items in AMBIGUOUS_ITEMS.items()}
    ledger = load(spark, data_dir, "cafe_ledger")
    by_raw_labels = ledger.groupBy(
        month_start("transaction_date").alias("start"), "location", "item"
    )
    totals = by_raw_labels.agg(
        count("*").alias("orders"), money_sum("total_spent").alias("spent")
    )
    # Explode so that each item in a pair gets the totals of all three labels: both items and the ambiguous one.
    exploded = totals.withColumn(
        "member", explode(lookup(lookup("item", PAIR_BY_ITEM), items_by_label))
    )

    is_same_item = fold("item") == col("member")
    is_ambiguous = fold("item").isin(*AMBIGUOUS_ITEMS)

    def count_orders_where(condition: Column) -> Column:
        return F.sum(when(condition, col("orders")).otherwise(0))

    weight = coalesce(
        try_divide(count_orders_where(is_same_item), count_orders_where(~is_ambiguous)),
        lit(0.5),
    )
    by_location = exploded.groupBy("start", fold("location"), "member").agg(
        money_sum(when(is_same_item, col("spent"))).alias("named"),
        (money_sum(when(is_ambiguous, col("spent"))) * weight).alias("allocated"),
        bool_or(is_same_item | is_ambiguous).alias("ordered"),
    )
    by_month_item = by_location.filter("ordered").groupBy(
        month_label("start").alias("month"), col("member").alias("item")
    )
    return by_month_item.agg(
        revenue_sum("named").alias("named_revenue"),
        coalesce(F.sum("allocated"), lit(0.0)).alias("allocated_revenue"),
    )


def ledger_outlier_orders(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 20,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Flag orders whose total is more than ``iqr_multiplier`` interquartile ranges outside their item's quartiles."""
    ledger = load(spark, data_dir, "cafe_ledger")
    orders = ledger.select("id", fold("item").alias("item_key"), "total_spent")
    quartiles = exact_quantiles(orders, ["item_key"], "total_spent", q1=0.25, q3=0.75)
    with_quartiles = lookup_join(
        orders,
        quartiles.filter(col("size") >= min_orders).drop("size"),
        ["item_key"],
        "inner",
    )
    total = col("total_spent")
    q1 = col("q1")
    q3 = col("q3")
    outlier_conditions = {
        "low": (q1 - iqr_multiplier * (q3 - q1)) - total > _FENCE_TOLERANCE,
        "high": total - (q3 + iqr_multiplier * (q3 - q1)) > _FENCE_TOLERANCE,
    }
    return with_quartiles.withColumn(
        "side", first_match(outlier_conditions.items())
    ).dropna(subset="side")
