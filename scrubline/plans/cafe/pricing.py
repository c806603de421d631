"""Impute missing values from the menu price history and from similar orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    regexp_count,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from scrubline.functions.choices import commonest, first_non_null, first_match
from scrubline.functions.dates import date_literal, to_date
from scrubline.functions.numbers import to_number
from scrubline.functions.text import (
    ColumnOrName,
    as_column,
    fold,
    fold_literal,
    is_missing,
    null_if_placeholder,
)
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.operators.missing import GroupImputer, most_frequent
from scrubline.operators.quantiles import exact_median
from scrubline.plans.cafe.cleaning import unit_price_candidates, with_recorded_amounts
from scrubline.plans.cafe.labels import suggest_mappings, with_final_labels
from scrubline.plans.cafe.rules import DEFAULT_RULES, PLACEHOLDERS, PRICE_TOLERANCE
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize

# Labels with more words than this are treated as free-text notes.
_MAX_NAME_WORDS = 5


def price_periods(menu_df: DataFrame) -> DataFrame:
    """Return each normalized ``menu_item``'s prices, effective from ``valid_from`` to ``valid_to`` (exclusive)."""
    by_item_and_date = menu_df.dropna().groupBy(
        fold("item").alias("menu_item"), "valid_from"
    )
    latest_df = by_item_and_date.agg(max_by("price", "price_id").alias("price"))
    item_window = Window.partitionBy("menu_item").orderBy("valid_from")
    return latest_df.withColumn("valid_to", lead("valid_from").over(item_window))


def mean_price_periods(periods_df: DataFrame) -> DataFrame:
    """Return the menu's ``mean_price`` between consecutive changes, with one row per ``year`` the period spans.

    The year serves as a join key, so that a date's period can be found with an equi-join.
    """
    # The collected set is bounded, as it has at most one entry per calendar day.
    with_changes_df = periods_df.withColumn(
        "changes", periods_df.agg(collect_set("valid_from")).scalar()
    )
    change_dates = F.filter(
        "changes", lambda day: _is_effective_on(col("valid_from"), col("valid_to"), day)
    )
    by_change_date = with_changes_df.select(
        explode(change_dates).alias("day"), "price"
    ).groupBy(col("day").alias("valid_from"))
    means_df = by_change_date.agg(avg("price").alias("mean_price"))
    means_df = means_df.withColumn(
        "valid_to", lead("valid_from").over(Window.orderBy("valid_from"))
    )
    last_year = coalesce(year("valid_to"), lit(date.max.year))
    return means_df.withColumn("year", explode(sequence(year("valid_from"), last_year)))


def _is_effective_on(
    valid_from: Column, valid_to: Column, day: ColumnOrName = "priced_on"
) -> Column:
    return (valid_from <= as_column(day)) & (
        valid_to.isNull() | (as_column(day) < valid_to)
    )


def _with_pricing_date(raw_df: DataFrame) -> DataFrame:
    pricing_date = coalesce(
        to_date("transaction_date"), date_literal(DEFAULT_RULES.fallback_date)
    )
    return with_recorded_amounts(raw_df).withColumn("priced_on", pricing_date)


def cafe_price_from_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each transaction from the menu as of its date, falling back to its own amounts, then that menu's mean."""
    periods_df = price_periods(load(spark, data_dir, "menu_prices"))
    price_lookup, mean_lookup = run_in_parallel(
        spark,
        lambda: Lookup(periods_df, ["menu_item"]),
        lambda: Lookup(mean_price_periods(periods_df), ["year"]),
    )
    is_effective = _is_effective_on(col("valid_from"), col("valid_to"))
    price_candidates = {"menu": col("price"), **unit_price_candidates()}
    year_if_unpriced = when(
        coalesce(*price_candidates.values()).isNull(), year("priced_on")
    )

    df = _with_pricing_date(load(spark, data_dir, "cafe_transactions"))
    df = price_lookup.join(
        df, on=[fold(null_if_placeholder("item", PLACEHOLDERS))], where=is_effective
    )
    df = mean_lookup.join(
        df.drop("valid_from", "valid_to"), on=[year_if_unpriced], where=is_effective
    )
    price = first_non_null(
        {
            **price_candidates,
            "menu_mean": col("mean_price"),
            "default": lit(DEFAULT_RULES.fallback_price),
        }
    )
    return df.select(
        "transaction_id",
        "item",
        "priced_on",
        price.value.alias("item_price"),
        price.source.alias("price_source"),
    )


def cafe_item_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction without an item, list the menu items that match its unit price on its date."""

    def to_cents(price: Column) -> Column:
        return rint(price * 100)

    # A price near a rounding boundary goes into both cent buckets so that the join misses no match.
    margin = 2 * PRICE_TOLERANCE
    cent_buckets = array_distinct(
        array(to_cents(col("price") - margin), to_cents(col("price") + margin))
    )
    bucketed_df = price_periods(load(spark, data_dir, "menu_prices")).withColumn(
        "cent", explode(cent_buckets)
    )
    offers = collect_set(struct("menu_item", "price", "valid_from", "valid_to"))
    offers_by_cent = Lookup(
        bucketed_df.groupBy("cent").agg(sort_array(offers).alias("offers")), ["cent"]
    )

    missing_item_df = load(spark, data_dir, "cafe_transactions").filter(
        is_missing("item", PLACEHOLDERS)
    )
    priced_df = _with_pricing_date(missing_item_df).withColumn(
        "unit_price", coalesce(*unit_price_candidates().values())
    )

    def matches_price_and_date(offer: Column) -> Column:
        same_price = F.abs(offer["price"] - col("unit_price")) < PRICE_TOLERANCE
        return same_price & _is_effective_on(offer["valid_from"], offer["valid_to"])

    candidates = coalesce(
        F.filter("offers", matches_price_and_date)["menu_item"], array()
    )
    matched_df = offers_by_cent.join(
        priced_df, on=[to_cents(col("unit_price"))]
    ).withColumn("candidates", candidates)
    candidate_count = size("candidates")
    verdict_conditions = {
        "no_price": isnull("unit_price"),
        "no_match": candidate_count == 0,
        "unique": candidate_count == 1,
    }
    verdict = first_match(verdict_conditions.items(), "ambiguous")
    return matched_df.select(
        "transaction_id", "unit_price", "candidates", verdict.alias("verdict")
    )


def cafe_suggest_menu_prices(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Propose menu entries for items that have no menu price or were sold before their first one.

    The proposal is the most frequently recorded unit price, effective from the first such sale. Aliases
    are resolved to their final item through the mapping table. The ``verdict`` is ``listed_late`` or
    ``unlisted`` for an entry worth adding. Otherwise it flags a ``number``, a free-text ``note`` or a ``typo``
    of the label in ``resembles``; these belong in the mapping table instead.
    """
    mappings_df, menu_df = (
        load(spark, data_dir, name) for name in ("label_mappings", "menu_prices")
    )
    grouped_sales = load(spark, data_dir, "cafe_transactions").groupBy(
        lit("item").alias("field_name"),
        fold(null_if_placeholder("item", PLACEHOLDERS)).alias("label"),
        to_date("transaction_date").alias("day"),
        to_number("price_per_unit").alias("price"),
    )
    item = null_if_placeholder(
        "final_label", [*PLACEHOLDERS, "", DEFAULT_RULES.fallback_label]
    )
    first_listed_df = (
        menu_df.dropna()
        .groupBy(fold("item").alias("item"))
        .agg(F.min("valid_from").alias("listed_from"))
    )
    sales_counts_df = lookup_join(
        with_final_labels(grouped_sales.count(), mappings_df).withColumn("item", item),
        first_listed_df,
        ["item"],
    )
    before_listing = isnull("listed_from") | (col("day") < col("listed_from"))
    unlisted_sales_df = sales_counts_df.dropna(subset=["item", "day", "price"]).filter(
        before_listing
    )
    price_counts_df = unlisted_sales_df.groupBy("item", "listed_from", "price").agg(
        F.sum("count").alias("n"), F.min("day").alias("day")
    )
    proposals_df = price_counts_df.groupBy("item", "listed_from").agg(
        F.min("day").alias("valid_from"),
        commonest(col("price"), col("n")).alias("price"),
        F.sum("n").alias("orders"),
        (F.max("n") / F.sum("n")).alias("support"),
    )
    return _with_verdict(
        materialize(proposals_df.filter(col("orders") >= min_orders)),
        mappings_df,
        menu_df,
    )


def _with_verdict(
    proposals_df: DataFrame, mappings_df: DataFrame, menu_df: DataFrame
) -> DataFrame:
    labels_df = proposals_df.select(
        lit("item").alias("field_name"), col("item").alias("label")
    )
    suggestions_df = suggest_mappings(labels_df, mappings_df, menu_df).select(
        col("label").alias("item"), "suggestion"
    )
    verdict_conditions = {
        "listed_late": isnotnull("listed_from"),
        "number": ~col("item").rlike(r"\p{L}"),
        "note": regexp_count("item", lit(r"\S+")) > _MAX_NAME_WORDS,
        "typo": isnotnull("suggestion"),
    }
    classified_df = proposals_df.join(suggestions_df, "item", "left").withColumn(
        "verdict", first_match(verdict_conditions.items(), "unlisted")
    )
    return classified_df.withColumn(
        "resembles", when(col("verdict") == "typo", col("suggestion"))
    ).drop("suggestion")


def cafe_impute_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute quantities with the median per item, and payment methods with the mode per location.

    Fixed defaults would bias these columns' distributions towards one value.
    """

    def normalize_label(name: str) -> Column:
        return fold(null_if_placeholder(name, PLACEHOLDERS)).alias(name)

    df = load(spark, data_dir, "cafe_transactions").select(
        "transaction_id",
        to_number("quantity").alias("quantity"),
        *map(normalize_label, ["item", "payment_method", "location"]),
    )
    quantity_imputer, payment_imputer = run_in_parallel(
        spark,
        lambda: GroupImputer(df, "quantity", "item", exact_median),
        lambda: GroupImputer(df, "payment_method", "location", most_frequent),
    )
    flags = {
        "quantity_imputed": isnull("quantity"),
        "payment_imputed": isnull("payment_method"),
    }
    imputed_df = payment_imputer.fill(quantity_imputer.fill(df.withColumns(flags)))
    return imputed_df.select(
        "transaction_id", "quantity", "payment_method", *flags
    ).fillna(
        {
            "quantity": DEFAULT_RULES.fallback_quantity,
            "payment_method": fold_literal(DEFAULT_RULES.fallback_label),
        }
    )
