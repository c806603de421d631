"""Standardize item, payment and location labels against the controlled vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from scrubline.functions.text import fold, is_one_of
from scrubline.operators.cells import count_cell_values
from scrubline.operators.graphs import follow_chains
from scrubline.operators.joins import lookup_join
from scrubline.operators.missing import nullify_placeholders
from scrubline.operators.spelling import with_nearest_match
from scrubline.operators.vocabulary import map_labels, get_active_mappings
from scrubline.plans.cafe.rules import LABEL_COLUMNS, PLACEHOLDERS
from scrubline.sources.readers import load


def _label_counts(raw_df: DataFrame) -> DataFrame:
    """Count ``orders`` per ``field_name`` and normalized ``label``, excluding placeholders."""
    value_counts_df = count_cell_values(raw_df, LABEL_COLUMNS)
    by_label = value_counts_df.groupBy(
        col("column_name").alias("field_name"), fold("cell").alias("label")
    )
    non_placeholder_count = when(~is_one_of("cell", PLACEHOLDERS), col("cells"))
    return by_label.agg(F.sum(non_placeholder_count).alias("orders")).dropna(
        subset="orders"
    )


def cafe_map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace aliases and known typos with their labels from the mapping table."""
    raw_df = load(spark, data_dir, "cafe_transactions").select(
        "transaction_id", *LABEL_COLUMNS
    )
    labels_df = nullify_placeholders(raw_df, dict.fromkeys(LABEL_COLUMNS, PLACEHOLDERS))
    return map_labels(labels_df, load(spark, data_dir, "label_mappings"), LABEL_COLUMNS)


def with_final_labels(labels_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Resolve each ``field_name`` and ``label`` transitively, adding ``final_label``, ``hops`` and ``in_cycle``."""
    active_mappings_df = get_active_mappings(mappings_df, LABEL_COLUMNS)
    edges_df = active_mappings_df.select(
        "field_name", col("label").alias("start"), fold("to_label").alias("target")
    )
    chains_df = follow_chains(edges_df, ["field_name"]).withColumn(
        "in_cycle", isnull("end")
    )
    resolved_df = lookup_join(
        labels_df,
        chains_df.withColumnRenamed("start", "label"),
        ["field_name", "label"],
    )
    is_unmapped = isnull("in_cycle")
    return resolved_df.select(
        *labels_df.columns,
        when(is_unmapped, col("label")).otherwise(col("end")).alias("final_label"),
        when(is_unmapped, 0).otherwise(col("hops")).cast("int").alias("hops"),
        coalesce("in_cycle", lit(False)).alias("in_cycle"),
    )


def cafe_resolve_label_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw label through chained mappings to its final label, and flag cycles."""
    labels_df = _label_counts(load(spark, data_dir, "cafe_transactions"))
    return with_final_labels(labels_df, load(spark, data_dir, "label_mappings"))


def suggest_mappings(
    labels_df: DataFrame,
    mappings_df: DataFrame,
    menu_df: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Given distinct labels, return those in neither the mapping table nor the menu, with the closest known label."""
    mappings_df = mappings_df.dropna(subset="to_label")
    menu_items_df = menu_df.select(lit("item"), fold("item"))
    known_df = (
        mappings_df.select("field_name", fold("to_label").alias("label"))
        .union(menu_items_df)
        .dropna()
    )
    covered_df = known_df.union(mappings_df.select("field_name", fold("from_label")))
    unmatched_df = labels_df.filter(col("label") != "").join(
        covered_df, ["field_name", "label"], "left_anti"
    )
    return with_nearest_match(
        unmatched_df, known_df, ["field_name"], "label", max_distance
    )


def cafe_suggest_mappings(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest new mappings by pairing each out-of-vocabulary label with the closest known label."""
    raw_df, mappings_df, menu_df = (
        load(spark, data_dir, name)
        for name in ("cafe_transactions", "label_mappings", "menu_prices")
    )
    return suggest_mappings(_label_counts(raw_df), mappings_df, menu_df, max_distance)
