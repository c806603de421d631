"""Data quality profiling for scraped postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from scrubline.functions.choices import commonest
from scrubline.functions.text import fold, fold_literal, shape, null_if_placeholder
from scrubline.operators.cells import count_cell_values
from scrubline.operators.joins import lookup_join
from scrubline.operators.missing import with_required_columns
from scrubline.operators.profiling import profile_columns
from scrubline.operators.totals import totals_by_month
from scrubline.plans.postings.rules import MISSING_PLACEHOLDERS, NO_VALUE, UNKNOWN
from scrubline.sources.readers import load
from scrubline.sources.schemas import POSTING_TEXT_COLUMNS
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import write_table

PARSED_COLUMNS = [
    "salary_estimate",
    "location",
    "headquarters",
    "size",
    "founded",
    "revenue",
]
COUNTED_COLUMNS = ["job_title", "company_name", "location", "job_description"]

# A sketch of 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def postings_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per text column, and report the lengths and mode of the remaining values."""
    normalized_value = col("folded")
    missing_conditions = {
        "null": normalized_value.isNull(),
        "blank": normalized_value == "",
        "minus_one": normalized_value == NO_VALUE,
        "unknown": normalized_value.startswith(fold_literal(UNKNOWN)),
    }
    postings_df = load(spark, data_dir, "job_postings")
    return profile_columns(
        postings_df, POSTING_TEXT_COLUMNS, missing_conditions, top_values=True
    ).drop("distinct_good")


def postings_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns of the parsed fields to detect format drift before it affects results.

    In the ``shape`` column, ``9`` represents a run of digits and ``a`` a run of letters.
    """
    postings_df = load(spark, data_dir, "job_postings")
    by_pattern = count_cell_values(postings_df, PARSED_COLUMNS).groupBy(
        "column_name", shape("cell").alias("shape")
    )
    pattern_counts_df = by_pattern.agg(
        F.sum("cells").alias("cells"), F.min("cell").alias("example")
    )
    share = col("cells") / postings_df.agg(count("*")).scalar()
    return pattern_counts_df.select(
        "column_name", "shape", "cells", share.alias("share"), "example"
    )


def postings_sector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose sector differs from their industry's most frequent sector, and suggest that sector."""
    labels = {
        name: fold(null_if_placeholder(name, MISSING_PLACEHOLDERS))
        for name in ("industry", "sector")
    }
    labelled_df = with_required_columns(
        load(spark, data_dir, "job_postings"), **labels
    ).select("posting_id", *labels)
    pair_counts_df = labelled_df.groupBy("industry", "sector").count()
    industries_df = pair_counts_df.groupBy("industry").agg(
        commonest(col("sector"), col("count")).alias("usual_sector"),
        (F.max("count") / F.sum("count")).alias("support"),
    )
    candidates_df = lookup_join(
        labelled_df, industries_df.filter(col("support") < 1), ["industry"], "inner"
    )
    return candidates_df.filter(col("sector") != col("usual_sector"))


def build_monthly_sketches(df: DataFrame) -> DataFrame:
    """Compute the ``filled_cells`` count and a HyperLogLog ``sketch`` per ``month`` and ``column_name``."""
    normalized_df = df.select(
        col("scraped_at").cast("date"),
        *[fold(name).alias(name) for name in COUNTED_COLUMNS],
    )
    hashed_df = normalized_df.withColumns(
        {
            name: when(~col(name).isin("", NO_VALUE), xxhash64(name))
            for name in COUNTED_COLUMNS
        }
    )
    agg_exprs = [
        struct(
            count(name).alias("filled_cells"),
            hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
        ).alias(name)
        for name in COUNTED_COLUMNS
    ]
    monthly_df = totals_by_month(hashed_df, "scraped_at", *agg_exprs)
    return monthly_df.unpivot("month", COUNTED_COLUMNS, "column_name", "cell").select(
        "month", "column_name", "cell.*"
    )


def postings_approx_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of titles, companies, locations and descriptions per month and overall.

    The monthly sketches are stored, so any set of months can be merged without rescanning the postings.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/summaries/posting_values"
    sketches_df = write_table(
        build_monthly_sketches(load(spark, data_dir, "job_postings")),
        output_path,
        replace=True,
    )
    periods_df = sketches_df.withColumn("period", explode(array("month", lit("all"))))
    return periods_df.groupBy("period", "column_name").agg(
        F.sum("filled_cells").alias("filled_cells"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
