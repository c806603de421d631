"""Salary statistics for job postings. All salaries are in thousands per year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from scrubline.functions.dates import quarter_label
from scrubline.functions.text import fold, fold_literal, null_if_placeholder
from scrubline.operators.joins import with_group_aggregates
from scrubline.operators.missing import with_required_columns
from scrubline.operators.ordering import number_rows
from scrubline.operators.outliers import sigma_clip
from scrubline.operators.quantiles import exact_median
from scrubline.plans.postings.classification import classify
from scrubline.plans.postings.cleaning import (
    deduplicate_adverts,
    with_dedup_keys,
    parse_fields,
    widen_variant_salary_ranges,
)
from scrubline.plans.postings.fields import (
    salary_midpoint,
    salary_range_columns,
    vacancy_key,
)
from scrubline.plans.postings.rules import (
    MISSING_PLACEHOLDERS,
    NOT_AVAILABLE,
    SKILL_TOKENS,
)
from scrubline.sources.readers import load, load_repartitioned
from scrubline.sources.scratch import materialize


def _with_median_salary(
    groups_df: DataFrame, counts_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each group's ``median_salary``, computed from ``midpoint`` values weighted by ``count``."""
    join_key = struct(*keys).alias("group")
    medians_df = exact_median(counts_df, keys, "midpoint", "count").select(
        join_key, col("midpoint").alias("median_salary")
    )
    return (
        groups_df.select("*", join_key).join(medians_df, "group", "left").drop("group")
    )


def postings_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median salary per role and seniority, deduplicating so that reposts count once."""
    keys = ["job_role", "job_level"]
    classified_df = classify(
        with_dedup_keys(
            parse_fields(load_repartitioned(spark, data_dir, "job_postings"))
        )
    )
    deduped_df = deduplicate_adverts(
        widen_variant_salary_ranges(classified_df, *keys), *keys
    )
    low = col("min_salary")
    high = col("max_salary")
    count = col("count")
    ranges_df = materialize(
        deduped_df.groupBy(*keys, low, high)
        .count()
        .withColumn("midpoint", (low + high) / 2)
    )
    salary_count = F.sum(when(isnotnull("midpoint"), count).otherwise(0))
    groups_df = ranges_df.groupBy(*keys).agg(
        F.sum(count).alias("postings"),
        salary_count.alias("with_salary"),
        try_divide(F.sum(low * count), salary_count).alias("mean_min_salary"),
        try_divide(F.sum(high * count), salary_count).alias("mean_max_salary"),
    )
    return _with_median_salary(groups_df, ranges_df, keys)


def postings_salary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting its vacancy's widest salary range and a deterministic row number ordered by salary."""
    salaries_df = load(spark, data_dir, "job_postings").withColumns(
        {"vacancy": vacancy_key(), **salary_range_columns()}
    )
    widened_df = with_group_aggregates(
        salaries_df.select("posting_id", "vacancy", "min_salary", "max_salary"),
        ["vacancy"],
        min_salary=F.min("min_salary"),
        max_salary=F.max("max_salary"),
        vacancy_postings=F.count("*"),
    )
    return number_rows(
        widened_df.drop("vacancy"),
        ["min_salary", "max_salary", "posting_id"],
        "job_index",
    )


def postings_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and median salary of new vacancies per quarter and standard skill."""
    description = col("wording")
    # Encode skills as a bitmask so that selecting a vacancy's first posting can use a hash aggregation.
    skill_mask = sum(
        when(description.contains(skill), 1 << bit).otherwise(0)
        for bit, skill in enumerate(SKILL_TOKENS)
    )
    derived_columns = {
        "start": trunc(col("scraped_at").cast("date"), "quarter"),
        "bits": skill_mask,
    }
    derived_columns["midpoint"] = salary_midpoint()
    postings_df = load_repartitioned(spark, data_dir, "job_postings").withColumn(
        "wording", lower("job_description")
    )
    by_vacancy = postings_df.withColumns(derived_columns).groupBy(vacancy_key())
    vacancies_df = by_vacancy.agg(
        *[min_by(name, "posting_id").alias(name) for name in derived_columns]
    )

    counts_df = materialize(vacancies_df.groupBy(*derived_columns).count()).select(
        "*",
        quarter_label("start").alias("quarter"),
        posexplode(lit(list(SKILL_TOKENS))).alias("bit", "skill"),
    )
    has_skill = bit_get("bits", "bit") == 1
    vacancy_count = F.sum(when(has_skill, col("count")).otherwise(0))
    demand_df = counts_df.groupBy("quarter", "skill").agg(
        vacancy_count.alias("vacancies"),
        (vacancy_count / F.sum("count")).alias("share"),
    )
    return _with_median_salary(
        demand_df, counts_df.filter(has_skill), ["quarter", "skill"]
    )


def postings_salary_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean salary after removing outliers by iterative sigma clipping.

    One pass isn't enough: a salary with extra zeros inflates the standard deviation and masks smaller outliers.
    """
    sector = coalesce(
        fold(null_if_placeholder("sector", MISSING_PLACEHOLDERS)),
        lit(fold_literal(NOT_AVAILABLE)),
    )
    salaries_df = with_required_columns(
        load(spark, data_dir, "job_postings"), sector_key=sector, pay=salary_midpoint()
    )
    clipped_df = sigma_clip(salaries_df, "sector_key", "pay")
    return clipped_df.toDF(
        "sector_key",
        "salaries",
        "kept",
        "rounds",
        "mean_salary",
        "lowest_kept",
        "highest_kept",
    )


def postings_approx_salary_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate salary quantiles per location from mergeable sketches, with a relative rank error of 1/``accuracy``."""
    postings_df = load(spark, data_dir, "job_postings")
    salaries_df = postings_df.select(
        fold("location").alias("location_key"), salary_midpoint().alias("pay")
    )
    quantiles = percentile_approx(
        "pay", [percent / 100 for percent in percents], accuracy
    )
    stats_df = salaries_df.groupBy("location_key").agg(
        F.count("pay").alias("salaries"), quantiles.alias("quantiles")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percents)), "quantiles")
    ).alias("pct", "salary")
    return stats_df.select("*", exploded_quantiles).select(
        "location_key", "pct", "salaries", "salary"
    )
