"""Build a typed table of cleaned postings for analysis rather than display."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    lit,
    regexp_replace,
    right,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from scrubline.functions.numbers import to_number
from scrubline.functions.text import ColumnOrName, extract_group, null_if_placeholder
from scrubline.operators.joins import lookup_join
from scrubline.plans.postings.cleaning import (
    with_dedup_keys,
    parse_fields,
    deduplicate_postings,
)
from scrubline.plans.postings.fields import has_plausible_salary, numeric_band_columns
from scrubline.plans.postings.rules import MISSING_PLACEHOLDERS, NOT_AVAILABLE
from scrubline.sources.readers import load_repartitioned
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.writers import write_table

LABELS = ["job_title", "company_name", "type_of_ownership", "industry", "sector"]
MAX_RATING = 5.0
HOME_COUNTRY_NAME = "United States"

# Match a trailing state code: two letters after a comma, or two upper-case letters after a space.
_STATE_PATTERN = r"(, *\p{L}{2}| \p{Lu}{2})\z"


def _nullify_placeholders(text: ColumnOrName) -> Column:
    return null_if_placeholder(trim(text), [*MISSING_PLACEHOLDERS, NOT_AVAILABLE])


def _extract_state(location_col: str) -> Column:
    return upper(right(extract_group(trim(location_col), _STATE_PATTERN), lit(2)))


def _extract_city(location_col: str) -> Column:
    return _nullify_placeholders(
        substring_index(regexp_replace(trim(location_col), _STATE_PATTERN, ""), ",", 1)
    )


def _parse_location_columns() -> dict[str, Column]:
    """Parse ``City, ST``, ``City,ST``, ``City ST``, ``City, County, ST``, ``City, Country`` and ``City`` formats."""
    country = _nullify_placeholders(
        extract_group("headquarters", r",([^,\p{L}]*+\p{L}[^,]*+)\z")
    )
    return {
        "location_city": _extract_city("location"),
        "location_state": _extract_state("location"),
        "hq_city": _extract_city("headquarters"),
        "hq_state": _extract_state("headquarters"),
        "hq_country": when(
            _extract_state("headquarters").isNotNull(), HOME_COUNTRY_NAME
        ).otherwise(country),
    }


def build_analysis_table(postings: DataFrame) -> DataFrame:
    """Return one row per cleaned posting, with trimmed labels, numeric and array columns, and nulls for missing values.

    The salary range spans the minimum and maximum plausible salaries across all postings of the same vacancy.
    """
    rating = to_number("company_rating")
    competitors = array_compact(
        transform(split("competitors", ","), _nullify_placeholders)
    )
    by_vacancy = (
        with_dedup_keys(parse_fields(postings))
        .filter(has_plausible_salary())
        .groupBy("vacancy")
    )
    salary_ranges = by_vacancy.agg(
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary")
    )
    deduplicated = with_dedup_keys(deduplicate_postings(postings)).drop(
        "min_salary", "max_salary"
    )
    return lookup_join(deduplicated, salary_ranges, ["vacancy"]).select(
        "posting_id",
        col("scraped_at").cast("date").alias("scraped_on"),
        *[_nullify_placeholders(name).alias(name) for name in LABELS],
        *[column.alias(name) for name, column in _parse_location_columns().items()],
        "job_role",
        "job_level",
        "skills",
        "min_salary",
        "max_salary",
        when(rating.between(0, MAX_RATING), rating).alias("company_rating"),
        *[band.alias(name) for name, band in numeric_band_columns().items()],
        competitors.alias("competitors"),
    )


def postings_analysis_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the deduplicated postings with typed columns, ready for notebooks and dashboards.

    The cleaned table stores strings, with ``N/A`` for missing values. This table uses null for missing values
    and for implausible salaries and ratings, so it can be aggregated without further cleaning.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/cleaned/job_postings_typed"
    return write_table(
        build_analysis_table(load_repartitioned(spark, data_dir, "job_postings")),
        folder,
        replace,
    )
