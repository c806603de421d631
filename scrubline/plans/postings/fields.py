"""Parse the scraped text fields of a posting.

Each ``*_columns`` function returns named expressions for ``DataFrame.withColumns``. Malformed
text yields null instead of failing the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    substr,
    trim,
    when,
)

from scrubline.functions.hashing import digest
from scrubline.functions.numbers import PLAIN_DECIMAL_PATTERN
from scrubline.functions.text import (
    extract_group,
    drop_last,
    fold,
    lookup,
    matches_fully,
    null_if_blank,
    text_before,
    null_if_placeholder,
)
from scrubline.operators.missing import with_required_columns
from scrubline.plans.postings.rules import (
    HOME_COUNTRY,
    MAX_PLAUSIBLE_SALARY,
    NO_VALUE,
    UNKNOWN,
)
from scrubline.sources.readers import load

_NUMBER_PATTERN = r"([0-9]++(?:\.[0-9]++)?)"
_SALARY_RANGE_PATTERN = rf"\A *+\${_NUMBER_PATTERN}[kK] *+- *+\${_NUMBER_PATTERN}[kK]"
# Captures the text in the first parentheses, excluding the last five characters (normally " est.").
_SALARY_METHOD_PATTERN = r"\A[^()]*+\(([^)]*)[^)]{5}\)"
_RATING_SUFFIX_PATTERN = r"[ \n][0-9]\.[0-9]"
_RATING_WIDTH = 4
_STATE_SUFFIX_WIDTH = len(", NY")
_UNIT_EXPONENTS = {"million": "e6", "billion": "e9"}
_UNIT_PATTERN = f"({'|'.join(_UNIT_EXPONENTS)})"


def has_readable_salary() -> Column:
    """Check whether the salary text starts with a range like ``$90K-$120K``; null for null input."""
    return col("salary_estimate").rlike(_SALARY_RANGE_PATTERN)


def salary_range_columns() -> dict[str, Column]:
    """Parse the salary bounds, in thousands, from a leading range like ``$90K-$120K``."""
    return {
        "min_salary": extract_group("salary_estimate", _SALARY_RANGE_PATTERN, 1).cast(
            "double"
        ),
        "max_salary": extract_group("salary_estimate", _SALARY_RANGE_PATTERN, 2).cast(
            "double"
        ),
    }


def salary_columns() -> dict[str, Column]:
    """Parse the salary bounds and the estimation method in the parentheses that follow."""
    has_method = has_readable_salary() & col("salary_estimate").rlike(
        _SALARY_METHOD_PATTERN
    )
    method = when(
        has_method, regexp_extract("salary_estimate", _SALARY_METHOD_PATTERN, 1)
    )
    return {**salary_range_columns(), "salary_estimation_method": method}


def salary_midpoint() -> Column:
    """Return the midpoint of the parsed salary range, in thousands."""
    min_salary, max_salary = salary_range_columns().values()
    return (min_salary + max_salary) / 2


def has_plausible_salary() -> Column:
    """Check that ``min_salary`` and ``max_salary`` are positive, ordered and within the cap that catches extra zeros."""
    min_salary = col("min_salary")
    max_salary = col("max_salary")
    return (
        (min_salary > 0)
        & (min_salary <= max_salary)
        & (max_salary <= MAX_PLAUSIBLE_SALARY)
    )


def company_columns() -> dict[str, Column]:
    """Split off the name's last four characters as the rating, if numeric. The rating's range is not validated."""
    text = trim("company_name")
    suffix = right(text, lit(_RATING_WIDTH))
    has_rating = (length(text) >= _RATING_WIDTH) & matches_fully(
        suffix, rf"[ \t\r\n]*+{PLAIN_DECIMAL_PATTERN}"
    )
    return {
        "company_name": when(has_rating, drop_last(text, _RATING_WIDTH)).otherwise(
            col("company_name")
        ),
        "company_rating": when(has_rating, suffix.try_cast("double")),
    }


def location_columns() -> dict[str, Column]:
    """Split a location with a suffix like ``, NY`` into city and state; otherwise use the whole value as the city."""
    text = trim("location")
    has_state = (length(text) >= _STATE_SUFFIX_WIDTH) & matches_fully(
        right(text, lit(3)), " [^ ][^ ]"
    )
    return {
        "location_city": when(
            has_state, drop_last(text, _STATE_SUFFIX_WIDTH)
        ).otherwise(col("location")),
        "location_state": when(has_state, right(text, lit(2))),
    }


def headquarters_columns(home_country: str = HOME_COUNTRY) -> dict[str, Column]:
    """Parse ``City, Region`` into city, state and country. A region of up to two characters is a domestic state."""
    text = trim("headquarters")
    comma_pos = instr(text, ",")
    # Without a comma the region starts at the second character, so the "-1" placeholder becomes "1".
    region = nullif(substr(text, comma_pos + 2), lit(NO_VALUE[1:]))
    is_state = length(region) <= 2
    return {
        "hq_city": when(comma_pos > 1, left(text, comma_pos - 1)),
        "hq_state": when(is_state, region),
        "hq_country": when(is_state, home_country).otherwise(region),
    }


def company_fact_columns() -> dict[str, Column]:
    """Replace placeholders in company attributes with null, and normalize the size and revenue bands."""
    size = null_if_placeholder("size", [NO_VALUE, UNKNOWN])
    headcount = text_before(trim(size), "employees")
    band = when(size.contains("+"), drop_last(headcount, 1)).otherwise(
        regexp_replace(headcount, "(?i) to ", "-")
    )
    return {
        "company_size": band,
        "founded_year": null_if_placeholder("founded", [NO_VALUE]),
        "type_of_ownership": null_if_placeholder(
            "type_of_ownership", [NO_VALUE, UNKNOWN]
        ),
        "industry": null_if_placeholder("industry", [NO_VALUE]),
        "sector": null_if_placeholder("sector", [NO_VALUE]),
        "revenue_usd": null_if_blank(
            replace(text_before("revenue", "(USD)"), lit("$"))
        ),
        "competitors": null_if_placeholder("competitors", [NO_VALUE]),
    }


def parse_founding_year() -> Column:
    """Parse ``founded`` as an integer if it is a four-digit year no later than the scrape year."""
    year = extract_group("founded", r"\A *+([0-9]{4}) *+\z").cast("int")
    return when(year <= F.year("scraped_at"), year)


def numeric_band_columns() -> dict[str, Column]:
    """Derive the employee count bounds, the revenue bounds in dollars and the company age in years."""
    size = lower(trim("size"))
    revenue = lower(trim("revenue"))
    headcount_pattern = r"\A([0-9]{1,9})(?: to ([0-9]{1,9})|\+) employees\z"
    range_pattern = rf"\A\${_NUMBER_PATTERN}(?: {_UNIT_PATTERN})? to \${_NUMBER_PATTERN} {_UNIT_PATTERN} \(usd\)\z"
    at_least_pattern = rf"\A\${_NUMBER_PATTERN}\+ {_UNIT_PATTERN} \(usd\)\z"
    less_than_pattern = rf"\Aless than \${_NUMBER_PATTERN} {_UNIT_PATTERN} \(usd\)\z"

    def parse_usd(pattern: str, amount_group: int, *unit_groups: int) -> Column:
        unit = coalesce(
            *[extract_group(revenue, pattern, group) for group in unit_groups]
        )
        scientific_notation = concat(
            regexp_extract(revenue, pattern, amount_group),
            lookup(unit, _UNIT_EXPONENTS),
        )
        return when(revenue.rlike(pattern), scientific_notation.try_cast("double"))

    zero_bound = when(revenue.rlike(less_than_pattern), 0.0)
    return {
        "min_employees": extract_group(size, headcount_pattern, 1).cast("long"),
        "max_employees": extract_group(size, headcount_pattern, 2).cast("long"),
        "min_revenue": coalesce(
            parse_usd(range_pattern, 1, 2, 4),
            parse_usd(at_least_pattern, 1, 2),
            zero_bound,
        ),
        "max_revenue": coalesce(
            parse_usd(range_pattern, 3, 4), parse_usd(less_than_pattern, 1, 2)
        ),
        "company_age": F.year("scraped_at") - parse_founding_year(),
    }


def _has_rating_suffix() -> Column:
    return matches_fully(
        right(trim("company_name"), lit(_RATING_WIDTH)), _RATING_SUFFIX_PATTERN
    )


def company_key() -> Column:
    """Build a key that is stable across scrapes: the lowercase name without a rating like ``3.6``; null if missing."""
    text = trim("company_name")
    name = lower(
        trim(when(_has_rating_suffix(), drop_last(text, _RATING_WIDTH)).otherwise(text))
    )
    return when(~name.isin("", NO_VALUE), name)


def with_company(postings_df: DataFrame) -> DataFrame:
    """Add the ``company`` key and drop postings where it is null."""
    return with_required_columns(postings_df, company=company_key())


def extract_rating_suffix() -> Column:
    """Extract the rating suffix that :func:`company_key` removes."""
    return when(
        _has_rating_suffix(), right(trim("company_name"), lit(3)).try_cast("double")
    )


def vacancy_key() -> Column:
    """Hash the normalized title, company, location and headquarters into a vacancy key."""
    return digest(*map(fold, ["job_title", "company_name", "location", "headquarters"]))


def select_per_posting(
    postings_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``posting_id`` and the given named expressions."""
    return postings_df.select(
        "posting_id", *[expr.alias(name) for name, expr in columns.items()]
    )


def postings_parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's salary text into a minimum, a maximum and an estimation method."""
    return select_per_posting(load(spark, data_dir, "job_postings"), salary_columns())


def postings_split_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each company name from the rating appended by the scraper."""
    return select_per_posting(load(spark, data_dir, "job_postings"), company_columns())


def postings_split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posting's location into city and state."""
    return select_per_posting(load(spark, data_dir, "job_postings"), location_columns())


def postings_split_headquarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posting's headquarters into city, state and country."""
    return select_per_posting(
        load(spark, data_dir, "job_postings"), headquarters_columns()
    )


def postings_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders in each posting's company attributes with null, and normalize size and revenue."""
    return select_per_posting(
        load(spark, data_dir, "job_postings"), company_fact_columns()
    )


def postings_numeric_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert size, revenue and founding year to numeric columns for filtering and comparing companies."""
    return select_per_posting(
        load(spark, data_dir, "job_postings"), numeric_band_columns()
    )
