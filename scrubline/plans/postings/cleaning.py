"""Parse, classify and deduplicate scraped postings into the cleaned table."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lower, ltrim, trim

from scrubline.functions.hashing import digest
from scrubline.functions.numbers import format_decimal
from scrubline.functions.text import fold, is_missing, matches_fully
from scrubline.operators.joins import with_group_aggregates
from scrubline.operators.validation import quarantine
from scrubline.plans.notes import format_mapping, format_quoted_list, write_notes
from scrubline.plans.postings import fields
from scrubline.plans.postings.classification import (
    classify,
    get_padding_dependent_labels,
)
from scrubline.plans.postings.rules import (
    MISSING_PLACEHOLDERS,
    DEFAULT_RULES,
    KeywordClasses,
    PostingRules,
)
from scrubline.sources.readers import load, load_repartitioned
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.sizes import with_join_hint
from scrubline.sources.writers import publishing

CLEANED_COLUMNS = [
    "job_title",
    "job_role",
    "job_level",
    "job_requirements",
    "min_salary",
    "max_salary",
    "salary_estimation_method",
    "company_name",
    "company_rating",
    "location_city",
    "location_state",
    "hq_country",
    "hq_state",
    "hq_city",
    "company_size",
    "founded_year",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue_usd",
    "competitors",
    "job_description",
]
SALARY_COLUMNS = ["min_salary", "max_salary"]
TEXT_COLUMNS = [name for name in CLEANED_COLUMNS if name not in SALARY_COLUMNS]
_KEYWORD_COLUMNS = ["job_role", "job_level", "job_requirements"]


def parse_fields(
    postings_df: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the cleaned columns that need no keyword matching. Salary ranges are not widened yet."""
    optional_columns = {
        **fields.headquarters_columns(rules.home_country),
        **fields.company_fact_columns(),
    }
    parsed_df = postings_df.withColumns(
        {
            **fields.salary_columns(),
            **fields.company_columns(),
            **fields.location_columns(),
            **optional_columns,
        }
    )
    formatted_df = parsed_df.withColumn(
        "company_rating", format_decimal("company_rating")
    )
    return formatted_df.fillna(
        rules.fallback_label, ["company_rating", "location_state", *optional_columns]
    )


def with_dedup_keys(
    parsed_df: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Add hash keys: ``vacancy`` for rows that share a salary range, ``advert`` for matching cleaned text."""
    vacancy_key = digest(
        *map(
            fold,
            ["job_title", "company_name", "company_rating", "location", "headquarters"],
        )
    )
    advert_key = digest(
        get_padding_dependent_labels(rules),
        *[fold(name) for name in TEXT_COLUMNS if name not in _KEYWORD_COLUMNS],
    )
    return parsed_df.withColumns({"vacancy": vacancy_key, "advert": advert_key})


def _salary_range_aggregates() -> dict[str, Column]:
    return {"min_salary": F.min("min_salary"), "max_salary": F.max("max_salary")}


def aggregate_variants(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the lowest ``posting_id`` and the overall salary range per vacancy and advert."""
    bounds = [bound.alias(name) for name, bound in _salary_range_aggregates().items()]
    return df.groupBy("vacancy", "advert", *extra_keys).agg(
        F.min("posting_id").alias("posting_id"), *bounds
    )


def widen_variant_salary_ranges(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Apply :func:`aggregate_variants`, then widen each salary range to cover the whole vacancy."""
    return with_group_aggregates(
        materialize(aggregate_variants(df, *extra_keys)),
        ["vacancy"],
        **_salary_range_aggregates(),
    )


def deduplicate_adverts(widened_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate variants with the same text and salary range, even across vacancies."""
    grouped = widened_df.groupBy("advert", *SALARY_COLUMNS, *extra_keys)
    return grouped.agg(F.min("posting_id").alias("posting_id")).drop("advert")


def deduplicate_postings(
    postings_df: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first posting of each duplicate group, with its cleaned and remaining raw columns.

    Deduplication uses only hash keys, ids and salaries. The retained rows are then joined back on
    their unique id and classified, so each description is shuffled at most once and scanned for
    keywords only once, regardless of how many duplicates it has.
    """
    parsed_df = parse_fields(postings_df, rules)
    deduped_df = with_join_hint(
        materialize(
            deduplicate_adverts(
                widen_variant_salary_ranges(with_dedup_keys(parsed_df, rules))
            )
        )
    )
    return classify(
        parsed_df.drop(*SALARY_COLUMNS).join(deduped_df, "posting_id"), rules
    )


def clean_postings(
    postings_df: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one cleaned row per advert and salary range, using the text of its first posting."""
    return deduplicate_postings(postings_df, rules).select(*CLEANED_COLUMNS)


def describe_cleaning_steps(rules: PostingRules) -> dict[str, str]:
    """Return ordered descriptions of the :func:`clean_postings` steps for ``rules``, keyed by step name."""

    def format_classes(classes: KeywordClasses) -> str:
        return "; ".join(
            f"{label}: {format_quoted_list(keywords)}"
            for label, keywords in classes.items()
        )

    replacements = format_mapping(
        {
            format_quoted_list([old]): format_quoted_list([new])
            for old, new in rules.title_replacements
        }
    )
    return {
        "salary_parsed": "A salary that starts like $90K-$120K gives its two bounds, and its brackets the method.",
        "rating_split": "A number in the last four characters of the company name becomes the rating.",
        "location_split": "A location that ends like `, NY` gives city and state; any other is all city.",
        "headquarters_split": "Headquarters are split at their first comma. A region of up to two characters is a "
        f"state of {rules.home_country}, and a longer one is a country.",
        "facts_nulled": "Company facts lose -1, size and ownership also Unknown, and a revenue without (USD) its text. "
        f"Gaps in facts, rating, state and headquarters are shown as {rules.fallback_label}.",
        "role_found": f"The title is lower-cased, loses {format_quoted_list(rules.title_punctuation)} and is rewritten "
        f"({replacements}). The first role with a keyword in it wins ({format_classes(rules.roles_by_title)}).",
        "level_found": f"The level comes from the title ({format_classes(rules.levels_by_title)}), else from the description "
        f"({format_classes(rules.levels_by_description)}), else it is {rules.default_level}.",
        "skills_found": f"The requirements list which of these the description mentions: {format_quoted_list(rules.skill_tokens)}.",
        "salary_widened": "Postings alike in title, company, rating, location and headquarters get their widest range.",
        "collapsed": "Rows that are then equal but for case and trailing blanks become one, spelled as the first.",
    }


def postings_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse, standardize, classify and deduplicate the scraped postings into a new cleaned table.

    Reposts of a vacancy get its widest salary range, so those that differ only in salary become one row.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/cleaned/job_postings"
    with publishing(spark, output_path, replace) as staging_path:
        cleaned_df = clean_postings(
            load_repartitioned(spark, data_dir, "job_postings"), rules
        )
        observation = Observation()
        cleaned_df.observe(observation, count("*").alias("written")).write.parquet(
            staging_path
        )
        write_notes(
            spark,
            staging_path,
            "Job postings",
            describe_cleaning_steps(rules).values(),
            observation.get,
        )
    return spark.read.schema(cleaned_df.schema).parquet(output_path)


def postings_clean_lineage(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Map each scraped posting to its row in the cleaned table, so every source record is accounted for.

    ``kept_posting_id`` identifies the retained posting. Both the original and widened salary ranges are included.
    """
    keyed_df = with_dedup_keys(
        parse_fields(load_repartitioned(spark, data_dir, "job_postings"), rules), rules
    )
    original_salaries = {f"own_{name}": col(name) for name in SALARY_COLUMNS}
    postings_df = materialize(
        keyed_df.select("posting_id", "vacancy", "advert", *SALARY_COLUMNS)
    ).withColumns(original_salaries)
    widened_df = with_group_aggregates(
        postings_df, ["vacancy"], **_salary_range_aggregates()
    )
    lineage_df = with_group_aggregates(
        widened_df,
        ["advert", *SALARY_COLUMNS],
        kept_posting_id=F.min("posting_id"),
        copies=count("*"),
    )
    return lineage_df.select(
        "posting_id", "kept_posting_id", "copies", *original_salaries, *SALARY_COLUMNS
    )


def postings_validate_and_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Quarantine postings with missing required fields or invalid values; return their ids and failure reasons."""
    postings_df = load(spark, data_dir, "job_postings")

    def is_field_missing(name: str) -> Column:
        return is_missing(ltrim(name), MISSING_PLACEHOLDERS)

    is_valid_size = matches_fully(
        lower(trim("size")), r"[0-9]++(?: to [0-9]++|\+) employees"
    )
    failure_conditions = {
        "no_title": is_field_missing("job_title"),
        "no_company": is_field_missing("company_name"),
        "no_description": is_field_missing("job_description"),
        "bad_salary": isnull("min_salary") & ~is_field_missing("salary_estimate"),
        "reversed_salary": col("min_salary") > col("max_salary"),
        "bad_founded": fields.parse_founding_year().isNull()
        & ~is_field_missing("founded"),
        "bad_size": ~is_valid_size & ~is_field_missing("size"),
    }
    output_path = f"{resolve_output_folder(spark, output_dir)}/validated/job_postings"
    parsed_df = postings_df.withColumns(fields.salary_range_columns())
    return quarantine(
        parsed_df, postings_df.columns, failure_conditions, output_path, replace
    ).select("posting_id", "reasons")
