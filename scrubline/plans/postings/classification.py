"""Classify seniority and role, and extract skills, using ordered keyword lists."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    rtrim,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from scrubline.functions.choices import commonest, first_match
from scrubline.functions.text import (
    ColumnOrName,
    contains_any,
    lookup,
    replace_in_order,
)
from scrubline.plans.postings.rules import DEFAULT_RULES, KeywordClasses, PostingRules
from scrubline.sources.readers import load


def normalize_title(title: ColumnOrName, rules: PostingRules = DEFAULT_RULES) -> Column:
    """Lowercase the title, replace punctuation with spaces and standardize seniority terms."""
    without_punctuation = translate(
        lower(title), rules.title_punctuation, " " * len(rules.title_punctuation)
    )
    return trim(replace_in_order(without_punctuation, rules.title_replacements))


def _build_keyword_conditions(
    text: Column, keywords_by_label: KeywordClasses
) -> list[tuple[str, Column]]:
    return [
        (label, contains_any(text, keywords))
        for label, keywords in keywords_by_label.items()
    ]


def _classify_role(title: Column, rules: PostingRules) -> Column:
    return first_match(_build_keyword_conditions(title, rules.roles_by_title)).cast(
        "string"
    )


def _classify_level(title: Column, description: Column, rules: PostingRules) -> Column:
    conditions = _build_keyword_conditions(
        title, rules.levels_by_title
    ) + _build_keyword_conditions(description, rules.levels_by_description)
    return first_match(conditions, rules.default_level)


def _extract_skill_tokens(description: Column, rules: PostingRules) -> Column:
    matches = [
        when(description.contains(keyword), token)
        for keyword, token in rules.skill_tokens.items()
    ]
    return array_compact(array(*matches).cast("array<string>"))


def with_role(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Add ``job_title_cleaned`` and the ``job_role`` derived from it, which may be null."""
    normalized = postings.withColumn(
        "job_title_cleaned", normalize_title("job_title", rules)
    )
    return normalized.withColumn(
        "job_role", _classify_role(col("job_title_cleaned"), rules)
    )


def classify(postings: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Add ``job_title_cleaned``, ``job_role``, ``job_level``, ``job_requirements`` and ``skills``."""
    title = col("job_title_cleaned")
    description = col("_wording")
    tokens = col("_tokens")
    requirements_text = concat(array_join(tokens, " - "), lit(" "))
    return (
        with_role(postings, rules)
        .withColumn("_wording", lower("job_description"))
        .withColumns(
            {
                "job_level": _classify_level(title, description, rules),
                "_tokens": _extract_skill_tokens(description, rules),
            }
        )
        .withColumns(
            {
                "job_requirements": when(size(tokens) > 0, requirements_text).otherwise(
                    rules.fallback_label
                ),
                "skills": transform(tokens, lambda token: trim(token)),
            }
        )
        .drop("_wording", "_tokens")
    )


def get_padding_dependent_labels(rules: PostingRules = DEFAULT_RULES) -> Column:
    """Return a posting's labels if trimming trailing spaces would change them, otherwise null.

    Texts that are equal after ``fold`` get the same labels, unless a trailing space completes a keyword such
    as ``"manager "``. This distinguishes such duplicates while only classifying postings with trailing spaces.
    """

    def build_search_fields(title: Column, description: Column) -> Column:
        return struct(
            normalize_title(title, rules).alias("title"),
            lower(description).alias("wording"),
        )

    def compute_labels(fields: Column) -> Column:
        title = fields["title"]
        description = fields["wording"]
        return concat_ws(
            "|",
            _classify_role(title, rules),
            _classify_level(title, description, rules),
            _extract_skill_tokens(description, rules),
        )

    title = col("job_title")
    description = col("job_description")
    trimmed_and_raw = array(
        build_search_fields(rtrim(title), rtrim(description)),
        build_search_fields(title, description),
    )
    distinct_labels = array_distinct(transform(trimmed_and_raw, compute_labels))
    return when(
        title.endswith(" ") | description.endswith(" "), get(distinct_labels, 1)
    )


def postings_normalize_title(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Normalize titles to lower-case words with standardized seniority terms for keyword matching."""
    postings = load(spark, data_dir, "job_postings")
    return postings.select(
        "posting_id", normalize_title("job_title", rules).alias("job_title_cleaned")
    )


def postings_job_level(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each posting's seniority from its title, falling back to its description."""
    return classify(load(spark, data_dir, "job_postings"), rules).select(
        "posting_id", "job_level"
    )


def postings_job_role(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each posting to one of seven roles by the keywords in its title."""
    return with_role(load(spark, data_dir, "job_postings"), rules).select(
        "posting_id", "job_role"
    )


def postings_job_requirements(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """List the standard skills that each description mentions, as display text and as an array."""
    return classify(load(spark, data_dir, "job_postings"), rules).select(
        "posting_id", "job_requirements", "skills"
    )


def _build_enclosing_words_pattern(keyword: str) -> str:
    """Build a regex that matches the keyword and the rest of any word that it starts or ends in."""
    prefix = "" if keyword.startswith(" ") else "(?<![^ ])[^ ]*?"
    return prefix + re.escape(keyword) + ("" if keyword.endswith(" ") else "[^ ]*")


def postings_keyword_accidents(
    spark: SparkSession, data_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Report likely false positives: roles assigned only by a substring match, like "ai" in "retail".

    Returns one row per keyword and enclosing word (``found_in``), showing which rules to tighten.
    """
    keywords_by_role = rules.roles_by_title
    title_counts = (
        load(spark, data_dir, "job_postings")
        .groupBy("job_title")
        .agg(count("*").alias("postings"))
    )
    patterns = {
        role: [_build_enclosing_words_pattern(keyword) for keyword in keywords]
        for role, keywords in keywords_by_role.items()
    }
    keywords = {
        role: [keyword.strip() for keyword in keywords]
        for role, keywords in keywords_by_role.items()
    }
    keyword_patterns = explode(
        map_from_arrays(lookup("job_role", keywords), lookup("job_role", patterns))
    )
    candidates = with_role(title_counts, rules).select(
        "*", keyword_patterns.alias("keyword", "pattern")
    )
    matched_words = transform(
        regexp_extract_all("job_title_cleaned", "pattern", 0), lambda words: trim(words)
    )
    matches = candidates.withColumn("found_in", explode(array_distinct(matched_words)))

    # Window partitions stay small: each holds only the matches for one distinct raw title.
    has_whole_word_match = bool_or(col("found_in") == col("keyword")).over(
        Window.partitionBy("job_title")
    )
    false_positives = matches.withColumn("deliberate", has_whole_word_match).filter(
        ~col("deliberate")
    )
    return false_positives.groupBy("job_role", "keyword", "found_in").agg(
        F.sum("postings").alias("postings"),
        commonest(col("job_title"), col("postings")).alias("example_title"),
    )
