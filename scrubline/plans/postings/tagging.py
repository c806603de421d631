"""Classify postings using analyst-maintained reference tables, and audit the rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    trim,
    when,
)

from scrubline.functions.choices import commonest, first_match
from scrubline.functions.text import fold
from scrubline.operators.terms import find_terms
from scrubline.plans.postings.classification import with_role
from scrubline.sources.readers import load

SEARCHED_COLUMNS = ["job_title", "job_description"]
UNCLASSIFIED = "Unclassified"


def _is_valid_rule() -> Column:
    is_searchable = col("field_name").isin(SEARCHED_COLUMNS) & (col("keyword") != "")
    return (
        isnotnull("priority") & isnotnull("tag") & coalesce(is_searchable, lit(False))
    )


def find_matching_rules(postings_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each posting's matching ``rules`` and the ``winner``, chosen by lowest priority value, then lowest id."""
    terms_df = rules_df.filter(_is_valid_rule()).select(
        col("field_name").alias("column_name"),
        col("keyword").alias("term"),
        struct("priority", "rule_id", "tag").alias("label"),
    )
    matches_df = find_terms(
        postings_df,
        "posting_id",
        SEARCHED_COLUMNS,
        terms_df,
        whole_words=False,
        positions=False,
    )
    return matches_df.select(
        "posting_id",
        col("found.label").alias("rules"),
        array_min("found.label").alias("winner"),
    )


def postings_tag_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each posting using the highest-precedence keyword rule that matches its title or description."""
    matches_df = find_matching_rules(
        load(spark, data_dir, "job_postings"), load(spark, data_dir, "keyword_rules")
    )
    return matches_df.select(
        "posting_id",
        "winner.rule_id",
        coalesce("winner.tag", lit(UNCLASSIFIED)).alias("tag"),
    )


def postings_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword rule matches and is applied, its status, and which rule most often overrides it."""
    rules_df = load(spark, data_dir, "keyword_rules")
    matches_df = find_matching_rules(load(spark, data_dir, "job_postings"), rules_df)
    pairs_df = matches_df.select(
        explode("rules.rule_id").alias("rule_id"),
        col("winner.rule_id").alias("winner_id"),
    )
    is_applied = col("rule_id") == col("winner_id")
    posting_count = col("count")
    pair_counts_df = pairs_df.groupBy("rule_id", "winner_id").count()
    rule_stats_df = pair_counts_df.groupBy("rule_id").agg(
        F.sum(posting_count).alias("matched"),
        F.sum(when(is_applied, posting_count)).alias("won"),
        commonest(when(~is_applied, col("winner_id")), posting_count).alias(
            "beaten_by"
        ),
    )
    status_conditions = {
        "unusable": ~_is_valid_rule(),
        "dead": col("matched") == 0,
        "shadowed": col("won") == 0,
    }
    status = first_match(status_conditions.items(), "active")
    coverage_df = rules_df.join(rule_stats_df, "rule_id", "left").fillna(
        0, ["matched", "won"]
    )
    return coverage_df.select(
        "rule_id", "matched", "won", status.alias("status"), "beaten_by"
    )


def postings_dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word mentions of each dictionary skill in each description."""
    terms_df = load(spark, data_dir, "skill_terms").select(
        lit("job_description").alias("column_name"),
        trim("term").alias("term"),
        col("skill").alias("label"),
    )
    valid_terms_df = terms_df.dropna().filter(col("term") != "")
    postings_df = load(spark, data_dir, "job_postings")
    matches_df = find_terms(
        postings_df, "posting_id", ["job_description"], valid_terms_df, whole_words=True
    )
    skills_df = matches_df.select("posting_id", inline("found"))
    return skills_df.select(
        "posting_id",
        col("label").alias("skill"),
        size("starts").cast("long").alias("mentions"),
    )


def get_latest_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``reviewed_role`` for each posting."""
    labelled_df = reviews_df.dropna(subset="reviewed_role")
    return labelled_df.groupBy("posting_id").agg(
        max_by("reviewed_role", "review_id").alias("reviewed_role")
    )


def postings_role_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of keyword-based and manually reviewed roles, with the most frequent title per pair."""
    latest_reviews_df = get_latest_reviews(load(spark, data_dir, "posting_reviews"))
    reviewed_df = with_role(
        load(spark, data_dir, "job_postings").join(latest_reviews_df, "posting_id")
    )
    title_counts_df = reviewed_df.groupBy(
        "job_role", "reviewed_role", fold("job_title").alias("title")
    ).count()
    confusion_df = title_counts_df.groupBy("job_role", "reviewed_role").agg(
        F.sum("count").alias("postings"),
        commonest(col("title"), col("count")).alias("top_title"),
    )
    share = col("postings") / F.sum("postings").over(Window.partitionBy("job_role"))
    return confusion_df.select(
        "job_role",
        "reviewed_role",
        "postings",
        share.alias("share_of_role"),
        "top_title",
    )
