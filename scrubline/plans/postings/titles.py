"""Unsupervised clustering of job titles into families.

A title's *stem* is the title without seniority keywords and numbers. A stem is a variant of a shorter
stem it contains if the shorter one is much more frequent as a full title: "data scientist pricing"
belongs to "data scientist", while "software engineer" is too frequent to be a variant of "engineer".
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from scrubline.functions.choices import commonest
from scrubline.operators.graphs import follow_chains
from scrubline.operators.joins import lookup_join, with_group_aggregates
from scrubline.plans.postings.classification import with_role
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import write_table

SENIORITY_WORDS = (
    "sr",
    "jr",
    "junior",
    "mid",
    "lead",
    "principal",
    "staff",
    "associate",
    "intern",
    "entry",
    "level",
)
GRADE_NUMERALS = ("i", "iv", "v")


def _extract_title_stem() -> Column:
    tokens = regexp_extract_all("job_title_cleaned", lit(r"\p{L}[\p{L}\p{N}&+#]*"), 0)
    stem = array_join(
        F.filter(tokens, lambda token: ~token.isin(*SENIORITY_WORDS, *GRADE_NUMERALS)),
        " ",
    )
    return nullif(stem, lit(""))


def _with_phrases(stems_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Join each ``stem`` to every distinct ``phrase`` it contains as a word n-gram of any length.

    At each token, n-grams are generated only for the lengths of phrases that start with that token.
    """
    phrase_tokens = split("phrase", " ")
    stem_tokens = split("stem", " ")
    lengths_df = phrases_df.groupBy(phrase_tokens[0].alias("word")).agg(
        collect_set(size(phrase_tokens)).alias("lengths")
    )
    start_positions_df = lookup_join(
        stems_df.select("*", posexplode(stem_tokens).alias("at", "word")),
        lengths_df,
        ["word"],
        "inner",
    )
    ngrams = transform(
        "lengths",
        lambda length: array_join(F.slice(stem_tokens, col("at") + 1, length), " "),
    )
    candidates_df = start_positions_df.select(
        *stems_df.columns, explode(ngrams).alias("phrase")
    )
    return lookup_join(candidates_df, phrases_df, ["phrase"], "inner").distinct()


def assign_families(
    postings_df: DataFrame, min_frequency_ratio: float = 3.0
) -> DataFrame:
    """Return ``postings``, ``job_role``, ``stem`` and ``family`` for each distinct ``job_title`` that has a stem."""
    title_counts_df = postings_df.groupBy(trim("job_title").alias("job_title")).agg(
        count("*").alias("postings")
    )
    titles_df = materialize(
        with_role(title_counts_df).select(
            "job_title", "postings", "job_role", _extract_title_stem().alias("stem")
        )
    )
    titles_df = titles_df.dropna(subset="stem")
    stems_df = titles_df.groupBy("stem").agg(F.sum("postings").alias("postings"))

    frequent_stems_df = stems_df.filter(col("postings") >= min_frequency_ratio).toDF(
        "phrase", "as_whole_title"
    )
    matches_df = _with_phrases(stems_df, frequent_stems_df)
    candidates_df = matches_df.filter(
        col("as_whole_title") >= min_frequency_ratio * col("postings")
    )
    specificity = struct(size(split("phrase", " ")), "as_whole_title", "phrase")
    parents_df = candidates_df.groupBy(col("stem").alias("start")).agg(
        F.max(specificity)["phrase"].alias("target")
    )
    roots_df = (
        follow_chains(materialize(parents_df), [])
        .select("start", "end")
        .toDF("stem", "family")
    )
    return lookup_join(titles_df, roots_df, ["stem"]).withColumn(
        "family", coalesce("family", "stem")
    )


def _select_best_keywords(titles_df: DataFrame) -> DataFrame:
    """Select the stem with the highest product of precision and matched postings for each family."""
    matches_df = _with_phrases(
        titles_df, titles_df.select(col("stem").alias("phrase")).distinct()
    )
    match_counts_df = materialize(
        matches_df.groupBy("family", "phrase").agg(F.sum("postings").alias("hits"))
    )
    match_counts_df = with_group_aggregates(
        match_counts_df, ["phrase"], all_hits=F.sum("hits")
    )
    precision = col("hits") / col("all_hits")
    rank_key = struct(
        precision * col("hits"),
        F.length("phrase"),
        "phrase",
        precision.alias("precision"),
        "hits",
    )
    best_keywords_df = match_counts_df.groupBy("family").agg(
        F.max(rank_key).alias("best")
    )
    return best_keywords_df.select(
        "family", "best.phrase", "best.precision", "best.hits"
    )


def postings_title_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group free-text titles into families, and propose a canonical title and a keyword rule for each.

    ``needs_rule`` flags families where most postings match no built-in role keyword. The
    title-to-family mapping is written to a table.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/cleaned/title_families"
    titles_df = write_table(
        assign_families(load(spark, data_dir, "job_postings")),
        output_path,
        replace=True,
    )
    posting_count = col("postings")
    most_frequent_title = commonest(struct("job_title", "job_role"), posting_count)
    families_df = titles_df.groupBy("family").agg(
        most_frequent_title.alias("leading"),
        count("*").alias("titles"),
        F.sum(posting_count).alias("postings"),
        F.sum(when(isnull("job_role"), posting_count).otherwise(0)).alias(
            "postings_without_role"
        ),
    )
    return families_df.join(_select_best_keywords(titles_df), "family").select(
        "family",
        col("leading.job_title").alias("canonical_title"),
        "titles",
        "postings",
        col("phrase").alias("keyword"),
        col("precision").alias("keyword_precision"),
        (col("hits") / posting_count).alias("keyword_recall"),
        col("leading.job_role").alias("current_role"),
        "postings_without_role",
        (col("postings_without_role") * 2 > posting_count).alias("needs_rule"),
    )
