"""Cluster companies by name similarity and by competitor relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from scrubline.functions.choices import commonest
from scrubline.functions.hashing import digest
from scrubline.functions.text import fold, is_one_of
from scrubline.operators.graphs import connected_components
from scrubline.operators.joins import with_group_aggregates
from scrubline.operators.spelling import single_edit_links
from scrubline.plans.postings.fields import with_company
from scrubline.plans.postings.rules import MISSING_PLACEHOLDERS, NO_VALUE
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize

LEGAL_SUFFIX = r"(?: inc\.|, llc| ltd)\z"

# Shorter names that differ by one letter are more likely different companies than typos.
MIN_FUZZY_NAME_LENGTH = 6


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node``. An isolated node is its own component."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return materialize(joined.withColumn("component", coalesce("component", "node")))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspellings and legal-suffix variants with the same headquarters under the most frequent name."""
    postings = with_company(load(spark, data_dir, "job_postings")).filter(
        ~is_one_of("headquarters", ["", NO_VALUE])
    )
    posting_counts = postings.groupBy(
        "company", fold("headquarters").alias("headquarters")
    ).agg(count("*").alias("postings"))
    with_base_name = posting_counts.withColumn(
        "core", regexp_replace("company", LEGAL_SUFFIX, "")
    )
    nodes = materialize(
        with_base_name.withColumn("node", digest("headquarters", "core"))
    )

    base_names = nodes.filter(length("core") >= MIN_FUZZY_NAME_LENGTH).select(
        "headquarters", "core"
    )
    matches = single_edit_links(base_names, ["headquarters"], "core")
    edges = matches.select(
        digest("headquarters", "core").alias("one"),
        digest("headquarters", "near").alias("other"),
    )
    clusters = with_group_aggregates(
        _with_component(nodes, edges),
        ["component"],
        canonical_company=commonest(col("company"), col("postings")),
        cluster_size=count("*"),
    )
    return clusters.select(
        "company", "headquarters", "postings", "canonical_company", "cluster_size"
    )


def company_competitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into markets, defined as the connected components of the competitor graph."""
    competitor_lists = (
        with_company(load(spark, data_dir, "job_postings"))
        .select("company", "competitors")
        .distinct()
    )
    entries = competitor_lists.select(
        "company", explode_outer(split("competitors", ",")).alias("entry")
    )
    company = col("company")
    name = lower(trim("entry"))
    competitor = when(~is_one_of(name, MISSING_PLACEHOLDERS) & (name != company), name)
    # Emit each edge in both directions. A company without competitors keeps a row with a null neighbour.
    edge_pair = array(
        struct(
            company.alias("node"),
            competitor.alias("neighbour"),
            lit(True).alias("posts"),
        ),
        struct(
            competitor.alias("node"),
            company.alias("neighbour"),
            lit(False).alias("posts"),
        ),
    )
    directed_edges = entries.select(inline(edge_pair)).dropna(subset="node")
    edges = materialize(
        directed_edges.groupBy("node", "neighbour").agg(bool_or("posts").alias("posts"))
    )
    nodes = edges.groupBy("node").agg(
        count("neighbour").alias("rivals"), bool_or("posts").alias("has_postings")
    )

    members = _with_component(nodes, edges.select("node", "neighbour"))
    markets = with_group_aggregates(members, ["component"], market_size=count("*"))
    return markets.select(
        col("node").alias("company"),
        col("component").alias("market"),
        "market_size",
        "rivals",
        "has_postings",
    )
