"""Detect near-duplicate reposts that exact deduplication misses because the description was edited."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.operators.near_duplicates import link_near_duplicates
from scrubline.plans.postings.fields import company_key
from scrubline.sources.readers import load


def postings_edited_reposts(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Link each posting to an earlier one from the same company with a near-duplicate description, if any."""
    postings_df = load(spark, data_dir, "job_postings").withColumn(
        "company", company_key()
    )
    links_df = link_near_duplicates(
        postings_df, "posting_id", "company", "job_description", threshold
    )
    return postings_df.select("posting_id").join(links_df, "posting_id", "left")
