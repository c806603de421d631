"""Incrementally maintain the vacancies table from batches of job postings."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from scrubline.plans.postings.fields import salary_range_columns, vacancy_key
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load
from scrubline.sources.scratch import resolve_output_folder
from scrubline.sources.store import TableStore

VACANCIES = "vacancies"
LOADED = "loaded_postings"


def as_summaries(postings: DataFrame) -> DataFrame:
    """Convert each posting to a vacancy summary with a posting count of one."""
    return postings.withColumns(salary_range_columns()).select(
        vacancy_key().alias("vacancy"),
        col("posting_id").alias("first_posting_id"),
        lit(1).cast("long").alias("postings"),
        col("scraped_at").alias("first_scrape"),
        struct("scraped_at", "posting_id").alias("latest"),
        "min_salary",
        "max_salary",
    )


def combine_summaries(summaries: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate summaries per vacancy. The output can be re-aggregated, so order and batching don't matter."""
    combined_df = summaries.groupBy("vacancy", *extra_group_cols).agg(
        F.min("first_posting_id").alias("first_posting_id"),
        F.sum("postings").alias("postings"),
        F.min("first_scrape").alias("first_scrape"),
        F.max("latest").alias("latest"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )
    return combined_df.drop(*extra_group_cols)


def format_summaries(summaries: DataFrame) -> DataFrame:
    """Format summaries for output by casting timestamps to dates and dropping the vacancy hash key."""
    return summaries.select(
        "first_posting_id",
        "postings",
        col("first_scrape").cast("date").alias("first_seen"),
        col("latest.scraped_at").cast("date").alias("last_seen"),
        col("latest.posting_id").alias("latest_posting_id"),
        "min_salary",
        "max_salary",
    )


def _get_id_bounds(postings: DataFrame) -> tuple[int, int]:
    min_id, max_id = postings.agg(F.min("posting_id"), F.max("posting_id")).first()
    return min_id or 0, max_id or 0


def upsert_vacancies(batch_df: DataFrame, store: TableStore) -> None:
    """Upsert a batch into the vacancies table, skipping postings that were already loaded.

    IDs increase over time, so file statistics alone are enough to rule out overlap for a new batch.
    """
    if LOADED in store:
        loaded_df = store.read(LOADED).filter(
            col("posting_id").between(*_get_id_bounds(batch_df))
        )
        if not loaded_df.isEmpty():
            batch_df = batch_df.join(loaded_df, "posting_id", "left_anti")
            if batch_df.isEmpty():
                return

    def merge_vacancies() -> None:
        updates_df = combine_summaries(as_summaries(batch_df))
        if VACANCIES in store:
            updates_df = combine_summaries(
                store.with_stored(VACANCIES, updates_df, "vacancy")
            )
        store.upsert(VACANCIES, updates_df, ["vacancy"])

    with store.transaction():
        load_log_df = batch_df.select("posting_id", lit(store.version).alias("batch"))
        run_in_parallel(
            store.spark,
            merge_vacancies,
            lambda: store.append(LOADED, load_log_df, order="posting_id"),
        )


def _split_by_id_range(postings: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split postings into ID ranges, using filters that can be pushed down to the scan."""
    min_id, max_id = _get_id_bounds(postings)
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        postings.filter(col("posting_id").between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]


def postings_upsert_vacancies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert job postings into the vacancies table in batches and return the table.

    Each batch is committed with its posting IDs, so an interrupted load resumes at the unfinished batch.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, output_dir)}/vacancies")
    for batch_df in _split_by_id_range(load(spark, data_dir, "job_postings"), batches):
        upsert_vacancies(batch_df, store)
    return format_summaries(store.read(VACANCIES))
