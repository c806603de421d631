"""Streaming jobs for scraped job postings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    make_dt_interval,
    min_by,
    struct,
    window,
)

from scrubline.functions.hashing import digest
from scrubline.functions.text import fold, is_missing
from scrubline.plans.postings.classification import classify
from scrubline.plans.postings.cleaning import (
    CLEANED_COLUMNS,
    TEXT_COLUMNS,
    deduplicate_adverts,
    with_dedup_keys,
    parse_fields,
    aggregate_variants,
    widen_variant_salary_ranges,
)
from scrubline.plans.postings.fields import has_readable_salary
from scrubline.plans.postings.rules import (
    MISSING_PLACEHOLDERS,
    DEFAULT_RULES,
    PostingRules,
)
from scrubline.plans.postings.vacancies import (
    as_summaries,
    combine_summaries,
    format_summaries,
)
from scrubline.sources.readers import repartition_small_scan
from scrubline.sources.schemas import POSTING_TEXT_COLUMNS
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.store import TableStore
from scrubline.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    apply_batches,
    load_stream,
    upsert_aggregates,
)

CLEANED = "cleaned"
ADVERTS = "adverts"
WEEKS = "weeks"
EPISODES = "episodes"

EPISODE_GAP_DAYS = 30


def _resolve_variants(variants_df: DataFrame) -> DataFrame:
    """Return all variants of the given jobs with their final salary range and a ``listed`` flag."""
    widened_df = widen_variant_salary_ranges(variants_df, "job")
    listed_df = deduplicate_adverts(widened_df).select(
        "posting_id", lit(True).alias("listed")
    )
    return (
        widened_df.join(listed_df, "posting_id", "left")
        .fillna({"listed": False})
        .select(*variants_df.columns, "listed")
    )


def upsert_cleaned_postings(
    batch_df: DataFrame, store: TableStore, rules: PostingRules = DEFAULT_RULES
) -> None:
    """Clean the batch together with the stored rows it can affect, and upsert the changed rows.

    Only rows with the same ``job`` key (title, company and rating) can share a salary range or be duplicates.
    A duplicate of a row from another vacancy is stored with ``listed`` set to false, because a later
    repost may widen one of the two salary ranges and make the rows distinct again.
    """
    parsed_df = parse_fields(repartition_small_scan(batch_df, "posting_id"), rules)
    job_key = digest(*map(fold, ["job_title", "company_name", "company_rating"]))
    incoming_df = aggregate_variants(
        with_dedup_keys(parsed_df, rules).withColumn("job", job_key), "job"
    )
    texts_df = classify(parsed_df, rules).select("posting_id", *TEXT_COLUMNS)
    if CLEANED in store:
        incoming_df = materialize(incoming_df)
        existing_df = materialize(
            store.read_matching(CLEANED, incoming_df, "job").select(
                *incoming_df.columns, "listed"
            )
        )
        changes_df = materialize(
            _resolve_variants(incoming_df.union(existing_df.drop("listed"))).subtract(
                existing_df
            )
        )
        texts_df = texts_df.union(
            store.read_matching(CLEANED, changes_df, "job").select(*texts_df.columns)
        )
    else:
        changes_df = _resolve_variants(incoming_df)
    # Deduplicate after the join because a redelivered posting appears twice in texts_df.
    upserts_df = texts_df.join(changes_df, "posting_id").dropDuplicates(["posting_id"])
    store.upsert(CLEANED, upserts_df, ["job", "vacancy", "advert"])


def read_cleaned_postings(store: TableStore) -> DataFrame:
    """Return the cleaned postings as of the store's latest batch."""
    return store.read(CLEANED).filter("listed").select(*CLEANED_COLUMNS)


def stream_postings_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally clean postings, updating the salary ranges and deduplication results of earlier batches."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_postings"
    )
    postings_df = load_stream(spark, data_dir, "job_postings", pace)
    apply_batches(
        postings_df,
        store,
        lambda batch_df: upsert_cleaned_postings(batch_df, store, rules),
        pace,
    )
    return read_cleaned_postings(store)


def stream_postings_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each distinct advert to a table once, regardless of how late its duplicates arrive."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_adverts"
    )

    def append_new_adverts(batch_df: DataFrame) -> None:
        by_advert = batch_df.groupBy(
            digest(*map(fold, POSTING_TEXT_COLUMNS)).alias("advert")
        )
        deduplicated_df = by_advert.agg(
            min_by(struct("*"), "posting_id").alias("posting")
        ).select("advert", "posting.*")
        store.append_unseen(ADVERTS, deduplicated_df, "advert")

    apply_batches(
        load_stream(spark, data_dir, "job_postings", pace),
        store,
        append_new_adverts,
        pace,
    )
    return store.read(ADVERTS).select(
        "posting_id",
        *[
            fold(name).alias(name)
            for name in ("job_title", "company_name", "location", "salary_estimate")
        ],
        length(fold("job_description")).alias("description_length"),
    )


def stream_postings_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
    min_postings: int = 5,
    max_missing_ratio: float = 0.25,
) -> DataFrame:
    """Monitor 7-day sliding windows, flagging those where too many postings lack a salary or all company attributes."""
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_scraper_quality"
    )
    missing_company_info = (
        is_missing("headquarters", MISSING_PLACEHOLDERS)
        & is_missing("size", MISSING_PLACEHOLDERS)
        & is_missing("sector", MISSING_PLACEHOLDERS)
    )
    missing_salary = ~coalesce(has_readable_salary(), lit(False))
    postings_df = load_stream(spark, data_dir, "job_postings", pace)
    flagged_df = postings_df.select(
        "scraped_at",
        missing_salary.alias("no_salary"),
        missing_company_info.alias("no_facts"),
    )
    windowed_df = flagged_df.groupBy(window("scraped_at", "7 days", "1 day")).agg(
        count("*").alias("postings"),
        *[count_if(name).alias(name) for name in ("no_salary", "no_facts")],
    )
    posting_count = col("postings")
    should_alert = (posting_count >= min_postings) & (
        greatest("no_salary", "no_facts") > posting_count * max_missing_ratio
    )
    window_start = col("window.start").cast("date").alias("window_start")
    metrics_df = windowed_df.select(
        window_start,
        posting_count,
        "no_salary",
        "no_facts",
        should_alert.alias("alert"),
    )
    return upsert_aggregates(metrics_df, store, WEEKS, ["window_start"], pace)


def _merge_into_episodes(summaries_df: DataFrame) -> DataFrame:
    """Sessionize each vacancy's summaries, starting a new episode after a gap of more than ``EPISODE_GAP_DAYS``."""
    vacancy_window = Window.partitionBy("vacancy").orderBy("first_scrape")
    max_previous_scrape = F.max("latest.scraped_at").over(
        vacancy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = col("first_scrape") > max_previous_scrape + make_dt_interval(
        lit(EPISODE_GAP_DAYS)
    )
    return combine_summaries(
        summaries_df.withColumn(
            "episode", count_if(is_new_episode).over(vacancy_window)
        ),
        "episode",
    )


def stream_vacancy_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each vacancy's reposts into advertising episodes that end after 30 days of inactivity.

    A late posting can merge two stored episodes, so all episodes of an affected vacancy are replaced.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_vacancy_episodes"
    )

    def upsert_episodes(batch_df: DataFrame) -> None:
        # Same-day postings always share an episode, so pre-aggregate to one row per day before the window function.
        daily_df = combine_summaries(
            as_summaries(batch_df).withColumn("day", col("first_scrape").cast("date")),
            "day",
        )
        store.upsert(
            EPISODES,
            _merge_into_episodes(store.with_stored(EPISODES, daily_df, "vacancy")),
            ["vacancy"],
        )

    apply_batches(
        load_stream(spark, data_dir, "job_postings", pace), store, upsert_episodes, pace
    )
    return format_summaries(store.read(EPISODES)).drop("latest_posting_id")
