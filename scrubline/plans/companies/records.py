"""Company-level records aggregated from job postings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    right,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from scrubline.functions.text import (
    extract_group,
    fold,
    fold_literal,
    null_if_placeholder,
)
from scrubline.operators.consensus import vote_by_column
from scrubline.operators.missing import nullify_placeholders, with_required_columns
from scrubline.operators.ordering import fill_from_nearest
from scrubline.plans.postings.fields import (
    company_key,
    extract_rating_suffix,
    with_company,
)
from scrubline.plans.postings.rules import MISSING_PLACEHOLDERS, UNKNOWN
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import write_table

MASTER_COLUMNS = [
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
]
IMPUTED_COLUMNS = ["headquarters", "size", "industry", "sector"]


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per company from the most frequent value of each attribute in its postings."""
    postings = with_company(load(spark, data_dir, "job_postings"))
    cleaned = {
        name: when(
            ~fold(name).startswith(fold_literal(UNKNOWN)),
            null_if_placeholder(name, MISSING_PLACEHOLDERS),
        )
        for name in MASTER_COLUMNS
    }
    master = vote_by_column(
        postings.withColumns(cleaned),
        "company",
        MASTER_COLUMNS,
        folded=True,
        recency="posting_id",
    )
    activity = postings.groupBy("company").agg(
        count("*").alias("postings"),
        F.min("scraped_at").cast("date").alias("first_seen"),
        F.max("scraped_at").cast("date").alias("last_seen"),
    )
    return activity.join(master, "company").withColumnRenamed(
        "disputed", "disputed_columns"
    )


def build_rating_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per company and period of unchanged rating.

    The window functions process at most one row per company and day, regardless of the number of postings.
    """
    rated = with_required_columns(
        postings, company=company_key(), rating=extract_rating_suffix()
    )
    by_day = rated.groupBy("company", col("scraped_at").cast("date").alias("day"))
    daily_ratings = by_day.agg(
        max_by("rating", struct("scraped_at", "posting_id")).alias("rating")
    )

    window = Window.partitionBy("company").orderBy("day")
    rating_changed = col("rating") != lag("rating").over(window)
    runs = daily_ratings.withColumn(
        "run", count_if(rating_changed).over(window)
    ).groupBy("company", "run", "rating")
    periods = runs.agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
    valid_to = lead("valid_from").over(
        Window.partitionBy("company").orderBy("valid_from")
    )
    return periods.select(
        "company", "valid_from", valid_to.alias("valid_to"), "rating", "days_seen"
    )


def company_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the validity periods of each company's ratings from repeated scrapes and write them to a table."""
    folder = (
        f"{resolve_output_folder(spark, output_dir)}/cleaned/company_rating_history"
    )
    return write_table(
        build_rating_history(load(spark, data_dir, "job_postings")),
        folder,
        replace=True,
    )


def postings_fill_from_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing company attributes from the same company's nearest scrape that has them."""
    postings = nullify_placeholders(
        load(spark, data_dir, "job_postings"),
        dict.fromkeys(IMPUTED_COLUMNS, MISSING_PLACEHOLDERS),
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in IMPUTED_COLUMNS)
    # A posting without a company gets its own group, so no values are imputed to or from it.
    fallback_key = when(isnull("company"), col("posting_id"))
    attributes = postings.withColumn("company", company_key()).select(
        "company",
        fallback_key.alias("alone"),
        "scraped_at",
        "posting_id",
        *IMPUTED_COLUMNS,
        non_null_count.alias("own_cells"),
    )
    filled = fill_from_nearest(
        attributes, ["company", "alone"], ["scraped_at", "posting_id"], IMPUTED_COLUMNS
    )
    return filled.select(
        "posting_id",
        *IMPUTED_COLUMNS,
        (non_null_count - col("own_cells")).alias("filled_cells"),
    )


def postings_top_employers(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top employers in each state by number of distinct job titles."""
    state = upper(
        extract_group(right(trim("location"), lit(4)), r"\A, ([A-Za-z]{2})\z")
    )
    postings = with_required_columns(
        load(spark, data_dir, "job_postings"), company=company_key(), state=state
    )
    jobs = postings.groupBy(
        "state", "company", fold("job_title").alias("title")
    ).count()
    employers = materialize(
        jobs.groupBy("state", "company").agg(
            count("title").alias("titles"), F.sum("count").alias("postings")
        )
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy("state").orderBy(desc("titles"), desc("postings"), "company")
    )
    top_employers = employers.withColumn("place", rank).filter(col("place") <= top_n)
    # Safe to broadcast: there are at most 676 two-letter state codes.
    state_totals = broadcast(
        employers.groupBy("state").agg(F.sum("postings").alias("state_postings"))
    )
    share = col("postings") / col("state_postings")
    return top_employers.join(state_totals, "state").select(
        "state", "place", "company", "titles", "postings", share.alias("state_share")
    )
