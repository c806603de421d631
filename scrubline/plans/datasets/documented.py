"""Run the two built-in cleaning pipelines and document how many rows each step affected."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, size

from scrubline.functions.text import is_one_of
from scrubline.operators.joins import with_group_aggregates
from scrubline.plans.cafe.cleaning import (
    cell_rewrites,
    clean_orders,
    describe_repair_steps,
    repair_transactions,
)
from scrubline.plans.cafe.rules import DEFAULT_RULES as DEFAULT_CAFE_RULES
from scrubline.plans.cafe.rules import CafeRules
from scrubline.plans.notes import write_notes
from scrubline.plans.postings import fields
from scrubline.plans.postings.classification import classify
from scrubline.plans.postings.cleaning import (
    clean_postings,
    describe_cleaning_steps,
    with_dedup_keys,
    parse_fields,
)
from scrubline.plans.postings.rules import DEFAULT_RULES as DEFAULT_POSTING_RULES
from scrubline.plans.postings.rules import PostingRules
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load, load_repartitioned, row_salt
from scrubline.sources.schemas import TRANSACTION_COLUMNS
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import publishing, write_table

_RAW_FACT_NAMES = {
    "company_size": "size",
    "founded_year": "founded",
    "revenue_usd": "revenue",
}
_COUNT_DESCRIPTIONS = {
    "read": "Rows of the raw table, repeats included.",
    "written": "Rows of the cleaned table.",
}


def _count_by_condition(
    df: DataFrame, conditions: Mapping[str, Column]
) -> dict[str, int]:
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(count("*").alias("read"), *counts).first().asDict()


def count_cafe_rows_by_step(raw: DataFrame, rules: CafeRules) -> dict[str, int]:
    """Count the rows ``read`` and the rows affected by each step in :func:`describe_repair_steps`."""
    has_placeholder = greatest(
        *[is_one_of(name, rules.placeholders) for name in TRANSACTION_COLUMNS[1:]]
    )
    changes = {name: rewrite.changed for name, rewrite in cell_rewrites().items()}
    return _count_by_condition(
        repair_transactions(raw, rules), {"placeholders": has_placeholder, **changes}
    )


def count_posting_rows_by_step(
    postings: DataFrame, rules: PostingRules
) -> dict[str, int]:
    """Count the rows ``read`` and those affected by each pre-deduplication step in :func:`describe_cleaning_steps`."""
    attributes = {
        _RAW_FACT_NAMES.get(name, name): cleaned
        for name, cleaned in fields.company_fact_columns().items()
    }
    before_filling = {
        "rating_split": fields.company_columns()["company_rating"].isNotNull(),
        "location_split": fields.location_columns()["location_state"].isNotNull(),
        "headquarters_split": fields.headquarters_columns()["hq_city"].isNotNull(),
        "facts_nulled": greatest(
            *[
                isnotnull(name) & cleaned.isNull()
                for name, cleaned in attributes.items()
            ]
        ),
    }
    after_parsing = {
        "salary_parsed": isnotnull("min_salary"),
        "role_found": isnotnull("job_role"),
        "level_found": col("job_level") != rules.default_level,
        "skills_found": size("skills") > 0,
    }
    classified = classify(
        with_dedup_keys(
            parse_fields(postings.withColumns(before_filling), rules), rules
        ),
        rules,
    )
    flags = {name: col(name) for name in before_filling | after_parsing}
    flagged = materialize(
        classified.withColumns(after_parsing).select(
            "vacancy", "min_salary", "max_salary", *flags
        )
    )
    widened = with_group_aggregates(
        flagged, ["vacancy"], lowest=F.min("min_salary"), highest=F.max("max_salary")
    )
    is_unchanged = col("lowest").eqNullSafe(col("min_salary")) & col(
        "highest"
    ).eqNullSafe(col("max_salary"))
    return _count_by_condition(widened, {**flags, "salary_widened": ~is_unchanged})


def dataset_cleaning_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
    cafe_rules: CafeRules = DEFAULT_CAFE_RULES,
    posting_rules: PostingRules = DEFAULT_POSTING_RULES,
) -> DataFrame:
    """Clean both datasets, write notes for each, and list every step with its rule and affected row count.

    The tables are written to ``cafe/cleaned`` and ``postings/cleaned``, and the notes to sibling ``docs`` folders.
    """
    root = resolve_output_folder(spark, output_dir)

    def publish(
        dataset: str,
        source: str,
        cleaned: DataFrame,
        steps: dict[str, str],
        counts: dict,
    ) -> list[dict]:
        rows_written = write_table(
            cleaned, f"{root}/{dataset}/cleaned", replace
        ).count()
        counts = {
            **counts,
            "written": rows_written,
            "collapsed": counts["read"] - rows_written,
        }
        notes = [
            f"The table `{source}` is read from {data_dir}.",
            *[f"{rule} Rows affected: {counts[name]}." for name, rule in steps.items()],
            f"These columns are written: {', '.join(cleaned.columns)}.",
        ]
        with publishing(spark, f"{root}/{dataset}/docs", replace=True) as staging_dir:
            write_notes(
                spark,
                staging_dir,
                f"Cleaned {dataset} data",
                notes,
                {name: counts[name] for name in _COUNT_DESCRIPTIONS},
            )
        entries = (_COUNT_DESCRIPTIONS | steps).items()
        return [
            {"dataset": dataset, "entry": name, "affected": counts[name], "rule": rule}
            for name, rule in entries
        ]

    def process_cafe() -> list[dict]:
        raw = load(spark, data_dir, "cafe_transactions")
        orders = clean_orders(raw, cafe_rules, row_salt(raw))
        counts = count_cafe_rows_by_step(raw, cafe_rules)
        return publish(
            "cafe",
            "cafe_transactions",
            orders,
            describe_repair_steps(cafe_rules),
            counts,
        )

    def process_postings() -> list[dict]:
        raw = load_repartitioned(spark, data_dir, "job_postings")
        postings = clean_postings(raw, posting_rules)
        counts = count_posting_rows_by_step(raw, posting_rules)
        return publish(
            "postings",
            "job_postings",
            postings,
            describe_cleaning_steps(posting_rules),
            counts,
        )

    return spark.createDataFrame(
        pa.Table.from_pylist(
            sum(run_in_parallel(spark, process_cafe, process_postings), [])
        )
    )
