"""Tests for the physical plan properties that the main jobs rely on at scale."""

import re

import pytest

from scrubline.catalog import JOBS
from scrubline.plans.postings.cleaning import clean_postings
from scrubline.sources.readers import load
from tests.support import get_executed_plan

NARROW_JOBS = [
    "cafe_changed_cells",
    "cafe_enforce_types",
    "cafe_map_categories",
    "postings_job_level",
]


def get_shuffle_partitionings(plan):
    """Return the partitioning of each shuffle in the plan, e.g. ``hashpartitioning(month, 8)``."""
    return re.findall(r"\bExchange (\w+(?:\(.*?\d\))?), ", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize("name", NARROW_JOBS)
def test_narrow_jobs_use_no_shuffles_or_python_udfs(spark, odd_dir, name):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert not get_shuffle_partitionings(plan)
    assert not re.search("Python|Arrow", plan)


def test_orders_are_shuffled_once_and_skewed_date_is_split_across_partitions(
    spark, sample_dir, as_if_large
):
    orders_df = JOBS["cafe_clean_orders"](spark, sample_dir)
    offset_join_plan = get_executed_plan(orders_df).partition("SortMergeJoin")[2]
    orders_subplan = offset_join_plan.partition("FileScan")[0]
    assert get_shuffle_partitionings(orders_subplan) == [
        "hashpartitioning(new_transaction_date, _slice, 8)"
    ]
    partition_ids_df = orders_df.selectExpr(
        "new_transaction_date", "spark_partition_id() AS task"
    )
    assert (
        partition_ids_df.filter("new_transaction_date = '2024-03-01'")
        .distinct()
        .count()
        >= 4
    )


def test_monthly_report_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_executed_plan(JOBS["cafe_monthly_report"](spark, odd_dir))
    assert "PushedFilters: [Or(LessThan(transaction_date,2025-01-01)" in plan
    assert "ReadSchema: struct<total_spent:double,transaction_date:date>" in plan


def test_location_distribution_scans_one_column_and_reuses_exchange(
    spark, odd_dir, capsys
):
    report_df = JOBS["cafe_location_distribution"](spark, odd_dir)
    report_df.collect()
    report_df.explain()
    plan = capsys.readouterr().out
    assert "ReusedExchange" in plan
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<location:string>"}


def test_descriptions_are_shuffled_only_by_posting_id(spark, odd_dir, as_if_large):
    plan = get_executed_plan(clean_postings(load(spark, odd_dir, "job_postings")))
    postings_subplan = plan.partition("SortMergeJoin")[2].partition("FileScan")[0]
    assert get_shuffle_partitionings(postings_subplan) == [
        "hashpartitioning(posting_id, 8)"
    ]
    assert "Window" not in plan
