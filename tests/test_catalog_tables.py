"""Test that jobs read tables and views directly from the session catalog."""

from pathlib import Path

import pytest

from scrubline.catalog import JOBS
from scrubline.plans.notes import NOTES_FILE
from scrubline.sources.readers import load, row_salt
from tests.support import assert_matches_sql, make_posting, make_sale, write_rows


@pytest.fixture(scope="module")
def databases(spark, odd_dir):
    """Create ``landed`` with external tables over the edge-case files, and ``viewed`` with views of those tables."""
    for database in ("landed", "viewed"):
        spark.sql(f"CREATE DATABASE {database}")
    for table in ("cafe_transactions", "job_postings"):
        spark.catalog.createTable(f"landed.{table}", f"{odd_dir}/{table}.parquet")
        spark.sql(f"CREATE VIEW viewed.{table} AS SELECT * FROM landed.{table}")


@pytest.mark.parametrize(
    ("name", "database"),
    [
        ("cafe_clean_orders", "landed"),
        ("cafe_raw_to_reports", "viewed"),
        ("stream_cafe_monthly_revenue", "landed"),
    ],
)
def test_job_with_catalog_input_matches_reference_sql(
    spark, databases, odd_dir, name, database
):
    ignored_columns = ["order_id"] if name == "cafe_clean_orders" else []
    assert_matches_sql(
        JOBS[name](spark, f"catalog:{database}"), odd_dir, name, ignored_columns
    )


def test_postings_clean_reads_from_catalog_and_writes_notes(
    spark, databases, odd_dir, output_dir
):
    assert_matches_sql(
        JOBS["postings_clean"](spark, "catalog:landed", output_dir),
        odd_dir,
        "postings_clean",
    )
    assert (
        '"machine learning"'
        in Path(output_dir, "cleaned/job_postings", NOTES_FILE).read_text()
    )


def test_identical_catalog_rows_are_distributed_across_salt_values(spark, data_dir):
    write_rows(data_dir, "cafe_transactions", [make_sale("T1")] * 8000)
    spark.sql("CREATE DATABASE busy")
    spark.catalog.createTable(
        "busy.cafe_transactions", f"{data_dir}/cafe_transactions.parquet"
    )
    raw_df = load(spark, "catalog:busy", "cafe_transactions")
    assert raw_df.select(row_salt(raw_df)).distinct().count() == 8


def test_clean_in_catalog_creates_both_tables_and_requires_replace_flag_to_overwrite(
    spark, data_dir, output_dir
):
    def run_and_get_column_stats(**options):
        rows = JOBS["dataset_clean_in_catalog"](
            spark, data_dir, output_dir, **options
        ).collect()
        return {row[:2]: row[2:] for row in rows}

    sales = [
        make_sale("T1", transaction_date="1970-01-11"),
        make_sale("T2", item=None, total_spent="14"),
    ]
    write_rows(
        data_dir, "cafe_transactions", [*sales, make_sale("T3", transaction_date="?")]
    )
    write_rows(
        data_dir,
        "job_postings",
        [
            make_posting(1, salary_estimate="$1K-$2K"),
            make_posting(2, salary_estimate="$3K-$4K"),
        ],
    )
    initial_stats = run_and_get_column_stats()
    assert len(initial_stats) == 30 and initial_stats["orders", "id"] == (
        "bigint",
        2,
        0,
        3,
    )
    assert initial_stats["orders", "item"] == ("string", 2, 1, 3)
    assert initial_stats["orders", "transaction_date"] == ("date", 2, 0, 19_793)
    assert initial_stats["postings", "max_salary"] == ("double", 1, 0, 4)
    assert initial_stats["postings", "job_role"] == ("string", 1, 1, 0)
    assert spark.read.parquet(f"{output_dir}/catalog/reports/month").count() == 2

    write_rows(data_dir, "cafe_transactions", [make_sale("T4")])
    with pytest.raises(FileExistsError):
        run_and_get_column_stats()
    assert run_and_get_column_stats(replace=True)["orders", "total_spent"] == (
        "double",
        3,
        0,
        20,
    )
