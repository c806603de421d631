"""Test the outputs of the cafe jobs and their behavior when interrupted or rerun."""

from pathlib import Path

import pytest

from scrubline.plans import cafe
from scrubline.plans.cafe.intake import MALFORMED_LINES_TABLE, RECORDS_TABLE
from scrubline.plans.cafe.publishing import get_quarantined_rows
from scrubline.plans.cafe.rules import CafeRules
from scrubline.plans.notes import NOTES_FILE
from scrubline.sources.readers import load
from scrubline.sources.schemas import SCHEMAS
from scrubline.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_input_and_shuffle_records,
    collect_sorted_rows,
    make_sale,
    stopped_before,
    write_rows,
)


def test_publish_casts_orders_to_ledger_schema_and_quarantines_invalid_dates(
    spark, data_dir, output_dir
):
    dates = {"T1": "ERROR", "T2": " 2024-02-29", "T3": "2023-02-29"}
    write_rows(
        data_dir,
        "cafe_transactions",
        [
            make_sale(transaction_id, transaction_date=raw_date)
            for transaction_id, raw_date in dates.items()
        ],
    )
    totals_df = cafe.cafe_publish_orders(spark, data_dir, output_dir)
    assert collect_sorted_rows(totals_df) == [
        ("2024-02", 1, 1, 1, 3),
        ("2025-01", 1, 2, 2, 3),
    ]
    assert (
        spark.read.parquet(f"{output_dir}/cleaned/cafe/orders").schema
        == SCHEMAS["cafe_ledger"]
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/cleaned/cafe/quarantined")
    assert collect_sorted_rows(quarantined_df.select("transaction_id", "reasons")) == [
        ("T3", "bad_date")
    ]

    with pytest.raises(FileExistsError):
        cafe.cafe_publish_orders(spark, data_dir, output_dir)
    write_rows(data_dir, "cafe_transactions", [make_sale("T4")])
    assert (
        cafe.cafe_publish_orders(spark, data_dir, output_dir, replace=True).count() == 3
    )


def test_quarantine_preserves_values_and_leaves_no_id_gap_before_max_date(
    spark, data_dir, output_dir
):
    invalid_sale = make_sale(
        None, item='"Tea", \\ \x00 é\n', quantity="", transaction_date="soon"
    )
    sales = [
        invalid_sale,
        invalid_sale,
        make_sale("T1", transaction_date="9999-12-31"),
        make_sale("T2"),
    ]
    write_rows(data_dir, "cafe_transactions", sales)
    totals_df = cafe.cafe_publish_orders(spark, data_dir, output_dir)
    assert collect_sorted_rows(totals_df) == [
        ("2024-03", 1, 1, 1, 3),
        ("9999-12", 1, 2, 2, 3),
    ]
    cleaned_dir = Path(output_dir, "cleaned/cafe")
    expected_df = get_quarantined_rows(
        load(spark, data_dir, "cafe_transactions"), CafeRules()
    )
    assert_same_rows(spark.read.parquet(f"{cleaned_dir}/quarantined"), expected_df)
    assert {path.name for path in cleaned_dir.iterdir() if path.is_dir()} == {
        "orders",
        "quarantined",
    }


def test_quarantine_requires_no_extra_scan(spark, data_dir, output_dir):
    sales = [
        make_sale(f"T{i}", transaction_date="2024-03-01" if i % 100 else "soon")
        for i in range(10_000)
    ]
    write_rows(data_dir, "cafe_transactions", sales)
    input_records, _ = count_input_and_shuffle_records(
        spark, lambda: cafe.cafe_publish_orders(spark, data_dir, output_dir)
    )
    # Expect four scans: one for dates, one for all columns, and two counts served from Parquet metadata.
    assert input_records < 4.1 * len(sales)


def test_interrupted_pipeline_resumes_without_rerunning_completed_stages(
    spark, odd_dir, output_dir
):
    def get_published_files():
        return {
            file
            for file in Path(output_dir).rglob("*.parquet")
            if "_drafts" not in file.parts
        }

    with stopped_before("cleaned/cafe"):
        cafe.cafe_raw_to_reports(spark, odd_dir, output_dir)
    assert not get_published_files()
    with stopped_before("reports/item"):
        cafe.cafe_raw_to_reports(spark, odd_dir, output_dir)
    files_before_resume = get_published_files()

    assert_matches_sql(
        cafe.cafe_raw_to_reports(spark, odd_dir, output_dir),
        odd_dir,
        "cafe_raw_to_reports",
    )
    assert {
        file.parent.name for file in get_published_files() ^ files_before_resume
    } == {"item"}


def test_reports_are_rebuilt_when_raw_files_or_rules_change(
    spark, data_dir, output_dir
):
    def compute_revenue(**rule_overrides):
        return (
            cafe.cafe_raw_to_reports(
                spark, data_dir, output_dir, CafeRules(**rule_overrides)
            )
            .first()
            .amount
        )

    write_rows(data_dir, "cafe_transactions", [make_sale("T1", total_spent=None)])
    assert compute_revenue() == 3
    write_rows(data_dir, "cafe_transactions", [make_sale("T2", total_spent="100")])
    assert compute_revenue() == 103
    assert compute_revenue(menu={"Tea": 4.0}) == 108
    notes = Path(output_dir, "cleaned/cafe", NOTES_FILE).read_text()
    assert "(Tea: 4.0)" in notes and "Rows read: 2, published: 2, held: 0." in notes


def test_csv_ingest_is_idempotent(spark, data_dir, output_dir):
    record = "T1,Tea,2,1.5,3,Card,Bar,2024-03-01"
    write_rows(
        data_dir,
        "cafe_csv_lines",
        [(1, "a.csv", 1, record), (2, "a.csv", 2, "end of file")],
    )
    cafe.cafe_csv_ingest(spark, data_dir, output_dir)
    write_rows(data_dir, "cafe_csv_lines", [(3, "b.csv", 1, record)])
    with stopped_before("_commits"):
        cafe.cafe_csv_ingest(spark, data_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(
            cafe.cafe_csv_ingest(spark, data_dir, output_dir),
            data_dir,
            "cafe_csv_ingest",
        )

    store = TableStore(spark, f"{output_dir}/cafe_intake")
    assert collect_sorted_rows(store.read(RECORDS_TABLE).select("file_name")) == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert collect_sorted_rows(store.read(MALFORMED_LINES_TABLE)) == [
        (2, "a.csv", 2, "malformed", "end of file")
    ]


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, odd_dir, output_dir
):
    quarantined_df = cafe.cafe_validate_and_quarantine(spark, odd_dir, output_dir)
    accepted_df = spark.read.parquet(
        f"{output_dir}/validated/cafe_transactions/accepted"
    )
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("reasons"),
        load(spark, odd_dir, "cafe_transactions"),
    )


def test_merges_resends_by_column_and_quarantines_rows_without_id(
    spark, data_dir, output_dir
):
    resends = [
        make_sale("T1", item="ERROR", location="Bar"),
        make_sale("T1", quantity="3"),
        make_sale("T1", quantity="3"),
    ]
    write_rows(
        data_dir, "cafe_transactions", [*resends, make_sale(None), make_sale(" ")]
    )
    merged_df = cafe.cafe_merge_resends(spark, data_dir, output_dir)
    assert collect_sorted_rows(merged_df) == [
        ("T1", "Tea", "3", None, "3", None, "Bar", "2024-03-01", 3, 1)
    ]
    assert (
        spark.read.parquet(
            f"{output_dir}/quarantine/cafe_transactions_without_id"
        ).count()
        == 2
    )
