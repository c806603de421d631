"""Tests for incremental ledger updates under redelivery and interruption, and for CSV exports."""

import csv
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from scrubline.operators.validation import CopyMismatchError
from scrubline.plans import ledger
from scrubline.plans.ledger import exports
from scrubline.plans.ledger.maintenance import (
    MONTHLY_TOTALS,
    ORDERS,
    QUARANTINED,
    read_corrected_orders,
)
from scrubline.sources.csv import read_csv, write_csv
from scrubline.sources.readers import load
from scrubline.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    make_order_change,
    order,
    collect_sorted_rows,
    make_sale,
    stopped_before,
    write_rows,
)


def test_append_delivery_continues_id_sequence_without_duplicating_transactions(
    spark, data_dir, output_dir
):
    write_rows(data_dir, "cafe_ledger", [order(40)])
    first_delivery = [
        make_sale("T2", transaction_date="junk", item="Cake"),
        make_sale("T2"),
        make_sale("T1", transaction_date=None),
    ]
    write_rows(data_dir, "cafe_transactions", [*first_delivery, make_sale(None)])
    with stopped_before("_commits", after=1):
        ledger.ledger_append_delivery(spark, data_dir, output_dir)
    for _ in range(2):
        appended_df = ledger.ledger_append_delivery(spark, data_dir, output_dir)
        assert collect_sorted_rows(appended_df) == [
            (41, "T2", date(2024, 3, 1)),
            (42, "T1", date(2025, 1, 1)),
        ]

    write_rows(data_dir, "cafe_transactions", [make_sale("T0")])
    assert collect_sorted_rows(
        ledger.ledger_append_delivery(spark, data_dir, output_dir)
    ) == [(43, "T0", date(2024, 3, 1))]
    store = TableStore(spark, f"{output_dir}/ledger_with_deliveries")
    assert collect_sorted_rows(store.read(ORDERS).select("id", "item")) == [
        (order_id, "Tea") for order_id in range(40, 44)
    ]
    assert store.read(QUARANTINED).count() == 1


def test_merge_recovers_from_interruption_and_ignores_stale_changes(
    spark, tmp_path, output_dir
):
    monday_dir = str(tmp_path / "monday")
    tuesday_dir = str(tmp_path / "tuesday")
    invalid_change = make_order_change(4, None, hour=9)
    deliveries = {
        monday_dir: [
            make_order_change(1, 1, hour=9, total_spent=7.0),
            make_order_change(2, 2, 9, "DELETE "),
            make_order_change(3, 9, hour=9),
            invalid_change,
        ],
        tuesday_dir: [
            make_order_change(5, 1, hour=8, total_spent=8.0),
            make_order_change(6, 2, hour=8),
            make_order_change(7, 3, 8, "delete"),
            invalid_change,
        ],
    }
    for delivery_dir, corrections in deliveries.items():
        write_rows(delivery_dir, "cafe_ledger", [order(1), order(2), order(3)])
        write_rows(delivery_dir, "cafe_corrections", corrections)

    def open_store():
        return TableStore(spark, f"{output_dir}/ledger_corrected")

    expected_after_monday = [(1, 7, "updated"), (3, 3, "kept"), (9, 3, "inserted")]
    for _ in range(2):
        merged_df = ledger.ledger_merge_corrections(spark, monday_dir, output_dir)
        assert (
            collect_sorted_rows(merged_df.select("id", "total_spent", "origin"))
            == expected_after_monday
        )
    with stopped_before("_commits"):
        ledger.ledger_merge_corrections(spark, tuesday_dir, output_dir)
    assert (
        collect_sorted_rows(
            read_corrected_orders(open_store()).select("id", "total_spent", "origin")
        )
        == expected_after_monday
    )
    merged_df = ledger.ledger_merge_corrections(spark, tuesday_dir, output_dir)
    assert collect_sorted_rows(merged_df.select("id", "total_spent")) == [
        (1, 7),
        (9, 3),
    ]
    assert collect_sorted_rows(open_store().read(QUARANTINED).select("change_id")) == [
        (4,)
    ]


def test_incremental_merges_write_only_changed_orders_and_can_reinsert_deleted_order(
    spark, tmp_path, either_route
):
    def run_merge(day, *corrections):
        write_rows(tmp_path / day, "cafe_ledger", [order(1), order(2), order(3)])
        write_rows(tmp_path / day, "cafe_corrections", corrections)
        merged_df = ledger.ledger_merge_corrections(
            spark, str(tmp_path / day), str(tmp_path)
        )
        return collect_sorted_rows(merged_df.select("id", "total_spent", "origin"))

    assert run_merge("monday", make_order_change(1, 1, 7, total_spent=7.0)) == [
        (1, 7, "updated"),
        (2, 3, "kept"),
        (3, 3, "kept"),
    ]
    assert run_merge(
        "tuesday",
        make_order_change(2, 2, 8, "delete"),
        make_order_change(3, 9, 8, "delete"),
    ) == [(1, 7, "kept"), (3, 3, "kept")]
    final_rows = run_merge(
        "wednesday",
        make_order_change(4, 2, 9, total_spent=5.0),
        make_order_change(5, 3, 9, total_spent=6.0),
    )
    assert final_rows == [(1, 7, "kept"), (2, 5, "inserted"), (3, 6, "updated")]
    folders = TableStore(spark, f"{tmp_path}/ledger_corrected").folders(ORDERS)
    assert [spark.read.parquet(folder).count() for folder in folders] == [3, 1, 2]


def test_restatement_rewrites_only_affected_month_partitions(
    spark, data_dir, output_dir
):
    write_rows(
        data_dir, "cafe_ledger", [order(1, transaction_date=date(2024, 1, 5)), order(2)]
    )
    write_rows(
        data_dir,
        "cafe_corrections",
        [make_order_change(1, 2, hour=9, transaction_date=None, total_spent=5.0)],
    )
    with stopped_before("_commits", after=1):
        ledger.ledger_restate_months(spark, data_dir, output_dir)
    january_files = (
        TableStore(spark, f"{output_dir}/ledger_by_month")
        .read(ORDERS, ["2024-01"])
        .inputFiles()
    )

    for _ in range(2):
        report_df = ledger.ledger_restate_months(spark, data_dir, output_dir)
        assert collect_sorted_rows(report_df) == [
            ("2024-03", 1, 0, 3, 0),
            ("undated", 0, 1, 0, 5),
        ]
    store = TableStore(spark, f"{output_dir}/ledger_by_month")
    assert store.read(ORDERS, ["2024-01"]).inputFiles() == january_files
    assert collect_sorted_rows(store.read(ORDERS).select("id", "transaction_date")) == [
        (1, date(2024, 1, 5)),
        (2, None),
    ]
    assert collect_sorted_rows(store.read(MONTHLY_TOTALS)) == [
        ("2024-01", 1, 3),
        ("undated", 1, 5),
    ]


def test_csv_export_matches_ledger_after_rerun_and_failed_validation(
    spark, odd_dir, output_dir, monkeypatch
):
    for _ in range(2):
        ledger.cafe_csv_export(spark, odd_dir, output_dir)
    monkeypatch.setattr(
        exports, "write_csv", lambda df, *args: write_csv(df.filter("id > 3"), *args)
    )
    with pytest.raises(CopyMismatchError):
        ledger.cafe_csv_export(spark, odd_dir, output_dir)
    orders_df = load(spark, odd_dir, "cafe_ledger")
    assert_same_rows(
        read_csv(spark, f"{output_dir}/cleaned/cafe_orders_csv", orders_df.schema).drop(
            "month"
        ),
        orders_df,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_stratified_sample_draws_quota_uniformly_from_each_item(
    spark, request, output_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    orders_by_item = defaultdict(dict)
    sampled_ids_by_item = defaultdict(list)
    for row in load(spark, data_dir, "cafe_ledger").orderBy("id").collect():
        orders_by_item[row.item and row.item.rstrip(" ").lower()][row.id] = (
            row.total_spent,
            row.transaction_date,
        )
    sample = (
        ledger.ledger_review_sample(spark, data_dir, output_dir).orderBy("id").collect()
    )

    lower_half_count = 0
    for row in sample:
        group = orders_by_item[row.item_key]
        sampled_ids_by_item[row.item_key].append(row.id)
        assert (row.draw_no, row.group_orders) == (
            len(set(sampled_ids_by_item[row.item_key])),
            len(group),
        )
        assert (row.total_spent, row.transaction_date) == group[row.id]
        lower_half_count += min(1, max(0, len(group) / 2 - list(group).index(row.id)))
    quotas = {
        item: min(len(group), max(5, math.ceil(len(group) / 100)))
        for item, group in orders_by_item.items()
    }
    assert {item: len(ids) for item, ids in sampled_ids_by_item.items()} == quotas
    assert abs(lower_half_count - len(sample) / 2) <= 2 * math.sqrt(len(sample))

    exported_ids = []
    for path in Path(output_dir, "reports/order_sample").glob("*.csv"):
        with path.open(newline="") as file:
            exported_ids += [int(record["id"]) for record in csv.DictReader(file)]
    assert sorted(exported_ids) == [row.id for row in sample]
