"""Tests for redeliveries, lookup discovery and cleaning notes, with hand-computed expected results."""

from datetime import date
from pathlib import Path

from scrubline.plans import cafe, datasets
from scrubline.plans.cafe.redelivery import ORDERS_TABLE, QUARANTINED_TABLE
from scrubline.plans.cafe.rules import CafeRules
from scrubline.plans.datasets.drift import compare_deliveries
from scrubline.plans.datasets.lookups import discover_lookups
from scrubline.plans.notes import NOTES_FILE
from scrubline.sources.store import TableStore
from tests.support import (
    assert_rows_match_tuples,
    create_dataframe,
    make_posting,
    count_input_and_shuffle_records,
    collect_sorted_rows,
    make_sale,
    stopped_before,
    write_rows,
)


def make_redelivery_rows(*sales):
    return [{"record_id": record_id, **row} for record_id, row in enumerate(sales)]


def test_reconcile_deliveries_compares_normalized_values(run):
    old_rows = [
        make_sale("gone"),
        make_sale("same", quantity="-0"),
        make_sale("mended", item="ERROR", location="Bar"),
        make_sale("worse"),
    ]
    old_rows += [
        *[make_sale("edited", quantity=quantity) for quantity in "123"],
        make_sale("unknown "),
    ]
    new_rows = [
        make_sale(
            "same",
            item="TEA ",
            quantity="0",
            total_spent="3.00",
            transaction_date="01/03/2024",
        ),
        make_sale("mended"),
    ]
    new_rows += [
        *[make_sale("edited", quantity=quantity) for quantity in "13"],
        make_sale("worse", item=""),
        make_sale("GONE"),
        make_sale(None),
    ]
    assert_rows_match_tuples(
        run(
            cafe.cafe_reconcile_deliveries,
            cafe_transactions=old_rows,
            cafe_redelivery=make_redelivery_rows(*new_rows),
        ),
        ("gone", "only_old", 1, 0, [], [], []),
        ("GONE", "only_new", 0, 1, [], [], []),
        ("same", "same", 1, 1, [], [], []),
        ("mended", "recovered", 1, 1, [], ["item"], ["location"]),
        ("worse", "lost", 1, 1, [], [], ["item"]),
        ("edited", "changed", 3, 2, ["quantity"], [], []),
    )


def test_quarantine_replay_is_idempotent_after_interruption(
    spark, data_dir, output_dir
):
    original_dates = [
        ("good", "2024-03-01"),
        ("twice", "02/03/2024"),
        ("twice", "02/03/2024"),
        ("late", "?"),
        ("ERROR", "?"),
    ]
    write_rows(
        data_dir,
        "cafe_transactions",
        [
            make_sale(key, transaction_date=day, total_spent=None)
            for key, day in original_dates
        ],
    )
    redelivered_dates = [
        ("late", "2024-01-01"),
        ("late", "20240102"),
        ("late", "?"),
        ("ERROR", "2024-01-01"),
    ]
    write_rows(
        data_dir,
        "cafe_redelivery",
        make_redelivery_rows(
            *[make_sale(key, transaction_date=day) for key, day in redelivered_dates]
        ),
    )
    with stopped_before("_commits", after=1):
        cafe.cafe_replay_quarantine(spark, data_dir, output_dir)
    for _ in range(2):
        assert_rows_match_tuples(
            cafe.cafe_replay_quarantine(spark, data_dir, output_dir),
            ("late", "?", "redelivered", date(2024, 1, 2), 2, 3.0),
            ("twice", "02/03/2024", "reparsed", date(2024, 3, 2), 3, 3.0),
            ("twice", "02/03/2024", "reparsed", date(2024, 3, 2), 4, 3.0),
            ("ERROR", "?", "held", None, None, None),
        )
    store = TableStore(spark, f"{output_dir}/orders_with_releases")
    assert store.read(ORDERS_TABLE).count() == 4 and collect_sorted_rows(
        store.read(QUARANTINED_TABLE).select("transaction_id")
    ) == [("ERROR",)]


def test_drift_is_measured_only_where_both_deliveries_have_data(spark):
    old_rows = [
        ("1.5", "Tea", 1, "x"),
        ("2.5", "tea ", 2, None),
        ("3", "Bun", 3, "x"),
        ("ERROR", "Bun", 4, "y"),
    ]
    new_rows = [
        ("TEA ", "1,5", "1", None),
        ("Bun", "2 5", "2", ""),
        ("Pie", "3", "3", None),
        ("bun", "3", "4", None),
    ]
    old_df = create_dataframe(
        spark, old_rows, "Price string, item string, n int, gone string"
    )
    new_df = create_dataframe(
        spark, new_rows, "item string, price string, n string, `till.no` string"
    )
    assert_rows_match_tuples(
        compare_deliveries(old_df, new_df, ["error"]),
        ("price", "none", 0.25, 0.0, 3, 3, 0.5, 2 / 3, "9 9", True),
        ("item", "none", 0.0, 0.0, 2, 3, 0.25, 0.0, None, False),
        ("n", "retyped", 0.0, 0.0, 4, 4, 0.0, 0.0, None, True),
        ("gone", "dropped", 0.25, None, 2, None, None, None, None, True),
        ("till.no", "added", None, 1.0, None, 0, None, None, None, True),
    )
    empty_baseline_drift_df = compare_deliveries(
        old_df.limit(0), old_df, ["error"]
    ).filter("column_name = 'item'")
    assert_rows_match_tuples(
        empty_baseline_drift_df,
        ("item", "none", None, 0.0, 0, 2, 1.0, None, None, False),
    )


def test_lookup_strength_measures_agreement_among_repeated_keys(spark):
    rows = [("Tea", "1.5"), ("TEA ", "1.5"), ("Tea", "2"), ("Bun", "2"), ("Pie", "2")]
    rows += [("Tea", "?"), ("Jam", ""), (None, "2")]
    assert_rows_match_tuples(
        discover_lookups(
            create_dataframe(spark, rows, "item string, price string"), ["?"]
        ),
        ("item", "price", 5, 3, 1, 0.5, 0.6, 1),
        ("price", "item", 5, 2, 2, 1 / 3, 0.6, 1),
    )


def test_lookup_discovery_does_not_reshuffle_id_column_per_column_pair(spark):
    rows = [(f"T{i}", *["ab"[i % 2]] * 5) for i in range(3000)]
    rows += [("t0 ", *"bbbbb"), ("T1", *"?????"), ("lone", *"?????"), (None, *"aaaaa")]
    df = create_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in ["id", *"vwxyz"])
    )
    report = []
    _, shuffle_record_count = count_input_and_shuffle_records(
        spark, lambda: report.extend(discover_lookups(df, ["?"]).collect())
    )
    assert ("id", "v", 3001, 3000, 1, 0.0, 1501 / 3001, 1) in report
    assert ("v", "id", 3001, 2, 2999, 0.0, 2 / 3001, 1) in report
    assert shuffle_record_count < 2 * len(rows)


def test_cleaning_notes_report_step_counts_and_configured_rules(
    spark, data_dir, output_dir
):
    write_rows(
        data_dir,
        "cafe_transactions",
        [make_sale("T1", price_per_unit="1.5"), make_sale("ERROR", quantity="unknown")],
    )
    posting_fields = {
        "job_title": "Sr Data Analyst",
        "company_name": "Oss\n4.5",
        "location": "Velm, QX",
        "headquarters": "A, B",
    }
    posting_rows = [
        make_posting(1, salary_estimate="$1K-$2K"),
        make_posting(2),
        make_posting(3, **posting_fields, size="-1", job_description="AWS"),
    ]
    write_rows(data_dir, "job_postings", posting_rows)
    rules = CafeRules(fallback_label="?")
    notes = datasets.dataset_cleaning_notes(
        spark, data_dir, output_dir, cafe_rules=rules
    ).collect()
    counts = {
        name: {row.entry: row.affected for row in notes if row.dataset == name}
        for name in ("cafe", "postings")
    }
    assert counts["cafe"] == {
        **dict.fromkeys(["read", "written", "payment_method", "location"], 2),
        **dict.fromkeys(["placeholders", "quantity", "price_per_unit"], 1),
        **dict.fromkeys(["item", "total_spent", "transaction_date"], 0),
    }
    assert list(counts["postings"].values()) == [3, 2, *[1] * 10] and all(
        row.rule for row in notes
    )
    assert (
        "A missing location becomes ?. Rows affected: 2."
        in Path(output_dir, "cafe/docs", NOTES_FILE).read_text()
    )
