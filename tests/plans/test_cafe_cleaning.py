"""Test cafe cleaning and reports against manually calculated results."""

from datetime import date

import pytest

from scrubline.plans import cafe
from scrubline.plans.cafe.cleaning import CLEANED_COLUMNS, repair_transactions
from scrubline.plans.cafe.rules import CafeRules
from scrubline.sources.readers import SchemaError, load
from tests.support import order, collect_sorted_rows, make_sale, write_rows

# Each case pairs the raw (item, quantity, unit price, total) with the cleaned (item, price, quantity, total).
REPAIRS = {
    "item named from the price": (
        ("UNKNOWN", "ERROR", "2", "6.0"),
        ("Coffee", 2, 3, 6),
    ),
    "menu beats the recorded price": (("Tea", "2", "9", "UNKNOWN"), ("Tea", 1.5, 2, 3)),
    "nothing known": ((None, None, None, None), ("AVGpro", 2.9, 1, 2.9)),
    "ratio beats the recorded price": ((None, "2", "4", "6"), ("JuORCa", 3, 2, 6)),
    "zero quantity is kept": ((None, "0", "4", "6"), ("SmORSa", 4, 0, 6)),
    "item off the menu": (("Bagel", "2", "9", "7"), ("Bagel", 3.5, 2, 7)),
    "price names nothing": ((None, "2", None, "5"), (None, 2.5, 2, 5)),
    "spelling is kept": (("tea ", "2", "9", "3"), ("tea ", 1.5, 2, 3)),
    "zero is a price": ((None, "3", "9", "0"), (None, 0, 3, 0)),
    "quantity from the total": (("Cake", None, "9", "9"), ("Cake", 3, 3, 9)),
    "no quantity from a zero price": (("Water", "two", "0", "1"), ("Water", 0, 1, 1)),
    "one by default": (("coffee", "ERROR", "9", "ERROR"), ("coffee", 2, 1, 2)),
    "price keyed in as the item": (("1.5 ", "2", None, "8"), ("Tea", 4, 2, 8)),
}


def test_applies_each_repair_rule(spark, data_dir):
    sales = [(name, *raw, None, "error ", None) for name, (raw, _) in REPAIRS.items()]
    write_rows(data_dir, "cafe_transactions", sales)
    repaired_df = repair_transactions(load(spark, data_dir, "cafe_transactions"))
    actual = {
        row[0]: row[1:]
        for row in repaired_df.select("transaction_id", *CLEANED_COLUMNS).collect()
    }
    assert actual == {
        name: (*cleaned, "N/A", "N/A", "2025-01-01")
        for name, (_, cleaned) in REPAIRS.items()
    }


def test_custom_rules_override_defaults(spark, data_dir):
    write_rows(
        data_dir,
        "cafe_transactions",
        [("T1", "Mate", "?", None, None, "ERROR", "?", "?")],
    )
    rules = CafeRules(
        ("?",),
        {"mate": 7},
        fallback_quantity=2,
        fallback_label="none",
        fallback_date=date(1999, 1, 1),
    )
    repaired_df = repair_transactions(load(spark, data_dir, "cafe_transactions"), rules)
    assert collect_sorted_rows(repaired_df.select(*CLEANED_COLUMNS)) == [
        ("Mate", 7, 2, 14, "ERROR", "none", "1999-01-01")
    ]


def test_rules_support_numeric_placeholders_and_blank_amounts_as_zero(spark, data_dir):
    write_rows(
        data_dir,
        "cafe_transactions",
        [make_sale("T1", quantity="-1"), make_sale("T2", quantity=" ")],
    )
    rules = CafeRules(placeholders=("-1",), blank_amounts_are_zero=True)
    repaired_df = repair_transactions(load(spark, data_dir, "cafe_transactions"), rules)
    assert collect_sorted_rows(
        repaired_df.select("transaction_id", "new_quantity")
    ) == [("T1", 2), ("T2", 0)]


def test_strict_rules_raise_on_unparseable_amounts_but_allow_placeholders(
    spark, data_dir
):
    strict_rules = CafeRules(fail_on_unreadable_amounts=True)
    write_rows(data_dir, "cafe_transactions", [make_sale("T1", quantity="ERROR")])
    assert (
        repair_transactions(load(spark, data_dir, "cafe_transactions"), strict_rules)
        .first()
        .new_quantity
        == 2
    )
    write_rows(data_dir, "cafe_transactions", [make_sale("T2", quantity="two")])
    with pytest.raises(Exception, match="not a number: two"):
        repair_transactions(
            load(spark, data_dir, "cafe_transactions"), strict_rules
        ).collect()


def test_order_ids_are_consecutive_and_sorted_by_date_string(spark, sample_dir):
    orders = cafe.cafe_clean_orders(spark, sample_dir).toArrow().sort_by("order_id")
    dates = orders["new_transaction_date"].to_pylist()
    assert orders["order_id"].to_pylist() == list(range(1, len(orders) + 1))
    assert dates == sorted(dates)


def test_missing_column_fails_fast_with_schema_error(spark, sample_dir, data_dir):
    load(spark, sample_dir, "cafe_transactions").drop("quantity").write.parquet(
        f"{data_dir}/cafe_transactions.parquet"
    )
    with pytest.raises(SchemaError, match="column quantity is absent"):
        cafe.cafe_clean_orders(spark, data_dir)


def test_monthly_item_location_and_payment_reports(spark, data_dir):
    orders = [
        order(
            1,
            item="tea ",
            quantity=1.0,
            total_spent=100.0,
            location="Bar",
            transaction_date=date(2023, 1, 31),
        ),
        order(
            2,
            item="Tea",
            quantity=2.0,
            total_spent=150.0,
            location="bar",
            transaction_date=date(2023, 4, 1),
        ),
        order(
            3,
            item=None,
            total_spent=750.0,
            payment_method="N/A",
            transaction_date=date(2025, 1, 9),
        ),
    ]
    write_rows(data_dir, "cafe_ledger", orders)
    expected_months = [
        ("2023-01", 100, "-20 %", " %"),
        ("2023-04", 150, "20 %", "50 %"),
    ]
    assert (
        collect_sorted_rows(cafe.cafe_monthly_report(spark, data_dir))
        == expected_months
    )
    items_by_revenue_desc = [(None, None, 750, "75 %"), ("Tea", 3, 250, "25 %")]
    assert (
        cafe.cafe_item_contribution(spark, data_dir).collect() == items_by_revenue_desc
    )
    assert collect_sorted_rows(cafe.cafe_location_distribution(spark, data_dir)) == [
        ("Bar", 2, "66.7 %"),
        (None, 1, "33.3 %"),
    ]
    assert collect_sorted_rows(cafe.cafe_payment_distribution(spark, data_dir)) == [
        ("N/A", 1, "33.3 %"),
        (None, 2, "66.7 %"),
    ]
