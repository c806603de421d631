"""Tests for cafe audits, pricing and ledger analyses on small inputs with hand-computed expected results."""

from datetime import date

from scrubline.plans import cafe, ledger
from tests.support import assert_rows_match_tuples, order, make_sale

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def make_transaction_row(
    transaction_id, item, quantity, price, total, transaction_date="2024-03-01"
):
    return (
        transaction_id,
        item,
        quantity,
        price,
        total,
        "Card",
        "Bar",
        transaction_date,
    )


def test_changed_cells_reports_values_replaced_by_cleaning(run):
    sales = [
        make_transaction_row("same", "tea ", "2", "1.5000005", "3"),
        make_transaction_row("menu", "Cake", "ERROR", "2.50", "9"),
        make_transaction_row("nameless", None, "2", "7", "14"),
        make_transaction_row("keyed", "5", "1", "5", None),
        ("lost", "unknown ", "two", None, "", "ERROR", None, "UNKNOWN"),
    ]
    assert_rows_match_tuples(
        run(cafe.cafe_changed_cells, cafe_transactions=sales),
        ("menu", "quantity", "ERROR", None, 3.0),
        ("menu", "price_per_unit", "2.50", None, 3.0),
        ("keyed", "item", "5", "Salad", None),
        ("keyed", "total_spent", None, None, 5.0),
        ("lost", "item", "unknown ", "AVGpro", None),
        ("lost", "quantity", "two", None, 1.0),
        ("lost", "price_per_unit", None, None, 2.9),
        ("lost", "total_spent", "", None, 2.9),
        ("lost", "payment_method", "ERROR", "N/A", None),
        ("lost", "location", None, "N/A", None),
        ("lost", "transaction_date", "UNKNOWN", "2025-01-01", None),
    )


def test_missing_profile_counts_each_cell_in_first_matching_category(run):
    sales = [
        ("T1", "Tea", "2", None, "1e3", "Card", "ERROR ", " 2024-02-29"),
        ("T1", "TEA ", "2.0", "error", " 3", "", "Unknown", "2023-02-29"),
        (None, " tea", "two", "  ", "3", "card", " error", "2024-2-1"),
    ]
    assert_rows_match_tuples(
        run(cafe.cafe_missing_profile, cafe_transactions=sales),
        ("transaction_id", 3, 1, 0, 0, 0, 0, 2, 1),
        ("item", 3, 0, 0, 0, 0, 0, 3, 2),
        ("quantity", 3, 0, 0, 0, 0, 1, 2, 2),
        ("price_per_unit", 3, 1, 1, 0, 1, 0, 0, 0),
        ("total_spent", 3, 0, 0, 0, 0, 1, 2, 2),
        ("payment_method", 3, 0, 0, 0, 1, 0, 2, 1),
        ("location", 3, 0, 1, 1, 0, 0, 1, 1),
        ("transaction_date", 3, 0, 0, 0, 0, 2, 1, 1),
    )


def test_price_from_menu_uses_effective_price_and_ignores_superseded_entries(run):
    menu = [
        (1, "Tea", JANUARY, 1e17),
        (2, "Tea", MARCH, 9.0),
        (3, "TEA ", MARCH, 3.0),
        (4, "Bun", JANUARY, 2.0),
    ]
    sales = [
        make_transaction_row("a", "tea", "1", "1", "1"),
        make_transaction_row("b", "Soup", "2", "1", "0"),
        make_transaction_row("c", None, "0", "4", "8"),
        make_transaction_row("d", "Soup", None, None, "8", "never"),
        make_transaction_row("e", "Tea", None, None, None, "2023-12-31"),
    ]
    assert_rows_match_tuples(
        run(
            cafe.cafe_price_from_menu,
            cafe_transactions=sales,
            menu_prices=[*menu, (5, "Soup", None, 7.0)],
        ),
        ("a", "tea", MARCH, 3.0, "menu"),
        ("b", "Soup", MARCH, 0.0, "ratio"),
        ("c", None, MARCH, 4.0, "recorded"),
        ("d", "Soup", date(2025, 1, 1), 2.5, "menu_mean"),
        ("e", "Tea", date(2023, 12, 31), 2.9, "default"),
    )


def test_item_from_price_matches_menu_prices_as_of_transaction_date(run):
    menu = [(1, "Tea", JANUARY, 2.0), (2, "Bun ", JANUARY, 2.0), (3, "tea", MARCH, 2.5)]
    sales = [
        make_transaction_row("a", None, "2", "9", "4", "2024-02-29"),
        make_transaction_row("b", "ERROR", "0", "2.0000005", "4"),
        make_transaction_row("c", None, None, "2.000002", None),
        make_transaction_row("d", None, None, None, "4"),
        make_transaction_row("named", "Tea", "1", "2", "2"),
    ]
    assert_rows_match_tuples(
        run(cafe.cafe_item_from_price, cafe_transactions=sales, menu_prices=menu),
        ("a", 2.0, ["bun", "tea"], "ambiguous"),
        ("b", 2.0000005, ["bun"], "unique"),
        ("c", 2.000002, [], "no_match"),
        ("d", None, [], "no_price"),
    )


def test_menu_suggestions_resolve_aliases_and_flag_invalid_items(run):
    note = "two teas for the table by the window"
    prices_by_label = {
        "cuppa": "222",
        "Mate": "344",
        "yerba": "3",
        "Scone": "555",
        "teaa": "222",
        "1.5": "111",
        note: "666",
    }
    prices_by_label["Too rare"] = "77"
    sales = [
        make_transaction_row("T", item, "1", price, None)
        for item, prices in prices_by_label.items()
        for price in prices
    ]
    mappings = [
        (1, "item", "cuppa", "brew"),
        (2, "item", "Brew", "Tea"),
        (3, "item", "yerba", "Mate"),
    ]
    menu = [(1, "Tea", JANUARY, 2.0), (2, "Scone", date(2024, 3, 2), 6.0)]
    assert_rows_match_tuples(
        run(
            cafe.cafe_suggest_menu_prices,
            cafe_transactions=sales,
            menu_prices=menu,
            label_mappings=mappings,
        ),
        ("mate", None, MARCH, 3.0, 4, 0.5, "unlisted", None),
        ("scone", date(2024, 3, 2), MARCH, 5.0, 3, 1.0, "listed_late", None),
        ("teaa", None, MARCH, 2.0, 3, 1.0, "typo", "tea"),
        ("1.5", None, MARCH, 1.0, 3, 1.0, "number", None),
        (note, None, MARCH, 6.0, 3, 1.0, "note", None),
    )


def test_amount_mismatches_are_classified_by_first_matching_rule(run):
    totals = {
        "close": "3.004",
        "over": "3.006",
        "under": "-2",
        "slip": "300",
        "free": "0",
        "junk": "3,5",
    }
    sales = [
        make_transaction_row(key, "Tea", "2", "1.5", total)
        for key, total in totals.items()
    ]
    sales += [
        make_transaction_row("none", None, "0", "1.5", "3"),
        make_transaction_row("refund", "Tea", "-2", "1.5", "-3"),
    ]
    assert_rows_match_tuples(
        run(cafe.cafe_amount_mismatches, cafe_transactions=sales),
        ("over", "Tea", 3.0, 3.006, "overcharged"),
        ("under", "Tea", 3.0, -2.0, "undercharged"),
        ("slip", "Tea", 3.0, 300.0, "decimal_slip"),
        ("free", "Tea", 3.0, 0.0, "zero_total"),
        ("none", None, 0.0, 3.0, "zero_quantity"),
    )


def test_imputation_audit_counts_each_source_combination(run):
    sales = [make_transaction_row("a", "Tea", "0", None, "1.004")] * 2 + [
        make_transaction_row("b", "Soup", "2", "9", "5")
    ]
    sales += [
        make_transaction_row("c", "Soup", None, "0", "4"),
        make_transaction_row("d", "Soup", None, "2", "4"),
    ]
    sales += [make_transaction_row("e", None, "3", None, None)] * 3
    assert_rows_match_tuples(
        run(cafe.cafe_imputation_audit, cafe_transactions=sales),
        ("menu", "recorded", "recorded", 2, 0.25, 2.01),
        ("ratio", "recorded", "recorded", 1, 0.125, 5.0),
        ("recorded", "default", "recorded", 1, 0.125, 4.0),
        ("recorded", "derived", "recorded", 1, 0.125, 4.0),
        ("fallback", "recorded", "derived", 3, 0.375, 26.1),
    )


def test_backtest_accepts_either_item_of_ambiguous_pair_and_reports_most_common_miss(
    run,
):
    prices = [
        ("Juice", "3"),
        ("CAKE ", "3.000001"),
        ("Tea", "3"),
        ("Bun", "3"),
        ("AVGpro", None),
        ("Tea", "1.6"),
    ]
    sales = [
        make_transaction_row("T", item, None, price, None)
        for item, price in [*prices, ("ERROR", "3")]
    ]
    assert_rows_match_tuples(
        run(
            cafe.cafe_imputation_backtest,
            cafe_transactions=[*sales, make_transaction_row("T", "Tea", "2", "5", "3")],
        ),
        ("JuORCa", 4, 2, 0.5, "bun"),
        ("AVGpro", 1, 0, 0.0, "avgpro"),
        ("none", 1, 0, 0.0, "tea"),
        ("Tea", 1, 1, 1.0, None),
    )


def test_drift_requires_thirty_orders_and_missing_rate_over_ten_points_above_median(
    run,
):
    counts_by_month = {
        1: (30, 0),
        2: (30, 0),
        3: (30, 0),
        4: (30, 6),
        5: (30, 7),
        6: (29, 29),
    }
    sales = [
        make_sale(
            "T",
            item="error " if i < missing_count else "junk",
            transaction_date=f"2024-0{month}-09",
        )
        for month, (order_count, missing_count) in counts_by_month.items()
        for i in range(order_count)
    ]
    drift_df = run(
        cafe.cafe_quality_drift,
        cafe_transactions=[*sales, make_sale("T", transaction_date="2024-13-01")],
    )
    assert_rows_match_tuples(
        drift_df.filter("column_name = 'item' AND month >= '2024-03'"),
        ("2024-03", "item", 30, 0, 0.0, 0.1, False),
        ("2024-04", "item", 30, 6, 0.2, 0.1, False),
        ("2024-05", "item", 30, 7, 7 / 30, 0.1, True),
        ("2024-06", "item", 29, 29, 1.0, 0.1, False),
    )


def test_revenue_bridge_separates_recorded_imputed_duplicate_and_quarantined_revenue(
    run,
):
    sales = [make_sale("a")] * 3 + [
        make_sale("b", quantity="4", total_spent="ERROR"),
        make_sale("c", transaction_date=None),
    ]
    assert_rows_match_tuples(
        run(
            cafe.cafe_revenue_bridge,
            cafe_transactions=[
                *sales,
                make_sale("d", total_spent="7", transaction_date="1/3"),
            ],
        ),
        ("2024-03", 4, 9.0, 6.0, 15.0, 2, 6.0),
        ("2025-01", 1, 3.0, 0.0, 3.0, 0, 0.0),
        ("quarantined", 1, 7.0, 0.0, 7.0, 0, 0.0),
    )


def test_ambiguous_revenue_is_allocated_by_location_order_share_or_split_evenly(run):
    bar_sales = [("Juice", 3.0), ("juice ", None), ("Cake", 6.0), ("JuORCa", 9.0)]
    orders = [
        order(key, item=item, total_spent=total, location="Bar")
        for key, (item, total) in enumerate(bar_sales)
    ]
    orders += [
        order(8, item="juorca", total_spent=5.0),
        order(9, item="Smoothie", transaction_date=None),
    ]
    assert_rows_match_tuples(
        run(ledger.ledger_allocate_ambiguous, cafe_ledger=orders),
        ("2024-03", "juice", 3.0, 8.5),
        ("2024-03", "cake", 6.0, 5.5),
        ("undated", "smoothie", 3.0, 0.0),
    )


def test_daily_revenue_fills_date_gaps_and_resets_running_total_each_month(run):
    totals = {
        date(2024, 2, 28): 4.0,
        MARCH: 2.0,
        date(2024, 3, 6): None,
        date(2025, 1, 1): 9.0,
        None: 9.0,
    }
    orders = [
        order(key, transaction_date=day, total_spent=total)
        for key, (day, total) in enumerate(totals.items())
    ]
    daily_df = run(
        ledger.ledger_daily_revenue, cafe_ledger=[*orders, order(9, location="Bar ")]
    )
    assert daily_df.count() == 16
    assert_rows_match_tuples(
        daily_df.filter(
            "day(order_day) IN (29, 1, 6) AND (location_key IS NULL OR orders > 0)"
        ),
        (None, date(2024, 2, 29), 0, 0.0, 4.0, 2.0, 4.0),
        (None, MARCH, 1, 2.0, 6.0, 2.0, 2.0),
        (None, date(2024, 3, 6), 1, 0.0, 2.0, 2 / 7, 2.0),
        ("bar", MARCH, 1, 3.0, 3.0, 1.0, 3.0),
    )


def test_item_trend_ranks_ties_equally_and_compares_only_consecutive_months(run):
    sales = [
        (1, "Tea", 4.0),
        (1, None, 4.0),
        (1, "Bun", 0.0),
        (2, "TEA ", 6.0),
        (2, "Bun", -6.0),
        (4, "Tea", 1.0),
    ]
    orders = [
        order(1, transaction_date=date(2024, month, 5), item=item, total_spent=total)
        for month, item, total in sales
    ]
    assert_rows_match_tuples(
        run(
            ledger.ledger_item_month_trend,
            cafe_ledger=[*orders, order(2, transaction_date=date(2025, 1, 9))],
        ),
        ("2024-01", "tea", 1, 4.0, 0.5, 1, None, None),
        ("2024-01", None, 1, 4.0, 0.5, 1, None, None),
        ("2024-01", "bun", 1, 0.0, 0.0, 3, None, None),
        ("2024-02", "tea", 1, 6.0, None, 1, 4.0, 1.5),
        ("2024-02", "bun", 1, -6.0, None, 2, 0.0, None),
        ("2024-04", "tea", 1, 1.0, 1.0, 1, None, None),
    )


def test_revenue_cube_distinguishes_null_values_from_subtotals(run):
    orders = [order(1, location="Bar"), order(2, item="TEA ", total_spent=None)]
    assert_rows_match_tuples(
        run(ledger.ledger_revenue_cube, cafe_ledger=orders),
        *[
            row
            for by_item, item in (("", None), ("item,", "tea"))
            for by_payment in ("", ",payment_method")
            for row in (
                (
                    f"{by_item[:-1]}{by_payment}".lstrip(",") or "all",
                    item,
                    None,
                    None,
                    2,
                    3.0,
                    1.0,
                ),
                (f"{by_item}location{by_payment}", item, "bar", None, 1, 3.0, 0.5),
                (f"{by_item}location{by_payment}", item, None, None, 1, 0.0, 0.5),
            )
        ],
    )
