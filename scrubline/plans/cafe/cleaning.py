"""Clean raw point-of-sale records into complete orders."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, rtrim, try_divide, when

from scrubline.functions.choices import first_non_null, first_match
from scrubline.functions.dates import to_date
from scrubline.functions.numbers import PLAIN_DECIMAL_PATTERN, rounds_to, to_number
from scrubline.functions.text import (
    ColumnOrName,
    as_column,
    is_missing,
    matching_names_array,
    lookup,
    null_if_placeholder,
)
from scrubline.operators.cells import ColumnRewrite, get_changed_cells
from scrubline.operators.ordering import number_by_key
from scrubline.plans.cafe.rules import (
    AMOUNT_COLUMNS,
    DATE_FORMATS,
    DEFAULT_RULES,
    PLACEHOLDERS,
    PRICE_TOLERANCE,
    CafeRules,
)
from scrubline.plans.notes import format_mapping, format_quoted_list
from scrubline.sources.readers import load, row_salt

CLEANED_COLUMNS = [
    "new_item",
    "item_price",
    "new_quantity",
    "new_total_spent",
    "new_payment_method",
    "new_location",
    "new_transaction_date",
]


def with_recorded_amounts(
    raw_df: DataFrame, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``recorded_quantity``, ``recorded_price`` and ``recorded_total``; null where unparseable."""

    def parse_amount(name: str) -> Column:
        text = col(name)
        if rules.blank_amounts_are_zero:
            text = when(rtrim(text) == "", "0").otherwise(text)
        if rules.fail_on_unreadable_amounts:
            return to_number(null_if_placeholder(text, rules.placeholders), strict=True)
        # Only numeric placeholders need an explicit check, because the others already parse to null.
        numeric_placeholders = [
            value
            for value in rules.placeholders
            if re.fullmatch(PLAIN_DECIMAL_PATTERN, value.strip())
        ]
        return to_number(
            null_if_placeholder(text, numeric_placeholders)
            if numeric_placeholders
            else text
        )

    return raw_df.withColumns(
        {
            "recorded_quantity": parse_amount("quantity"),
            "recorded_price": parse_amount("price_per_unit"),
            "recorded_total": parse_amount("total_spent"),
        }
    )


def unit_price_candidates() -> dict[str, Column]:
    """Return the unit price candidates in priority order: total / quantity, then the recorded price."""
    return {
        "ratio": try_divide("recorded_total", "recorded_quantity"),
        "recorded": col("recorded_price"),
    }


def item_for_price(price: Column, rules: CafeRules = DEFAULT_RULES) -> Column:
    """Return the item whose unit price matches to six significant digits, or null."""
    return first_match(
        (item, rounds_to(price, list_price))
        for list_price, item in rules.item_by_price.items()
    )


def repair_transactions(
    raw_df: DataFrame, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Add the cleaned columns alongside the raw ones, and record which rule produced each amount.

    The price is resolved first; a missing item, quantity or total is then inferred from it. Each
    row is repaired independently, so this needs no shuffle and also works on streaming DataFrames.
    """
    menu_price = lookup("item", rules.menu)
    price = first_non_null(
        {
            "menu": menu_price,
            **unit_price_candidates(),
            "fallback": lit(rules.fallback_price),
        }
    )
    priced_df = with_recorded_amounts(raw_df, rules).withColumns(
        {"item_price": price.value, "price_source": price.source}
    )

    fallback_quantity = lit(rules.fallback_quantity)
    recorded_quantity = col("recorded_quantity")
    recorded_total = col("recorded_total")
    unit_price = col("item_price")
    quantity = first_non_null(
        {
            "recorded": recorded_quantity,
            "derived": try_divide(recorded_total, unit_price),
            "default": fallback_quantity,
        }
    )
    total = first_non_null(
        {
            "recorded": recorded_total,
            "derived": unit_price * coalesce(recorded_quantity, fallback_quantity),
        }
    )
    item_from_misplaced_price = lookup("item", rules.item_by_price)

    def fill_missing(name: str, fallback: Column) -> Column:
        return coalesce(null_if_placeholder(name, rules.placeholders), fallback)

    return priced_df.withColumns(
        {
            "new_item": coalesce(
                item_from_misplaced_price,
                fill_missing("item", item_for_price(unit_price, rules)),
            ),
            "new_quantity": quantity.value,
            "quantity_source": quantity.source,
            "new_total_spent": total.value,
            "total_source": total.source,
            "new_payment_method": fill_missing(
                "payment_method", lit(rules.fallback_label)
            ),
            "new_location": fill_missing("location", lit(rules.fallback_label)),
            "new_transaction_date": fill_missing(
                "transaction_date", lit(rules.fallback_date.isoformat())
            ),
        }
    )


def describe_repair_steps(rules: CafeRules) -> dict[str, str]:
    """Describe the steps of :func:`repair_transactions` under these rules, in order and keyed by raw column."""
    invalid_handling = (
        "stops the job" if rules.fail_on_unreadable_amounts else "counts as missing"
    )
    blank_handling = ", but a blank one is 0" if rules.blank_amounts_are_zero else ""
    return {
        "placeholders": f"These count as missing, in any case and with trailing blanks: {format_quoted_list(rules.placeholders)}. "
        f"An amount that is no plain decimal {invalid_handling}{blank_handling}.",
        "price_per_unit": f"The price is the menu's ({format_mapping(rules.menu)}), else total ÷ quantity, else the recorded "
        f"one, else {rules.fallback_price}.",
        "item": f"A missing item is named from that price ({format_mapping(rules.item_by_price)}).",
        "quantity": f"A missing quantity is total ÷ price, else {rules.fallback_quantity}.",
        "total_spent": "A missing total is price × quantity.",
        "payment_method": f"A missing payment method becomes {rules.fallback_label}.",
        "location": f"A missing location becomes {rules.fallback_label}.",
        "transaction_date": f"A missing date becomes {rules.fallback_date}, whose month the monthly report leaves out.",
    }


def clean_orders(
    raw_df: DataFrame,
    rules: CafeRules = DEFAULT_RULES,
    salt: ColumnOrName = "transaction_id",
) -> DataFrame:
    """Return one repaired order per raw row, numbered by its date string; ``salt`` splits skewed dates."""
    salted_df = repair_transactions(raw_df, rules).select(
        *CLEANED_COLUMNS, as_column(salt).alias("salt")
    )
    return number_by_key(salted_df, "new_transaction_date", "salt", "order_id")


def cafe_clean_orders(
    spark: SparkSession, data_dir: str, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Repair every raw transaction and number the orders by date.

    No rows are dropped: placeholders and invalid values are imputed from the row's other columns, or
    replaced by a fallback, so that sales totals are complete.
    """
    raw_df = load(spark, data_dir, "cafe_transactions")
    return clean_orders(raw_df, rules, salt=row_salt(raw_df))


def cell_rewrites() -> dict[str, ColumnRewrite]:
    """Return each raw column's change condition and cleaned value after :func:`repair_transactions`."""

    def build_text_rewrite(name: str) -> ColumnRewrite:
        return ColumnRewrite(
            ~col(name).eqNullSafe(col(f"new_{name}")), text=col(f"new_{name}")
        )

    price_changed = F.abs(col("item_price") - col("recorded_price")) > PRICE_TOLERANCE
    return {
        "item": build_text_rewrite("item"),
        "quantity": ColumnRewrite(
            isnull("recorded_quantity"), number=col("new_quantity")
        ),
        "price_per_unit": ColumnRewrite(
            isnull("recorded_price") | price_changed, number=col("item_price")
        ),
        "total_spent": ColumnRewrite(
            isnull("recorded_total"), number=col("new_total_spent")
        ),
        "payment_method": build_text_rewrite("payment_method"),
        "location": build_text_rewrite("location"),
        "transaction_date": build_text_rewrite("transaction_date"),
    }


def cafe_changed_cells(
    spark: SparkSession, data_dir: str, rules: CafeRules = DEFAULT_RULES
) -> DataFrame:
    """Return an audit trail with the old and new value of every cell that cleaning changes."""
    repaired_df = repair_transactions(load(spark, data_dir, "cafe_transactions"), rules)
    return get_changed_cells(repaired_df, "transaction_id", cell_rewrites())


def cafe_enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts and dates without imputation, and list the columns that fail to parse in each row."""
    raw_df = load(spark, data_dir, "cafe_transactions")
    typed_columns = {name: to_number(name) for name in AMOUNT_COLUMNS}
    typed_columns["transaction_date"] = to_date("transaction_date", DATE_FORMATS)
    failure_conditions = {
        name: isnull(f"typed_{name}") & ~is_missing(name, PLACEHOLDERS)
        for name in typed_columns
    }
    return raw_df.withColumns(
        {f"typed_{name}": value for name, value in typed_columns.items()}
    ).select(
        "transaction_id",
        *[col(f"typed_{name}").alias(name) for name in typed_columns],
        matching_names_array(failure_conditions).alias("failed_columns"),
    )
