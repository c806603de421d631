"""Numeric parsing, aggregation and formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

from scrubline.functions.text import ColumnOrName, as_column, matches_fully

# An optional sign followed by digits with at most one decimal point.
PLAIN_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Further decimal places are floating-point noise. They are rounded off first so they never affect rounding ties.
MONEY_DECIMALS = 6
_RATIO_DECIMALS = 12


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal with no exponent or separators, ignoring surrounding spaces."""
    return matches_fully(text, f" *+{PLAIN_DECIMAL_PATTERN} *+")


def to_number(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a plain decimal as a double. Invalid text returns null, or raises an error if ``strict``.

    A direct cast would also accept ``NaN``, ``Infinity``, ``1e3`` and ``12d``.
    """
    text = as_column(text)
    number = when(is_plain_decimal(text), text.try_cast("double"))
    if strict:
        return number.when(
            text.isNotNull(), raise_error(concat(lit("not a number: "), text))
        )
    return number


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts. The result is independent of row order as long as amounts are whole cents.

    Whole cents are summed as integer-valued doubles, which is exact, and fractional cents are
    summed separately. This is much cheaper than a decimal sum and avoids decimal precision overflow.
    """
    amount = as_column(amount)
    cents = rint(amount * 100)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def revenue_sum(amount: ColumnOrName) -> Column:
    """Sum amounts and round to cents, treating nulls as 0."""
    return F.round(F.round(coalesce(money_sum(amount), lit(0.0)), MONEY_DECIMALS), 2)


def rounds_to(number: ColumnOrName, target: str, significant_digits: int = 6) -> Column:
    """Check whether the number rounds to the positive decimal ``target``, using a range comparison."""
    number = as_column(number)
    target_value = Decimal(target)
    step_above = Decimal(1).scaleb(target_value.adjusted() - significant_digits + 1)
    step_below = Decimal(1).scaleb(
        (target_value - step_above).adjusted() - significant_digits + 1
    )
    return (number >= float(target_value - step_below / 2)) & (
        number < float(target_value + step_above / 2)
    )


def format_decimal(number: ColumnOrName, decimals: int = 6) -> Column:
    """Round and format a number without scientific notation, trailing fractional zeros or negative zero."""
    rounded = F.round(F.round(number, _RATIO_DECIMALS), decimals)
    return call_function("format_number", rounded, lit("0." + "#" * decimals))


def format_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format ``part / total`` as a percentage, e.g. ``'33.3 %'`` or ``'-20 %'``, or ``' %'`` if undefined."""
    return concat_ws(
        "", format_decimal(try_divide(as_column(part) * 100.0, total), 1), lit(" %")
    )
