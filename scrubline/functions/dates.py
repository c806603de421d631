"""Strict date parsing and period labels. All results are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    quarter,
    regexp_replace,
    substring_index,
    trim,
    trunc,
    year,
)

from scrubline.functions.choices import first_match
from scrubline.functions.text import ColumnOrName, as_column, matches_fully

ISO_FORMAT = "yyyy-MM-dd"
UNDATED = "undated"

_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>0[1-9]|1[0-2])",
    "dd": "(?<day>0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _format_to_regex(date_format: str) -> str:
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    if any(tokens.count(field) != 1 for field in ("yyyy", "MM", "dd")):
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    return "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)


def to_date(text: ColumnOrName, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse the trimmed text as a date using the first fully matching format, or return null.

    Every field must be zero-padded and the date must be valid. Any time component is validated and dropped.
    """
    text = trim(text)

    def to_iso(date_format: str) -> Column:
        if date_format == ISO_FORMAT:
            return text
        return regexp_replace(
            text, _format_to_regex(date_format), "${year}-${month}-${day}"
        )

    return first_match(
        (to_iso(fmt), matches_fully(text, _format_to_regex(fmt))) for fmt in formats
    ).try_cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first of its month, which is cheaper to group by than a string label."""
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, or ``'undated'`` if it is null."""
    return coalesce(
        substring_index(as_column(date_col).cast("date").cast("string"), "-", 2),
        lit(UNDATED),
    )


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format a date as its year and quarter, e.g. ``2024-Q3``."""
    return format_string("%04d-Q%d", year(date_col), quarter(date_col))


def outside_month(date_col: ColumnOrName, month: date) -> Column:
    """Check whether a date falls outside the month. Uses range comparisons to allow predicate pushdown."""
    start = month.replace(day=1)
    next_month_start = (start + timedelta(days=31)).replace(day=1)
    return (as_column(date_col) < date_literal(start)) | (
        as_column(date_col) >= date_literal(next_month_start)
    )


def date_literal(value: date) -> Column:
    """Create a date literal. Passing the date directly to ``lit`` would convert it via the system time zone."""
    return lit(value.isoformat()).cast("date")
