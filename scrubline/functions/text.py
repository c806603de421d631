"""String column expressions.

Labels are normalized before comparison: lowercased, with trailing spaces removed. Only U+0020 counts as a space.
"""

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    create_map,
    exists,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fold(text: ColumnOrName) -> Column:
    """Normalize a label for comparison and grouping by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def fold_literal(text: str) -> str:
    """Normalize a Python string the same way as :func:`fold`."""
    return text.rstrip(" ").lower()


def is_one_of(text: ColumnOrName, labels: Iterable[str]) -> Column:
    """Check whether the text matches any label after normalization. Null input returns null."""
    return fold(text).isin([fold_literal(label) for label in labels])


def is_missing(text: ColumnOrName, placeholders: Iterable[str]) -> Column:
    """Check whether the text is null or one of the placeholders."""
    return isnull(text) | is_one_of(text, placeholders)


def null_if_placeholder(text: ColumnOrName, placeholders: Iterable[str]) -> Column:
    """Replace placeholders with null, leaving other values unchanged."""
    return when(~is_one_of(text, placeholders), as_column(text))


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return when(rtrim(text) != "", as_column(text))


def lookup(text: ColumnOrName, mapping: Mapping[str, Any]) -> Column:
    """Look up the normalized text in a small literal map, returning null if it is not found."""
    if not mapping:
        return lit(None)
    normalized = {fold_literal(label): value for label, value in mapping.items()}
    entries = [lit(part) for entry in normalized.items() for part in entry]
    return try_element_at(create_map(*entries), fold(text))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a literal substring.

    Uses an array instead of chained ORs: with a hundred ORs, Spark's codegen produces a method
    too large for the JVM to compile, which slows down the whole stage.
    """
    keyword_array = lit(list(keywords)).cast("array<string>")
    return exists(keyword_array, lambda keyword: as_column(text).contains(keyword))


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches the regex. Unlike ``$``, the end anchor rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def text_before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text before the first case-insensitive match of the delimiter, or an empty string if not found."""
    return regexp_extract(text, rf"(?is)\A(.*?){re.escape(delimiter)}", 1)


def drop_last(text: ColumnOrName, num_chars: int) -> Column:
    """Remove the last ``num_chars`` characters, returning an empty string if none remain."""
    return left(text, length(text) - num_chars)


def replace_in_order(
    text: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Apply literal replacements sequentially, each to the result of the previous one."""
    result = as_column(text)
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def split_words(text: ColumnOrName) -> Column:
    """Split the text into lowercase ASCII alphanumeric tokens, in order. Null input returns an empty array."""
    return array_remove(split(lower(coalesce(text, lit(""))), "[^a-z0-9]+"), "")


def shape(text: ColumnOrName) -> Column:
    """Build a format mask: ``9`` for each run of digits and ``a`` for each run of letters or non-ASCII characters."""
    return regexp_replace(
        regexp_replace(text, r"[A-Za-z[^\x00-\x7F]]+", "a"), "[0-9]+", "9"
    )


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of the true conditions in order, or return an empty string if there are none."""
    return concat_ws(
        separator, *[when(cond, name) for name, cond in conditions.items()]
    )


def matching_names_array(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an array."""
    return array_remove(
        array(*[when(cond, name).otherwise("") for name, cond in conditions.items()]),
        "",
    )
