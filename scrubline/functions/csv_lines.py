"""Strict parsing of single-line CSV records.

Spark's CSV parser silently repairs stray quotes. Validation of incoming files must detect them, so
lines are matched against a regex for the CSV format instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    when,
)

from scrubline.functions.choices import first_match
from scrubline.functions.text import ColumnOrName, as_column, drop_last, matches_fully

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def line_content(line: ColumnOrName) -> Column:
    """Strip one leading byte order mark and one trailing carriage return from the line."""
    line = as_column(line)
    body = when(line.endswith("\r"), drop_last(line, 1)).otherwise(line)
    return when(line.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)


def classify_line(content: ColumnOrName, header: list[str]) -> Column:
    """Classify a line as ``blank``, ``malformed``, ``header`` or ``ok``, given the expected header columns."""
    first_field = lower(substring_index(content, ",", 1))
    status_conditions = {
        "blank": rtrim(content) == "",
        "malformed": ~matches_fully(content, ",".join([_FIELD_PATTERN] * len(header))),
        "header": first_field.isin(header[0].lower(), f'"{header[0].lower()}"'),
    }
    return first_match(status_conditions.items(), "ok")


def split_fields(content: ColumnOrName) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(content, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(as_column(content).contains('"'), quoted_fields).otherwise(
        split(content, ",")
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
