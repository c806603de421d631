"""Priority-based selection: the first matching rule or the first non-null value."""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when


class Choice(NamedTuple):
    """A selected value and the name of the rule that produced it."""

    value: Column
    source: Column


def first_match(rules: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Return the result of the first matching ``(result, condition)`` rule; later rules are not evaluated."""
    case_expr = None
    for result, condition in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def first_non_null(candidates: Mapping[str, Column]) -> Choice:
    """Return the first non-null candidate along with its name, so that imputations can be audited."""
    source = first_match(
        (name, value.isNotNull()) for name, value in candidates.items()
    )
    return Choice(coalesce(*candidates.values()), source)


def commonest(value: Column, count: Column) -> Column:
    """Aggregate value counts to the mode, ignoring nulls and breaking ties by the smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value.alias("value")))
    )["value"]
