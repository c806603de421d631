"""Cell-level operations that scan a table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when


class ColumnRewrite(NamedTuple):
    """The cleaned text or numeric value of a raw column, and a condition marking the rows where it changed."""

    changed: Column
    text: Column | None = None
    number: Column | None = None


def cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the ``id_columns``, ``column_name`` and ``cell``."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "cell")


def count_cell_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``cells`` holding each distinct value in each column, so expensive checks run once per value."""
    return (
        cells(df, columns).groupBy("column_name", "cell").agg(count("*").alias("cells"))
    )


def get_changed_cells(
    df: DataFrame, key: str, rewrites: Mapping[str, ColumnRewrite]
) -> DataFrame:
    """Return the raw and cleaned value of each changed cell. Both come from the same row, so no join is needed."""

    def build_change(name: str, rewrite: ColumnRewrite) -> Column:
        text = lit(rewrite.text).cast("string")
        number = lit(rewrite.number).cast("double")
        change = struct(
            col(name).alias("raw_value"),
            text.alias("new_text"),
            number.alias("new_number"),
        )
        return when(rewrite.changed, change).alias(name)

    changes = df.select(
        key, *[build_change(name, rewrite) for name, rewrite in rewrites.items()]
    )
    return (
        cells(changes, list(rewrites), [key])
        .filter(col("cell").isNotNull())
        .select(key, "column_name", "cell.*")
    )
