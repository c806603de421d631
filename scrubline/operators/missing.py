"""Missing value detection and group-based imputation."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from scrubline.functions.choices import commonest
from scrubline.functions.text import null_if_placeholder
from scrubline.operators.joins import Lookup

# Takes a DataFrame, grouping columns, a value column and a weight column; returns one value per group.
Statistic = Callable[[DataFrame, Sequence[str], str, str], DataFrame]


def nullify_placeholders(
    rows: DataFrame, placeholders: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Replace each listed column's placeholder values with null, leaving other values unchanged."""
    return rows.withColumns(
        {
            name: null_if_placeholder(name, values)
            for name, values in placeholders.items()
        }
    )


def with_required_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns and drop rows where any of them is null.

    With a plain filter, predicate pushdown would cause each value to be parsed several times. The explode
    prevents this, because Spark doesn't push filters through a generator.
    """
    values = explode(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
    expanded = rows.withColumn("_required", values).withColumns(
        {name: col("_required")[name] for name in columns}
    )
    return expanded.drop("_required").dropna(subset=list(columns))


def most_frequent(
    rows: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return the weighted mode of each group, breaking ties by smallest value."""
    total_weights = rows.groupBy(*by, value).agg(F.sum(weight).alias(weight))
    return total_weights.groupBy(*by).agg(
        commonest(col(value), col(weight)).alias(value)
    )


class GroupImputer:
    """Imputes nulls in a column using a per-group statistic.

    Rows whose group is null or has no non-null values fall back to the global statistic.
    """

    def __init__(self, rows: DataFrame, column: str, by: str, statistic: Statistic):
        self._column, self._by = column, by
        value_counts = (
            rows.filter(col(column).isNotNull())
            .groupBy(by, column)
            .agg(count("*").alias("_rows"))
        )
        # Also count every value under the null group, which represents the whole table.
        counts_with_global = value_counts.withColumn(
            by, explode(array_distinct(array(col(by), lit(None))))
        )
        fill_values = statistic(counts_with_global, [by], column, "_rows")
        self._typical = Lookup(fill_values.withColumnRenamed(column, "_typical"), [by])

    def fill(self, rows: DataFrame) -> DataFrame:
        global_value = (
            self._typical.table.filter(col(self._by).isNull())
            .select("_typical")
            .scalar()
        )
        imputed = coalesce(self._column, "_typical", global_value)
        return (
            self._typical.join(rows).withColumn(self._column, imputed).drop("_typical")
        )
