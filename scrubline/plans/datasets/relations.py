"""Detect sum and product relations between a table's numeric columns."""

from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Absolute tolerance for amounts that were independently rounded to cents.
TOLERANCE = 0.011

_OPERATIONS = {"*": np.multiply, "+": np.add}
_INVERSES = {"*": "try_divide(`{}`, `{}`)", "+": "`{}` - `{}`"}


class Relation(NamedTuple):
    """An equation ``left sign right = result`` over three named columns."""

    left: str
    sign: str
    right: str
    result: str

    def solved(self) -> dict[str, str]:
        """Map each column to the Spark SQL expression that computes it from the other two."""
        return {
            self.result: f"`{self.left}` {self.sign} `{self.right}`",
            self.left: _INVERSES[self.sign].format(self.result, self.right),
            self.right: _INVERSES[self.sign].format(self.result, self.left),
        }


def find_relations(
    numeric_df: DataFrame, min_support: float
) -> list[tuple[float, Relation]]:
    """Return ``(support, relation)`` for each relation that meets ``min_support``.

    Support is the fraction of rows that satisfy the relation, among those with all three values.
    The number of candidates is cubic in the column count, too many for one Spark expression each.
    Instead, each task evaluates them all on its partition with NumPy, and Spark sums the counts.
    """
    columns = numeric_df.columns
    if len(columns) < 3:
        return []
    formulas = list(product(combinations(range(len(columns)), 2), _OPERATIONS))

    def count_matches(batches):
        row_counts, match_counts = np.zeros((2, len(formulas), len(columns)), np.int64)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                float,
            )
            for formula_idx, ((left, right), op) in enumerate(formulas):
                errors = np.abs(_OPERATIONS[op](values[left], values[right]) - values)
                errors[[left, right]] = np.nan
                row_counts[formula_idx] += (~np.isnan(errors)).sum(axis=1)
                match_counts[formula_idx] += (errors <= TOLERANCE).sum(axis=1)
        indices = row_counts.nonzero()
        yield pa.record_batch(
            [*indices, row_counts[indices], match_counts[indices]],
            ["formula", "result", "rows", "holding"],
        )

    counts_df = numeric_df.mapInArrow(
        count_matches, "formula long, result long, rows long, holding long"
    )
    support_df = counts_df.groupBy("formula", "result").agg(
        (F.sum("holding") / F.sum("rows")).alias("support")
    )
    relations = []
    for formula_idx, result_idx, support in sorted(
        support_df.filter(col("support") >= min_support).collect()
    ):
        (left, right), op = formulas[formula_idx]
        relations.append(
            (support, Relation(columns[left], op, columns[right], columns[result_idx]))
        )
    return relations
