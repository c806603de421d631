"""Deterministic stratified sampling with an exact sample size per group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, sqrt, xxhash64

from scrubline.operators.joins import with_group_aggregates
from scrubline.operators.ordering import number_within


def stratified_sample(
    df: DataFrame, by: str, row_id: str, size_fn: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Sample ``size_fn(group_size)`` rows uniformly from each group and add a ``group_size`` column.

    Each row gets a pseudorandom score from its id and the seed, and the lowest scores in each group
    are selected. Only rows below a score cutoff are sorted. The cutoff oversamples enough that the
    probability of a group having too few candidates is below exp(-50).
    """
    with_sizes = with_group_aggregates(df, [by], group_size=count("*"))
    sample_size = size_fn(col("group_size"))
    scored = with_sizes.withColumn(
        "_ticket", xxhash64(row_id, lit(seed)) / 2.0**64 + 0.5
    )
    candidates = scored.filter(
        col("_ticket") * col("group_size") <= sample_size + 10 * sqrt(sample_size) + 100
    )
    ranked = number_within(candidates, [by], ["_ticket", row_id], "_rank")
    return ranked.filter(col("_rank") <= sample_size).drop("_ticket", "_rank")
