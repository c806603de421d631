"""Iterative sigma clipping: remove outliers until none remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_pop

from scrubline.operators.joins import Lookup, lookup_join
from scrubline.sources.scratch import materialize

VALUES_PER_TASK = 100_000


def sigma_clip(
    df: DataFrame, by: str, value: str, sigma: float = 3.0, tolerance: float = 1e-6
) -> DataFrame:
    """Iteratively remove outliers from each group of the string column ``by``.

    An outlier is more than ``sigma`` population standard deviations plus ``tolerance`` from the mean
    of the remaining values. Returns the input count (``values``), the retained count (``kept``), the
    number of ``passes`` that removed outliers, and the ``mean``, ``lowest`` and ``highest`` retained value.

    Low-cardinality groups are clipped in a single task from their value counts. All other groups
    take one distributed aggregation per pass.
    """
    values = df.filter(col(value).isNotNull()).select(
        col(by).alias("label"), col(value).alias("value")
    )
    value_counts = materialize(
        values.groupBy("label", "value").agg(count("*").alias("copies"))
    )
    large_labels = (
        value_counts.groupBy("label")
        .count()
        .filter(col("count") > VALUES_PER_TASK)
        .select("label")
    )
    if large_labels.isEmpty():
        return _clip_counts(value_counts, sigma, tolerance).withColumnRenamed(
            "label", by
        )
    large_groups = Lookup(large_labels, ["label"])
    small_group_stats = _clip_counts(
        large_groups.join(value_counts, how="left_anti"), sigma, tolerance
    )
    large_group_stats = _clip_in_passes(
        materialize(large_groups.join(values, how="left_semi")), sigma, tolerance
    )
    return small_group_stats.unionByName(large_group_stats).withColumnRenamed(
        "label", by
    )


def _clip_counts(value_counts: DataFrame, sigma: float, tolerance: float) -> DataFrame:
    def clip_group(group):
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        weights = group["copies"].to_numpy()
        total, passes = weights.sum(), 0
        while True:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_inlier = np.abs(values - mean) <= sigma * stddev + tolerance
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
            passes = passes + 1
        counts = {
            "values": [total],
            "kept": [weights.sum()],
            "passes": pa.array([passes], pa.int32()),
        }
        stats = {"mean": [mean], "lowest": [values[0]], "highest": [values[-1]]}
        return pa.table({"label": group["label"][:1], **counts, **stats})

    schema = "label string, values long, kept long, passes int, mean double, lowest double, highest double"
    return value_counts.groupBy("label").applyInArrow(clip_group, schema)


def _clip_in_passes(values: DataFrame, sigma: float, tolerance: float) -> DataFrame:
    """Clip with one aggregation per pass. Retained values form an interval, so only its bounds carry over."""
    value = col("value")
    mean = col("mean")
    max_deviation = col("reach")
    aggregates = [
        count("*").alias("kept"),
        avg(value).alias("mean"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (sigma * stddev_pop(value) + tolerance).alias("reach"),
    ]
    has_outliers = (
        greatest(F.abs(col("lowest") - mean), F.abs(col("highest") - mean))
        > max_deviation
    )
    stats = values.groupBy("label").agg(
        count("*").alias("values"), lit(0).alias("passes"), *aggregates
    )
    while not (stats := materialize(stats)).filter(has_outliers).isEmpty():
        with_bounds = lookup_join(
            values, stats.filter(has_outliers), ["label"], "inner"
        )
        inliers = with_bounds.filter(
            value.between(col("lowest"), col("highest"))
            & (F.abs(value - mean) <= max_deviation)
        )
        updated_stats = inliers.groupBy(
            "label", "values", (col("passes") + 1).alias("passes")
        ).agg(*aggregates)
        stats = stats.filter(~has_outliers).unionByName(updated_stats)
    return stats.drop("reach")
