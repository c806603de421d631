"""Column profiling: cell counts per data quality class and summary statistics for valid cells."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit, when

from scrubline.functions.choices import first_match
from scrubline.functions.hashing import is_long, hash_if_long
from scrubline.functions.text import fold
from scrubline.operators.cells import cells
from scrubline.operators.joins import Lookup
from scrubline.sources.scratch import materialize


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    classes: Mapping[str, Column],
    top_values: bool = False,
) -> DataFrame:
    """Return one profile row per text column, even if the table is empty.

    ``classes`` are conditions on ``column_name`` and the normalized value ``folded``. Each cell is counted
    under its first matching class as ``<class>_cells``, or otherwise in ``good_cells``. Valid cells are
    summarized by ``distinct_good``, ``min_length``, ``max_length``, ``mean_length`` and ``top_count``. Long
    values are grouped by hash, so adding ``top_value`` when ``top_values`` is set requires a second pass.
    """
    length = F.length("cell")
    normalized = col("folded")
    cell_class = first_match(classes.items(), "good")
    keyed_cells = (
        cells(df, columns)
        .withColumn("folded", fold("cell"))
        .withColumn("key", hash_if_long(normalized))
    )
    value_stats = keyed_cells.groupBy(
        "column_name", "key", when(is_long(normalized), cell_class).alias("class")
    ).agg(
        count("*").alias("cells"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.sum(length).alias("characters"),
    )
    # Short values are their own key, so they are classified after aggregation, once per distinct value.
    value_stats = value_stats.withColumn("folded", col("key")).withColumn(
        "class", coalesce("class", cell_class)
    )
    value_stats = materialize(value_stats.drop("folded")) if top_values else value_stats
    all_columns = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    classified = value_stats.unionByName(all_columns, allowMissingColumns=True)

    def count_cells(name: str) -> Column:
        return F.sum(when(col("class") == name, col("cells")).otherwise(0)).alias(
            f"{name}_cells"
        )

    def when_valid(name: str) -> Column:
        return when(col("class") == "good", col(name))

    profile = classified.groupBy("column_name").agg(
        *[count_cells(name) for name in [*classes, "good"]],
        count(when_valid("key")).alias("distinct_good"),
        F.min(when_valid("shortest")).alias("min_length"),
        F.max(when_valid("longest")).alias("max_length"),
        (F.sum(when_valid("characters")) / F.sum(when_valid("cells"))).alias(
            "mean_length"
        ),
        F.max(when_valid("cells")).alias("top_count"),
    )
    if not top_values:
        return profile
    top_counts = broadcast(
        profile.select("column_name", col("top_count").alias("cells"))
    )
    modes = value_stats.filter(col("class") == "good").join(
        top_counts, ["column_name", "cells"]
    )
    mode_keys = Lookup(
        modes.select("column_name", "key", "cells"),
        ["column_name", "key"],
        uses="cells",
    )
    min_modes = (
        mode_keys.join(keyed_cells, how="left_semi")
        .groupBy("column_name")
        .agg(F.min(normalized).alias("top_value"))
    )
    return profile.join(min_modes, "column_name", "left").select(
        *profile.columns[:-1], "top_value", "top_count"
    )
