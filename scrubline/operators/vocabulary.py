"""Controlled vocabularies defined by a mapping table.

The table has the columns ``mapping_id``, ``field_name``, ``from_label`` and ``to_label``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by

from scrubline.functions.text import fold
from scrubline.operators.joins import Lookup


def get_active_mappings(mappings_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``to_label`` of the latest complete mapping for each field and normalized ``label``."""
    complete_df = mappings_df.filter(col("field_name").isin(*fields)).dropna(
        subset=["from_label", "to_label"]
    )
    by_label = complete_df.groupBy("field_name", fold("from_label").alias("label"))
    return by_label.agg(max_by("to_label", "mapping_id").alias("to_label"))


def map_labels(
    df: DataFrame, mappings_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Map the labels in ``fields`` without following chained mappings, and count each row's ``mapped_cells``."""
    mapping_lookup = Lookup(
        get_active_mappings(mappings_df, fields).withColumnRenamed("to_label", "_to"),
        ["field_name", "label"],
    )
    df = df.withColumn("mapped_cells", lit(0))
    for field in fields:
        joined_df = mapping_lookup.join(df, on=[lit(field), fold(field)])
        mapped_count = col("mapped_cells") + col("_to").isNotNull().cast("int")
        df = joined_df.withColumns(
            {field: coalesce("_to", field), "mapped_cells": mapped_count}
        ).drop("_to")
    return df
