"""Fuzzy string matching using equi-joins instead of all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from scrubline.operators.joins import Lookup

_DIGEST_LENGTH = 64


def single_edit_links(df: DataFrame, by: Sequence[str], text_col: str) -> DataFrame:
    """Return edges ``(text_col, near)`` that connect all distinct texts one edit apart within ``by``.

    Each text gets two blocking keys per position: the position paired with the full text, and with the
    text minus the character there. Texts share a key if and only if they are one insertion, deletion or
    substitution apart, so pairs need no verification. Each text links only to the smallest text in its
    block, and block size is bounded by the size of the alphabet.
    """
    text = col(text_col)
    position = col("_position")
    positions = df.select(
        *by,
        text_col,
        explode(sequence(lit(1), F.length(text_col) + 1)).alias("_position")
    )
    deletion_variant = concat(left(text, position - 1), substr(text, position + 1))
    variants = positions.withColumn("_rest", explode(array(text, deletion_variant)))
    variant_key = when(F.length("_rest") < _DIGEST_LENGTH, col("_rest")).otherwise(
        sha2("_rest", 256)
    )
    first_in_block = F.min(text_col).over(
        Window.partitionBy(*by, "_position", variant_key)
    )
    return variants.select(*by, text_col, first_in_block.alias("near")).filter(
        text != col("near")
    )


def with_nearest_match(
    df: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Add the closest vocabulary match to distinct rows, as ``suggestion`` and ``distance``.

    Both are null if there is no match within ``max_distance`` edits; ties go to the smallest text. Each
    vocabulary entry is split into ``max_distance + 1`` segments, so any match must contain one segment
    unchanged near its original position. Levenshtein distance is computed only for those candidates.
    """
    num_segments = max_distance + 1
    length = col("_length")
    segment = col("_piece")
    start = floor(length * segment / num_segments).cast("int")
    width = floor(length * (segment + 1) / num_segments).cast("int") - start

    def explode_range(low: int, high: int) -> Column:
        return explode(sequence(lit(low), lit(high)))

    join_keys = [*by, "_length", "_piece", "_content"]
    index = vocabulary.select(
        *by,
        text_col,
        F.length(text_col).alias("_length"),
        explode_range(0, max_distance).alias("_piece")
    )
    index = index.withColumn("_content", substr(text_col, start + 1, width))
    segment_lookup = Lookup(
        index.select(*join_keys, col(text_col).alias("_known")).distinct(), join_keys
    )

    # Edits before a segment shift its position; edits after it account for the remaining length difference.
    shift = col("_shift")
    length_diff = col("_growth")
    probes = (
        df.withColumn("_growth", explode_range(-max_distance, max_distance))
        .withColumn("_shift", explode_range(-max_distance, max_distance))
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= max_distance)
        .withColumn("_piece", explode_range(0, max_distance))
        .withColumn("_length", F.length(text_col) - length_diff)
        .withColumn(
            "_content", substr(text_col, greatest(start + shift, lit(0)) + 1, width)
        )
    )
    distance = levenshtein(text_col, "_known")
    candidate = when(
        distance <= max_distance,
        struct(distance.alias("distance"), col("_known").alias("text")),
    )
    best_matches = (
        segment_lookup.join(probes)
        .groupBy(*df.columns)
        .agg(F.min(candidate).alias("_best"))
    )
    return best_matches.select(
        *df.columns, col("_best.text").alias("suggestion"), "_best.distance"
    )
