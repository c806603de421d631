"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each node is split at the exact weighted median of its widest dimension, so each shard covers a narrow
range of metadata values and readers filtering by language or source can skip most shards. All nodes at
a level are split with a single range sort; the tree is never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    crc32,
    element_at,
    length,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from scrubline.llm.rows import (
    wrap_rows,
    text_or_empty,
    deterministic_uniform,
    unwrap_rows,
)
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.operators.ordering import number_within, with_running_total
from scrubline.sources.scratch import materialize
from scrubline.sources.writers import write_table

# Duplicates of a text are co-located unless their total size exceeds this fraction of a shard.
_MAX_BUNDLE_FRACTION = 0.005


def shard_manifest(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot`` within it.

    ``size`` is the text's UTF-8 byte length plus 1. Leaves are split until they hold about
    ``target_bytes``, or until there are exactly ``shards``. Numeric ``dimensions`` are normalized by their
    range, and others are treated as categorical. Identical texts are assigned by the metadata of their
    first row and are co-located unless their total size would skew the shards.

    Null text is treated as empty, null or non-finite numbers as 0, and a null category as a distinct value.
    Ties are broken by hashes of text and id. Every row gets its own slot, but rows with the same id and
    text share a shard. Some shards are empty if there are too few rows. Other columns are ignored.
    """
    features = materialize(_with_sharding_features(documents, dimensions).drop("row"))
    assigned = _ShardIndex(features, len(dimensions), target_bytes, shards).place(
        features
    )
    manifest = assigned.select("doc_id", "size", "text_crc32", "shard")
    numbered = number_within(
        manifest, ["shard"], ["doc_id", "text_crc32", "size"], "slot"
    )
    return numbered.withColumn("slot", col("slot") - 1)


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Write and return a table partitioned by shard, using the same assignment as :func:`shard_manifest`.

    An existing ``shard`` column is replaced; all other columns are preserved.
    """
    features = _with_sharding_features(documents, dimensions)
    assigned = _ShardIndex(
        materialize(features.drop("row")), len(dimensions), target_bytes, shards
    ).place(features)
    return write_table(
        unwrap_rows(assigned, shard=col("shard")).hint("rebalance", "shard"),
        path,
        partition_by=["shard"],
    )


def _with_sharding_features(
    documents: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    if not dimensions:
        raise ValueError("sharding needs at least one dimension")

    def to_coordinate(name: str) -> Column:
        if not isinstance(documents.select(name).schema[0].dataType, NumericType):
            return deterministic_uniform(name)
        value = col(name).cast("double")
        return when(F.abs(value) < float("inf"), value).otherwise(0.0)

    content = text_or_empty().cast("binary")
    return wrap_rows(
        documents,
        doc_id=col("doc_id"),
        size=length(content).cast("long") + 1,
        text_crc32=crc32(content),
        text_hash=xxhash64(content),
        point=array(*map(to_coordinate, dimensions)),
    )


class _ShardIndex:
    """Map bundles to shards. A bundle groups rows with identical text; oversized groups are split by id."""

    def __init__(
        self,
        features: DataFrame,
        dimensions: int,
        target_bytes: int,
        shards: int | None,
    ):
        if target_bytes < 1 or shards is not None and shards < 1:
            raise ValueError("target_bytes and shards must be positive")
        total_bytes, *widths = features.agg(
            F.sum("size"), *map(_axis_range, range(dimensions))
        ).first()
        shards = shards or -(-(total_bytes or 1) // target_bytes)
        text_sizes = features.groupBy("text_hash").agg(
            F.sum("size").alias("text_bytes")
        )
        self._heavy = Lookup(
            text_sizes.filter(
                col("text_bytes") > _MAX_BUNDLE_FRACTION * (total_bytes or 0) / shards
            ),
            ["text_hash"],
        )
        first_point = F.min(struct("doc_id", "point"))["point"].alias("point")
        bundles = (
            self._bundled(features)
            .groupBy("bundle")
            .agg(F.sum("size").alias("weight"), first_point)
        )
        nodes = bundles.withColumns({"shard": lit(0), "leaves": lit(shards)})
        for _ in range((shards - 1).bit_length()):
            nodes = _split_nodes(materialize(nodes), widths)
        self._shards = Lookup(nodes.select("bundle", "shard"), ["bundle"])

    def place(self, features: DataFrame) -> DataFrame:
        return self._shards.join(self._bundled(features))

    def _bundled(self, features: DataFrame) -> DataFrame:
        salt = when(col("text_bytes").isNotNull(), col("doc_id"))
        return self._heavy.join(features).withColumn(
            "bundle", xxhash64("text_hash", salt)
        )


def _axis_range(axis: int) -> Column:
    return F.max(col("point")[axis]) - F.min(col("point")[axis])


def _split_nodes(nodes: DataFrame, root_widths: Sequence[float | None]) -> DataFrame:
    """Assign each bundle to a child node. Nodes are identified by their first ``shard`` and number of ``leaves``."""
    widths = array(
        *[_axis_range(axis) / (width or 1.0) for axis, width in enumerate(root_widths)]
    )
    split_axes = nodes.groupBy("shard").agg(
        array_position(widths, array_max(widths)).cast("int").alias("axis")
    )
    with_positions = lookup_join(nodes, split_axes, ["shard"]).withColumn(
        "position", element_at("point", col("axis"))
    )
    with_totals = with_running_total(
        with_positions,
        ["position", "bundle"],
        col("weight"),
        "so_far",
        ["shard"],
        total="total",
    )
    left_leaves = shiftright(col("leaves") + 1, 1)
    is_left = (col("so_far") - col("weight") / 2) / col("total") <= left_leaves / col(
        "leaves"
    )
    return with_totals.select(
        "bundle",
        "weight",
        "point",
        when(is_left, col("shard"))
        .otherwise(col("shard") + left_leaves)
        .alias("shard"),
        when(is_left, left_leaves)
        .otherwise(col("leaves") - left_leaves)
        .alias("leaves"),
    )
