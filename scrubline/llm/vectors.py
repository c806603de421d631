"""Tiled top-k vector search: each (query block, vector shard) pair is searched independently."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from scrubline.llm.rows import deduplicate_by_id

TILE_ROWS = 2**14
_RUN_BITS = 7


class Vectors(NamedTuple):
    """A batch of vectors sorted by ascending id, with one row of ``values`` per id."""

    ids: np.ndarray
    values: np.ndarray


class TopKRanking:
    """Tracks the ``k`` highest scores for one query, breaking ties by smaller id. The query's own id is excluded."""

    def __init__(self, query_id: int, k: int):
        self.query_id, self._k = query_id, k
        self.ids = self.scores = np.zeros(0, np.int64)

    @property
    def bar(self) -> float:
        """The minimum score a candidate needs to be considered for the top k."""
        return self.scores[-1] if len(self.scores) == self._k else -np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = (scores >= self.bar) & (ids != self.query_id)
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores = ids[top_k], scores[top_k]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) rows with a non-null id and only finite components, keeping the greatest per id."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda value: F.abs(value) < float("inf")
    )
    return deduplicate_by_id(vectors.filter(is_valid), "vec_id", "embedding")


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[Vectors, Vectors], list[TopKRanking]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search(block, shard)`` on each tile and merge the rankings into (query_id, rank, vec_id, score).

    A tile holds about ``TILE_ROWS`` rows from each side and returns ``k`` rows per query. Both sides are
    hash-partitioned by id, so duplicate vectors cause no skew. Vectors are sharded in runs of 128 consecutive
    ids, which keeps the bounds tight for blocks of adjacent ids. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = vectors.count() // TILE_ROWS + 1
    num_blocks = (
        max(
            queries.count() // TILE_ROWS,
            2 * vectors.sparkSession.sparkContext.defaultParallelism // num_shards,
        )
        + 1
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
        run_bits: int = 0,
    ):
        return df.select(
            col("vec_id").alias("id"),
            col("embedding").alias("values"),
            pmod(xxhash64(shiftright("vec_id", run_bits)), num_buckets)
            .cast("int")
            .alias(bucket_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        dim = max(
            pc.max(pc.list_value_length(table["values"])).as_py() or 1
            for table in (block, shard)
        )
        rankings = (
            search(_to_padded_vectors(block, dim), _to_padded_vectors(shard, dim))
            if len(block) and len(shard)
            else []
        )
        rows = [
            {"query_id": ranking.query_id, "vec_id": vec_id, "score": score}
            for ranking in rankings
            for vec_id, score in zip(
                ranking.ids.tolist(), ranking.scores.tolist(), strict=True
            )
        ]
        return pa.Table.from_pylist(
            rows,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": arrow_type}),
        )

    arrow_type = {"long": "int64", "double": "float64"}[score_type]
    vector_shards = group_by_tile(
        vectors, "shard", num_shards, "block", num_blocks, _RUN_BITS
    )
    tiles = group_by_tile(queries, "block", num_blocks, "shard", num_shards).cogroup(
        vector_shards
    )
    candidates = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_vectors(table: pa.Table, dim: int) -> Vectors:
    table = table.sort_by("id")
    values = np.zeros((len(table), dim))
    has_value = (
        np.arange(dim) < pc.list_value_length(table["values"]).to_numpy()[:, None]
    )
    values[has_value] = pc.list_flatten(table["values"]).to_numpy()
    return Vectors(table["id"].to_numpy(), values)
