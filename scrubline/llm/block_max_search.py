"""Exact maximum inner product search over integer vectors using block-max pruning (Mallia et al., 2024).

Each dimension is treated as a term. Vectors are stored in blocks of consecutive ids, with each term's maximum
and minimum impact per block. These give an upper bound on each block's score for a query. Blocks are scored in
descending order of their bounds, and the search stops at the first bound below the k-th best score.
"""

import numpy as np
from pyspark.sql import DataFrame

from scrubline.llm.vectors import (
    TopKRanking,
    Vectors,
    filter_valid_vectors,
    search_in_tiles,
)

_MAX_SCORE = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 16,
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors for each query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. Each component x
    is quantized to floor(``scale`` * x). The score is the inner product of these integers, clipped to
    +/-(2**63 - 1) on overflow. Ties are broken by the smaller id. If there are fewer than ``k`` candidates,
    all are returned. Pruning is most effective when vectors are sparse or adjacent ids have similar vectors.

    Rows with a null id, a null vector, or a null or non-finite component are excluded; zero and empty
    vectors are included. Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded, other columns are ignored, and an empty input produces no rows.
    """

    def search(batch: Vectors, shard: Vectors) -> list[TopKRanking]:
        weights, impacts = _as_integers(
            np.floor(batch.values * scale), np.floor(shard.values * scale)
        )
        index = BlockIndex(shard.ids, impacts, block_rows)
        return [
            index.search(query, TopKRanking(qid, k))
            for qid, query in zip(batch.ids.tolist(), weights, strict=True)
        ]

    return search_in_tiles(
        filter_valid_vectors(queries), filter_valid_vectors(vectors), search, k, "long"
    )


class BlockIndex:
    """Forward index of a shard in blocks of consecutive ids, with each term's min and max impact per block."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, block_rows: int):
        self._ids = ids
        self._impacts = impacts
        self._within_block = np.arange(block_rows)
        self._firsts = np.arange(0, len(ids), block_rows)
        self._maxima = np.maximum.reduceat(impacts, self._firsts)
        self._minima = np.minimum.reduceat(impacts, self._firsts)

    def search(self, query: np.ndarray, ranking: TopKRanking) -> TopKRanking:
        """Score all blocks that could change the ranking. A bound equal to the top-k threshold may still win a tie."""
        # For a negative weight, the upper bound comes from the minimum impact.
        upper_bounds = _clip_to_int64(
            self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(query, 0)
        )
        pending_blocks = np.argsort(-upper_bounds)
        batch_size = 1
        while len(pending_blocks):
            rows = (
                self._firsts[pending_blocks[:batch_size], None] + self._within_block
            ).ravel()
            rows = rows[rows < len(self._ids)]
            ranking.offer(self._ids[rows], _clip_to_int64(self._impacts[rows] @ query))
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            pending_blocks = pending_blocks[upper_bounds[pending_blocks] >= ranking.bar]
        return ranking


def _as_integers(
    weights: np.ndarray, impacts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert to int64 if no sum can overflow, otherwise to arbitrary-precision Python integers."""
    if (np.abs(weights).sum(axis=1).max() + 1) * (np.abs(impacts).max() + 1) < 2.0**62:
        return weights.astype(np.int64), impacts.astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(np.nan_to_num(weights)), to_python_int(np.nan_to_num(impacts))


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores
        if scores.dtype == np.int64
        else scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    )
