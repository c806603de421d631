"""Approximate maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Vectors are sorted along one-dimensional random projections. A window is centred on the query's position
in each sorted array, and only vectors that fall in enough windows are scored. Widening the windows
("virtual rehashing") increases the search radius without building another index.

Inner product search is reduced to distance search by partitioning a shard into rings of similar norm and
mapping each onto the unit sphere (Huang et al., 2018). Rings are searched in descending order of norm and
pruned once they cannot improve the top k.
"""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from scrubline.llm.vectors import (
    TopKRanking,
    Vectors,
    filter_valid_vectors,
    search_in_tiles,
)

_RING_ROWS = 4096
_RING_NORM_RATIO = 0.9
_INITIAL_RADIUS = 0.25
_WINDOW_PER_RADIUS = 1.5
_ROUNDING_TOLERANCE = 1e-9


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    projections: int = 128,
    recall: float = 0.97,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. Each true
    neighbour is found with a probability of roughly ``recall`` or higher; more ``projections`` mean fewer
    candidates to score. Scores are exact in double precision, and ties are broken by the smaller id.
    If there are fewer than ``k`` candidates, all are returned.

    Rows are excluded if the id is null, or if the vector is null, empty or zero or has a null or
    non-finite component. Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded, other columns are ignored, and an empty input produces no rows.
    """
    collision_prob = 2 * NormalDist().cdf(_WINDOW_PER_RADIUS) - 1
    stddev = (projections * collision_prob * (1 - collision_prob)) ** 0.5
    threshold = int(
        projections * collision_prob - NormalDist().inv_cdf(recall) * stddev
    )

    def search(batch: Vectors, shard: Vectors) -> list[TopKRanking]:
        directions = np.random.default_rng(seed).standard_normal(
            (1 + shard.values.shape[1], projections)
        )
        return _search(batch, shard, k, directions, threshold)

    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_dfs = [
        filter_valid_vectors(df).filter(is_nonzero) for df in (queries, vectors)
    ]
    return search_in_tiles(*valid_dfs, search, k, "double")


class _SortedProjections:
    """Sorted projections of one ring along each direction, with each vector's rank in them."""

    def __init__(self, unit_vectors: np.ndarray, directions: np.ndarray):
        projected = directions.T @ unit_vectors.T
        self._sorted = np.sort(projected, axis=1)
        self._places = projected.argsort(axis=1).argsort(axis=1).astype(np.uint16)

    def collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the collision counts for each query: how many of its windows contain each vector."""
        half_widths = radii * _WINDOW_PER_RADIUS
        projections = list(zip(self._sorted, centres.T, strict=True))
        starts = np.array(
            [array.searchsorted(centre - half_widths) for array, centre in projections],
            np.uint16,
        )
        ends = np.array(
            [
                array.searchsorted(centre + half_widths, "right")
                for array, centre in projections
            ],
            np.uint16,
        )
        count_dtype = np.min_scalar_type(len(projections))
        for start, end in zip(starts.T, ends.T, strict=True):
            # Ranks before the window start wrap around to large uint16 values, so one comparison checks both bounds.
            in_window = self._places - start[:, None] < (end - start)[:, None]
            yield in_window.view(np.uint8).sum(axis=0, dtype=count_dtype)


def _partition_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    remaining = np.argsort(-norms, kind="stable")
    while len(remaining):
        size = np.count_nonzero(
            norms[remaining[:_RING_ROWS]] >= _RING_NORM_RATIO * norms[remaining[0]]
        )
        yield remaining[:size]
        remaining = remaining[size:]


def _search(
    batch: Vectors, shard: Vectors, k: int, directions: np.ndarray, threshold: int
) -> list[TopKRanking]:
    rankings = [TopKRanking(query_id, k) for query_id in batch.ids.tolist()]
    query_norms, norms = (
        np.hypot.reduce(vectors.values, axis=1, initial=0) for vectors in (batch, shard)
    )
    centres = batch.values / query_norms[:, None] @ directions[1:]
    radii = np.full(len(rankings), _INITIAL_RADIUS)

    def compute_max_radii(ring_norm: float) -> np.ndarray:
        """Return the maximum distance at which a vector in the ring can enter each query's top k, or 0 if none can."""
        cosines = (
            np.array([ranking.bar for ranking in rankings]) / query_norms / ring_norm
        )
        return np.sqrt(np.maximum(2 - 2 * cosines + _ROUNDING_TOLERANCE, 0))

    for ring in _partition_by_norm(norms):
        ids, values, ring_norm = shard.ids[ring], shard.values[ring], norms[ring[0]]
        unit_vectors = np.column_stack(
            [np.sqrt(1 - (norms[ring] / ring_norm) ** 2), values / ring_norm]
        )
        index = _SortedProjections(unit_vectors, directions)
        unscored = np.ones((len(rankings), len(ring)), bool)
        max_radii = compute_max_radii(ring_norm)
        active = np.flatnonzero(max_radii > 0)
        while len(active):
            search_radii = np.minimum(radii, max_radii)[active]
            for query_idx, collisions in zip(
                active, index.collisions(centres[active], search_radii), strict=True
            ):
                candidates = np.flatnonzero(
                    (collisions >= threshold) & unscored[query_idx]
                )
                unscored[query_idx, candidates] = False
                rankings[query_idx].offer(
                    ids[candidates],
                    (values[candidates] * batch.values[query_idx]).sum(axis=1),
                )
            max_radii = compute_max_radii(ring_norm)
            active = active[
                (max_radii[active] > search_radii) & unscored[active].any(axis=1)
            ]
            radii[active] *= 2
    return rankings
