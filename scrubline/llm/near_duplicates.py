"""Cluster near-duplicate documents using MinHash candidate generation and exact Jaccard verification.

Candidates are verified in tiles of bounded size, and each tile emits at most one edge per document
instead of all matching pairs. A linear-cost first pass clusters most near duplicates. A second pass
finds the remaining edges: in candidate groups that still span several clusters, each set outside the
largest cluster is compared with every other set that exact overlap bounds do not rule out.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scrubline.llm import minhash
from scrubline.llm.rows import (
    wrap_rows,
    deduplicate_by_id,
    text_or_empty,
    unwrap_rows,
    use_small_batches,
)
from scrubline.operators.graphs import connected_components
from scrubline.operators.joins import Lookup, lookup_join, with_group_aggregates
from scrubline.sources.scratch import materialize

# A tile holds at most two blocks. Each set adds a fixed overhead, which also bounds the number of sets per block.
BLOCK_SHINGLES = 2**18
_SET_OVERHEAD = 256
_COLUMNS_PER_PRODUCT = 2048


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` (the minimum id in the cluster) and ``kept`` per document.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Two documents are linked if the Jaccard
    similarity of their word n-gram sets (n = ``shingle_words``) is at least ``similarity``. The false
    negative rate is bounded by ``miss_chance`` at that threshold and is much lower for more similar pairs.

    Null or blank texts have no shingles and match nothing. Rows are deduplicated by id, keeping the text
    that sorts last. Rows with a null id match nothing, have a null component and are kept. Other columns
    are ignored. Empty input gives empty output.
    """
    return _cluster_documents(
        deduplicate_by_id(documents, "doc_id", "text"),
        shingle_words,
        similarity,
        miss_chance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Return the one row per cluster that :func:`near_duplicate_classes` marks as kept, with all input columns."""
    deduped = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = (
        _cluster_documents(deduped, shingle_words, similarity, miss_chance)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return unwrap_rows(
        lookup_join(
            wrap_rows(deduped, doc_id=col("doc_id")),
            duplicates,
            ["doc_id"],
            "left_anti",
        )
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, similarity: float, miss_chance: float
) -> DataFrame:
    if not (0 < similarity <= 1 and 0 < miss_chance < 1 and shingle_words > 0):
        raise ValueError(
            "similarity and miss_chance must lie between 0 and 1, and shingle_words must be positive"
        )
    use_small_batches(documents)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select(
        col("doc_id").cast("long").alias("id"),
        text_or_empty().cast("binary").alias("content"),
    )
    sketch = minhash.compute_sketches(
        col("content"), shingle_words, minhash.half_keys_needed(similarity, miss_chance)
    )
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )

    # Deduplicate identical shingle sets by digest, so only the lowest id of each enters the candidate search.
    by_digest = sketches.filter(col("id").isNotNull() & (col("size") > 0)).groupBy(
        "digest", "size"
    )
    aggregates = (
        F.min("id").alias("id"),
        first("half_keys").alias("half_keys"),
        count("*").alias("copies"),
    )
    representatives = materialize(by_digest.agg(*aggregates))
    members = materialize(minhash.find_candidate_groups(representatives))
    candidates = lookup_join(
        texts, members.select("id").distinct(), ["id"], "left_semi"
    )
    sets = materialize(
        candidates.select(
            "id", minhash.shingle_sets(col("content"), shingle_words).alias("shingles")
        )
    )

    clusters = connected_components(
        _verified_links(_assign_initial_tiles(members), sets, threshold)
    )
    new_edges = materialize(
        _verified_links(
            _assign_remaining_tiles(members, clusters, sets, threshold), sets, threshold
        )
    )
    if not new_edges.isEmpty():
        clusters = connected_components(clusters.union(new_edges))

    # Exact duplicates get their cluster through Lookup, which splits skewed keys. Joins to clusters use unique ids.
    clusters = clusters.toDF("id", "component")
    duplicated = representatives.filter(col("copies") > 1).join(clusters, "id", "left")
    digest_lookup = Lookup(
        duplicated.select("digest", coalesce("component", "id").alias("shared")),
        ["digest"],
    )
    labeled = digest_lookup.join(sketches, where=col("id").isNotNull()).join(
        clusters, "id", "left"
    )
    component = coalesce("shared", "component", "id")
    result = labeled.select("id", "size", component, col("id").eqNullSafe(component))
    return result.toDF("doc_id", "n_shingles", "component_id", "kept")


def _block_count(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the group members that satisfy ``condition``."""
    total_size = F.sum(when(condition, col("size") + _SET_OVERHEAD))
    return least(count_if(condition), ceil(total_size / BLOCK_SHINGLES))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to first-pass tiles in the group with its lowest leader id.

    Leaders also stay in their own group. In large groups, each set is hashed to up to two tiles so that
    the tiles overlap and clusters can connect across them.
    """
    is_leader = col("id") == col("leader")
    assignments = members.groupBy("id", "size", is_leader.alias("leads")).agg(
        F.min("leader").alias("leader")
    )
    with_counts = with_group_aggregates(
        assignments, ["leader"], blocks=_block_count(lit(True))
    )
    tiles = array_distinct(
        array(pmod(F.hash("id"), "blocks"), pmod(xxhash64("id"), "blocks"))
    )
    return with_counts.select("id", "leader", explode(tiles).alias("tile"))


def _assign_remaining_tiles(
    members: DataFrame, clusters: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each block of ``stray`` sets (those outside the group's largest cluster) with the group's other blocks."""
    is_stray = col("stray")
    block = col("block")
    other_block = col("other")
    stray_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    candidates = _prune_by_overlap_bound(
        materialize(_find_unresolved_members(members, clusters)), sets, threshold
    )
    with_counts = with_group_aggregates(
        candidates,
        ["leader"],
        stray_blocks=_block_count(is_stray),
        main_blocks=_block_count(~is_stray),
    )
    num_blocks = stray_blocks + main_blocks
    id_hash = F.hash("id")
    block_id = when(is_stray, pmod(id_hash, stray_blocks)).otherwise(
        stray_blocks + pmod(id_hash, main_blocks)
    )
    return (
        with_counts.filter(stray_blocks > 0)
        .withColumn("block", block_id)
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(is_stray, num_blocks).otherwise(stray_blocks) - 1)
            ),
        )
        .filter((other_block != block) | (num_blocks == 1))
        .select(
            "id",
            "leader",
            (
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
        )
    )


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of groups that span several clusters, flagging those outside the largest as ``stray``."""
    labeled = members.join(clusters.toDF("id", "component"), "id", "left")
    labeled = labeled.withColumn("component", coalesce("component", "id"))
    largest_cluster = F.max(struct("count", "component"))["component"].alias("largest")
    cluster_sizes = labeled.groupBy("leader", "component").count()
    groups = cluster_sizes.groupBy("leader").agg(
        largest_cluster, count("*").alias("classes")
    )
    unresolved = lookup_join(
        labeled, groups.filter(col("classes") > 1), ["leader"], "inner"
    )
    return unresolved.select(
        "leader", "id", "size", (col("component") != col("largest")).alias("stray")
    )


def _prune_by_overlap_bound(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter out members that provably have no additional matches.

    A shingle unique to one member cannot be in any intersection. This bounds the set's overlap with any
    other set, and therefore its ``reach``: the size of the largest set it could match. The filter removes
    heavily edited copies and documents that share only boilerplate.
    """
    shingles = sets.join(members, "id", "left_semi").select(
        "id", explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), count("*").alias("owners")
    )
    unique_counts = (
        doc_freqs.filter(col("owners") == 1)
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    size = col("size")
    numer = threshold.numerator
    denom = threshold.denominator
    max_overlap = size - coalesce("private", lit(0))
    candidates = members.join(unique_counts, "id", "left").filter(
        max_overlap * denom >= size * numer
    )
    with_reach = materialize(
        candidates.withColumn(
            "reach", floor(max_overlap * (denom + numer) / numer) - size
        )
    )
    bounds = {
        "smallest": F.min(size),
        "stray_reach": F.max(when(col("stray"), col("reach"))),
    }
    can_match = when(col("stray"), col("reach") >= col("smallest")).otherwise(
        size <= col("stray_reach")
    )
    return (
        with_group_aggregates(with_reach, ["leader"], **bounds)
        .filter(can_match)
        .select(*members.columns)
    )


def _verified_links(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Check exact Jaccard similarity within each tile and return an edge from each non-root set to its component root."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes
        )
        roots = ids[
            _find_component_roots(
                overlaps * threshold.denominator
                >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
            )
        ]
        return pa.table({"node": ids[roots != ids], "component": roots[roots != ids]})

    return (
        tiles.join(sets, "id")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, "node long, component long")
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, using only shared shingles."""
    order = shingles.argsort()
    is_run_start = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = is_run_start[is_shared].cumsum() - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), _COLUMNS_PER_PRODUCT), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
