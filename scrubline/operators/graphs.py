"""Iterative graph algorithms: chain resolution and connected components."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from scrubline.operators.joins import Lookup
from scrubline.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000
_JUMPS_PER_PASS = 4


def follow_chains(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resolve each ``start`` to its terminal node by following ``target`` pointers.

    Expects one edge per start within each ``by`` group. Returns each start's ``end`` and ``hops``, both
    null if the path enters a cycle. Each pass self-joins the paths found so far (pointer jumping), so
    the number of passes is logarithmic in the length of the longest chain.
    """
    non_loop_edges = edges.filter(col("start") != col("target"))
    paths = non_loop_edges.select(
        *by,
        "start",
        "target",
        lit(1).cast("long").alias("hops"),
        lit(False).alias("ended"),
    )
    max_hops = 1
    while True:
        next_paths = paths.toDF(*by, "target", "_target", "_hops", "_ended")
        for _ in range(_JUMPS_PER_PASS - 1):
            paths = paths.join(next_paths, [*by, "target"], "left").select(
                *by,
                "start",
                coalesce("_target", "target").alias("target"),
                (col("hops") + coalesce("_hops", lit(0))).alias("hops"),
                coalesce("_ended", lit(True)).alias("ended"),
            )
        paths = materialize(paths)
        max_hops = max_hops * _JUMPS_PER_PASS
        # Any longer chain has a suffix of max_hops - 1 hops. If there is none, all unresolved paths enter cycles.
        if paths.filter(col("ended") & (col("hops") == max_hops - 1)).isEmpty():
            break
    ended = col("ended")
    return paths.select(
        *by,
        "start",
        when(ended, col("target")).alias("end"),
        when(ended, col("hops")).alias("hops"),
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``, which itself gets no row.

    ``raw_edges`` must have two columns of the same type. Alternates the large-star and small-star steps
    of Kiveris et al. (2014), so the number of passes is logarithmic in the graph size. Between
    passes, each task contracts its own edges locally.
    """
    edges = _orient_edges(raw_edges)
    while True:
        edges = materialize(_contract_within_tasks(materialize(edges)))
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _orient_edges(df: DataFrame) -> DataFrame:
    edges = df.dropna().select(
        greatest(*df.columns).alias("node"), least(*df.columns).alias("parent")
    )
    return edges.filter(col("node") != col("parent"))


def _min_parent_lookup(edges: DataFrame) -> Lookup:
    return Lookup(edges.groupBy("node").agg(F.min("parent").alias("lowest")), ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent."""
    joined = _min_parent_lookup(edges).join(edges, on=["parent"])
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        _min_parent_lookup(edges)
        .join(edges)
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def _contract_within_tasks(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of materialized edges with star graphs that preserve its connectivity.

    Contraction is more effective on larger chunks, so small partitions are coalesced to fill a chunk.
    """
    chunk_size = EDGES_PER_CHUNK

    def contract_chunk(batches):
        chunk = pa.Table.from_batches(batches)
        node_ids = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        nodes, parents = (
            pc.index_in(column, node_ids).to_numpy() for column in chunk.columns
        )
        root = np.arange(len(node_ids))
        while (root[nodes] != root[parents]).any():
            endpoint_roots = root[nodes], root[parents]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            [node_ids.take(non_roots), node_ids.take(root[non_roots])],
            schema=chunk.schema,
        )

    def contract_partition(batches):
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= chunk_size:
                yield contract_chunk(pending)
                pending = []
        if pending:
            yield contract_chunk(pending)

    return edges.coalesce(edges.count() // chunk_size + 1).mapInArrow(
        contract_partition, edges.schema
    )
