import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from scrubline.llm import jobs
from scrubline.llm.sharding import shard_manifest, write_shards
from scrubline.llm.tables import load_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import create_dataframe, collect_sorted_rows


def shard_sizes(manifest, rows):
    """Assert that the manifest lists exactly the given rows in contiguous slots, then return the bytes per shard."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    manifest_entries = Counter(
        (row.doc_id, row["size"], row.text_crc32) for row in manifest
    )
    assert manifest_entries == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_docs
    )
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_sample_is_balanced_across_eight_shards(spark, sample_dir):
    manifest = jobs.balanced_shards(spark, sample_dir).collect()
    sizes = shard_sizes(manifest, load_documents(spark, sample_dir).collect())
    max_row_size = max(row["size"] for row in manifest)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, abs=max_row_size
    )
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}


def test_nodes_split_at_the_weighted_median_of_their_widest_dimension(spark):
    # The two leftmost grid columns hold as many bytes as the other six. After the split on x, y is the wider dimension.
    grid = {8 * x + y: (x, y) for x, y in product(range(8), repeat=2)}
    rows = [
        (doc_id, str(doc_id).ljust(29 if x < 2 else 9), 5, x, 1000.0 * y)
        for doc_id, (x, y) in grid.items()
    ]
    docs_df = create_dataframe(
        spark, rows, "doc_id long, text string, flat int, x int, y double"
    )
    manifest = shard_manifest(docs_df, ["flat", "x", "y"], target_bytes=240).collect()
    assert {row.doc_id: row.shard for row in manifest} == {
        doc_id: 2 * (x >= 2) + (y >= 4) for doc_id, (x, y) in grid.items()
    }


def test_large_duplicate_groups_are_split_and_small_groups_are_colocated(
    spark, as_if_large
):
    rows = [
        (
            doc_id,
            "same text" if doc_id < 3000 else f"text {doc_id // 2}",
            f"source{doc_id % 2}",
        )
        for doc_id in range(6000)
    ]
    manifest = shard_manifest(
        make_documents(spark, rows), ["source", "n_chars"], shards=3
    ).collect()
    assert list(shard_sizes(manifest, rows).values()) == pytest.approx(
        [20_000] * 3, abs=20
    )
    assert (
        len({(row.text_crc32, row.shard) for row in manifest if row.doc_id >= 3000})
        == 1500
    )


def test_written_shards_match_manifest_for_edge_case_rows(spark, output_dir):
    docs_df = make_edge_case_documents(spark)
    dimensions = ["lang", "source", "n_chars"]
    manifest_df = shard_manifest(docs_df, dimensions, shards=2)
    shard_sizes(manifest_df.collect(), EDGE_CASE_ROWS)
    written_df = write_shards(docs_df, output_dir, dimensions, shards=2)
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    assert collect_sorted_rows(
        written_df.select("doc_id", "shard")
    ) == collect_sorted_rows(manifest_df.select("doc_id", "shard"))


def test_empty_input_returns_empty_manifest(spark):
    assert (
        shard_manifest(make_documents(spark, []), ["source"], shards=2).collect() == []
    )
