import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from scrubline.llm import collision_search, jobs
from scrubline.llm.block_max_search import BlockIndex, exact_top_k
from scrubline.llm.collision_search import approximate_neighbours
from scrubline.llm.statements import TOP_SCORING_EMBEDDINGS_SQL
from scrubline.llm.tables import CORPUS_TABLES, load_corpus_table
from scrubline.llm.vectors import TopKRanking, Vectors, search_in_tiles
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [5.0, 5.0]),
]


def make_embeddings(spark, rows):
    return create_dataframe(spark, rows, CORPUS_TABLES["embeddings"])


def brute_force(rows, query_stride, k):
    for query_id, query in rows:
        if query_id % query_stride == 0:
            dot_products = (
                (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
                for vec_id, vector in rows
            )
            top_k = sorted(
                (-score, vec_id) for score, vec_id in dot_products if vec_id != query_id
            )[:k]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(top_k, start=1)
            )


def quantize_rows(rows):
    return [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]


def recall(actual, rows, query_stride, k):
    """Assert that the scores and their order are correct, then return recall@k against brute-force search."""
    actual, expected, vectors = (
        sorted(collect_sorted_rows(actual)),
        list(brute_force(rows, query_stride, k)),
        dict(rows),
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    dot_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture
def scored(monkeypatch):
    """Record the number of scored vectors passed to each TopKRanking.offer call in this process."""
    counts, original_offer = [], TopKRanking.offer
    monkeypatch.setattr(
        TopKRanking,
        "offer",
        lambda self, ids, scores: (
            counts.append(len(ids)),
            original_offer(self, ids, scores),
        ),
    )
    return counts


@pytest.fixture
def varied(monkeypatch):
    """Force many small tiles and return vectors with widely varying norms, a third of them identical."""
    monkeypatch.setattr("scrubline.llm.vectors.TILE_ROWS", 200)
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 16)) * rng.lognormal(0, 1, (900, 1))
    values[::3] = values[0] * 4
    return list(enumerate(values.tolist(), start=-100))


def test_approximate_search_has_high_recall_on_sample(spark, large_sample_dir):
    rows = load_corpus_table(spark, large_sample_dir, "embeddings").collect()
    assert recall(jobs.nearest_embeddings(spark, large_sample_dir), rows, 20, 20) > 0.97


def test_recall_is_high_across_tiles_with_varying_norms_and_duplicates(spark, varied):
    embeddings_df = make_embeddings(spark, varied)
    assert (
        recall(
            approximate_neighbours(
                embeddings_df.filter(col("vec_id") % 10 == 0), embeddings_df
            ),
            varied,
            10,
            20,
        )
        > 0.97
    )


def test_collision_counting_scores_few_vectors(scored):
    rng = np.random.default_rng(2)
    values = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    shard = Vectors(
        np.arange(4000), values / np.linalg.norm(values, axis=1, keepdims=True)
    )
    queries = Vectors(shard.ids[::40], shard.values[::40])
    rankings = collision_search._search(
        queries, shard, 10, rng.normal(size=(33, 128)), threshold=103
    )
    assert all(
        set(ranking.ids // 40) == {ranking.query_id // 40} for ranking in rankings
    )
    assert sum(scored) < 0.02 * 100 * 4000


def test_approximate_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0]),
        (4, [2.0, 0.0, 7.0]),
        (5, [1e-30, 1e30]),
        (6, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(
            spark,
            valid_rows * 2
            + INVALID_EMBEDDINGS
            + [(3, [1.0]), (7, [0.0, -0.0]), (8, [])],
        )
    )
    assert sorted(
        collect_sorted_rows(approximate_neighbours(embeddings_df, embeddings_df))
    ) == list(brute_force(valid_rows, 1, 20))


def test_sample_top_scores_match_reference_sql(spark, large_sample_dir):
    expected = run_corpus_sql(large_sample_dir, TOP_SCORING_EMBEDDINGS_SQL)
    assert_same_rows(jobs.top_scoring_embeddings(spark, large_sample_dir), expected)


def test_pruning_across_tiles_preserves_top_scores_and_ties(spark, varied):
    embeddings_df = make_embeddings(spark, varied)
    result_df = exact_top_k(
        embeddings_df.filter(col("vec_id") % 10 == 0), embeddings_df, block_rows=4
    )
    assert sorted(collect_sorted_rows(result_df)) == list(
        brute_force(quantize_rows(varied), 10, 10)
    )


def test_blocks_with_low_upper_bound_are_pruned(scored):
    # Each range of 100 IDs uses a single dimension of its own, with both positive and negative values.
    impacts = np.repeat(
        np.eye(40, dtype=np.int64), 100, axis=0
    ) * np.random.default_rng(3).integers(-99, 99, (4000, 1))
    query = -np.eye(40, dtype=np.int64)[7]
    ranking = BlockIndex(np.arange(4000), impacts, 16).search(query, TopKRanking(-1, 5))
    assert (
        ranking.ids.tolist()
        == np.argsort(-(impacts @ query), kind="stable")[:5].tolist()
    )
    assert sum(scored) <= 7 * 16


def test_consecutive_ids_are_colocated_in_one_shard(spark, monkeypatch):
    def report_shard_membership(queries, shard):
        rankings = [TopKRanking(query_id, 2048) for query_id in queries.ids.tolist()]
        for ranking in rankings:
            ranking.offer(shard.ids, np.full(len(shard.ids), shard.ids[0]))
        return rankings

    monkeypatch.setattr("scrubline.llm.vectors.TILE_ROWS", 256)
    query_df = make_embeddings(spark, [(-1, [1.0])])
    embeddings_df = make_embeddings(spark, [(vec_id, [1.0]) for vec_id in range(2048)])
    shard_by_id = {
        row.vec_id: row.score
        for row in search_in_tiles(
            query_df, embeddings_df, report_shard_membership, 2048, "long"
        ).collect()
    }
    assert len(set(shard_by_id.values())) > 4
    assert all(
        shard_by_id[vec_id] == shard_by_id[vec_id - vec_id % 16]
        for vec_id in range(2048)
    )


def test_exact_search_keeps_zero_vectors_and_clamps_overflowing_scores(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-0.0001]),
        (4, [1e12, 0.001]),
        (5, [-1e30, 0.5]),
        (6, [1.5, 0.001, 3.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, valid_rows * 2 + INVALID_EMBEDDINGS)
    )
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(quantize_rows(valid_rows), 1, 10)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in exact_top_k(embeddings_df, embeddings_df).collect()
    }
    assert actual == {
        pair: max(1 - 2**63, min(score, 2**63 - 1)) for pair, score in scores.items()
    }


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_search_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1.0])])
    assert (
        search(empty_df, single_row_df).collect()
        == search(single_row_df, empty_df).collect()
        == search(single_row_df, single_row_df).collect()
        == []
    )
