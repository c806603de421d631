import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scrubline.llm import jobs, minhash, near_duplicates
from scrubline.llm.near_duplicates import near_duplicate_classes
from scrubline.llm.statements import NEAR_DUPLICATES_SQL
from scrubline.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    random_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, shingle_size):
    words = tuple(text.encode().lower().split())
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["typo"], [f"w{rng.random()}"]]
        )
    return " ".join(words)


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts, strict=True))


def test_sample_matches_all_pairs_sql(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAR_DUPLICATES_SQL),
    )


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8000)
    rng = random.Random(1)
    base_text = random_text(rng, 100)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(200)
    ]
    # The first 87 of 102 words give 85 of 100 shingles, exactly the threshold. One word fewer falls below it.
    word_lists = [[f"p{pair}w{word}" for word in range(102)] for pair in range(40)]
    pairs = [
        " ".join(words)
        for pair, all_words in enumerate(word_lists)
        for words in (all_words, all_words[: 87 - pair % 2])
    ]
    short_texts = [
        "Two Words",
        "two\x0bwords ",
        "words two",
        "two",
        "É",
        "é",
        "two\xa0words",
    ]
    rows = assign_random_ids(rng, cluster + chain + pairs + short_texts)
    assert sorted(
        collect_sorted_rows(
            near_duplicate_classes(make_documents(spark, rows), 3, 0.85)
        )
    ) == brute_force(rows, 3, 85)


def test_near_duplicates_and_shared_boilerplate_take_linear_work_in_small_tiles(
    spark, monkeypatch
):
    tile_sizes = Counter()
    original_verify = near_duplicates._verified_links

    def count_and_verify(assigned, *args):
        assigned, pass_id = materialize(assigned), object()
        tile_sizes.update((pass_id, row.leader, row.tile) for row in assigned.collect())
        return original_verify(assigned, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(2)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 90)
    similar_texts = [f"{base_text} copy{i}" for i in range(1500)]
    distinct_texts = [
        f"{boilerplate} own{i} {random_text(rng, 19)}" for i in range(1500)
    ]
    components_df = near_duplicate_classes(
        make_documents(spark, list(enumerate(similar_texts + distinct_texts)))
    )
    assert sorted(row.doc_id for row in components_df.collect() if row.kept) == [
        0,
        *range(1500, 3000),
    ]
    assert max(tile_sizes.values()) < 200 and tile_sizes.total() < 3 * 3000


def test_many_duplicates_share_a_component_without_partition_skew(spark, as_if_large):
    base_text = random_text(random.Random(3), 100)
    rows = [
        (0, f"{base_text} edited"),
        *((doc_id, base_text) for doc_id in range(1, 800)),
    ]
    results = (
        near_duplicate_classes(make_documents(spark, rows))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.component_id for row in results) == {0: 800}
    assert max(Counter(row.task for row in results).values()) < 200


def test_edge_case_rows_get_expected_components(spark):
    actual = Counter(
        collect_sorted_rows(near_duplicate_classes(make_edge_case_documents(spark)))
    )
    shingle_counts = {
        1: 0,
        2: 0,
        3: 0,
        4: len(shingles(LONG_TEXT, 5)),
        -5: 1,
        6: 3,
        7: 1,
    }
    null_id_rows = [(None, 1, None, True), (None, 0, None, True)]
    assert actual == Counter(
        [(doc_id, count, doc_id, True) for doc_id, count in shingle_counts.items()]
        + null_id_rows
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_half_key_collision_rate_matches_assumed_probability(spark):
    word_lists = [[f"p{pair}w{word}" for word in range(100)] for pair in range(400)]
    rows = [
        (pair, " ".join(words))
        for pair, all_words in enumerate(word_lists)
        for words in (all_words, all_words[:85])
    ]
    num_keys = minhash.half_keys_needed(0.85, 1e-6)
    sketches_df = make_documents(spark, rows).select(
        minhash.compute_sketches(col("text").cast("binary"), 1, num_keys)["half_keys"]
    )
    key_counts = Counter(
        key for (half_keys,) in sketches_df.collect() for key in half_keys
    )
    assert num_keys == 19
    assert Counter(key_counts.values())[2] / (400 * num_keys) == pytest.approx(
        0.85**3, abs=0.03
    )
