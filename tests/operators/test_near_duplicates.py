import random
import re

import pytest

from scrubline.operators import near_duplicates
from scrubline.operators.near_duplicates import link_near_duplicates
from tests.support import create_dataframe, count_input_and_shuffle_records


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def similarities_to_earlier(rows):
    """Map each ``(id, group, text)`` row's id to its Jaccard similarity with every earlier text in its group."""
    shingles_by_group, similarities = {}, {}
    for row_id, group, text in sorted(rows):
        words = re.findall("[a-z0-9]+", (text or "").lower())
        shingles = {
            " ".join(words[start : start + 3]) for start in range(len(words) - 2)
        }
        earlier_shingles = (
            shingles_by_group.setdefault(group, {})
            if group is not None and shingles
            else {}
        )
        similarities[row_id] = {
            other_id: jaccard(shingles, other_shingles)
            for other_id, other_shingles in earlier_shingles.items()
        }
        earlier_shingles[row_id] = shingles
    return similarities


def assert_links_valid_and_complete(links, rows, threshold=0.7):
    similarities = similarities_to_earlier(rows)
    linked_ids = [row_id for row_id, *_ in links]
    assert len(set(linked_ids)) == len(linked_ids)
    for row_id, original_id, similarity in links:
        assert similarity == similarities[row_id][original_id] >= threshold
    max_similarities = {
        row_id: max(scores.values(), default=0)
        for row_id, scores in similarities.items()
    }
    assert any(threshold <= similarity < 1 for similarity in max_similarities.values())
    assert set(linked_ids) == {
        row_id
        for row_id, similarity in max_similarities.items()
        if similarity >= threshold
    }


def collect_links(spark, rows, threshold=0.7):
    df = create_dataframe(spark, rows, "id long, company string, body string")
    return link_near_duplicates(df, "id", "company", "body", threshold).collect()


def random_text(rng, word_count):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(word_count))


def test_links_near_duplicates_at_threshold_and_ignores_nulls_and_short_texts(
    spark, either_route
):
    rng = random.Random(8)
    texts = []
    for _ in range(300):
        prefix = random_text(rng, 72)
        texts += [
            ("a", f"{prefix} {random_text(rng, 15)}"),
            ("a", f"{prefix} {random_text(rng, rng.choice([15, 16]))}"),
        ]
    texts += [
        texts[0],
        ("a", texts[0][1].upper()),
        ("b", texts[0][1]),
        (None, texts[0][1]),
        (None, texts[0][1]),
    ]
    texts += [("a", None), ("a", None), ("a", "two words"), ("a", "two words")]
    rows = [(row_id, *text) for row_id, text in enumerate(texts)]
    assert_links_valid_and_complete(collect_links(spark, rows), rows)


@pytest.fixture
def checked(monkeypatch):
    """Record the number of exact comparisons in each pass."""
    counts, verify = [], near_duplicates._verified

    def count_and_verify(candidates_df, *args):
        counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


def test_large_group_with_shared_boilerplate_avoids_all_pairs_comparison(
    spark, checked
):
    rng = random.Random(9)
    boilerplate = random_text(rng, 60)
    posting = random_text(rng, 90)
    distinct_texts = [f"{boilerplate} {random_text(rng, 40)}" for _ in range(700)]
    edited_texts = [f"{text} {random_text(rng, 30)}" for text in distinct_texts[:200]]
    near_duplicate_texts = [f"{posting} {random_text(rng, 10)}" for _ in range(600)]
    rows = [
        (row_id, "agency", text)
        for row_id, text in enumerate(
            distinct_texts + edited_texts + near_duplicate_texts
        )
    ]
    assert_links_valid_and_complete(collect_links(spark, rows), rows)
    assert sum(checked) < 30 * len(rows)


def test_large_group_prunes_candidate_pairs_just_below_threshold(spark, checked):
    rng = random.Random(10)
    boilerplate = random_text(rng, 134)
    pair_texts = [random_text(rng, 9) for _ in range(2500)]
    rows = [
        (
            row_id,
            "agency",
            f"{boilerplate} {pair_texts[row_id // 2]} {random_text(rng, 30)}",
        )
        for row_id in range(5000)
    ]
    assert sorted(collect_links(spark, rows)) == [
        (row_id, row_id - 1, 141 / 201) for row_id in range(1, 5000, 2)
    ]
    assert sum(checked) < len(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_texts_with_only_frequent_shingles_are_linked_across_tiles(
    spark, monkeypatch, checked, threshold
):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 8)
    rng = random.Random(11)
    rows = [
        (row_id, "a", " ".join(rng.choices("xyz", k=rng.randint(3, 25))))
        for row_id in range(300)
    ]
    assert_links_valid_and_complete(
        collect_links(spark, rows, threshold), rows, threshold
    )
    assert checked[-1]


@pytest.mark.parametrize(("texts", "sentences"), [(1100, 12), (60, 150)])
def test_texts_sharing_only_boilerplate_sentences_are_not_compared(
    spark, checked, texts, sentences
):
    rng = random.Random(12)
    boilerplate_sentences = [random_text(rng, 10) for _ in range(600)]
    bodies = [
        " ".join(rng.sample(boilerplate_sentences, sentences)) for _ in range(texts)
    ]
    bodies += [f"{body} {random_text(rng, 20)}" for body in bodies[:10]]
    rows = [(row_id, "agency", body) for row_id, body in enumerate(bodies)]
    assert_links_valid_and_complete(collect_links(spark, rows, 0.6), rows, 0.6)
    assert checked[-1] <= 10


def test_small_group_texts_are_shuffled_once(spark):
    rng = random.Random(13)
    postings = [random_text(rng, 80) for _ in range(50)]
    rows = [
        (
            row_id,
            f"firm {row_id % 50}",
            f"{postings[row_id % 50]} {random_text(rng, 5)}",
        )
        for row_id in range(500)
    ]
    _, shuffle_records = count_input_and_shuffle_records(
        spark, lambda: assert_links_valid_and_complete(collect_links(spark, rows), rows)
    )
    assert shuffle_records < 3 * len(rows)


def test_small_and_large_group_paths_produce_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHAIN_TEXTS", 8)
    rng = random.Random(14)
    rows = [
        (row_id, "a", " ".join(rng.choices("xyz", k=rng.randint(3, 25))))
        for row_id in range(300)
    ]
    single_task_links = collect_links(spark, rows, 0.5)
    assert_links_valid_and_complete(single_task_links, rows, 0.5)
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP_BYTES", 0)
    assert sorted(collect_links(spark, rows, 0.5)) == sorted(single_task_links)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        link_near_duplicates(spark.range(1), "id", "id", "id", threshold=0)
