import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubline.llm import jobs, repeats
from scrubline.llm.repeats import find_repeated_wording, remove_repeated_passages
from scrubline.llm.rows import flatten_to_bytes
from scrubline.llm.suffixes import find_anchor_segments, mark_unique_windows
from scrubline.llm.tables import load_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]


def windows(content, window_size):
    return [
        content[start : start + window_size]
        for start in range(len(content) - window_size + 1)
    ]


def brute_force(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    occurrences = Counter(
        hash(window)
        for _, content in encoded_docs
        for window in windows(content, window_size)
    )
    for doc_id, content in encoded_docs:
        removed_mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows(content, window_size)):
            if occurrences[hash(window)] > 1:
                removed_mask[start : start + window_size] = True
        num_spans = np.count_nonzero(
            np.diff(removed_mask, prepend=False) & removed_mask
        )
        yield doc_id, len(content), int(removed_mask.sum()), num_spans, np.frombuffer(
            content, np.uint8
        )[~removed_mask].tobytes()


def brute_force_word_repeats(rows, window_size):
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    occurrences = Counter(
        window for _, words in tokenized_docs for window in windows(words, window_size)
    )
    for doc_id, words in tokenized_docs:
        repeated_mask = np.zeros(len(words), bool)
        for start, window in enumerate(windows(words, window_size)):
            if occurrences[window] > 1:
                repeated_mask[start : start + window_size] = True
        if repeated_mask.any():
            spans = (
                np.flatnonzero(np.diff(repeated_mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
            yield doc_id, [
                {"start": start, "stop": stop} for start, stop in spans
            ], int(repeated_mask.sum())


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=30, max_size=90), min_size=1, max_size=5),
    st.integers(2, 30),
)
def test_marks_exactly_the_windows_that_occur_once(texts, window_size):
    data, offsets = flatten_to_bytes(pa.array(texts))
    occurrences = Counter(
        window for text in texts for window in windows(text, window_size)
    )
    expected = [
        occurrences[text[start : start + window_size]] == 1
        for text in texts
        for start in range(len(text))
    ]
    assert mark_unique_windows(data, offsets, window_size).tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 6))
def test_segments_cover_all_windows_and_equal_windows_share_an_anchor(text, span):
    all_windows = windows(text, 12)
    anchor_by_window = {}
    num_covered = 0
    for anchor, start, stop, occurrences in find_anchor_segments(
        text.encode(), 12, span
    ):
        assert start == num_covered < stop <= start + span
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in all_windows[start:stop]
        )
        assert occurrences == 2 or len(set(all_windows[start:stop])) == stop - start
        num_covered = stop
    assert num_covered == len(all_windows)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = load_documents(spark, sample_dir).collect()
    reference_rows = brute_force(rows, 400)
    repeated_word_counts = Counter(
        {doc_id: count for doc_id, _, count in brute_force_word_repeats(rows, 51)}
    )
    expected = sorted(
        (
            doc_id,
            *metrics,
            hashlib.sha256(retained).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, *metrics, retained in reference_rows
    )
    assert (
        sorted(collect_sorted_rows(jobs.repeated_passages(spark, sample_dir)))
        == expected
    )


def test_repeat_over_fifty_words_is_reported_even_if_too_short_to_remove(
    spark, data_dir
):
    words_51, words_50, words_120 = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in [("a", 51), ("b", 50), ("c", 120)]
    )
    passages = [
        " ".join(words) for words in (words_51, words_51, words_50, words_50, words_120)
    ] + ["\n".join(words_120)]
    rows = [
        (doc_id, f"<{doc_id}> {passage} <{doc_id}>")
        for doc_id, passage in enumerate(passages)
    ]
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    report_df = jobs.repeated_passages(spark, data_dir).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert collect_sorted_rows(report_df) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 120),
        (5, 0, 120),
    ]


def test_frequent_periodic_and_borderline_passages_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 2000)
    rng = random.Random(3)
    boilerplate, duplicate, intra_doc_repeat = (random_text(rng, 30) for _ in range(3))
    passage_a, passage_b, short_passage = (rng.randbytes(20).hex() for _ in range(3))
    texts = [
        f"{random_text(rng, 15)} {boilerplate} {random_text(rng, 15)}"
        for _ in range(150)
    ] + [duplicate] * 20
    texts += [
        f"<{passage_a}{passage_b}>",
        f"[{passage_a}]",
        f"({passage_b})",
        f"<{short_passage[1:]}>",
        f"[{short_passage[1:]}]",
    ]
    texts += [
        "x" * 39,
        "y" * 40,
        "z" * 41,
        "ab" * 700,
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        f"é{duplicate}è",
        f"©{duplicate}é",
    ]
    texts += ["x" * 39, short_passage[:20], short_passage[20:]]
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(make_documents(spark, rows), 40).select(
        *RESULT_COLUMNS
    )
    assert sorted(collect_sorted_rows(result_df)) == list(brute_force(rows, 40))


def test_passage_removal_handles_edge_case_rows(spark):
    result_df = remove_repeated_passages(make_edge_case_documents(spark), 12)
    text_by_id = dict(
        row[:2]
        for row in sorted(EDGE_CASE_ROWS, key=lambda row: row[1] or "")
        if row[0] is not None
    )
    null_id_rows = [(None, 20, 0, 0, b"a text without an id"), (None, 0, 0, 0, b"")]
    expected = [
        (*row, "extra") for row in [*brute_force(text_by_id.items(), 12), *null_id_rows]
    ]
    assert Counter(
        collect_sorted_rows(result_df.select(*RESULT_COLUMNS, "starts"))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_frequent_periodic_and_adjacent_word_repeats_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 2000)
    rng = random.Random(4)
    boilerplate, duplicate, intra_doc_repeat = (random_text(rng, 30) for _ in range(3))
    passage_a = random_text(rng, 12)
    passage_b = random_text(rng, 12)
    short_passage = random_text(rng, 11)
    texts = [
        f"{random_text(rng, 15)} {boilerplate} {random_text(rng, 15)}"
        for _ in range(150)
    ] + [duplicate] * 20
    texts += [
        f"{passage_a} {passage_b}",
        f"{passage_a} - {passage_b}",
        f"< {short_passage} >",
        f"[ {short_passage} ]",
        short_passage,
        short_passage,
    ]
    texts += [
        "x " * 11,
        "y " * 12,
        "z " * 13,
        "a b " * 700,
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        duplicate.upper(),
    ]
    texts += [duplicate.replace(" ", " \t\r\n\x0b\x0c"), duplicate.replace(" ", "\xa0")]
    rows = list(enumerate(texts))
    assert sorted(
        collect_sorted_rows(find_repeated_wording(make_documents(spark, rows), 12))
    ) == list(brute_force_word_repeats(rows, 12))


def test_word_repeat_detection_handles_edge_case_rows_and_empty_input(spark):
    text_by_id = dict(
        row[:2]
        for row in sorted(EDGE_CASE_ROWS, key=lambda row: row[1] or "")
        if row[0] is not None
    )
    assert collect_sorted_rows(
        find_repeated_wording(make_edge_case_documents(spark), 2)
    ) == list(brute_force_word_repeats(text_by_id.items(), 2))
    assert find_repeated_wording(make_documents(spark, [])).collect() == []
