"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from scrubline.llm import jobs, pii
from scrubline.llm.pii import (
    find_pii,
    predict_spans,
    merge_tag_paths,
    redact_pii,
    train_pii_tagger,
)
from scrubline.llm.pii_patterns import KINDS, Span, find_pattern_spans
from scrubline.llm.tables import load_documents
from scrubline.llm.tagger import Tagger, to_symbols
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import create_dataframe, collect_sorted_rows

INVALID_CHECKSUM_CARD = "4111111111111112"
ANNOTATED_SCHEMA = "doc_id long, text string, marks array<struct<kind: string, start: long, end: long>>"


def find_reference_spans(text):
    """Find PII spans with an unoptimized reference implementation of the four patterns."""

    def extract_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, large_sample_dir):
    return train_pii_tagger(
        load_documents(spark, large_sample_dir).filter("doc_id % 4 <> 0")
    )


@pytest.fixture
def untrained():
    rng = np.random.default_rng(1)
    return Tagger(
        *(
            weight + rng.normal(0, 0.2, weight.shape)
            for weight in Tagger.untrained(3, rng)
        )
    )


def test_optimized_patterns_match_reference_implementation():
    rng = random.Random(1)
    fragments = [
        *"a@.+- ()é😀\n0",
        "1.",
        "25",
        "256",
        "007",
        "4111 ",
        "1111",
        "+1",
        "x@y.z",
        ".org",
        "10.0.0.1",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    actual = [find_pattern_spans(text) for text in texts]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span.kind for spans in actual for span in spans} == set(KINDS)


def test_long_runs_of_letters_and_digits_take_linear_time():
    assert (
        find_pattern_spans(
            "a" * 10**6
            + " @"
            + "b" * 10**6
            + " "
            + "1" * 10**5
            + ".1.1.1 +"
            + "2 " * 10**5
        )
        == []
    )


def test_gradient_matches_finite_differences(untrained):
    rng = np.random.default_rng(2)
    windows = to_symbols("a1@é. 😀9Z-x2").reshape(6, 2)
    tags = rng.integers(3, size=(6, 2))
    _, gradients = untrained.loss_and_gradient(windows, tags)
    for name, weight, gradient in zip(
        Tagger._fields, untrained, gradients, strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        tagger_plus, tagger_minus = (
            untrained._replace(**{name: perturbed})
            for perturbed in (weight + perturbation, weight - perturbation)
        )
        loss_delta = (
            tagger_plus.loss_and_gradient(windows, tags)[0]
            - tagger_minus.loss_and_gradient(windows, tags)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_path_probabilities_sum_to_one_and_decode_returns_most_likely_path(untrained):
    window = to_symbols("a1@é.")[:, None]
    paths = product(range(3), repeat=len(window))
    losses = {
        path: untrained.loss_and_gradient(window, np.array(path)[:, None])[0]
        for path in paths
    }
    assert sum(np.exp(-loss) for loss in losses.values()) == pytest.approx(1)
    assert tuple(untrained.decode(window).ravel()) == min(losses, key=losses.get)


def test_overlapping_windows_are_merged_where_tags_agree():
    paths = np.array([[0, 0, 0, 1, 1, 1, 1, 0], [0, 2, 2, 0, 0, 3, 3, 0]])
    assert merge_tag_paths(paths, 4).tolist() == [0, 0, 0, 1, 1, 1, 1, 0, 0, 3, 3, 0]


def test_tagger_has_high_precision_and_recall_on_held_out_documents(
    spark, large_sample_dir, tagger
):
    texts = [
        row.text
        for row in load_documents(spark, large_sample_dir)
        .filter("doc_id % 4 = 0")
        .collect()
    ]
    predicted = {
        (i, span)
        for i, spans in enumerate(predict_spans(texts, tagger))
        for span in spans
    }
    expected = {
        (i, span)
        for i, text in enumerate(texts)
        for span in find_pattern_spans(text, check_luhn=False)
    }
    assert len(expected) > 100 and len(predicted & expected) > 0.9 * max(
        len(predicted), len(expected)
    )


def test_spans_are_detected_across_window_boundaries(spark, tagger):
    prefix_lengths = [*range(380, 530), len(LONG_TEXT)]
    docs_df = make_documents(
        spark,
        [
            (length, f"{LONG_TEXT[:length]} {INVALID_CHECKSUM_CARD} and so on")
            for length in prefix_lengths
        ],
    )
    actual = [row.spans for row in sorted(find_pii(docs_df, tagger).collect())]
    assert actual == [[("card", length + 1, length + 17)] for length in prefix_lengths]


def test_sample_retains_all_pattern_spans_and_clean_text_has_none(spark, sample_dir):
    rows = (
        jobs.personal_data(spark, sample_dir)
        .join(load_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    num_added_spans = 0
    for row in rows:
        base_spans, spans = [
            ":".join(map(str, span)) for span in find_reference_spans(row.text)
        ], re.findall("[^,]+", row.spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in KINDS
        )
        assert [span for span in spans if span in base_spans] == base_spans
        assert not spans or re.search("[0-9]{2}", row.text)
        num_added_spans += len(spans) - len(base_spans)
    assert num_added_spans


def test_redacts_only_pattern_and_predicted_spans(spark, tagger):
    expected = {
        "😀 write to kim.4@mail.example.com or 10.2.3.4 today": "😀 write to [EMAIL] or [IP] today",
        f"it was paid with {INVALID_CHECKSUM_CARD} at once": "it was paid with [CARD] at once",
        "log in as root@10.2.3.4 first": "log in as [EMAIL] first",
        "version 2.0 has 31 tests": "version 2.0 has 31 tests",
    }
    redacted_df = redact_pii(make_documents(spark, list(enumerate(expected))), tagger)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_redacts_formats_not_matched_by_patterns(spark, tagger):
    placeholders = {
        "(202) 555-0147": "[PHONE]",
        "202-555-0147": "[PHONE]",
        "4111 1111 1111 1112": "[CARD]",
        "4111-1111-1111-1112": "[CARD]",
        "kim.41 [at] mail2.example.com": "[EMAIL]",
        "10[.]20[.]130[.]4": "[IP]",
    }
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"it was given as {value} at the time")
            for doc_id, value in enumerate(placeholders)
        ],
    )
    redacted = [row.text for row in sorted(redact_pii(docs_df, tagger).collect())]
    assert redacted == [
        f"it was given as {placeholder} at the time"
        for placeholder in placeholders.values()
    ]


def test_does_not_redact_dates_years_or_amounts(spark, tagger):
    numbers = [
        "2024-03-01",
        "01.03.2024",
        "2024-03-01 12:30:45",
        "2019-2024",
        "1,250,000.00",
        "3.1415926",
        "1234567",
    ]
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"it was given as {number} at the time")
            for doc_id, number in enumerate(numbers)
        ],
    )
    assert collect_sorted_rows(redact_pii(docs_df, tagger)) == collect_sorted_rows(
        docs_df
    )


def test_predicted_span_overlapping_a_pattern_span_is_trimmed():
    text = "dial +1 (202) 555-0147 10.20.30.40 5"
    assert find_pattern_spans(text) == [("ip", 23, 34)]
    assert pii._find_additional_spans(
        text, find_pattern_spans(text), [Span("phone", 5, 36)]
    ) == [("phone", 5, 22)]


def test_tagger_learns_new_format_from_annotations(spark):
    rng, rows = random.Random(4), [(-1, None, None)]
    for doc_id in range(200):
        prefix = random_text(rng, 8)
        number = f"{rng.randrange(100, 999)}/{rng.randrange(10**5, 10**6)}"
        rows.append(
            (
                doc_id,
                f"{prefix} {number} {random_text(rng, 4)} {doc_id}",
                [("phone", len(prefix) + 1, len(prefix) + 11)],
            )
        )
    trained_tagger = train_pii_tagger(
        create_dataframe(spark, rows, ANNOTATED_SCHEMA), labels="marks", steps=150
    )
    result = find_pii(
        make_documents(spark, [(1, "please dial 555/123456 for room 12")]),
        trained_tagger,
    ).first()
    assert result.base_spans == [] and result.spans == [("phone", 12, 22)]


def test_tagger_learns_new_pii_kind_from_annotations(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(200):
        prefix = random_text(rng, 8)
        code = f"PX{rng.randrange(10**6, 10**7)}"
        rows.append(
            (
                doc_id,
                f"{prefix} {code} {random_text(rng, 4)} {doc_id}",
                [("passport", len(prefix) + 1, len(prefix) + 10)],
            )
        )
    trained_tagger = train_pii_tagger(
        create_dataframe(spark, rows, ANNOTATED_SCHEMA), labels="marks", steps=150
    )
    redacted_df = redact_pii(
        make_documents(spark, [(1, "kim@example.com holds PX1234567 in room 12")]),
        trained_tagger,
    )
    assert redacted_df.first().text == "[EMAIL] holds [PASSPORT] in room 12"


def test_training_ignores_null_empty_and_out_of_bounds_annotations(spark):
    annotations = [
        None,
        (None, 0, 2),
        ("ip", None, 2),
        ("ip", 0, None),
        ("ip", -1, 2),
        ("ip", 2, 2),
        ("ip", 3, 99),
    ]
    assert (
        train_pii_tagger(
            create_dataframe(
                spark,
                [(1, "a short text", annotations), (2, None, annotations)],
                ANNOTATED_SCHEMA,
            ),
            "marks",
        )
        is None
    )


def test_edge_case_rows_have_no_spans_and_are_unchanged(spark, tagger):
    docs_df = make_edge_case_documents(spark)
    assert train_pii_tagger(docs_df) is None
    assert collect_sorted_rows(
        find_pii(docs_df, tagger).select("base_spans", "spans", "size")
    ) == [([], [], "extra")] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(redact_pii(docs_df, tagger))
        == collect_sorted_rows(redact_pii(docs_df, None))
        == collect_sorted_rows(docs_df)
    )


def test_empty_input_returns_no_tagger_and_no_rows(spark, tagger):
    assert train_pii_tagger(make_documents(spark, [])) is None
    assert find_pii(make_documents(spark, []), tagger).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark, tagger):
    # The leading 0xFF byte is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'FF') || ' kim@example.com' AS text")
    assert find_pii(malformed_df, tagger).select("spans").first().spans == [
        ("email", 2, 17)
    ]
