import random
import re

import pytest

from scrubline.operators.terms import find_terms
from tests.support import create_dataframe

TERMS = [
    ("a", "A"),
    ("a a", "A"),
    ("A+", "plus"),
    ("+", "plus"),
    ("ab", "A"),
    ("ab", "B"),
    ("é", "E"),
    (".b", "B"),
]


def expected_occurrences(text, whole_words):
    offsets_by_label = {}
    for term, label in TERMS:
        escaped_term = re.escape(term.lower())
        pattern = (
            f"(?<![a-z0-9]){escaped_term}(?![a-z0-9])" if whole_words else escaped_term
        )
        for match in re.finditer(f"(?={pattern})", (text or "").lower()):
            offsets_by_label.setdefault(label, set()).add(match.start())
    return {label: sorted(offsets) for label, offsets in offsets_by_label.items()}


@pytest.mark.parametrize("dictionary_bytes", [2**20, 300])
@pytest.mark.parametrize("whole_words", [True, False])
def test_finds_all_occurrences_with_unsharded_or_sharded_dictionary(
    spark, monkeypatch, whole_words, dictionary_bytes
):
    monkeypatch.setattr("scrubline.operators.terms.DICTIONARY_BYTES", dictionary_bytes)
    rng = random.Random(7)
    texts = [
        None,
        "",
        "x" * 50_000 + " ab",
        *["".join(rng.choices("aAb1 +.É🙂\n", k=12)) for _ in range(300)],
    ]
    texts_df = create_dataframe(spark, enumerate(texts), "id long, body string")
    terms_df = create_dataframe(
        spark,
        [("body", *entry) for entry in TERMS],
        "column_name string, term string, label string",
    )
    actual = sorted(
        find_terms(texts_df, "id", ["body"], terms_df, whole_words).collect()
    )
    expected = [expected_occurrences(text, whole_words) for text in texts]
    assert [
        {match.label: sorted(match.starts) for match in row.found} for row in actual
    ] == expected
    labels_only = sorted(
        find_terms(
            texts_df, "id", ["body"], terms_df, whole_words, positions=False
        ).collect()
    )
    assert [{match.label for match in row.found} for row in labels_only] == [
        set(labels) for labels in expected
    ]
