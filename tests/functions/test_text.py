from scrubline.functions import text
from scrubline.functions.hashing import digest, row_hash
from tests.support import evaluate_expression, create_dataframe


def test_fold_lowercases_and_trims_only_trailing_spaces(spark):
    actual = evaluate_expression(
        spark, text.fold("value"), ["CAFÉ  ", " Tea", "Tea\t", "Tea\xa0", "", None]
    )
    assert actual == ["café", " tea", "tea\t", "tea\xa0", "", None]


def test_placeholders_become_null_and_other_text_is_unchanged(spark):
    values = ["error ", "Unknown", " ERROR", "Tea ", "", None]
    placeholders = ["ERROR", "UNKNOWN"]
    actual = evaluate_expression(
        spark, text.null_if_placeholder("value", placeholders), values
    )
    assert actual == [None, None, " ERROR", "Tea ", "", None]
    assert evaluate_expression(
        spark, text.is_missing("value", placeholders), values
    ) == [True, True, False, False, False, True]


def test_null_is_missing_even_without_placeholders(spark):
    assert evaluate_expression(spark, text.is_missing("value", []), ["x", None]) == [
        False,
        True,
    ]
    assert evaluate_expression(
        spark, text.null_if_placeholder("value", []), ["x", None]
    ) == ["x", None]


def test_lookup_normalizes_input_and_keys(spark):
    assert evaluate_expression(
        spark, text.lookup("value", {"Tea ": 1.5}), ["TEA", "Cake", None]
    ) == [1.5, None, None]


def test_lookup_uses_last_entry_when_normalized_keys_collide(spark):
    assert evaluate_expression(
        spark, text.lookup("value", {"cc": "Cash", "CC": "Card"}), ["Cc"]
    ) == ["Card"]


def test_contains_any_matches_literal_substrings(spark):
    assert evaluate_expression(
        spark, text.contains_any("value", ["ai", ".*"]), ["retail", "a.*", "abc"]
    ) == [True, True, False]
    assert evaluate_expression(spark, text.contains_any("value", []), ["retail"]) == [
        False
    ]


def test_matches_fully_rejects_trailing_newline(spark):
    assert evaluate_expression(
        spark, text.matches_fully("value", "a|b"), ["a", "b\n", "ab"]
    ) == [True, False, False]


def test_split_words_extracts_ascii_alphanumeric_tokens(spark):
    actual = evaluate_expression(
        spark, text.split_words("value"), [" C++11, Café!", "--", "", None]
    )
    assert actual == [["c", "11", "caf"], [], [], []]


def test_hashes_distinguish_rows_with_identical_concatenation(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
        ("a,1:b", None),
    ]
    pairs_df = create_dataframe(spark, rows, "one string, other string")
    for hash_fn in (digest, row_hash):
        assert pairs_df.select(hash_fn("one", "other")).distinct().count() == len(rows)
