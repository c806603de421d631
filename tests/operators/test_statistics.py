"""Test quantiles, sigma clipping, imputation, voting and sampling against plain Python reference results."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from scrubline.operators.consensus import find_duplicate_keys, vote_by_column
from scrubline.operators.missing import GroupImputer, most_frequent
from scrubline.operators.outliers import sigma_clip
from scrubline.operators.quantiles import exact_median, exact_quantiles
from scrubline.operators.sampling import stratified_sample
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "hot": [round(rng.gauss(100, 10), 1) for _ in range(600)]
        + [400.0, 9000.0, 900_000.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "flat": [7.0] * 30,
        None: [-3.0],
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [
        (label, value) for label, values in groups.items() for value in [*values, None]
    ]
    return create_dataframe(
        spark, [*rows, ("only nulls", None)], "label string, pay double"
    )


def test_medians_and_quantiles_are_exact(either_route, groups, table):
    medians = {label: statistics.median(values) for label, values in groups.items()}
    assert dict(exact_median(table, ["label"], "pay").collect()) == medians
    quartiles = {
        (label, len(v), sorted(v)[math.ceil(len(v) / 4) - 1])
        for label, v in groups.items()
    }
    assert set(exact_quantiles(table, ["label"], "pay", q1=0.25).collect()) == quartiles


def reference_sigma_clip(values):
    remaining, passes = values, 0
    while True:
        mean, max_deviation = (
            statistics.fmean(remaining),
            3 * statistics.pstdev(remaining) + 1e-6,
        )
        inliers = [value for value in remaining if abs(value - mean) <= max_deviation]
        if inliers == remaining:
            return (
                len(values),
                len(remaining),
                passes,
                mean,
                min(remaining),
                max(remaining),
            )
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("values_per_task", [100_000, 3, 0])
def test_sigma_clip_matches_reference_on_single_task_and_distributed_paths(
    monkeypatch, groups, table, values_per_task
):
    monkeypatch.setattr("scrubline.operators.outliers.VALUES_PER_TASK", values_per_task)
    actual = {row[0]: row[1:] for row in sigma_clip(table, "label", "pay").collect()}
    assert actual == {
        label: pytest.approx(reference_sigma_clip(values))
        for label, values in groups.items()
    }


def test_imputes_group_mode_with_global_mode_fallback(spark):
    observed_rows = [
        (0, "bar", "card"),
        (1, "bar", "cash"),
        (2, None, "tap"),
        (3, None, "tap"),
    ]
    null_payment_rows = [(4, "bar", None), (5, "yard", None), (6, None, None)]
    df = create_dataframe(
        spark,
        observed_rows + null_payment_rows,
        "id long, place string, payment string",
    )
    imputed_df = GroupImputer(df, "payment", "place", most_frequent).fill(df)
    assert collect_sorted_rows(imputed_df) == [
        *observed_rows,
        (4, "bar", "card"),
        (5, "yard", "tap"),
        (6, None, "tap"),
    ]


def test_vote_selects_most_frequent_value_and_breaks_ties_lexicographically_or_by_recency(
    spark,
):
    rows = [
        ("a", 1, "Tea"),
        ("a", 2, "TEA "),
        ("a", 3, "Cake"),
        ("b", 4, "x"),
        ("b", 5, "y"),
        ("c", 6, None),
    ]
    df = create_dataframe(spark, rows, "key string, id long, item string")
    assert collect_sorted_rows(vote_by_column(df, "key", ["item"])) == [
        ("a", "Cake", 1),
        ("b", "x", 1),
        ("c", None, 0),
    ]
    with_recency_df = vote_by_column(df, "key", ["item"], folded=True, recency="id")
    assert collect_sorted_rows(with_recency_df) == [
        ("a", "TEA ", 1),
        ("b", "y", 1),
        ("c", None, 0),
    ]
    for ordered_rows in (rows, rows[::-1]):
        without_recency_df = vote_by_column(
            create_dataframe(spark, ordered_rows, df.schema.toDDL()),
            "key",
            ["item"],
            folded=True,
        )
        assert collect_sorted_rows(without_recency_df) == [
            ("a", "TEA ", 1),
            ("b", "x", 1),
            ("c", None, 0),
        ]


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    df = create_dataframe(
        spark,
        [("a", "x"), ("a", "x"), ("b", ""), ("b", None), ("c", "x")],
        "key string, cell string",
    )
    assert collect_sorted_rows(find_duplicate_keys(df, "key")) == [
        ("a", 2, False),
        ("b", 2, True),
    ]


def test_stratified_samples_have_exact_sizes_and_are_deterministic_per_seed(
    spark, either_route
):
    df = spark.range(5000).withColumn(
        "label", when(col("id") < 3, "few").when(col("id") >= 50, "many")
    )

    def collect_sample(input_df, seed):
        return collect_sorted_rows(
            stratified_sample(
                input_df, "label", "id", lambda size: lit(10), seed
            ).select("label", "id")
        )

    sample = collect_sample(df, 1)
    assert Counter(label for label, _ in sample) == {"few": 3, "many": 10, None: 10}
    assert collect_sample(df.repartition(3), 1) == sample != collect_sample(df, 2)
