import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from scrubline.operators import ordering
from tests.support import create_dataframe, collect_sorted_rows

GROUPS = ["hot"] * 6 + ["a", "b", "", None]


def group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_rank_within_gives_ties_equal_rank_with_nulls_last(spark, either_route):
    rng = random.Random(7)
    rows = [
        (rng.choice(GROUPS), rng.choice([None, 0.0, -0.0, 2.5, rng.uniform(-9, 9)]))
        for _ in range(300)
    ]

    def compute_expected_rank(group, pay):
        group_values = [
            value for name, value in rows if name == group and value is not None
        ]
        return 1 + sum(pay is None or value > pay for value in group_values)

    df = create_dataframe(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id long, team string, pay double",
    )
    ranked_df = ordering.rank_within(df, ["team"], "pay", "rank")
    assert [row.rank for row in sorted(ranked_df.collect())] == [
        compute_expected_rank(*row) for row in rows
    ]


def test_rows_are_numbered_in_order_with_nulls_first(spark, either_route):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1.0, 1.0, 1.0, 2.5]), row_id) for row_id in range(500)]
    numbered_df = ordering.number_rows(
        create_dataframe(spark, rows, "pay double, id long"), ["pay", "id"], "number"
    )
    expected = sorted(rows, key=lambda row: (row[0] or 0, row[1]))
    assert numbered_df.orderBy("number").collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, either_route):
    rng = random.Random(2)
    rows = [(rng.choice(GROUPS), position, rng.randrange(5)) for position in range(400)]
    df = create_dataframe(spark, rows, "label string, place long, weight long")
    actual_df = ordering.with_running_total(
        df, ["place"], col("weight"), "so_far", ["label"], "total"
    )
    expected = set()
    for group in group_rows(rows):
        totals = list(accumulate(weight for *_, weight in group))
        expected |= {
            (*row, running_total, totals[-1])
            for row, running_total in zip(group, totals, strict=True)
        }
    assert set(actual_df.collect()) == expected


def test_number_by_key_is_consecutive_and_independent_of_partitioning(
    spark, either_route
):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 5 + ["", "a", "é", "Z"]), rng.randrange(9), salt)
        for salt in range(600)
    ]
    df = create_dataframe(spark, rows, "day string, cell long, salt long")
    numbered_rows = sorted(ordering.number_by_key(df, "day", "salt", "id").collect())
    assert [row.id for row in numbered_rows] == list(range(1, len(rows) + 1))
    assert [row.day for row in numbered_rows] == sorted(day for day, *_ in rows)
    assert sorted(row[1:] for row in numbered_rows) == sorted(row[:2] for row in rows)
    assert (
        sorted(ordering.number_by_key(df.repartition(3), "day", "salt", "id").collect())
        == numbered_rows
    )


def test_number_by_key_raises_on_null_key_instead_of_dropping_rows(spark):
    df = create_dataframe(spark, [("a", 1), (None, 2)], "day string, salt long")
    with pytest.raises(Exception, match="day is null"):
        ordering.number_by_key(df, "day", "salt", "id").collect()


def test_nulls_are_forward_filled_then_backward_filled(spark, either_route):
    rng = random.Random(4)
    rows = [
        (rng.choice(GROUPS), position, f"v{position}" if rng.random() < 0.02 else None)
        for position in range(400)
    ]
    df = create_dataframe(spark, rows, "label string, place long, fact string")
    expected = set()
    for group in group_rows(rows):
        values = [value for *_, value in group]
        for index, (label, position, _) in enumerate(group):
            expected.add(
                (
                    label,
                    position,
                    next(filter(None, values[index::-1] + values[index:]), None),
                )
            )
    assert (
        set(
            collect_sorted_rows(
                ordering.fill_from_nearest(df, ["label"], ["place"], ["fact"])
            )
        )
        == expected
    )
