import random
from itertools import combinations

import pytest

from scrubline.operators.spelling import with_nearest_match, single_edit_links
from tests.operators.test_graphs import components_by_search
from tests.support import create_dataframe


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def random_texts(seed, count, lengths):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("ab é🙂", k=rng.choice(lengths))) for _ in range(count)}
    )


def test_single_edit_links_match_brute_force_components(spark):
    texts = [*random_texts(1, 250, [4, 5, 6]), "x" * 80, "x" * 40 + "y" + "x" * 40]
    df = create_dataframe(
        spark,
        [("here", text) for text in texts] + [("elsewhere", "x" * 81)],
        "place string, name string",
    )
    links = [
        (row.name, row.near)
        for row in single_edit_links(df, ["place"], "name").collect()
    ]
    expected_pairs = [
        pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1
    ]
    assert all(edit_distance(*link) == 1 for link in links)
    assert components_by_search(links) == components_by_search(expected_pairs)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_nearest_match_agrees_with_brute_force_search(spark, max_distance):
    texts = random_texts(2, 300, range(1, 9))
    vocabulary = random_texts(3, 40, range(9))

    def find_nearest(text):
        distance, suggestion = min(
            (edit_distance(text, candidate), candidate) for candidate in vocabulary
        )
        return (suggestion, distance) if distance <= max_distance else (None, None)

    dfs = [
        create_dataframe(
            spark, [("item", text) for text in labels], "field string, label string"
        )
        for labels in (texts, vocabulary)
    ]
    actual = with_nearest_match(*dfs, ["field"], "label", max_distance).collect()
    assert sorted(actual) == [("item", text, *find_nearest(text)) for text in texts]
