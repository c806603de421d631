import random

from scrubline.operators.graphs import connected_components, follow_chains
from tests.support import create_dataframe


def components_by_search(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_handles_long_path_star_and_random_edges(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr("scrubline.operators.graphs.EDGES_PER_CHUNK", 20)
    rng = random.Random(6)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(1000, leaf) for leaf in range(500, 700)],
        (7, 7),
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    actual = connected_components(
        create_dataframe(spark, [*edges, *edges[:9], (5, None)], "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in components_by_search(edges).items() if pair[0] != pair[1]
    )


def test_follow_chains_resolves_terminal_nodes_and_detects_cycles(spark):
    successors = {node: node + 1 for node in range(70)} | {
        100: 101,
        101: 102,
        102: 101,
        200: 201,
        201: 201,
    }
    rows = [("a", *edge) for edge in successors.items()] + [("b", 0, 1)]
    actual_df = follow_chains(
        create_dataframe(spark, rows, "field string, start long, target long"),
        ["field"],
    )
    expected = {("a", start, 70, 70 - start) for start in range(70)} | {
        ("a", 200, 201, 1),
        ("b", 0, 1, 1),
    }
    assert set(actual_df.collect()) == expected | {
        ("a", start, None, None) for start in (100, 101, 102)
    }
