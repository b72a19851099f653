"""Compare the graph operators with sequential reference implementations."""

import random

import pytest

from tallybook.operators import graph
from tests.support import collect_tuples


def test_finds_roots_and_depths_in_long_branching_chain(spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 700)} | {
        node: rng.randrange(node) for node in range(710, 1200)
    }
    expected = {}
    for node, parent in parents.items():
        root, depth = expected.get(parent, (parent, 0))
        expected[node] = root, depth + 1

    result_df = graph.find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )

    assert sorted(collect_tuples(result_df)) == [
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    ]


def shuffled_path() -> list[tuple[int, int]]:
    nodes = random.Random(1).sample(range(150), 150)
    return list(zip(nodes, nodes[1:]))


def sparse_graph() -> list[tuple[int, int]]:
    rng = random.Random(2)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400, 400)]


def star_around_the_highest_node() -> list[tuple[int, int]]:
    return [(leaf, 999) for leaf in range(200)] * 2


@pytest.mark.parametrize(
    "shape", [shuffled_path, sparse_graph, star_around_the_highest_node]
)
def test_connected_components(spark, shape):
    edges = shape()
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    result_df = graph.connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )

    assert sorted(collect_tuples(result_df)) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )
