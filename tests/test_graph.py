from __future__ import annotations

import random

import pytest

from cinesim.operators.graph import connected_components
from cinesim.sources.store import new_run_dir


def components_by_search(n: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {i: set() for i in range(n)}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found: dict[int, int] = {}
    for start in range(n):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def backward_path(n: int) -> list[tuple[int, int]]:
    """Node 0 joined to the last node, then down to 1: the smallest label has the longest way to go."""
    return [(0, n - 1), *((i, i - 1) for i in range(n - 1, 1, -1))]


@pytest.mark.parametrize(
    "n, edges",
    [
        (301, backward_path(301)),
        (1500, backward_path(1500)),
        (60, [(0, i) for i in range(1, 40)] + [(50, 51), (51, 50), (52, 52)]),
        (120, [tuple(random.Random(k).sample(range(120), 2)) for k in range(70)]),
        (5, []),
    ],
    ids=["path", "long_path", "star_repeats_and_loop", "random", "no_edges"],
)
def test_components_match_a_graph_search(spark, n, edges):
    nodes = spark.range(n).withColumnRenamed("id", "pos")
    links = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(nodes, links, new_run_dir(spark, "graph")).collect()
    expected = components_by_search(n, edges)
    assert {r.pos: r.component for r in rows} == expected
    sizes = list(expected.values())
    assert all(r["size"] == sizes.count(r.component) for r in rows)
