"""Connected components against a plain search, on graphs that the tests build."""

from __future__ import annotations

import random

import pytest

from lineworks.llm.components import connected_components


def smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


RNG = random.Random(5)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(40)],
    "stars": [(i, i % 3) for i in range(3, 30)],
    "random, with repeated and reversed edges": [
        (RNG.randrange(60), 100 + RNG.randrange(60)) for _ in range(50)] + [(7, 3), (3, 7), (3, 7)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_components_equal_a_search(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT")).isEmpty()
