"""Star contraction against a plain union-find on random graphs."""

from __future__ import annotations

import random

import pytest

from quotelake.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("edges", [
    [],
    [(1, 1)],
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(100, i) for i in range(40, 130)],
    [(random.Random(3).randrange(80), i) for i in range(80)] + [(5, 6), (6, 5), (5, 6)],
    [(r.randrange(200), r.randrange(200)) for r in [random.Random(9)] for _ in range(120)],
])
def test_components_equal_union_find(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == union_find(edges)
    assert len({r.node for r in rows}) == len(rows)
