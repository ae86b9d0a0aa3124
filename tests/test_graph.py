"""Connected components against a union-find over small graphs."""

from __future__ import annotations

import random

import pytest

from roadlens.operators.graph import connected_components


def _expected(edges):
    parent = {v: v for edge in edges for v in edge}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in parent}


SHUFFLED = random.Random(3).sample(range(60), 60)
GRAPHS = {
    "chain in order": [(i, i + 1) for i in range(40)],
    "chain in random order": list(zip(SHUFFLED, SHUFFLED[1:])),
    "star and loop": [(50, i) for i in range(30)] + [(99, 99), (50, 3)],
    "several": [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (-7, 9)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_union_find(spark, name):
    edges = GRAPHS[name]
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.vertex for r in rows})
    assert {r.vertex: r.component for r in rows} == _expected(edges)
