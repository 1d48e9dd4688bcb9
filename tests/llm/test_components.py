"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from amity.llm.components import components

SCHEMA = "node long, other long"
DRAW = random.Random(1)
GRAPHS = {
    "random": [(DRAW.randrange(300), DRAW.randrange(300)) for _ in range(180)],
    "path": [(i, i + 1) for i in range(100)],
    "hub with the largest id": [(999, i) for i in range(50)],
    "only a link to itself": [(3, 3)],
    "empty": [],
}


def expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ends in links:
        small, large = sorted(map(root, ends))
        parent[large] = small
    return {x: root(x) for x in parent if root(x) != x}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components_equal_union_find_at_once_and_in_two_steps(spark, links):
    half = len(links) // 2
    first, rest = (spark.createDataFrame(part, SCHEMA) for part in (links[:half], links[half:]))
    for found in (components(first.unionByName(rest)), components(rest, components(first))):
        assert {r.node: r.component for r in found.collect()} == expected(links)
