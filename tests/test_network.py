"""Distances, recommendations and standing of users against plain Python, on small made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from amity import queries as q


def _graph(seed, users=60, likely=0.04):
    """Listings of a random graph: 0 is listed by nearly all, 100-112 form a chain, 200 lists only itself."""
    draw = random.Random(seed)
    listed = {u: {v for v in range(users) if u != v and draw.random() < likely} for u in range(users)}
    for u in range(1, users):
        if draw.random() < 0.9:
            listed[u].add(0)
    listed |= {u: {u + 1} for u in range(100, 112)} | {200: {200}, 201: {202}}
    return {u: friends for u, friends in listed.items() if friends}


def _lines(listed):
    return [(i, f"{u}\t" + ",".join(map(str, sorted(friends)))) for i, (u, friends) in enumerate(listed.items())]


def _links(listed):
    links = defaultdict(set)
    for u, friends in listed.items():
        for v in friends - {u}:
            links[u].add(v)
            links[v].add(u)
    return links


def _distances(links, start):
    found, level = {start: 0}, [start]
    while level:
        level = [v for v in {v for u in level for v in links[u]} if v not in found]
        found |= dict.fromkeys(level, found[max(found, key=found.get)] + 1)
    return found


@pytest.mark.parametrize("likely", [0.0, 0.04])
def test_separation_of_requested_pairs(spark, build_tables, likely):
    listed = _graph(1, likely=likely)
    if likely:
        listed[0] = {100}  # the popular user also begins the chain
    draw = random.Random(2)
    ids = [*range(60), *range(100, 113), 200, 201, 202, 999]
    asked = [(draw.choice(ids), draw.choice(ids)) for _ in range(60)] + [(112, 100), (100, 112), (999, 999), (5, None), (59, 112), (200, 200)]
    folder = build_tables(_lines(listed), lookups=[(i, x, y) for i, (x, y) in enumerate(asked)])
    found = {(r.user_a, r.user_b): r.distance for r in q.pair_separation(spark, folder).collect()}
    links = _links(listed)
    pairs = {(min(p), max(p)) for p in asked if None not in p}
    assert found == {(a, b): _distances(links, a).get(b) for a, b in pairs}
    assert found[100, 112] == 12 and found[999, 999] == 0
