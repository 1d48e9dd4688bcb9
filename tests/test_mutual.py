"""Pairs, mutual friends and triangles checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from amity import queries as q
from amity.operators import mutual


def _random_graph(seed: int, users: int = 40, hub: int = 0):
    """Adjacency lines of a random graph with one hub that lists everyone,
    split lists, repeats and self-listings."""
    rng = random.Random(seed)
    lists = {u: [v for v in range(users) if v != u and rng.random() < 0.2] for u in range(users)}
    lists[hub] = list(range(users))
    for u in rng.sample(range(users), 5):
        lists[u] = lists[u] + lists[u][:2] + [u]
    lines, n = [], 0
    for u, friends in lists.items():
        if not friends:
            continue
        half = len(friends) // 2
        for part in (friends[:half], friends[half:]):
            if part:
                n += 3
                lines.append((n, f"{u}\t" + ",".join(str(f) for f in part)))
    return lines


def _brute_force(lines):
    listed = {}
    for _, line in lines:
        user, friends = line.split("\t")
        listed.setdefault(int(user), set()).update(int(f) for f in friends.split(","))
    pairs = {}
    for u, friends in listed.items():
        for v in friends:
            a, b = min(u, v), max(u, v)
            reciprocal = a != b and a in listed.get(b, ()) and b in listed.get(a, ())
            pairs[(a, b)] = reciprocal
    mutual = {
        key: sorted(listed[key[0]] & listed[key[1]]) if rec else [] for key, rec in pairs.items()
    }
    return listed, pairs, mutual


@pytest.mark.parametrize("seed", [1, 2])
def test_mutual_friends_match_brute_force(spark, build_tables, seed):
    lines = _random_graph(seed)
    folder = build_tables(lines)
    _, pairs, mutual = _brute_force(lines)
    got = {(r.user_a, r.user_b): (r.mutual_count, list(r.mutual)) for r in q.mutual_friends(spark, folder).collect()}
    assert got == {k: (len(v), v) for k, v in mutual.items()}
    counts = {(r.user_a, r.user_b): r.mutual_count for r in q.mutual_friend_counts(spark, folder).collect()}
    assert counts == {k: len(v) for k, v in mutual.items()}
    rec = {(r.user_a, r.user_b): r.reciprocal for r in q.friend_pairs(spark, folder).collect()}
    assert rec == pairs


def test_triangles_match_brute_force(spark, build_tables):
    lines = _random_graph(3)
    folder = build_tables(lines)
    _, pairs, _ = _brute_force(lines)
    returned = {k for k, r in pairs.items() if r}
    nodes = sorted({x for k in returned for x in k})
    expected = sum(
        1
        for a, b, c in combinations(nodes, 3)
        if (a, b) in returned and (a, c) in returned and (b, c) in returned
    )
    assert q.triangle_count(spark, folder).first().triangles == expected


def test_top_pairs_rank_by_count_then_ids(spark, build_tables):
    lines = _random_graph(4)
    folder = build_tables(lines)
    _, _, mutual = _brute_force(lines)
    expected = sorted(mutual.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:10]
    got = q.top_mutual_pairs(spark, folder, k=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert [((r.user_a, r.user_b), list(r.mutual)) for r in got] == expected


def test_histogram_sums_to_pair_count(spark, build_tables):
    lines = _random_graph(5)
    folder = build_tables(lines)
    _, pairs, mutual = _brute_force(lines)
    hist = {r.mutual_count: r.pairs for r in q.mutual_count_histogram(spark, folder).collect()}
    assert sum(hist.values()) == len(pairs)
    for count, n in hist.items():
        assert n == sum(1 for v in mutual.values() if len(v) == count)


def test_friend_counts_match_brute_force(spark, build_tables):
    lines = _random_graph(6)
    folder = build_tables(lines)
    listed, pairs, _ = _brute_force(lines)
    ids = set(listed) | {f for fs in listed.values() for f in fs}
    got = {r.user_id: (r.listed, r.listed_by, r.reciprocal) for r in q.friend_counts(spark, folder).collect()}
    for u in ids:
        by = sum(1 for v, fs in listed.items() if u in fs)
        rec = sum(1 for (a, b), r in pairs.items() if r and u in (a, b))
        assert got[u] == (len(listed.get(u, ())), by, rec)
    assert set(got) == ids


def test_lookups_use_the_full_result(spark, build_tables):
    lines = [(1, "1\t2,3"), (2, "2\t1,3"), (3, "3\t1,2"), (4, "4\t4"), (5, "5\t1")]
    # Made-up requests: reversed order, repeats, a null id, a pair with no
    # edge and a self pair.
    lookups = [(1, 2, 1), (2, 1, 2), (3, 1, None), (4, 2, 4), (5, 4, 4), (6, 1, 5)]
    folder = build_tables(lines, lookups=lookups)
    got = {(r.user_a, r.user_b): list(r.mutual) for r in q.lookup_pair_mutual_friends(spark, folder).collect()}
    assert got == {(1, 2): [3], (4, 4): [], (1, 5): []}


def test_hubs_with_thousands_of_friends(spark, build_tables):
    first, second = range(10, 4000), range(2000, 6000)
    lines = [(1, "1\t2," + ",".join(map(str, first))), (2, "2\t1," + ",".join(map(str, second))), (3, "10\t1"), (4, "3000\t1,2")]
    got = {(r.user_a, r.user_b): list(r.mutual) for r in q.mutual_friends(spark, build_tables(lines)).collect()}
    assert got[(1, 2)] == list(range(2000, 4000))
    assert got[(1, 10)] == [] and got[(1, 3000)] == [2] and got[(2, 3000)] == [1]
    assert len(got) == 1 + len(first) + len(second)


@pytest.mark.parametrize("piece", [512, 2])
def test_lists_in_pieces_share_all_friends(spark, build_tables, monkeypatch, piece):
    monkeypatch.setattr(mutual, "PIECE", piece)
    draw = random.Random(7)
    listed = {u: {v for v in range(40) if draw.random() < (0.9 if u < 3 else 0.3)} for u in range(40)}
    folder = build_tables([(u, f"{u}\t" + ",".join(map(str, friends))) for u, friends in listed.items() if friends])
    pairs = {(min(u, v), max(u, v)) for u in listed for v in listed[u]}
    expected = {(a, b): sorted(listed[a] & listed[b]) if a != b and b in listed[a] and a in listed[b] else [] for a, b in pairs}
    assert {(r.user_a, r.user_b): r.mutual for r in q.mutual_friends(spark, folder).collect()} == expected
    assert {(r.user_a, r.user_b): r.mutual_count for r in q.mutual_friend_counts(spark, folder).collect()} == {p: len(m) for p, m in expected.items()}
    both = {(r.user_a, r.user_b): (r.friends_a, r.friends_b) for r in q.pair_friend_lists(spark, folder).collect()}
    assert both == {(a, b): (sorted(listed[a]), sorted(listed[b])) for a, b in pairs}


def test_shared_friends_travel_together(spark):
    edges = spark.createDataFrame([(u, v) for u in (1, 2) for v in range(1, 101)], "user_id long, friend_id long")
    found = mutual.shared_pieces(spark.createDataFrame([(1, 2)], "user_a long, user_b long"), edges).collect()
    assert len(found) == 1 and sorted(found[0].shared) == list(range(1, 101))


def test_lists_in_one_piece_are_not_grouped_by_pair(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (2, 3)], "user_id long, friend_id long")
    found = mutual.mutual_lists(None, edges)
    assert {(r.user_a, r.user_b): r.mutual for r in found.collect()} == {(1, 2): [3], (1, 3): [], (2, 3): []}
    whole = found._jdf.queryExecution().optimizedPlan().toString().split("\n:- ")[1]
    assert "flatten" not in whole


def test_all_pairs_are_found_without_grouping_listings(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 1), (1, 3), (2, 3), (4, 1)], "user_id long, friend_id long")
    expected = {(1, 2): [1, 3], (1, 1): [], (1, 3): [], (2, 3): [], (1, 4): []}
    found = mutual.mutual_lists(None, edges)
    assert {(r.user_a, r.user_b): r.mutual for r in found.collect()} == expected
    whole = found._jdf.queryExecution().optimizedPlan().toString().split("\n:- ")[1]
    assert "Aggregate" not in whole
