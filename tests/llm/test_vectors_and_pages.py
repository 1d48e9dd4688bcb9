"""Nearest vectors against brute force, and page verdicts on a made-up link graph."""

from __future__ import annotations

import os

import numpy as np
import pytest

from amity.llm import neighbours, url_filter


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def test_neighbours_reach_the_promised_recall(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores.round(6)))[:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        hits += len({*got} & {*best.tolist()})
        if query == 100:
            assert got == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 50))


def test_pages_follow_rules_then_their_hosts(spark):
    link = '<a class="x" href="https://{}/">there</a>'
    pages = [
        (1, "https://A.example.org/es/1", ""), (2, "http://a.example.org/x?y", link.format("good.net")),
        (3, "http://spam.com/de/1", None), (4, "http://bad.net/1", link.format("spam.com")),
        (5, "http://good.net/1", ""), (6, None, None), (7, "no host", ""), (8, "http://b.example.org/en/12#t", ""),
    ]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("a.example.org", "/x", "org/", "allow"),
        3: ("spam.com", "/de/1", "com/de/", "block"), 4: ("bad.net", "/1", None, "block"),
        5: ("good.net", "/1", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("b.example.org", "/en/12", "example.org/en/1", "block"),
    }


def test_standing_reaches_hosts_beside_larger_ones_and_far_away(spark):
    link = '<a href="https://{}/">there</a>'
    # A blocked host with many pages that nobody links to, and a small one at the end of a chain of links.
    pages = [(i, "http://large.com/de/1", "") for i in range(1000)] + [(1000, "http://spam.com/de/1", "")]
    chain = ["spam.com", *[f"h{i}.net" for i in range(33)]]
    pages += [(1001 + i, f"http://{host}/1", link.format(to)) for i, (to, host) in enumerate(zip(chain, chain[1:]))]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).where("page_id > 1000").collect()
    assert len(rows) == 33 and all(r.verdict == "block" for r in rows)
    standing = {r.host: r.distrust for r in rows}
    assert all(standing[f"h{i}.net"] == pytest.approx(0.15 * 0.85 ** (i + 1)) for i in range(33))
