"""Toxicity of made-up texts, some with disguised insults."""

from __future__ import annotations

import random

import pytest

from amity.llm import toxicity

SCHEMA = "doc_id long, text string, score string"
WORDS = "river stone window garden morning letter number people island market".split()
INSULTS = {"idiot": "1d10t", "stupid": "stuuupid", "moron": "m o r o n"}


@pytest.fixture(scope="module")
def scored(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = draw.choices(WORDS, k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice([*INSULTS]) + draw.choice(["", "s", "ly"])
        rows.append((i, " ".join(words) + ".", "x"))
    plain = " ".join(WORDS)
    rows += [(1000 + i, f"{plain} {hidden}, {plain}", "x") for i, hidden in enumerate(INSULTS.values())]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, plain * 5000, "x"), (2003, "4 a b 12.50 0x1f3a9c", "x"), (3, rows[3][1], "x")]
    labels = [(i, int(i % 4 == 0)) for i in range(0, 300)] + [(301, None), (None, 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = toxicity.score_documents(documents, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows)
    return documents, {r.doc_id: r for r in found}


def test_held_out_documents(scored):
    found = scored[1]
    assert all(found[i].predicted == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_disguised_insults_are_found_and_odd_texts_left_alone(scored):
    found = scored[1]
    assert [found[1000 + i].predicted for i in range(3)] == [1, 1, 1]
    assert [found[2000 + i].predicted for i in range(4)] == [0, 0, 0, 0]


def test_restored_texts(scored):
    rows = {r.doc_id: r.restored for r in toxicity.restore_texts(scored[0]).where("doc_id >= 1000").collect()}
    assert [rows[1000 + i].split()[len(WORDS)] for i in range(3)] == [*INSULTS]
    assert rows[2000] == "" and rows[2001] == ""


def test_without_labels_or_texts(spark, scored):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.score_documents(scored[0], none).collect()}) == 1
    assert toxicity.score_documents(scored[0].limit(0), none).collect() == []
