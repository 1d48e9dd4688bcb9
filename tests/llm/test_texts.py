"""Operators on texts, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from amity.llm import bpe, license_scan, line_dedup, mixing, near_dedup, quality_model, quality_rules, secret_scan

PROSE = "The quick brown fox jumps over the lazy dog while seven clever owls watch from an old oak near the quiet river. "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """One row per text, with a column whose name clashes with a result's."""
    rows = [(i, t, "en", source(i), len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    texts = [PROSE, None, "", "  ", "It's 3 É́ ſ İ naïve<|endoftext|>x", "a" * 3000, "hahaha" * 50, "\x1c漢字😀\x85!!"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    at_once = bpe.encode_documents(documents(spark, texts), path, decoded=True).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decoded) for r in at_once] == [(r.token_ids, r.decoded) for r in rows]


def test_secrets_equal_a_scan_without_the_index(spark):
    # Made-up credentials.
    texts = [
        "é token = 'abcdef123' Password:abc secret: x", "AKIA" + "Z9" * 8, "ab" * 12 + " " + "ab" * 11, None, "",
        "API_KEY=\"q1w2e3r4\" apikey: zzzzzz", "to\u212aen=abcdefg", "ghp_" + "a1" * 18, "to", "ken=abcdef",
    ]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(a, n, b, r.kind) for n, r in enumerate(secret_scan.RULES) for a, b in secret_scan.spans_in(text or "", r, r.compiled())]
        assert found[i] == [(a, b, kind) for a, _, b, kind in sorted(spans)]
    assert found[0][0][2] == "assign" and found[6] == []


def test_quality_rules_count_and_clean(spark):
    lines = [PROSE.strip(), PROSE.strip(), "Home | News | About | Contact", "All rights reserved."]
    texts = ["\n".join([*lines, PROSE.replace("quick", "slow") * 3]), "For " * 400, None, "", "a b c a b c d", "Buy!! Now!! All!! Of!! It!! " * 20]
    rows = quality_rules.with_rule_columns(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert rows[0].n_dup_lines == 1 and "Home" not in rows[0].clean_text and "rights" not in rows[0].clean_text
    assert not any(r.kept for r in rows[1:])
    prose = " ".join(f"word{i}" for i in range(60))
    given = documents(spark, [f"{prose}\nAll rights reserved.", *texts[1:]]).withColumn("n_words", F.lit("y"))
    assert [tuple(r) for r in quality_rules.keep_clean_documents(given).collect()] == [(0, prose, "en", "s0", len(prose), "x", "y")]


def test_mix_meets_targets_within_three_passes(spark):
    texts = [" ".join(["w"] * (20 + i)) for i in range(90)] + [None, "", "  "]
    docs = documents(spark, texts, lambda i: None if i % 5 == 0 else f"s{i % 5}")
    rows = mixing.mix_documents(docs).collect()
    taken = collections.Counter()
    for row in rows:
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row["size"]
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) <= mixing.BLOCK_WORDS and t <= 3 * size for s, (t, size) in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs).collect()))
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect())
    assert words == sum(taken.values())


def test_mix_keeps_texts_without_ids_apart(spark):
    texts = [" ".join([f"t{i}"] * 20) for i in range(60)]
    docs = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    taken = sum(r.taken for r in mixing.mix_documents(docs).collect())
    rows = [r.text.split() for r in mixing.mixed_documents(docs).collect()]
    assert sum(map(len, rows)) == taken
    words = collections.Counter(word for row in rows for word in row)
    assert max(words.values()) <= 3 * 20 and len(words) >= 45


def test_near_copies_share_a_group(spark):
    words = [f"w{i}" for i in range(200)]
    near = [*words[:100], "changed", *words[101:]]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), " ".join(words[:100]), None, "", "one two", "ONE  two"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert [rows[i].component_id for i in range(8)] == [0, 0, 0, 3, 4, 5, 6, 6]
    assert [rows[i].n_shingles for i in range(8)] == [196, 196, 196, 96, 0, 0, 1, 1]
    kept = near_dedup.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]


def test_lines_on_many_sites_stay_once(spark):
    shared, own = "This line stands on every site.", "Only document {} has this line here."
    texts = [f"{shared}\n{own.format(i)}" for i in range(12)] + [None, ""]
    rows = line_dedup.remove_shared_lines(documents(spark, texts, lambda i: f"s{i}")).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[13].text == "" and rows[12].text is None
    assert all(r.text == own.format(r.doc_id) and r.removed_lines == 1 for r in rows[1:12])
    few = line_dedup.remove_shared_lines(documents(spark, texts, lambda i: f"s{i % 9}"))
    assert few.where("removed_lines > 0").isEmpty()


def test_short_lines_on_many_sites_stay_once(spark):
    texts = [f"Menu\nAll rights reserved.\nOnly document {i} has this line here.\n\n" for i in range(12)]
    rows = line_dedup.remove_shared_lines(documents(spark, texts, lambda i: f"s{i}")).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    assert all(r.text == f"Only document {r.doc_id} has this line here.\n\n" and r.removed_lines == 2 for r in rows[1:])


def test_long_lines_need_fewer_sites(spark):
    # Passages of 60, 30 and 10 words, each on 2 sites and on 6.
    texts = [[f"Only document {i} has this line here."] for i in range(6)]
    for n in (60, 30, 10):
        for sites in (2, 6):
            for i in range(sites):
                texts[i].append(" ".join([f"p{n}on{sites}"] * n))
    docs = documents(spark, ["\n".join(t) for t in texts], lambda i: f"s{i}")
    rows = line_dedup.remove_shared_lines(docs).orderBy("doc_id").collect()
    left = [[line.split()[0] for line in r.text.split("\n")[1:]] for r in rows]
    assert left[0] == ["p60on2", "p60on6", "p30on2", "p30on6", "p10on2", "p10on6"]
    assert left[1] == ["p30on2", "p10on2", "p10on6"] and all(x == ["p10on6"] for x in left[2:])
    assert line_dedup.remove_shared_lines(docs, passages=False).where("removed_lines > 0").isEmpty()


def test_near_copies_go_whole_and_passages_from_other_documents(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    own = [[" ".join(f"d{d}l{k}w{i}" for i in range(60)) for k in range(8)] for d in range(2)]
    copy = [*own[0][:7], own[0][7].replace("w30", "changed")]
    docs = documents(spark, ["\n".join(t) for t in ([*own[0], passage], [*copy, passage], [*own[1], passage])])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: "\n".join([*own[0], passage]), 2: "\n".join(own[1])}


def test_license_phrases_and_notices(spark):
    texts = ["x MIT-License, mit license", "Licensed under the GNU General Public License, version 3.", None, "", "Apache License, Version 2.0 and CC BY-NC"]
    texts += ["Released under the MIT License.", "Under the\nMIT-License, not under the mit licenses"]
    rows = license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (0, None, None, "", "mit"), (0, None, None, "", "gpl-3"), (0, None, None, "", ""), (0, None, None, "", ""),
        (2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (1, 1, 1, "mit", "mit"), (1, 0, 0, "mit", "mit"),
    ]


def test_wrapped_notices_are_found(spark):
    texts = [
        "/*\n" + "\n".join(" * " + line for line in textwrap.wrap(notice, width)) + "\n */\n" + PROSE
        for _, notice in license_scan.NOTICES for width in (30, 70)
    ]
    apart = license_scan.NOTICES[0][1].replace(" of this ", f"\n{PROSE * 3}\n")
    rows = license_scan.scan_licenses(documents(spark, [*texts, apart])).orderBy("doc_id").collect()
    assert all(license_scan.NOTICES[i // 2][0] in r.labels.split(",") for i, r in enumerate(rows[:-1])) and rows[-1].labels == ""


def test_every_notice_has_its_own_label_only(spark):
    texts = [f"{PROSE}{notice.capitalize()}. {PROSE}" for _, notice in license_scan.NOTICES]
    apart = " ".join(f"{word} {' '.join(PROSE.split()[:4])}" for word in "licensed under the gnu general public license version 3".split())
    both = f"{license_scan.NOTICES[6][1]}. {PROSE} {license_scan.NOTICES[7][1]}"
    rows = license_scan.scan_licenses(documents(spark, [*texts, apart, both])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [*[label for label, _ in license_scan.NOTICES], "", "cc-by,cc-by-nc"]


def test_lines_with_other_ends_are_the_same(spark):
    texts = [f"\tMenu of this site\r\nOnly document {i} has this line." if i % 2 else f"Menu of this site\nOnly document {i} has this line." for i in range(14)]
    rows = line_dedup.remove_shared_lines(documents(spark, texts, lambda i: f"s{i}")).collect()
    assert sum(r.removed_lines for r in rows) == 13


def test_quality_model_tells_held_out_documents_apart(spark):
    texts = [PROSE * (1 + i % 4) if i % 2 else "Deal%%% now*** buy### " * (9 + i % 5) for i in range(80)] + [None]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    rows = quality_model.score_documents(docs, labels).collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in rows if 40 <= r.doc_id < 80) and len(rows) == 81
    paths = docs.withColumnsRenamed({"source": "host", "lang": "path"})
    same = quality_model.score_documents(paths, labels, levels=(("host",), ("host", "path"))).collect()
    assert {r.doc_id: r.quality for r in same} == pytest.approx({r.doc_id: r.quality for r in rows})


@pytest.mark.parametrize("operator", [
    bpe.encode_documents, secret_scan.scan_secrets, quality_rules.with_rule_columns, mixing.mixed_documents,
    near_dedup.drop_near_duplicates, line_dedup.drop_shared_lines, license_scan.scan_licenses,
])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).collect() == []


def test_copies_around_the_threshold_equal_brute_force(spark):
    # Texts of one made-up family, most of them 60 to 90 % alike.
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.choice(150, draw.integers(1, 8), replace=False):
            words[at] = f"x{i}at{at}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert 1 < len(set(group)) < 150 and [r.component_id for r in rows] == group
