"""License phrases against a search word by word; notices with changed words."""

import re

import numpy as np

from clipstat.llm.license_scan import NOTICES, PHRASES, find_licenses


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_phrases_match_brute_force(spark):
    r = np.random.default_rng(4)
    bits = ["MIT", "license", "Apache", "General", "public", "License.", "é", "x\n", "\x00", "(gnu)", "MIT-License", "ÉMIT"]
    texts = [" ".join(r.choice(bits, r.integers(0, 40))) for _ in range(200)] + [None, "", "mit license " * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word or 0, r.last_word or 0, r.base_labels)
                 for r in find_licenses(docs).collect())
    want = []
    for i, text in enumerate(texts):
        w = words(text)
        found = [(k, label) for label, phrase in PHRASES for k in range(len(w))
                 if w[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in found] or [0]
        want.append((i // 2, len(w), len(found), min(places), max(places), ",".join(sorted({x for _, x in found}))))
    assert got == sorted(want)


def test_notices_survive_small_changes(spark):
    bsd = next(t for label, _, t in NOTICES if label == "bsd").split()
    changed = " ".join(bsd[:6] + ["old", "and"] + bsd[7:15] + bsd[16:])
    rows = [(1, "Intro. " + changed + " end"), (2, " ".join(bsd[:5])), (3, "Licensed under CC BY-NC 4.0."),
            (4, "licensed under the terms of use in source and binary")]
    out = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].labels for i in (1, 2, 3, 4)] == ["bsd", "", "cc-by-nc", ""]
    assert out[1].spans[0].start == 1 and 0.7 <= out[1].score < 1 and out[2].score == 0 and out[1].n_base == 0


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
