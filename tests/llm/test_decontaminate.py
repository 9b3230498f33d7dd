"""Benchmark passages against a search window by window."""

import re

import numpy as np
import pytest

from clipstat.llm import decontaminate
from clipstat.llm.decontaminate import drop_contaminated, find_passages


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        own = words(body)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == own[k:k + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(doc), sorted(hit), sorted(found)


def case(seed=2):
    r = np.random.default_rng(seed)
    vocabulary = ["the", "Of", "été", "x1", "ñ", "日本", "a-b", "End."] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(r.choice(vocabulary, r.integers(1, 25)))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "?!"), (3, "second text of an item id")]
    docs = [" ".join(r.choice(vocabulary, 30)) + "! " + (items[i % 30][1] or "").upper().replace("É", "é") + "\n tail"
            for i in range(40)]
    return items, docs + [None, "", "...", docs[0] * 20]


@pytest.mark.parametrize("block", [1_000_000, 500])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", block)
    items, texts = case()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in find_passages(docs, bench, window=6).collect():
        p = r.passages
        assert (p.n_words, sorted(p.hit_words), sorted(p.items)) == expected(r.text, items, 6)
        inside = [w for a, b in p.spans for w in words(r.text[a:b])]
        assert set(inside) == {words(r.text)[k] for k in p.hit_words}


def test_dropping_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "say one two three now"), (2, "one two"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "One, two: THREE")], "item_id long, text string")
    assert [r.doc_id for r in drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [2, 3]
    assert drop_contaminated(docs, bench.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), bench).columns == docs.columns
