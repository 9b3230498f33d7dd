"""Near duplicates against all pairs of small corpora."""

import numpy as np
import pytest

from clipstat.llm import near_dedup
from clipstat.llm.near_dedup import REGISTERS, drop_near_copies, may_reach, near_copy_groups, registers, shingle_set

SCHEMA = "doc_id long, text string, n string, kept string, row string"


def shingles(text, size):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {(i, len(sets[i]), top(i)) for i in sets}


def corpus(seed=3):
    r = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(300)])
    texts = []
    for size, copies in ((60, 90), (150, 12), (30, 6), (8, 4), (3000, 3)):
        base = r.choice(words, size)
        for _ in range(copies):
            copy = base.copy()
            spots = r.random(size) < r.choice([0, 0.02, 0.05, 0.08])
            copy[spots] = r.choice(words, spots.sum())
            texts.append(" ".join(copy))
    texts += [" ".join(r.choice(words, 50)) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "É x", "é x"]
    return [(i, texts[k]) for i, k in enumerate(r.permutation(len(texts)))]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA).repartition(4)
    out = near_copy_groups(docs, shingle_words=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == expected(rows, size)
    assert len(out) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_drop_keeps_columns_and_one_row(spark):
    rows = [(1, "a b c d e f", "1", "k", "r"), (1, "a b c d e f", "1", "k", "r"), (2, "A b c d e f", None, None, None),
            (None, "a b c d e f", None, None, None), (None, "q", None, None, None), (4, None, "4", None, None)]
    out = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted([tuple(r) for r in out.collect()], key=str) == sorted([rows[0], rows[4], rows[5]], key=str)
    assert drop_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_wordless_rows_stay(spark):
    rows = [(1, None, "1", "k", "r"), (1, None, "1", "k", "r"), (2, " ", "1", "k", "r"), (2, " ", "1", "k", "r"),
            (3, "a b", None, None, None), (3, "a b", None, None, None)]
    out = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted([tuple(r) for r in out.collect()], key=str) == sorted(rows[:5], key=str)


def test_repeated_rows_give_one_link(spark, monkeypatch):
    """Two similar texts, each stored 300 times under its own id."""
    words = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i % 2, words + " end" * (i % 2)) for i in range(600)], "doc_id long, text string")
    links, stage = [], near_dedup.stage

    def counted(df, name):
        stored = stage(df, name)
        if name == "leader_links":
            links.append(stored.count())
        return stored

    monkeypatch.setattr(near_dedup, "stage", counted)
    assert {r["component_id"] for r in near_copy_groups(docs).collect()} == {0} and links == [1]


def test_sketches_merge_and_estimate():
    r = np.random.default_rng(5)
    pool = np.unique(r.integers(0, 1 << 63, 3000).astype(np.uint64))
    a, b = pool[:1100], pool[100:1200]
    assert (np.maximum(registers(a), registers(b)) == registers(np.union1d(a, b))).all()
    same = (registers(a) == registers(b)).mean()
    assert abs(same - 1000 / 1200) < 0.1
    pairs = np.stack([registers(a)] * 2), np.stack([registers(b), registers(pool[1000:2100])])
    assert may_reach(*pairs, np.full((2, 2), 1100), 0.8).tolist() == [True, False]
    assert len(registers(shingle_set("one", 2))) == REGISTERS == near_dedup.BANDS * near_dedup.ROWS
