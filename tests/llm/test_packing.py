"""Packing: exact round trip of the ids, gapless sequences, and few of them."""

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from clipstat.llm.packing import Plan, WordIds, pack


def sequences(plan):
    out = defaultdict(list)
    for length, first, last, sequence, per, offset in plan.rows:
        for k in range(last - first):
            out[sequence + k // per].append((offset + k % per * length, length))
    return {k: sorted(v) for k, v in out.items()}


def fewest(sizes, capacity):
    @lru_cache(None)
    def solve(rest):
        if not rest:
            return 0
        fills = {()}
        for i, x in enumerate(rest[1:], 1):
            fills |= {f + (i,) for f in fills if rest[0] + sum(rest[j] for j in f) + x <= capacity}
        return 1 + min(solve(tuple(x for i, x in enumerate(rest) if i and i not in f)) for f in fills)
    return solve(tuple(sorted(sizes, reverse=True)))


def test_plans_are_gapless_and_near_the_optimum():
    r = np.random.default_rng(1)
    extra = 0
    for _ in range(60):
        capacity = int(r.integers(5, 30))
        sizes = r.integers(1, capacity + 1, r.integers(1, 9)).tolist()
        plan = Plan({x: sizes.count(x) for x in sizes}, capacity)
        out = sequences(plan)
        assert sorted(n for v in out.values() for _, n in v) == sorted(sizes)
        for places in out.values():
            assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
            assert sum(n for _, n in places) <= capacity
        assert len(out) == plan.sequences
        extra += plan.sequences - fewest(sizes, capacity)
    assert extra <= 1


def test_large_counts_need_a_short_plan():
    counts = {int(x): int(n) for x, n in zip(range(1, 4097), np.random.default_rng(2).integers(0, 10**9, 4096))}
    plan = Plan(counts, 4096)
    total = sum(k * n for k, n in counts.items())
    assert plan.sequences <= 1.01 * total / 4096 and len(plan.rows) < 100_000


def test_ids_of_parts_are_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, ids = Tokenizer.from_file(path).encode, WordIds(path)
    for text in ["a<|endoftext|>b <|ENDOFTEXT|> B", "e\u0301x \u00e9. \u00c9. \u0130stanbul \u0149x \u00aa\u00b2 x\u00b2", "don't DON'T it's-s 's'll",
                 "a\u00a0b\u2003c\x1cd\x85e\x0bf\r\ng", "\u01c4 \u00df \u1e9e \u017f a_b x1.5,7 $$$ \ud55c\uad6d\uc5b4 \u00f7a\u00d7b", "q\u0301, a\u0327b\u0301. \u03a3\u0391\u03a3"]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_ids_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  World's\n\nend", None, "", " ", "x" * 5000, "ÉÀ 12345 I'll\t<|endoftext|> ñ   ΣΑΣ é",
             " ".join(f"word{i}" for i in range(900))] + [f"short text {i}" for i in range(50)]
    docs = spark.createDataFrame([(i % 55, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    out = pack(docs.repartition(3), tokenizer=path, capacity=64, with_ids=True).collect()
    encode = Tokenizer.from_file(path).encode
    want = sorted((encode(t or "", add_special_tokens=False).ids + [1] for t in texts))
    whole, rows = defaultdict(list), defaultdict(list)
    for r in out:
        assert 4 * r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        rows[r.sequence_id].append((r.offset, r.length))
        if r.doc_id > 1:
            whole[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for v in rows.values():
        assert [a for a, _ in sorted(v)] == np.cumsum([0] + [n for _, n in sorted(v)])[:-1].tolist()
    for parts in whole.values():
        ids = [i for _, _, x in sorted(parts) for i in x]
        assert ids in want and [s for _, s, _ in sorted(parts)] == list(range(0, len(ids), 64))
    assert sum(r.length for r in out) == sum(map(len, want))
    assert pack(docs.limit(0), tokenizer=path).count() == 0
