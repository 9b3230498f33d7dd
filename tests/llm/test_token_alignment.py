"""Alignment of two tokenizers against all pairs of tokens compared one by one."""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from clipstat.llm import queries, token_alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, paths):
    """Result rows, without ids, of a list of texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    values = {c: i for i, c in enumerate(
        [*range(33, 127), *range(161, 173), *range(174, 256)])}
    shown = {chr(c): c for c in values}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in values)}

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    linked = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(data.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
            linked.append(None)
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        links = []
        starts = [t for _, t, _ in b]
        for i, s, e in a:
            near = b[max(bisect_right(starts, s) - 1, 0):bisect_right(starts, e)]
            links += [(i, j) for j, t, f in near if s < f and t < e]
        cut = [([], []) for _ in ends]
        for side, tokens in enumerate((a, b)):
            for i, _, e in tokens:
                cut[bisect_left(ends, e)][side].append(str(i))
        groups = ["|".join(map(",".join, group)) for group in cut]
        linked.append((len(a), len(b), groups, links))
    counts = Counter(pair for found in linked if found for pair in set(found[3]))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(highest.get(i, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest()) if found else (0, 0, 0, 0, 0, 0, "")
            for found in linked for n_a, n_b, groups, links in [found or (0, 0, [], [])]]


TEXTS = [None, "", " ", "  two  spaces ", "plain words here", "plain words here", "plain words", "▁ is no space",
         "tab\tand\nline", "éè 你好 \U0001f44d\U0001f3fd", "<s> and <|endoftext|>", "\x00", "é",
         "unbelievably antidisestablishmentarianism", "x" * 500, "12345 67890", "café naïve ﬁne"]


def test_small_texts(spark, paths):
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(TEXTS)] + [(None, "x", "plain words")],
                                 "doc_id long, run string, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *paths).collect()}
    assert found == dict(zip([*range(len(TEXTS)), None], plain([*TEXTS, "plain words"], paths)))
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_table(spark, paths, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((d["doc_id"], *row) for d, row in zip(docs, plain([d["text"] for d in docs], paths)))
    assert sorted(map(tuple, queries.aligned_tokens(spark, odd_dir).collect())) == want


def test_short_runs_and_parts_change_nothing(paths, monkeypatch):
    texts = [" ".join(t for t in TEXTS[4:] if t and "▁" not in t) + f" {i}" for i in range(30)] + TEXTS

    def result():
        tokenizers = token_alignment.Tokenizers(*paths)
        runs, run = [], token_alignment.Run(0, tokenizers, 3)
        for i, text in enumerate(texts):
            run.add(i, text)
            if run.full():
                runs.append(run.close())
                run = token_alignment.Run(0, tokenizers, 3)
        runs.append(run.close())
        shares = {}
        for _, parts in runs:
            for number, counts, _ in parts:
                shares.setdefault(number, token_alignment.Share(number, 32_000)).add_counts(counts)
        out = []
        for rows, parts in runs:
            sums = {i: [0, 0] for i in range(len(rows))}
            for number, _, uses in parts:
                for doc, best, total in zip(*token_alignment.unpacked(shares[number].add_uses(uses))):
                    sums[doc][0] += int(best)
                    sums[doc][1] += int(total)
            out += [(*row[1:5], *sums[i], row[5]) for i, row in enumerate(rows)]
        return len(runs), out

    whole = result()
    for name, value in (("SLICE", 40), ("RUN_PAIRS", 200), ("FAN_IN", 2)):
        monkeypatch.setattr(token_alignment, name, value)
    cut = result()
    assert whole[0] == 1 and cut[0] > 5
    assert whole[1] == cut[1] == plain(texts, paths)
