"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both token sequences of a text cut its bytes.  Every stretch between two neighbouring cuts links the
two tokens that cover it.  How many documents hold a linked pair is counted outside memory: pairs and
documents are written as sorted, compressed runs, dealt by a digit of the first tokenizer's id.
Each share then merges the counts of its runs through a heap.  As all pairs of one id follow each
other, its highest count is known at once, and the uses of the pairs stream back to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clipstat.llm.batches import short_batches
from clipstat.llm.packing import byte_characters
from clipstat.operators.maintain import stage

#: Characters that are aligned at a time.
SLICE = 1 << 20

#: No token of either kind goes on after a single space, so both tokenizers read word by word.
WORDS = regex.compile(r"(?<=\S) (?=\S)")

#: Words whose ids a Python worker remembers, and the longest of these.
REMEMBERED, SHORT = 500_000, 64

#: A run closes with the document that takes it to this many pairs or documents.
RUN_PAIRS, RUN_DOCS = 4_000_000, 100_000

#: Runs merged at a time.
FAN_IN = 64


class Tokenizers:
    """The two tokenizers, and for each id its bytes and how it is written in a list of groups."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        shown = byte_characters()
        values = {chr(shown.get(b, b)): b for b in range(256)}
        size, pieces = self.first.get_vocab_size(), self.second.get_piece_size()
        token = lambda t: bytes(values[c] for c in t) if all(c in values for c in t) else t.encode()
        piece = lambda i: bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i) \
            else self.second.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = [[token(self.first.id_to_token(i)) for i in range(size)], [piece(i) for i in range(pieces)]]
        self.lengths = [np.array(list(map(len, b)), np.int64) for b in self.bytes]
        written = [f"{i}{end}".encode() for n, last in ((size, "|"), (pieces, ";")) for end in (",", last) for i in range(n)]
        self.written = np.array(written, object)

        self.known: tuple[dict, dict] = {}, {}
        self.bad: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Find the ids of words after a space, little-endian and 32 bits each.  The second tokenizer puts the space
        there itself.  Words that one of them does not give back have no ids and are ``bad``."""
        if len(self.known[0]) > REMEMBERED:
            for known in self.known:
                known.clear()
            self.bad.clear()
        new = list(words - self.known[0].keys())
        found = ([e.ids for e in self.first.encode_batch([" " + w for w in new], add_special_tokens=False)],
                 self.second.encode(new, num_threads=1)) if new else ((), ())
        for word, *ids in zip(new, *found):
            if any(b"".join(map(b.__getitem__, i)) != b" " + word.encode() for b, i in zip(self.bytes, ids)):
                self.bad.add(word)
                ids = (), ()
            for known, i in zip(self.known, ids):
                known[word] = np.array(i, "<u4").tobytes()

    def forget_long(self, words: set[str]) -> None:
        for word in words:
            if len(word) > SHORT:
                for known in self.known:
                    del known[word]
                self.bad.discard(word)


def parts_of(text: str) -> Iterator[str]:
    """The text cut at some of the single spaces between its words."""
    start = 0
    while len(text) - start > SLICE and (cut := WORDS.search(text, start + SLICE)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class Run:
    """Documents whose pairs are counted together."""

    def __init__(self, number: int, tokenizers: Tokenizers, shares: int):
        self.number, self.t, self.shares = number, tokenizers, shares
        self.ids, self.totals, self.digests, self.bad = [], [], [], set()
        self.waiting, self.size, self.pairs, self.counted = [], 0, [], 0
        self.per_share = -(-len(tokenizers.bytes[0]) // shares)

    def add(self, doc_id, text: str | None) -> None:
        doc = len(self.ids)
        self.ids.append(doc_id)
        self.totals.append(np.zeros(4, np.int64))
        self.digests.append(None)
        for part in parts_of(text) if text else ():
            self.waiting.append((doc, WORDS.split(part)))
            self.size += len(part)
            if self.size >= SLICE:
                self.align()

    def align(self) -> None:
        """Groups and links of the parts read so far."""
        waiting, self.waiting, self.size = self.waiting, [], 0
        words = {word for _, part in waiting for word in part}
        self.t.learn(words)
        self.bad.update(doc for doc, part in waiting if self.t.bad and not self.t.bad.isdisjoint(part))
        found = [(doc, *(b"".join(map(known.__getitem__, part)) for known in self.t.known)) for doc, part in waiting
                 if doc not in self.bad]
        self.t.forget_long(words)
        if not found:
            return
        doc, *ids = zip(*found)
        sizes = [np.array(list(map(len, i))) // 4 for i in ids]
        a, b = (np.frombuffer(b"".join(i), "<u4").astype(np.int64) for i in ids)
        ends_a, ends_b = self.t.lengths[0][a].cumsum(), self.t.lengths[1][b].cumsum()
        cuts = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        twice = np.diff(cuts, append=-1) == 0
        common, cuts = cuts[twice], cuts[~twice]
        of_a, of_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)

        part_a, part_b = sizes[0].cumsum(), sizes[1].cumsum()  # where parts end, in tokens, links and groups
        part_links = np.searchsorted(cuts, ends_a[part_a - 1], "right")
        part_groups = np.searchsorted(common, ends_a[part_a - 1], "right")
        for d, *n in zip(doc, *(np.diff(x, prepend=0) for x in (part_a, part_b, part_groups, part_links))):
            self.totals[d] += n

        # Ids as written, the first tokenizer's of each group before the second's.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        before = np.concatenate(([0], last_b + 1))
        order = np.empty(len(a) + len(b), np.int64)
        vocabulary = len(self.t.bytes[0])
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        order[np.arange(len(a)) + before[group_a]] = a + vocabulary * closes_a
        order[np.arange(len(b)) + last_a[group_b] + 1] = b + len(self.t.bytes[1]) * closes_b + 2 * vocabulary
        written = self.t.written[order].tolist()
        start = 0
        for d, end in zip(doc, (part_a + part_b).tolist()):
            text = b"".join(written[start:end])[:-1]
            if self.digests[d] is None:
                self.digests[d] = hashlib.sha256(text)
            else:
                self.digests[d].update(b";" + text)
            start = end

        owner = np.repeat(np.array(doc), np.diff(part_links, prepend=0))
        first = a[of_a]
        pair = (first % self.shares * self.per_share + first // self.shares) * len(self.t.bytes[1]) + b[of_b]
        keys = np.sort(pair * RUN_DOCS + owner)
        start = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, n = keys[start], np.diff(start, append=len(keys))
        self.pairs.append((keys, n))
        self.counted += len(keys)

    def full(self) -> bool:
        return self.counted >= RUN_PAIRS or len(self.ids) >= RUN_DOCS

    def close(self) -> tuple[list[tuple], list[tuple]]:
        """Rows (id, tokens of each kind, groups, links, digest) and shares (share, counts, uses)."""
        self.align()
        rows = []
        for doc, (doc_id, totals, digest) in enumerate(zip(self.ids, self.totals, self.digests)):
            whole = digest is not None and doc not in self.bad
            rows.append((doc_id, *(totals.tolist() if whole else [0] * 4), digest.hexdigest() if whole else ""))
        if not self.pairs:
            return rows, []
        keys, n = (np.concatenate(x) for x in zip(*self.pairs))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        start = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, n = keys[start], np.add.reduceat(n, start)
        if self.bad:
            good = ~np.isin(keys % RUN_DOCS, list(self.bad))
            keys, n = keys[good], n[good]
        pair, doc = np.divmod(keys, RUN_DOCS)
        share = pair // (self.per_share * len(self.t.bytes[1]))
        bounds = np.searchsorted(share, np.arange(self.shares + 1))
        shares = []
        for s in np.flatnonzero(np.diff(bounds)).tolist():
            at = slice(bounds[s], bounds[s + 1])
            pairs, docs = np.unique(pair[at], return_counts=True)
            shares.append((s, packed(pairs, docs), packed(pairs, docs, doc[at], n[at])))
        return rows, shares


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; the first is ascending."""
    first, *rest = columns
    data = [np.diff(first, prepend=0), *rest]
    small = [x.astype("<u4") if not len(x) or x.max() < 1 << 32 else x.astype("<u8") for x in data]
    head = np.array([len(small), *(v for x in small for v in (len(x), x.itemsize))], "<u8").tobytes()
    return zstandard.compress(head + b"".join(x.tobytes() for x in small), 1)


def unpacked(data: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    n = int(np.frombuffer(data, "<u8", 1)[0])
    sizes, at, columns = np.frombuffer(data, "<u8", 2 * n, 8).tolist(), 8 + 16 * n, []
    for length, width in zip(sizes[::2], sizes[1::2]):
        columns.append(np.frombuffer(data, f"<u{width}", length, at).astype(np.int64))
        at += length * width
    columns[0] = columns[0].cumsum()
    return columns


def merged(runs: list[bytes]) -> bytes:
    """One run with the sums of several sorted ones."""
    pairs, counts = [], []
    last = -1
    for pair, n in heapq.merge(*(zip(*(c.tolist() for c in unpacked(run))) for run in runs)):
        if pair == last:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
            last = pair
    return packed(np.array(pairs, np.int64), np.array(counts, np.int64))


class Share:
    """Counts of all pairs of one share, and what they add to the documents."""

    def __init__(self, number: int, pieces: int):
        self.number, self.pieces, self.runs, self.pairs = number, pieces, [], None

    def add_counts(self, run: bytes) -> None:
        self.runs.append(run)
        if len(self.runs) == FAN_IN:
            self.runs = [merged(self.runs)]

    def add_uses(self, uses: bytes) -> bytes:
        """Per document of a run: links whose count is the highest of their first id, and the sum of counts."""
        if self.pairs is None:
            self.pairs, self.counts = unpacked(merged(self.runs))
            first = self.pairs // self.pieces
            start = np.flatnonzero(np.diff(first, prepend=-1))
            highest = np.maximum.reduceat(self.counts, start)
            self.best = self.counts == np.repeat(highest, np.diff(start, append=len(first)))
        pairs, docs, doc, n = unpacked(uses)
        at = np.repeat(np.searchsorted(self.pairs, pairs), docs)
        best, total = np.zeros((2, doc.max() + 1), np.int64)
        np.add.at(best, doc, n * self.best[at])
        np.add.at(total, doc, n * self.counts[at])
        return packed(np.arange(len(best)), best, total)


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of both tokenizers on every text, one row per row of ``docs``.

    ``first`` is the path of a byte-level BPE file, ``second`` that of a piece model; both read the text
    after one space.  ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between bytes where tokens
    of both end, ``n_links`` the overlapping token pairs, ``n_best`` those held by as many documents as any pair
    of their first token, and ``count_sum`` sums over links how many documents hold the pair.  ``groups_sha256``
    is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or not given back
    byte for byte by both tokenizers have zeros and an empty digest.  Rows that repeat an id count as documents
    of their own.  Other columns are left out.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_field = T.StructField("doc_id", docs.schema[id_col].dataType)
    counted = T._parse_datatype_string("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
    schema = T.StructType([T.StructField("run", T.LongType()), T.StructField("place", T.LongType()), id_field, *counted,
                           T.StructField("share", T.IntegerType()), T.StructField("counts", T.BinaryType()),
                           T.StructField("uses", T.BinaryType())])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(first, second), TaskContext.get().partitionId() << 33
        run = Run(number, tokenizers, shares)

        def rows(run: Run) -> Iterator[pa.RecordBatch]:
            texts, parts = run.close()
            for at in range(0, len(texts), 10_000):
                columns = list(zip(*texts[at:at + 10_000]))
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip([[run.number] * size, range(at, at + size), *columns], arrow.types)]
                    + [pa.nulls(size, t) for t in arrow.types[-3:]], schema=arrow)
            for at in range(0, len(parts), 100):
                columns = list(zip(*parts[at:at + 100]))
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.number] * size, pa.int64())] + [pa.nulls(size, t) for t in arrow.types[1:-3]]
                    + [pa.array(v, t) for v, t in zip(columns, arrow.types[-3:])], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                run.add(doc_id, text)
                if run.full():
                    yield from rows(run)
                    run = Run(run.number + 1, tokenizers, shares)
        yield from rows(run)

    with short_batches(spark):
        stored = stage(docs.select(id_col, text_col).mapInArrow(runs, schema), "token_pairs")

    pieces = _piece_count(second)

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = None
        for batch in batches:
            found = []
            for number, run, counts, uses in zip(*(batch[c].to_pylist() for c in ("share", "run", "counts", "uses"))):
                if share is None or share.number != number:
                    share = Share(number, pieces)
                if counts is not None:
                    share.add_counts(counts)
                else:
                    found.append((run, share.add_uses(uses)))
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("run", "adds"), map(list, zip(*found)))))

    blocks = stored.where(F.col("share").isNotNull())
    both = blocks.select("share", "run", "counts", F.lit(None).cast("binary").alias("uses")).unionByName(
        blocks.select("share", "run", F.lit(None).cast("binary").alias("counts"), "uses"))
    adds = (both.repartition("share").sortWithinPartitions("share", F.col("counts").isNull(), "run")
            .mapInArrow(contributions, "run long, adds binary"))

    texts = stored.where(F.col("share").isNull()).select("run", "place", "doc_id", *counted.names)
    result = T.StructType([id_field, *counted.fields[:4], T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType()), counted.fields[4]])

    def add_up(rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, len(rows)), np.int64)
        for part in parts["adds"]:
            _, best, total = unpacked(part)
            sums[0, :len(best)] += best
            sums[1, :len(total)] += total
        place = rows["place"].to_numpy()
        return rows.assign(n_best=sums[0][place], count_sum=sums[1][place])[result.names]

    return texts.groupBy("run").cogroup(adds.groupBy("run")).applyInPandas(add_up, result)


def _piece_count(path: str) -> int:
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path).get_piece_size()
