"""Passages of benchmark items in documents.

The windows of all benchmark items form one Aho-Corasick automaton.  Its alphabet is the
benchmark's vocabulary: every word is one symbol, so a document is scanned once, a match ends
at a word number, and word numbers lead back to character offsets of the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.operators.maintain import stage

HITS = "n_words long, hit_words array<int>, items array<string>, spans array<struct<start:int,end:int>>"

#: Characters of benchmark text in one automaton (about 100 MB of memory); larger benchmarks are
#: scanned for in several passes.
AUTOMATON_CHARS = 1_000_000

#: A-Z become a-z, other ASCII characters that are neither letter nor digit become a blank.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class Symbols(dict):
    """One character for each benchmark word; other words are NUL."""

    def learn(self, word: bytes) -> str:
        if word not in self:
            code = len(self) + 1
            self[word] = chr(code if code < 0xD800 else code + 0x800)
        return self[word]

    def __missing__(self, word: bytes) -> str:
        return "\0"


class Scanner:
    """Automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.symbols = Symbols()
        owners: dict[str, set] = {}
        for item, text in items:
            line = "".join(map(self.symbols.learn, words(text)))
            for k in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[k:k + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, ids in owners.items():
            self.automaton.add_word(passage, (len(passage), ids))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[int], list[str], list[tuple[int, int]]]:
        """Number of words, words inside any passage, items found, and their character spans."""
        line = "".join(map(self.symbols.__getitem__, words(text)))
        if not line or not len(self.automaton):
            return len(line), [], [], []
        inside, found = np.zeros(len(line) + 2, np.int8), set()
        for end, (length, ids) in self.automaton.iter(line):
            inside[end - length + 2:end + 2] = 1
            found |= ids
        if not found:
            return len(line), [], [], []
        edges = np.flatnonzero(np.diff(inside))
        spots = [m.span() for m in _WORD.finditer(text)]
        spans = [(spots[a][0], spots[b - 1][1]) for a, b in zip(edges[::2], edges[1::2])]
        return len(line), (np.flatnonzero(inside) - 1).tolist(), sorted(found - {None}), spans


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, into: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``hit_words`` (numbers of the words inside a
    passage), ``items`` (ids of the benchmark items found, as text) and ``spans`` (start and end of the
    passages in the text, in code points; overlapping when they come from separate passes).

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter.  Null and
    empty texts have no words.  Items with a null id count as hits but are not named.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(chars // AUTOMATON_CHARS) + 1
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        found = _scan(docs, [tuple(r) for r in block], F.col(text_col), window)
        if k == 0:
            docs = docs.withColumn(into, found)
        else:
            docs = stage(docs, "passages").withColumn("_more", found).withColumn(into, F.struct(
                F.col(f"{into}.n_words"), F.array_union(f"{into}.hit_words", "_more.hit_words").alias("hit_words"),
                F.array_union(f"{into}.items", "_more.items").alias("items"),
                F.array_union(f"{into}.spans", "_more.spans").alias("spans"))).drop("_more")
    return docs


def _scan(docs: DataFrame, items: list[tuple], text: Column, window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    ready: list[Scanner] = []

    @F.pandas_udf(HITS)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.append(Scanner(shared.value, window))
        return pd.DataFrame([ready[0].scan(x) for x in texts], columns=["n_words", "hit_words", "items", "spans"])

    return scanned(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """The rows whose text holds no passage of a benchmark item."""
    found = find_passages(docs, benchmark, text_col, window=window, into="_passages")
    return found.where(F.size("_passages.hit_words") == 0).select(*docs.columns)
