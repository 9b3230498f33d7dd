"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens, and in each of them the neighbours of the lowest merge rank are
joined first, the leftmost of equal ones.  The candidates wait in a queue with one bucket per
rank; a bitmap of two levels finds the lowest bucket in use, so a pre-token of n bytes takes about
n steps however long it is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and numbers that came after Unicode 16.  The vocabularies' own pattern counts them as other characters.
LATER_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
LATER_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"

#: How texts are cut into pre-tokens, as published with the vocabularies of this kind.
PRE_TOKEN = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{LATER_LETTERS}]]+| ?[\p{{N}}--[{LATER_NUMBERS}]]+"
    rf"| ?[[^\s\p{{L}}\p{{N}}]||[{LATER_LETTERS}{LATER_NUMBERS}]]+|\s+(?!\S)|\s+")

#: The same for texts without characters from the first of the later letters on, where it is faster.
PLAIN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
HIGH = re.compile("[\u0558-\U0010FFFF]")

#: A pre-token always starts at a single space between two other characters.
SAFE_CUT = regex.compile(r"\S(?= \S)")

#: Characters of a long text that are cut into pre-tokens at a time.
STRETCH = 1 << 20

#: Pre-tokens whose ids a Python worker remembers, and the longest of these.
REMEMBERED, SHORT = 400_000, 32


class RankQueue:
    """Places waiting for a merge, lowest rank first and leftmost first within a rank."""

    __slots__ = ("places", "groups", "ranks")

    def __init__(self):
        self.places: dict[int, list[int]] = {}
        self.groups = 0  # bit g: some rank of group g waits
        self.ranks: dict[int, int] = {}  # per group of 256 ranks, which of them wait

    def push(self, rank: int, place: int) -> None:
        if rank in self.places:
            heappush(self.places[rank], place)
            return
        self.places[rank] = [place]
        group = rank >> 8
        if self.groups >> group & 1:
            self.ranks[group] |= 1 << (rank & 255)
        else:
            self.ranks[group] = 1 << (rank & 255)
            self.groups |= 1 << group

    def pop(self) -> tuple[int, int]:
        group = (self.groups & -self.groups).bit_length() - 1
        ranks = self.ranks[group]
        rank = group << 8 | (ranks & -ranks).bit_length() - 1
        waiting = self.places[rank]
        if len(waiting) > 1:
            return rank, heappop(waiting)
        del self.places[rank]
        self.ranks[group] = ranks = ranks & ranks - 1
        if not ranks:
            self.groups &= self.groups - 1
        return rank, waiting[0]


class Vocabulary(dict):
    """Little-endian 32-bit ids of pre-tokens, worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        known = self.ids.get(data)
        value = np.array(self.merge(data) if known is None else [known], "<u4").tobytes()
        if len(pre_token) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pre_token] = value
        return value

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token.  Parts are linked by their first bytes; ``rank[i]`` is the rank of the part
        at ``i`` joined to the next one, by which outdated places in the queue are told."""
        find, size, queue = self.ids.get, len(data), RankQueue()
        push, pop = queue.push, queue.pop
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        rank = [find(data[i:i + 2], -1) for i in range(size - 1)]
        rank.append(-1)
        for place, found in enumerate(rank):
            if found >= 0:
                push(found, place)
        while queue.groups:
            lowest, place = pop()
            if rank[place] != lowest:
                continue
            gone = after[place]
            after[place] = end = after[gone]
            before[end] = place
            rank[gone] = rank[place] = -1
            if end < size:
                rank[place] = joined = find(data[place:after[end]], -1)
                if joined >= 0:
                    push(joined, place)
            if place:
                left = before[place]
                rank[left] = joined = find(data[left:end], -1)
                if joined >= 0:
                    push(joined, left)
        found, place = [], 0
        while place < size:
            found.append(self.ids[data[place:after[place]]])
            place = after[place]
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, (PRE_TOKEN if HIGH.search(part) else PLAIN).findall(part)))
                        for part in stretches(text or ""))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def stretches(text: str) -> Iterator[str]:
    """The text in parts that can be encoded one by one."""
    start = 0
    while len(text) - start > STRETCH and (cut := SAFE_CUT.search(text, start + STRETCH)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def encode(text: Column, ranks: str) -> Column:
    """Token ids of whole texts as little-endian 32-bit integers (binary).

    ``ranks`` is the path of a file with a base64 token and its rank on each line, the same on all
    machines.  Strings of special tokens are ordinary text.  Null and empty texts have no ids.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(vocabulary(ranks).encode)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: str) -> Column:
    """Bytes (UTF-8 of the text) that the ids of ``encode`` stand for; null counts as no ids."""
    @F.pandas_udf("binary")
    def data(encoded: pd.Series) -> pd.Series:
        return encoded.map(vocabulary(ranks).decode)

    return data(F.coalesce(ids, F.lit(b"")))
