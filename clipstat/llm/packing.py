"""Packing of tokenised documents into sequences of a fixed length.

How well pieces fit together depends on their lengths alone, so the packing is planned on the
histogram of lengths, which has at most as many rows as a sequence has tokens.  Martello and
Toth's dominance criterion fixes pieces for which no better companions exist; the rest is
packed best-fit, longest first.  Spark then hands the planned places to the pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clipstat.llm.batches import short_batches
from clipstat.operators.maintain import stage

_ids: dict[str, "WordIds"] = {}


# Latin letters whose lower case is one letter too.
LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")


def byte_characters() -> dict[int, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable ones stand for themselves,
    the others are numbered from 256."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Little-endian 32-bit ids of the parts of a text between white space, as UTF-8.

    The tokenizer drops white space and never joins what stands on either side of it, so the ids
    of a text are the ids of its parts.  It ignores case and keeps letters apart from all else; a word
    of Latin letters therefore needs its merges only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge, self.characters = tokenizer.encode, tokenizer.model.tokenize, byte_characters()

    def __missing__(self, part: bytes) -> bytes:
        if len(self) > 500_000:
            self.clear()
        text = part.decode()
        word = LATIN.match(text)
        rest = text[word.end():] if word else text
        if not rest:
            shown = text.lower().encode().decode("latin-1").translate(self.characters)
            value = np.array([t.id for t in self.merge(shown)], "<u4").tobytes()
        elif word and rest[0].isascii():
            size = len(part) - len(rest.encode())
            value = self[part[:size]] + self[part[size:]]
        else:
            value = np.array(self.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(part) <= 64:
            self[part] = value
        return value

    def of(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are in lower case
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


class Plan:
    """Places for ``count`` pieces of each length: rows (length, first, last, sequence, per_sequence,
    offset) say that the pieces numbered from ``first`` up to ``last`` (exclusive) go to sequences
    counted from ``sequence``, ``per_sequence`` to each, one after the other from ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros(capacity + 1, np.int64)
        self.fixed = 0
        self._reduce()
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, per: int, offset: int) -> None:
        first = int(self.placed[length])
        self.rows.append((length, first, first + n, sequence, per, offset))
        self.placed[length] += n
        self.left[length] -= n

    def _fix(self, length: int, partner: int, n: int) -> None:
        """Close ``n`` sequences that hold one piece of ``length`` and one of ``partner`` (0: none)."""
        self._place(length, n, self.sequences, 1, 0)
        if partner:
            self._place(partner, n, self.sequences, 1, length)
        self.sequences += n
        self.fixed += n

    def _reduce(self) -> None:
        """Fix every piece whose best companion is certain: one that fills the sequence, or the longest
        one that fits where no two do."""
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[length]:
                    others = self.left.copy()
                    others[length] -= 1
                    fitting = np.flatnonzero(others[:self.capacity - length + 1])
                    if not len(fitting):
                        self._fix(length, 0, 1 if 2 * length <= self.capacity else int(self.left[length]))
                        changed = True
                        continue
                    low, best = int(fitting[0]), int(fitting[-1])
                    second = low if others[low] > 1 else int(fitting[1]) if len(fitting) > 1 else self.capacity
                    if length + best < self.capacity and length + low + second <= self.capacity:
                        break
                    n = self.left[length] // 2 if best == length else min(self.left[length], self.left[best])
                    self._fix(length, best, int(n))
                    changed = True

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that takes it; equal pieces and equally
        full sequences are handled together."""
        free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                room = min((r for r in free if r >= length), default=0)
                if not room:
                    new = -(-n // (self.capacity // length))
                    free[self.capacity].append((self.sequences, new))
                    self.sequences += new
                    continue
                start, size = free[room].pop()
                if not free[room]:
                    del free[room]
                per = min(room // length, n)
                used = min(size, n // per)
                self._place(length, used * per, start, per, self.capacity - room)
                if room > per * length:
                    free[room - per * length].append((start, used))
                if size > used:
                    free[room].append((start + used, size - used))


def token_pieces(docs: DataFrame, text_col: str, tokenizer: str, capacity: int, end_id: int,
                 with_ids: bool) -> DataFrame:
    """``docs`` without its text, one row per piece: ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if asked for, ``ids`` as little-endian 32-bit integers. """
    end = np.array([end_id], "<u4").tobytes()
    rest = [f for f in docs.schema if f.name != text_col]
    fields = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    if with_ids:
        fields["ids"] = T.BinaryType()

    def pieces(texts: pa.Array) -> Iterator[tuple]:
        for row, text in enumerate(texts.to_pylist()):
            data = _ids[tokenizer].of(text) + end
            for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                part = data[at:at + 4 * capacity]
                yield (row, piece, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ids:
            _ids[tokenizer] = WordIds(tokenizer)
        for batch in batches:
            if batch.num_rows:
                rows, *new = zip(*pieces(batch[text_col]))
                kept = batch.select([f.name for f in rest]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    kept.columns + [pa.array(v, to_arrow_type(t)) for v, t in zip(new, fields.values())],
                    names=kept.schema.names + list(fields))

    return docs.mapInArrow(cut, T.StructType(rest + [T.StructField(k, t) for k, t in fields.items()]))


def pack(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, capacity: int = 4096,
         end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pieces of the tokenised documents with their ``sequence_id`` and ``offset`` there.

    Every document's ids are followed by ``end_id``; null and empty texts are that id alone.  Only
    documents longer than ``capacity`` are cut.  The other columns of ``docs`` stay; they must not be
    called like the new ones.  ``with_ids`` adds the token ids of each piece (``ids``, little-endian 32-bit
    integers).  ``tokenizer`` is the path of a tokenizer file that drops white space
    (default: ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``), the same on all machines.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with short_batches(docs.sparkSession):
        pieces = stage(token_pieces(docs, text_col, tokenizer, capacity, end_id, with_ids)
                       .withColumn("_place", F.monotonically_increasing_id()), "token_pieces")
    pieces = pieces.withColumn("_part", F.shiftright("_place", 33))

    parts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        Plan(counts, capacity).rows, "length long, _first long, _last long, _sequence long, _per long, _offset long")

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_place")) - 1
    numbered = pieces.withColumn("_nth", nth).join(parts, ["length", "_part"]) \
        .withColumn("_nth", F.col("_nth") + F.col("_before"))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                           (F.col("length") == F.col("_length")) & (F.col("_nth") >= F.col("_first"))
                           & (F.col("_nth") < F.col("_last")))
    step = F.col("_nth") - F.col("_first")
    rest = [c for c in docs.columns if c != text_col]
    return placed.select(
        *rest, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
        (F.col("_sequence") + F.floor(step / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + step % F.col("_per") * F.col("length")).cast("long").alias("offset"))
