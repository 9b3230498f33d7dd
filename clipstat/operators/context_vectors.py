"""Word vectors learned from context: a word is predicted from the mean of the words around it.

Every round, each task improves a copy of the vectors on its part of the corpus; the copies are then
averaged, each word weighted by how often a task has seen it.  Training ends by itself once the
loss no longer falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.operators.maintain import stage

#: Vectors of all words are broadcast (800 bytes a word and matrix at 200 dimensions).
MAX_WORDS = 200_000

#: Words averaged in one group, and positions trained at a time.
BLOCK, BATCH = 4096, 1024


@dataclass
class Training:
    """Settings: ``window`` words on each side, ``negatives`` random words against each true one, ``passes`` over a
    part before the copies are averaged, and an end after ``patience`` rounds without a loss lower by ``tolerance``."""

    dims: int = 200
    window: int = 3
    min_count: int = 5
    negatives: int = 5
    rate: float = 0.1
    passes: int = 4
    max_rounds: int = 100
    tolerance: float = 0.01
    patience: int = 2
    seed: int = 7


class Vectors:
    """Vectors of words as context (0) and as prediction (1), with the step sizes used up so far."""

    def __init__(self, words: int, settings: Training):
        start = np.random.default_rng(settings.seed).normal(0, 0.5 / settings.dims ** 0.5, (words, settings.dims))
        self.values = [start.astype("f4"), np.zeros((words, settings.dims), "f4")]
        self.used = [np.full(words, 1e-3, "f4"), np.full(words, 1e-3, "f4")]

    def step(self, side: int, words: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Move the vectors of ``words`` (repeats allowed) against their slopes, less the more they have moved."""
        order = np.argsort(words, kind="stable")
        starts = np.flatnonzero(np.diff(words[order], prepend=-1))
        total, word = np.add.reduceat(slopes[order], starts), words[order][starts]
        self.used[side][word] += (total ** 2).mean(1)
        self.values[side][word] -= rate * total / np.sqrt(self.used[side][word])[:, None]


def contexts(texts: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Every position's word and the words around it in its text; -1 where there is none."""
    edge = np.full(window, -1)
    row = np.concatenate([edge, *[x for text in texts for x in (text, edge)]])
    at = np.flatnonzero(row >= 0)
    around = row[at[:, None] + np.r_[-window:0, 1:window + 1]]
    known = (around >= 0).any(1)
    return row[at][known], around[known]


def train_part(texts: list[np.ndarray], vectors: Vectors, chance: np.ndarray, settings: Training, seed: int) -> tuple[float, int]:
    """Improve ``vectors`` on some texts; returns the summed loss of the last pass and its number of positions."""
    random = np.random.default_rng(seed)
    words, around = contexts(texts, settings.window)
    loss = 0.0
    for _ in range(settings.passes if len(words) else 0):
        loss, order = 0.0, random.permutation(len(words))
        for start in range(0, len(order), BATCH):
            at = order[start:start + BATCH]
            near, there = around[at], (around[at] >= 0)
            share = there / there.sum(1, keepdims=True)
            mean = np.einsum("nc,ncd->nd", share.astype("f4"), vectors.values[0][near])
            asked = np.column_stack([words[at], np.searchsorted(chance, random.random((len(at), settings.negatives)))])
            truth = np.zeros(asked.shape, "f4")
            truth[:, 0] = 1
            counts = (truth == 1) | (asked != words[at][:, None])  # a random word may be the true one
            there_out = vectors.values[1][asked]
            score = np.einsum("nd,nkd->nk", mean, there_out)
            loss += float((np.logaddexp(0, np.where(truth == 1, -score, score)) * counts).sum())
            error = ((1 / (1 + np.exp(-score)) - truth) * counts).astype("f4")
            back = np.einsum("nk,nkd->nd", error, there_out)
            vectors.step(1, asked.ravel(), (error[:, :, None] * mean[:, None]).reshape(-1, settings.dims), settings.rate)
            vectors.step(0, near[there], (back[:, None] * share.astype("f4")[:, :, None])[there], settings.rate)
    return loss, len(words)


def train_context_vectors(corpus: DataFrame, tokens_col: str = "tokens", settings: Training | None = None) -> tuple[DataFrame, list[float]]:
    """Vectors (``word``, ``vector``) of all words used at least ``min_count`` times, and the loss of every round.

    Null texts and tokens are skipped.  Fails if the vocabulary is larger than ``MAX_WORDS``; a larger ``min_count``
    makes it smaller.
    """
    spark, settings = corpus.sparkSession, settings or Training()
    used = (corpus.select(F.explode(tokens_col).alias("word")).where("word is not null").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= settings.min_count)
            .orderBy(F.desc("n"), "word").limit(MAX_WORDS + 1).collect())
    if len(used) > MAX_WORDS:
        raise ValueError(f"more than {MAX_WORDS} words are used {settings.min_count} times")
    if not used:
        return spark.createDataFrame([], "word string, vector array<float>"), []
    number = spark.sparkContext.broadcast({r["word"]: i for i, r in enumerate(used)})
    chance = np.cumsum(np.array([r["n"] for r in used], float) ** 0.75)
    chance /= chance[-1]

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        known = number.value
        return texts.map(lambda text: [known[t] for t in text if t in known])

    texts = stage(corpus.where(F.col(tokens_col).isNotNull()).select(ids(tokens_col).alias("ids")), "context_corpus")
    vectors, losses, best, waited = Vectors(len(used), settings), [], float("inf"), 0
    while len(losses) < settings.max_rounds and waited < settings.patience:
        shared, turn = spark.sparkContext.broadcast((vectors, chance)), len(losses)

        def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, random_words = shared.value
            own.values, own.used = [v.copy() for v in own.values], [u.copy() for u in own.used]
            seen, loss, positions = np.zeros(len(number.value), np.int64), 0.0, 0
            for i, batch in enumerate(batches):
                part = [np.asarray(t, np.int64) for t in batch["ids"]]
                seen += np.bincount(np.concatenate(part), minlength=len(seen)) if part else 0
                found = train_part(part, own, random_words, settings, hash((settings.seed, turn, TaskContext.get().partitionId(), i)) % 2**32)
                loss, positions = loss + found[0], positions + found[1]
            if positions:
                for at in range(0, len(seen), BLOCK):
                    here = slice(at, at + BLOCK)
                    yield pd.DataFrame({"block": [at], "seen": [seen[here].astype("f4").tobytes()], "loss": [loss if at == 0 else 0.0],
                                        "positions": [positions if at == 0 else 0], "data": [np.column_stack(
                                            [x[here] for x in (*own.values, *own.used)]).astype("f4").tobytes()]})

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            # Words that a task has not seen still meet as random words, so they keep a little weight.
            total, weight = 0.0, 0.0
            for seen, data in zip(rows["seen"], rows["data"]):
                w = np.frombuffer(seen, "f4")[:, None] + 0.01
                total, weight = total + w * np.frombuffer(data, "f4").reshape(len(w), -1), weight + w
            return pd.DataFrame({"block": rows["block"][:1], "data": [(total / weight).astype("f4").tobytes()],
                                 "loss": [rows["loss"].sum()], "positions": [rows["positions"].sum()]})

        schema = "block long, data binary, loss double, positions long"
        blocks = (texts.mapInPandas(improve, f"{schema}, seen binary").groupBy("block")
                  .applyInPandas(average, schema).orderBy("block").collect())
        if not blocks:
            break
        rows = np.concatenate([np.frombuffer(b["data"], "f4").reshape(-1, 2 * settings.dims + 2) for b in blocks])
        d = settings.dims
        vectors.values, vectors.used = [rows[:, :d], rows[:, d:2 * d]], [rows[:, -2], rows[:, -1]]
        losses.append(sum(b["loss"] for b in blocks) / sum(b["positions"] for b in blocks))
        shared.unpersist()
        waited = 0 if losses[-1] < best * (1 - settings.tolerance) else waited + 1
        best = min(best, losses[-1])
    found = pa.table({"word": [r["word"] for r in used], "vector": pa.array(list(vectors.values[0]), pa.list_(pa.float32()))})
    return spark.createDataFrame(found), losses
