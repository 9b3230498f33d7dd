"""Text quality by labelling lines.

A linear-chain conditional random field labels every line of a document good or bad from the
line, its neighbours and the label next to it.  The forward-backward marginals, weighted by
line length, make the document's score.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of bytes: lower-case and non-ASCII, upper case, digits, blanks, sentence marks, other marks, line end.
_CLASS = np.array([6 if c == 10 else 3 if c <= 32 else 0 if c > 127 or 97 <= c <= 122 else 1 if 65 <= c <= 90
                   else 2 if 48 <= c <= 57 else 4 if chr(c) in ".,;:?'\"-()" else 5 for c in range(256)])
OWN = 12


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line (own, those of the line before and of the line after, and a constant), and
    the lines' lengths in bytes plus one.  A null or empty text is one empty line."""
    text = text or ""
    lines = text.split("\n")
    kinds = _CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    number = np.cumsum(kinds == 6) - (kinds == 6)
    counts = np.bincount(number * 7 + kinds, minlength=7 * len(lines)).reshape(-1, 7)[:, :6]
    length = counts.sum(1)
    own, seen = np.zeros((len(lines), OWN)), set()
    own[:, :6] = counts / np.maximum(length, 1)[:, None]
    own[:, 6] = np.log1p(length) / 8
    for k, line in enumerate(lines):
        words = line.split()
        if len(words) > 1:
            own[k, 7] = sum(map(operator.eq, words, words[1:])) / (len(words) - 1)
            own[k, 8] = len(set(words)) / len(words)
        own[k, 9] = min(len(line) / (len(words) + 1), 40) / 40
        own[k, 10] = bool(words) and line in seen
        own[k, 11] = bool(words) and words[-1][-1] in ".!?"
        seen.add(line)
    none = np.zeros((1, OWN))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), np.ones((len(own), 1))]), length + 1


@dataclass
class LineModel:
    """Weights of the features for "good", bonuses for two bad and two good lines in a row, and the
    line that maps a document's mean marginal to the log-odds of its label."""

    weights: np.ndarray
    stay: np.ndarray
    scale: np.ndarray


def _pass(value: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log-odds that a neighbour of log-odds ``value`` sends along the chain."""
    return np.logaddexp(stay[1] + value, 0) - np.logaddexp(value, stay[0])


def chain(scores: np.ndarray, sizes: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward log-odds (each with the line's own score) and marginal probabilities of
    "good" for documents whose lines follow one another in ``scores``."""
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ahead, back = scores.copy(), scores.copy()
    for k in range(1, lengths[0] if len(lengths) else 0):
        active = np.searchsorted(-lengths, -k, "left")
        at = starts[:active] + k
        ahead[at] += _pass(ahead[at - 1], stay)
        at = starts[:active] + lengths[:active] - 1 - k
        back[at] += _pass(back[at + 1], stay)
    return ahead, back, 1 / (1 + np.exp(-np.clip(ahead + back - scores, -30, 30)))


def _learn(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, linked: bool, rounds: int) -> tuple:
    """Weights and chain bonuses of the highest penalised likelihood, by gradient steps (Adam)."""
    value = np.zeros(features.shape[1] + 2)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    last = np.cumsum(sizes) - 1
    joined = np.setdiff1d(np.arange(len(labels) - 1), last)
    for step in range(1, rounds + 1):
        scores = features @ value[:-2]
        ahead, back, good = chain(scores, sizes if linked else np.ones(len(labels), int), value[-2:])
        slope = np.append(features.T @ (labels - good), [0, 0]) / len(labels)
        if linked and len(joined):
            a, b = ahead[joined], back[joined + 1]
            parts = np.stack([np.full(len(a), value[-2]), a, b, a + b + value[-1]])
            parts = np.exp(parts - parts.max(0))
            parts /= parts.sum(0)
            now, then = labels[joined], labels[joined + 1]
            slope[-2:] = ((1 - now) * (1 - then) - parts[0]).mean(), (now * then - parts[3]).mean()
        slope -= 1e-4 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value += 0.15 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value[:-2], value[-2:]


def document_means(marginals: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(marginals * lengths, starts) / np.add.reduceat(lengths, starts)


def fit(texts: list[str | None], labels: list[int], rounds: int = 150) -> LineModel:
    """Learn from labelled documents.

    Only documents have labels.  Lines of bad documents count as bad unless a model of single lines
    finds them good; the chain is learned from these line labels.
    """
    made = [line_features(x) for x in texts]
    features, lengths = np.vstack([x for x, _ in made]), np.concatenate([x for _, x in made])
    sizes, labels = np.array([len(x) for x, _ in made]), np.array(labels, float)
    lines = np.repeat(labels, sizes)
    weights, _ = _learn(features, sizes, lines, False, rounds)
    lines = np.where((lines == 0) & (features @ weights > 1), 1.0, lines)
    weights, stay = _learn(features, sizes, lines, True, rounds)
    mean = document_means(chain(features @ weights, sizes, stay)[2], lengths, sizes)
    scale, _ = _learn(np.column_stack([mean * 10, np.ones(len(mean))]), np.ones(len(mean), int), labels, False, 600)
    return LineModel(weights, stay, scale)


def score(model: LineModel, texts: list[str | None]) -> np.ndarray:
    """Probability of the label "good" for each text."""
    if not len(texts):
        return np.zeros(0)
    made = [line_features(x) for x in texts]
    sizes = np.array([len(x) for x, _ in made])
    marginals = chain(np.concatenate([x @ model.weights for x, _ in made]), sizes, model.stay)[2]
    mean = document_means(marginals, np.concatenate([x for _, x in made]), sizes)
    return 1 / (1 + np.exp(-np.clip(mean * 10 * model.scale[0] + model.scale[1], -30, 30)))


def fit_sample(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", documents: int = 4000,
               id_col: str = "doc_id") -> LineModel:
    """``fit`` on about ``documents`` rows picked by a hash of id and text, so that copies of a text are thinned
    like all other rows; null labels are left out.

    Without any labelled row every document scores 0.5.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")) \
        .where("label is not null")
    total = rows.count()
    if not total:
        return LineModel(np.zeros(3 * OWN + 1), np.zeros(2), np.zeros(2))
    limit = int(min(1.0, documents / total) * 1_000_000)
    picked = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < limit).select("text", "label").collect()
    picked = sorted(picked, key=lambda r: (r.text or "", r.label))
    return fit([r.text for r in picked], [r.label for r in picked])


def quality(model: LineModel, text: Column) -> Column:
    """Score (0 to 1, higher is better) of a text column; null and empty texts have one too."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([score(model, list(texts[k:k + 500])) for k in range(0, len(texts), 500)] or [np.zeros(0)]))

    return scored(text)
