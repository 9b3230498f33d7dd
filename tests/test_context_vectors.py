"""Vectors learned from context on a made-up corpus of word groups."""

import numpy as np

from clipstat.operators.context_vectors import Training, contexts, train_context_vectors
from clipstat.operators.maintain import read_stored


def test_contexts_stay_within_their_text():
    words, around = contexts([np.array([1, 2, 3]), np.array([], int), np.array([9]), np.array([4, 5])], 1)
    assert words.tolist() == [1, 2, 3, 4, 5]
    assert around.tolist() == [[-1, 2], [1, 3], [2, -1], [-1, 5], [4, -1]]


def test_words_of_one_group_come_close(spark):
    pick = np.random.default_rng(1)
    texts = [([f"g{g}w{i}" for i in pick.integers(0, 12, 8)] + [None],) for g in pick.integers(0, 6, 1500)] + [(None,), (["rare"],), ([],)]
    corpus = spark.createDataFrame(texts, "tokens array<string>").repartition(4)
    found, losses = train_context_vectors(corpus, settings=Training(dims=24))
    vectors = {r["word"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in found.collect()}
    assert len(vectors) == 72
    assert losses[-1] < 0.8 * losses[0] and len(losses) < 100
    same, other = [], []
    for a in vectors:
        for b in vectors:
            if a < b:
                (same if a[:2] == b[:2] else other).append(vectors[a] @ vectors[b])
    assert np.mean(np.array(same)[:, None] > np.array(other)) > 0.9


def test_nothing_to_learn(spark):
    found, losses = train_context_vectors(spark.createDataFrame([(["a"],)], "tokens array<string>"))
    assert found.count() == 0 and losses == []
