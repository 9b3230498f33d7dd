"""Line model: marginals against all labellings, accuracy on documents left out of training."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from clipstat.llm import quality as quality_module
from clipstat.llm import queries
from clipstat.llm.quality import chain, fit_sample, line_features, quality


def test_marginals_match_all_labellings():
    r = np.random.default_rng(8)
    sizes, stay = np.array([3, 1, 5, 2]), np.array([0.7, -0.4])
    scores = r.normal(size=sizes.sum())
    marginals, at = chain(scores, sizes, stay)[2], 0
    for n in sizes:
        total, good = 0.0, np.zeros(n)
        for y in product((0, 1), repeat=n):
            weight = np.exp(np.dot(y, scores[at:at + n]) + sum(stay[a] for a, b in zip(y, y[1:]) if a == b))
            total, good = total + weight, good + weight * np.array(y)
        assert np.allclose(good / total, marginals[at:at + n])
        at += n


def test_features_of_odd_texts():
    for text in (None, "", "\n", "a\n\n", "é\nÉ É", "x " * 50000, "\ud800"):
        features, lengths = line_features(text)
        assert len(features) == len(lengths) == len((text or "").split("\n")) and np.isfinite(features).all()


def test_scores_without_labels_and_for_null(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "a b", None)], "doc_id long, text string, quality int")
    model = fit_sample(docs)
    assert [r[0] for r in docs.select(quality(model, F.col("text"))).collect()] == [0.5] * 3


def test_sample_thins_copies_and_null_texts(spark, monkeypatch):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.expr(
        "case id % 3 when 0 then null when 1 then 'copy' else concat('text ', id) end").alias("text"), F.lit(1).alias("quality"))
    monkeypatch.setattr(quality_module, "fit", lambda texts, labels: texts)
    texts = fit_sample(docs, documents=1500)
    assert 1300 < len(texts) < 1700
    assert all(400 < n < 600 for n in (texts.count(None), texts.count("copy")))


def test_held_out_accuracy(spark, sf_mid):
    out = queries.document_quality(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = out.join(labels, "doc_id").select("predicted", "quality").collect()
    right = [np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)]
    assert min(right) > 0.85, right
