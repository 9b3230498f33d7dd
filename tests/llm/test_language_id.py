"""Language mixtures on invented languages, and accuracy on documents left out of training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm import language_id, queries

WORDS = {"aa": ["bado", "kiru", "lomi", "sata"], "bb": ["schwur", "pfelt", "grant", "zwing"],
         "cc": ["ééou", "çarè", "quêl", "ouèv"]}


def text(lang, n, seed=0):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(lang, 30, i), lang) for lang in WORDS for i in range(20)]
    return language_id.fit(spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string"))


def test_single_mixed_and_odd_texts(spark, model):
    rows = [(1, text("aa", 20)), (2, text("bb", 60) + " " + text("cc", 30)), (3, None), (4, ""),
            (5, "123 !?"), (6, text("cc", 20000)), (7, "bado")]
    docs = spark.createDataFrame(rows, "id int, text string")
    out = {r.id: r.r for r in docs.select("id", language_id.detect(docs, model, F.col("text")).alias("r")).collect()}
    assert out[1].languages == ["aa"] and out[1].share > 0.9
    assert out[2].languages == ["bb", "cc"] and abs(out[2].shares[0] - 0.67) < 0.1
    assert [out[i].lang for i in (3, 4, 5, 6, 7)] == ["und", "und", "und", "cc", "aa"]
    kept = language_id.keep_known_languages(docs, model)
    assert {r.id for r in kept.collect()} == {1, 2, 6, 7} and kept.columns == docs.columns


def test_proportions_reach_the_best_likelihood():
    likely = np.random.default_rng(1).random((2, 400)).astype(np.float32) + 0.01
    weights, value = language_id.proportions(likely, 500)
    grid = [np.log(np.array([w, 1 - w]) @ likely).sum() for w in np.linspace(0.001, 0.999, 999)]
    assert value >= max(grid) - 0.01 and abs(weights.sum() - 1) < 1e-3


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    names, _ = nothing = language_id.fit(empty)
    docs = spark.createDataFrame([("some words",)], "text string")
    odd = spark.createDataFrame([("some words",), ("1\né",), ("語",), (None,), ("",), ("12 !?",)], "text string")
    assert {r.text for r in language_id.keep_known_languages(odd, nothing).collect()} == {"some words", "1\né", "語"}
    assert names == [] and docs.select(language_id.detect(docs, nothing, F.col("text"))["lang"]).first()[0] == "und"


def test_held_out_accuracy(spark, sf_mid):
    out = queries.languages(spark, sf_mid).where("held_out and lang_pred != 'und'")
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    right = out.join(truth, "doc_id").select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
