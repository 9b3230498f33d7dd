"""Languages of a text as a mixture.

A language is a distribution over hashed byte n-grams, counted from labelled texts.  A
document is a mixture of languages: expectation-maximisation estimates the proportions, and
the set of languages is the one with the best likelihood after a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
RESULT = "lang string, share double, languages array<string>, shares array<double>"

#: ASCII characters that are no letters become a blank; other bytes stay.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def ngrams(text: str) -> np.ndarray:
    """Bucket of every four-byte window of the lower-cased text between blanks."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b"   ", np.uint8).astype(np.uint32)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram probabilities, shape (languages, BUCKETS).

    Learns from about ``texts_per_language`` texts of each language, picked by a hash of the
    text; rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                seen = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                np.add.at(seen, ngrams(text), 1)
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": seen[used]})

    counts = (picked.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sizes)
    table = np.zeros((len(names), BUCKETS))
    np.add.at(table, (counts["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int),
                      counts["bucket"].to_numpy(int)), counts["n"].to_numpy(float))
    table += 0.05 + 0.001 * table.sum(0)
    return names, (table / table.sum(1, keepdims=True)).astype(np.float32)


def proportions(likely: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Mixture weights by expectation-maximisation, and the log-likelihood under them.

    ``likely`` holds one row per language and one column per n-gram of the document.
    """
    weights = np.full(len(likely), 1 / len(likely), np.float32)
    for _ in range(rounds if len(likely) > 1 else 0):
        weights = weights * (likely @ (1 / (weights @ likely))) / likely.shape[1]
    return weights, float(np.log(weights @ likely).sum())


def select_languages(likely: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Members of the best language set, their proportions, and the leader's share of the
    mixture of all languages.

    Languages join in the order of their proportions as long as the log-likelihood gains
    more than ``penalty`` times the logarithm of the number of n-grams.
    """
    everything, _ = proportions(likely)
    order = np.argsort(-everything, kind="stable")
    cost = penalty * np.log(likely.shape[1] + 1)
    best = order[:1], *proportions(likely[order[:1]])
    for k in range(2, len(order) + 1):
        weights, fit_k = proportions(likely[order[:k]])
        if fit_k - best[2] <= cost:
            break
        best = order[:k], weights, fit_k
    members, weights, _ = best
    rank = np.argsort(-weights, kind="stable")
    return members[rank], weights[rank], float(everything[members[rank[0]]])


def detect(docs: DataFrame, model: tuple[list[str], np.ndarray], text: Column,
           penalty: float = 8.0) -> Column:
    """Struct column (lang, share, languages, shares) for the texts of ``docs``.

    ``und`` with share 0 and no languages where the text is null or has no letter, or where
    the model knows no language.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def label(value: str | None) -> tuple:
        if value is None or not names or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0, [], []
        found, weights, share = select_languages(shared.value[:, ngrams(value)], penalty)
        return names[found[0]], min(1.0, share), [names[i] for i in found], weights.tolist()

    @F.pandas_udf(RESULT)
    def detected(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([label(x) for x in texts], columns=["lang", "share", "languages", "shares"])

    return detected(text)


def keep_known_languages(docs: DataFrame, model: tuple[list[str], np.ndarray],
                         text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language of the model; texts without letters go.  A model without
    languages rules out no text with a letter."""
    if not model[0]:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return docs.where(detect(docs, model, F.col(text_col))["lang"] != UNKNOWN)
