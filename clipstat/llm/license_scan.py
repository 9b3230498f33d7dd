"""License texts in documents by diagonal voting.

Every pair of neighbouring words of a document is joined by its hash to the places of the same
pair in license templates.  A match votes for the diagonal "place in the document minus place in
the template"; votes of neighbouring diagonals are merged, so that a few added or missing words do
not break a span, and a span counts when it covers enough of its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word: (label, phrase).
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Notices of which a share of the word pairs must be there: (label, share, opening words).  At most 64 words.
NOTICES = [
    ("mit", 0.7, "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction"),
    ("apache", 0.7, "you may not use this file except in compliance with the license you may obtain a copy of the "
                    "license at"),
    ("gpl", 0.7, "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                 "general public license as published by the free software foundation"),
    ("bsd", 0.7, "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met"),
    ("mpl", 0.7, "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", 1.0, "licensed under cc by 4 0"),
    ("cc-by-nc", 1.0, "licensed under cc by nc 4 0"),
    ("cc-by-sa", 1.0, "licensed under cc by sa 4 0"),
]

#: Diagonals at most so many words apart belong to one span.
NEIGHBOURS = 3

_KEPT = [c for c in range(128) if chr(c).isalnum()]
_FROM = "".join(chr(c) for c in range(128) if c not in _KEPT or chr(c).isupper())
_TO = "".join(chr(ord(c) + 32) if c.isupper() else " " for c in _FROM)


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _FROM, _TO), " "), "")


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template, and one for the end mark of every document."""
    rows = [("", "", None, 0, 0, 0, 0.0)]
    texts = [(label, 0.0, text) for label, text in PHRASES] + NOTICES
    for number, (label, share, text) in enumerate(texts):
        own = text.split()
        rows += [(a, b, label, number, k, len(own) - 1, share) for k, (a, b) in enumerate(zip(own, own[1:]))]
    table = spark.createDataFrame(rows, "a string, b string, label string, template int, at int, pairs int, share double")
    return table.withColumn("pair", _pair(F.col("a"), F.col("b"))).drop("a", "b")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of a phrase, in words; null without one), ``base_labels``,
    ``labels`` (those of notices too), ``score`` (share of the best covered template) and ``spans``
    (label, start and end word of every phrase and notice).

    Null and empty texts have no words; rows that repeat an id are reported one by one.
    """
    ended = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        words(F.col(text_col)).alias("w"))
    ended = ended.withColumn("n_words", F.size("w").cast("long")).withColumn("w", F.concat("w", F.array(F.lit(""), F.lit(""))))
    key = ["row", "doc_id", "n_words"]
    pairs = ended.select(*key, F.posexplode(F.arrays_zip(
        F.col("w").alias("a"), F.slice("w", F.lit(2), F.size("w")).alias("b"))).alias("pos", "p"))
    votes = pairs.select(*key, "pos", _pair(F.col("p.a"), F.col("p.b")).alias("pair")) \
        .join(F.broadcast(_templates(docs.sparkSession)), "pair")

    template = ["template", "label", "pairs", "share"]
    diagonals = votes.groupBy(*key, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("covered"), F.min("pos").alias("start"), (F.max("pos") + 2).alias("end"))

    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = (F.col("share") == 0) | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS)
    runs = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(along))
    spans = runs.groupBy(*key, *template, "run").agg(
        F.bit_or("covered").alias("covered"), F.min("start").alias("start"), F.max("end").alias("end"))

    part = F.bit_count("covered") / F.col("pairs")
    good = F.col("label").isNotNull() & (part >= F.when(F.col("share") == 0, 1.0).otherwise(F.col("share"))) \
        & (F.col("end") - F.col("start") <= 1.5 * (F.col("pairs") + 1))
    base = good & (F.col("share") == 0)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(*key).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(base).alias("base_labels"),
        labels(good).alias("labels"), F.coalesce(F.max(F.when(good, part)), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(good, F.struct("start", "end", "label")))).alias("spans")).drop("row")
