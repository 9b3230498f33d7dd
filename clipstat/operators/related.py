"""Related-word scoring: co-occurrence by shared views, score merge, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.operators.select import asc, desc, top_n_per_group


def view_based_related(video_tokens: DataFrame, keywords: DataFrame, min_uses: int = 5,
                       top: int = 10) -> DataFrame:
    """Tokens co-occurring with each keyword, scored by the views of the shared videos.

    video_tokens  (video_id, tokens ARRAY<STRING> distinct, views)
    keywords      (keyword)

    For every video the keywords it holds are paired with its other tokens inside
    the row (bounded by the video's own token count); the pairs are then summed by
    (keyword, token) with map-side combining, so a keyword present in millions of
    videos is reduced in every task before the shuffle.
    """
    kw = keywords.select("keyword").distinct()
    held = (video_tokens.select("video_id", "views", F.explode("tokens").alias("keyword"))
            .join(kw, "keyword", "left_semi"))
    per_video = held.join(video_tokens.select("video_id", "tokens"), "video_id")
    pairs = per_video.select("keyword", "views", F.explode("tokens").alias("related"))
    pairs = pairs.where((F.col("related") != F.col("keyword")) & ~F.col("related").contains(F.col("keyword")))
    scored = (pairs.groupBy("keyword", "related")
              .agg(F.count(F.lit(1)).alias("uses"), F.sum("views").cast("long").alias("score"))
              .where(F.col("uses") >= min_uses))
    return top_n_per_group(scored, ["keyword"], [desc("score"), asc("related")], top)


def merge_scores(a: DataFrame, b: DataFrame, weight_a: float = 0.45, weight_b: float = 0.55) -> DataFrame:
    """Merge two (keyword, related, score) sources: each is divided by its keyword's
    maximum (0 when the maximum is 0) and weighted; only keywords present in both
    sources are kept; the weighted parts are summed over the union of words."""
    def norm(df: DataFrame, w: float, name: str) -> DataFrame:
        mx = df.groupBy("keyword").agg(F.max("score").alias("_mx"))
        j = df.join(mx, "keyword")
        part = F.when(F.col("_mx") == 0, F.lit(0.0)).otherwise(F.col("score") / F.col("_mx")) * w
        return j.select("keyword", "related", part.alias(name))

    both = a.select("keyword").distinct().join(b.select("keyword").distinct(), "keyword")
    na = norm(a, weight_a, "_a").join(both, "keyword", "left_semi")
    nb = norm(b, weight_b, "_b").join(both, "keyword", "left_semi")
    merged = na.join(nb, ["keyword", "related"], "full_outer")
    score = F.round(F.coalesce("_a", F.lit(0.0)) + F.coalesce("_b", F.lit(0.0)), 6)
    out = merged.select("keyword", "related", score.alias("score")).where(~F.isnan("score"))
    return top_n_per_group(out, ["keyword"], [desc("score"), asc("related")], 1 << 30)


def publish_rows(scores: DataFrame, clusters: DataFrame, update_date) -> DataFrame:
    """One row per keyword with related words: words and scores ', '-joined in order
    of score desc, related asc, the keyword's cluster and the update time."""
    lists = scores.groupBy("keyword").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("related").alias("r"),
                                             F.col("score").alias("v")))).alias("l"))
    rows = lists.select(
        "keyword",
        F.array_join(F.transform("l", lambda x: x["r"]), ", ").alias("rel_words"),
        F.array_join(F.transform("l", lambda x: x["v"].cast("decimal(38,0)").cast("string")), ", ").alias("scores"))
    rows = rows.where(F.col("rel_words") != "")
    return (rows.join(clusters, "keyword", "left")
            .select("keyword", "rel_words", "scores", F.coalesce("cluster", F.lit("None")).alias("cluster"),
                    F.lit(str(update_date)).cast("timestamp").alias("update_date")))
