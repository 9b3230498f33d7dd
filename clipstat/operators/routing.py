"""Crawl-result routing rules (batch form; the streaming jobs apply them per micro-batch)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.functions import messages as msg

GOOD, DEAD, REQUEUE, LOG, BAD = "good", "dead_letter", "requeue", "log", "bad"
RETRIED_CODES = (500, 502)


def route(kind: Column, code: Column, attempt: Column, retry_limit: int = 2) -> Column:
    """Route of a message: 200 good, 404 dead letter, 429 requeue, 500/502 requeue
    while attempt < limit, other codes log, unparseable or code-less values bad."""
    retry = code.isin(*RETRIED_CODES) & F.coalesce(attempt < retry_limit, F.lit(False))
    return (F.when(kind != "result", F.lit(BAD))
            .when(code == 200, F.lit(GOOD))
            .when(code == 404, F.lit(DEAD))
            .when(code == 429, F.lit(REQUEUE))
            .when(retry, F.lit(REQUEUE))
            .otherwise(F.lit(LOG)))


def routed(messages: DataFrame, retry_limit: int = 2) -> DataFrame:
    """Every non-marker message with (partition, offset, video_id, code, attempt, route)."""
    m = msg.with_message(messages).where(F.col("kind") != "marker")
    ok = F.col("kind") == "result"
    return m.select(
        "partition", "offset",
        F.when(ok, F.col("m.data.video_id")).alias("video_id"),
        F.when(ok, F.col("m.code")).alias("code"),
        F.when(ok, F.col("m.attempt")).alias("attempt"),
        route(F.col("kind"), F.col("m.code"), F.col("m.attempt"), retry_limit).alias("route"),
        "value", "received_at")


def requeue(messages: DataFrame, retry_limit: int = 2) -> DataFrame:
    """Messages to send back to the crawl queue, one per (video, run day), with the
    next attempt number."""
    r = msg.results(messages)
    code, attempt = F.col("m.code"), F.col("m.attempt")
    q = r.where((code == 429) | (code.isin(*RETRIED_CODES) & (attempt < retry_limit)))
    q = q.where(F.col("m.data.video_id").isNotNull())
    return (q.groupBy(F.col("m.data.video_id").alias("video_id"), F.to_date("received_at").alias("run_day"))
            .agg((F.max(attempt) + 1).cast("int").alias("next_attempt")))


def dead_letters(messages: DataFrame) -> DataFrame:
    """404 results as invalid-video rows (video_id, channel_id, check_ymd)."""
    r = msg.results(messages).where(F.col("m.code") == 404)
    return r.select(F.col("m.data.video_id").alias("video_id"), F.col("m.data.channel_id").alias("channel_id"),
                    F.date_format("received_at", "yyyyMMdd").alias("check_ymd"))


def good_history(messages: DataFrame) -> DataFrame:
    """Code-200 results as raw view-history rows keyed by (video_id, slice day)."""
    r = msg.results(messages).where((F.col("m.code") == 200) & F.col("m.data.video_id").isNotNull())
    d = F.to_date("received_at")
    return r.select(F.col("m.data.video_id").alias("video_id"),
                    F.col("m.data.video_views").alias("video_views"),
                    F.col("m.data.video_likes").alias("video_likes"),
                    F.col("m.data.video_comments").alias("video_comments"),
                    F.col("m.data.video_performance").alias("video_performance"),
                    F.col("m.data.video_cluster").alias("video_cluster"),
                    F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                    "received_at", "partition", "offset")
