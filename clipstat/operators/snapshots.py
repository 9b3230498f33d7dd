"""Snapshot operators over the view-counter history and the daily video crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.operators.select import asc, desc, first_per_key


def latest_video_rows(video_meta: DataFrame, tie: str = "video_title",
                      columns: list[str] | None = None) -> DataFrame:
    """Each video's latest crawl row (latest crawled_date, ties smallest ``tie``)."""
    return first_per_key(video_meta, ["video_id"], [desc("crawled_date"), asc(tie)], columns)


def snapshot_bounds(snapshots: DataFrame) -> DataFrame:
    """Per video: oldest and latest snapshot and the number of snapshots.

    oldest = smallest crawled_at (ties smaller views); latest = greatest crawled_at
    (ties larger views).  Two map-side-combined aggregates, one shuffle.
    """
    s = snapshots.select("video_id", "crawled_at", "video_views")
    pair = F.struct(F.col("crawled_at").alias("at"), F.col("video_views").alias("views"))
    return (s.groupBy("video_id")
            .agg(F.min(pair).alias("o"), F.max(pair).alias("l"), F.count(F.lit(1)).alias("snapshots"))
            .select("video_id",
                    F.col("o.at").alias("oldest_at"), F.col("o.views").alias("oldest_views"),
                    F.col("l.at").alias("latest_at"), F.col("l.views").alias("latest_views"),
                    "snapshots"))


def view_gain(bounds: DataFrame) -> DataFrame:
    """gain = latest - oldest views; a zero gain (one snapshot, flat counter) is
    replaced by the latest count.  Negative gains stay."""
    g = F.col("latest_views") - F.col("oldest_views")
    return bounds.withColumn("gain", F.when(g == 0, F.col("latest_views")).otherwise(g))


def latest_views(snapshots: DataFrame) -> DataFrame:
    """Per video the views of its latest snapshot (crawled_at, ties larger views)."""
    pair = F.struct(F.col("crawled_at").alias("at"), F.col("video_views").alias("views"))
    return (snapshots.select("video_id", "crawled_at", "video_views")
            .groupBy("video_id").agg(F.max(pair)["views"].alias("views")))
