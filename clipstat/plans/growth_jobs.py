"""Growth reports for charts: daily views per video, weekly subscribers per channel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstat.functions.dates import as_date, slice_date
from clipstat.plans import params as P
from clipstat.sources.tables import CHANNEL_STATS, VIDEO_META, VIEW_SNAPSHOTS, read_table, slice_in


def _days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _week_end(day: Column) -> Column:
    """Sunday of the week of ``day``."""
    return F.date_add(F.to_date(F.date_trunc("week", day)), 6)


def daily_view_series(spark: SparkSession, base: str, start=P.SERIES_START, end=P.LOAD_DAY) -> DataFrame:
    """Views and gain of every video on every day from its first snapshot in the span to ``end``.

    A day's views are those of its latest crawl (ties: larger views).  A day without a
    snapshot repeats the day before and is marked ``carried``.  The first day has no gain.
    """
    first, last = as_date(start), as_date(end)
    snaps = read_table(spark, base, VIEW_SNAPSHOTS).where(slice_in(_days(first, last)))
    daily = snaps.groupBy("video_id", slice_date(F.col("year"), F.col("month"), F.col("day")).alias("seen")) \
        .agg(F.max(F.struct("crawled_at", "video_views"))["video_views"].alias("views"))
    # At most one row per day of the span and video is left here.
    by_day = Window.partitionBy("video_id").orderBy("seen")
    until = F.coalesce(F.date_sub(F.lead("seen").over(by_day), 1), F.lit(last))
    spans = daily.select("video_id", "seen", "views", until.alias("until"),
                         (F.col("views") - F.lag("views").over(by_day)).alias("step"))
    days = spans.select("*", F.explode(F.sequence("seen", "until")).alias("day"))
    carried = F.col("day") != F.col("seen")
    return days.select("video_id", "day", "views", F.when(carried, F.lit(0)).otherwise(F.col("step")).alias("gain"),
                       carried.alias("carried"))


def channel_weekly_growth(spark: SparkSession, base: str, last_week_end=P.REPORT_WEEK_END,
                          weeks: int = 4) -> DataFrame:
    """Subscribers, their change on the week before and new videos, per channel and week.

    Weeks run from Monday to Sunday.  The subscribers are those of the channel's latest day of
    the week that has a count (ties: the largest); the change is null where either week has none.
    """
    last = as_date(last_week_end)
    span = _days(last - _dt.timedelta(days=7 * weeks + 6), last)
    stats = read_table(spark, base, CHANNEL_STATS).where(slice_in(span)).select(
        "channel_id", "channel_subscribers", slice_date(F.col("year"), F.col("month"), F.col("day")).alias("seen"))
    counted = F.when(F.col("channel_subscribers").isNotNull(), F.struct("seen", "channel_subscribers"))
    weekly = stats.groupBy("channel_id", _week_end(F.col("seen")).alias("week_end")) \
        .agg(F.max(counted)["channel_subscribers"].alias("subscribers"))
    before = F.lag(F.struct("week_end", "subscribers")).over(Window.partitionBy("channel_id").orderBy("week_end"))
    gains = weekly.withColumn("_before", before).withColumn("subscriber_gain", F.when(
        F.col("_before.week_end") == F.date_sub("week_end", 7), F.col("subscribers") - F.col("_before.subscribers")))
    new = read_table(spark, base, VIDEO_META).where(F.col("video_published").between(F.lit(span[7]), F.lit(last))) \
        .groupBy("channel_id", _week_end(F.col("video_published")).alias("week_end")) \
        .agg(F.countDistinct("video_id").alias("new_videos"))
    return gains.where(F.col("week_end") >= F.lit(span[7])).join(new, ["channel_id", "week_end"], "left").select(
        "channel_id", "week_end", "subscribers", "subscriber_gain",
        F.coalesce("new_videos", F.lit(0)).cast("long").alias("new_videos"))
