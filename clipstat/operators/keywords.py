"""Keyword analytics: recent slices, candidate keywords, keyword metrics, ranking."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.functions.literals import text_array

from clipstat.functions.dates import as_date, slice_date
from clipstat.functions.tokens import entity_tokens
from clipstat.operators.select import asc, desc, first_per_key, global_position, mode_by_key
from clipstat.sources.tables import slice_days_present, slice_in

EXCLUDED_CLUSTERS = (1, 13)
MEGA_SUBSCRIBERS = 1_000_000


def usable_cluster(col: Column) -> Column:
    """Cluster usable for keyword jobs: known and not one of the excluded topics."""
    return col.isNotNull() & ~col.isin(*EXCLUDED_CLUSTERS)


def _walk(present: set, anchor: _dt.date, want: int, max_missing: int) -> list[tuple[_dt.date, int]]:
    found, missed, out = 0, 0, []
    day = anchor
    while found < want and missed <= max_missing:
        day -= _dt.timedelta(days=1)
        if day in present:
            found += 1
            out.append((day, found))
        else:
            missed += 1
    return out


def recent_day_list(df: DataFrame, anchor, want: int = 7, max_missing: int = 30) -> list[_dt.date]:
    """Walk back from ``anchor`` (exclusive) and take the first ``want`` slice days that
    hold rows, giving up once more than ``max_missing`` days were missing in total.

    Only the days the walk can reach are looked at, so the scan is pruned to a
    bounded window of day partitions; the present days (at most
    ``want + max_missing + 1`` values) come back as one small aggregate and the
    walk runs over that list.
    """
    a = as_date(anchor)
    reach = want + max_missing + 1
    days = [a - _dt.timedelta(days=i) for i in range(1, reach + 1)]
    present = {r["slice_date"] for r in
               slice_days_present(df.where(slice_in(days)).select("year", "month", "day")).collect()}
    return [d for d, _ in _walk(present, a, want, max_missing)]


def recent_days(df: DataFrame, anchor, want: int = 7, max_missing: int = 30) -> DataFrame:
    """The recent slice days as (slice_date, position), position 1 = newest."""
    days = recent_day_list(df, anchor, want, max_missing)
    return df.sparkSession.createDataFrame([(d, i + 1) for i, d in enumerate(days)],
                                           "slice_date date, position int")


def token_rows(video_meta: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per use_text token occurrence: (video_id, token, *extra)."""
    return video_meta.select("video_id", *extra, F.explode(entity_tokens(F.col("use_text"))).alias("token"))


def keyword_token_ok(token: Column, stopwords: Sequence[str]) -> Column:
    """Token is a keyword candidate by form: not a stopword, at least two characters,
    and not a two-character token holding a Latin letter."""
    ok = (F.length(token) >= 2) & ~((F.length(token) == 2) & token.rlike("[A-Za-z]"))
    if stopwords:
        ok = ok & ~F.array_contains(text_array([s.upper() for s in stopwords]), token)
    return ok


def candidate_keywords(slices: DataFrame, stopwords: Sequence[str], min_uses: int = 5) -> DataFrame:
    """Tokens used at least ``min_uses`` times within one usable cluster; the threshold
    applies per cluster before summing (4 uses in each of 3 clusters is not enough).

    Returns (token, uses, clusters).
    """
    rows = slices.where(usable_cluster(F.col("video_cluster")))
    toks = token_rows(rows, ["video_cluster"]).where(keyword_token_ok(F.col("token"), stopwords))
    per_cluster = (toks.groupBy("video_cluster", "token").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_uses))
    return per_cluster.groupBy("token").agg(F.sum("n").alias("uses"),
                                            F.count(F.lit(1)).alias("clusters"))


def mega_channels(channel_stats: DataFrame, year: int, month: int,
                  threshold: int = MEGA_SUBSCRIBERS) -> DataFrame:
    """Channels with at least ``threshold`` subscribers on some row of the month."""
    return (channel_stats.where((F.col("year") == year) & (F.col("month") == month)
                                & (F.col("channel_subscribers") >= threshold))
            .select("channel_id").distinct())


def keyword_metrics(pairs: DataFrame, gains: DataFrame, category_rows: DataFrame,
                    video_channel: DataFrame, megas: DataFrame, measured_only: bool = False) -> DataFrame:
    """Per keyword over its distinct videos: summed gain, video count, competitiveness,
    dominant category and number of mega channels.  Videos without a gain count with 0 views,
    or not at all if ``measured_only``.

    pairs          distinct (keyword, video_id)
    gains          (video_id, gain)
    category_rows  (video_id, video_category) rows whose mode is the category
    video_channel  (video_id, channel_id)
    megas          (channel_id) of mega channels
    """
    pv = pairs.join(gains.select("video_id", "gain"), "video_id", "inner" if measured_only else "left")
    chan = video_channel.join(megas.withColumn("is_mega", F.lit(True)), "channel_id", "left")
    pv = pv.join(chan.select("video_id", "channel_id", "is_mega"), "video_id", "left")
    agg = pv.groupBy("keyword").agg(
        F.sum(F.coalesce("gain", F.lit(0))).alias("weekly_views"),
        F.count(F.lit(1)).alias("video_count"),
        F.countDistinct(F.when(F.col("is_mega"), F.col("channel_id"))).cast("int").alias("mega_channel"))
    # Category: rows pre-counted per video, then summed per keyword (no row blow-up).
    per_video = (category_rows.where(F.col("video_category").isNotNull())
                 .groupBy("video_id", "video_category").agg(F.count(F.lit(1)).alias("n")))
    kc = (pairs.join(per_video, "video_id")
          .groupBy("keyword", "video_category").agg(F.sum("n").alias("n")))
    cat = first_per_key(kc, ["keyword"], [desc("n"), asc("video_category")], ["keyword", "video_category"])
    out = agg.join(cat, "keyword", "left").withColumnRenamed("video_category", "category")
    comp = F.round(F.col("weekly_views") / F.col("video_count") / 1000.0, 5)
    return out.select("keyword", "weekly_views", "video_count", comp.alias("competitive"),
                      "category", "mega_channel")


def rank_keywords(metrics: DataFrame) -> DataFrame:
    """Positive-view keywords numbered 1..n by weekly_views desc, keyword asc."""
    pos = metrics.where(F.col("weekly_views") > 0)
    return global_position(pos, [desc("weekly_views"), asc("keyword")], "ranking")


def slice_dates(weeks: DataFrame) -> DataFrame:
    """Distinct valid slice dates of the weekly keyword table with row counts."""
    return slice_days_present(weeks.select("year", "month", "day"))


def comparison_slice(weeks: DataFrame, week_end) -> _dt.date | None:
    """The slice to compare a week against: ``week_end`` - 7 if it holds rows, else
    the newest slice strictly before ``week_end``, else None (a bounded scalar)."""
    we = as_date(week_end)
    target = we - _dt.timedelta(days=7)
    row = (slice_dates(weeks).where(F.col("slice_date") < F.lit(we))
           .agg(F.max(F.when(F.col("slice_date") == F.lit(target), F.col("slice_date"))).alias("exact"),
                F.max("slice_date").alias("newest"))
           .first())
    if row is None:
        return None
    return row["exact"] or row["newest"]


def slice_rows(weeks: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return weeks.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))


def with_previous_rank(current: DataFrame, weeks: DataFrame, prev_day, out: str = "last_ranking") -> DataFrame:
    """Join each keyword's ranking in the comparison slice; 0 when absent or none."""
    if prev_day is None:
        return current.withColumn(out, F.lit(0))
    prev = (slice_rows(weeks, prev_day).groupBy("keyword")
            .agg(F.min("ranking").alias("_prev")))
    return (current.join(prev, "keyword", "left")
            .withColumn(out, F.coalesce(F.col("_prev"), F.lit(0)).cast("int")).drop("_prev"))


def latest_slice_per_week_end(weeks: DataFrame, week_ends: Sequence) -> DataFrame:
    """For each week end: the chosen comparison slice and its row count."""
    spark = weeks.sparkSession
    ends = spark.createDataFrame([(as_date(d),) for d in week_ends], "week_end date")
    dates = slice_dates(weeks)
    cand = ends.join(F.broadcast(dates), F.col("slice_date") < F.col("week_end"), "left")
    exact = F.col("slice_date") == F.date_sub(F.col("week_end"), 7)
    picked = cand.groupBy("week_end").agg(
        F.max(F.when(exact, F.col("slice_date"))).alias("exact"),
        F.max("slice_date").alias("newest"))
    chosen = picked.select("week_end", F.coalesce("exact", "newest").alias("slice_date"))
    return (chosen.join(F.broadcast(dates), "slice_date", "left")
            .select("week_end", "slice_date", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def video_keyword_pairs(rows: DataFrame, keywords: DataFrame | None) -> DataFrame:
    """Distinct (keyword, video_id) of token occurrences, limited to ``keywords``."""
    pairs = token_rows(rows).select(F.col("token").alias("keyword"), "video_id").distinct()
    if keywords is not None:
        pairs = pairs.join(keywords.select(F.col("token").alias("keyword")), "keyword", "left_semi")
    return pairs


__all__ = ["candidate_keywords", "keyword_metrics", "rank_keywords", "recent_days", "slice_date",
           "mode_by_key"]
