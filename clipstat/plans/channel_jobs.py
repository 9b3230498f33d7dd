"""Channel jobs: average views, cluster ranking and primary cluster, channel keywords."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions.literals import text_array

from clipstat.functions import text as tx
from clipstat.functions import tokens as tk
from clipstat.functions.dates import as_date
from clipstat.operators import maintain as mt
from clipstat.operators.maintain import stage
from clipstat.operators.select import asc, desc, first_per_key, top_n_per_group
from clipstat.plans import params as P
from clipstat.session import new_table_dir
from clipstat.sources.tables import (CHANNEL_INFO, CHANNEL_STATS, KEYWORD_STOP, PARTICLE, VIDEO_META,
                                     VIEW_SNAPSHOTS, WORD_LISTS, ordered_terms, read_table)
from clipstat.plans.video_jobs import _latest_cluster_rows


def _day(df: DataFrame, d: _dt.date) -> DataFrame:
    return df.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))


def channel_average_views(spark: SparkSession, base: str, day=P.LOAD_DAY, table_path: str | None = None) -> DataFrame:
    """Mean current views of each channel's videos for one slice day (half-even, 3
    decimals); every channel known from the channel crawl or from the previous day's
    channel counters appears, 0 when it has no video that day.  The rows are
    written as the day's partition of the channel history table."""
    d = as_date(day)
    snaps = _day(read_table(spark, base, VIEW_SNAPSHOTS), d)
    pair = F.struct(F.col("crawled_at").alias("at"), F.col("video_views").alias("views"))
    views = snaps.groupBy("video_id").agg(F.max(pair)["views"].alias("views"))
    vm = read_table(spark, base, VIDEO_META)
    chan = first_per_key(vm, ["video_id"], [desc("crawled_date"), asc("channel_id")], ["video_id", "channel_id"])
    avg = (views.join(chan, "video_id").groupBy("channel_id")
           .agg(F.bround(F.avg("views"), 3).alias("channel_average_views")))
    prev = d - _dt.timedelta(days=1)
    known = (read_table(spark, base, CHANNEL_INFO).select("channel_id")
             .unionByName(_day(read_table(spark, base, CHANNEL_STATS), prev).select("channel_id"))
             .distinct())
    out = (known.join(avg, "channel_id", "left")
           .select("channel_id", F.coalesce("channel_average_views", F.lit(0.0)).cast("double")
                   .alias("channel_average_views"),
                   F.lit(d.year).alias("year"), F.lit(d.month).alias("month"), F.lit(d.day).alias("day")))
    table_path = table_path or new_table_dir(spark, "channel_history")
    mt.replace_slice(spark, table_path, out)
    stored = _day(mt.read_stored(spark, table_path), d)
    return stored.select("channel_id", "channel_average_views", F.col("year").cast("int"),
                         F.col("month").cast("int"), F.col("day").cast("int"))


def channel_cluster_ranks(vm: DataFrame, top: int = 10) -> DataFrame:
    """Per channel its ``top`` most frequent video clusters (each video once, with its
    latest row's cluster), numbered by count desc, cluster asc."""
    latest = _latest_cluster_rows(vm).where(F.col("video_cluster").isNotNull())
    counts = latest.groupBy("channel_id", F.col("video_cluster").alias("channel_cluster")) \
                   .agg(F.count(F.lit(1)).alias("video_count"))
    return top_n_per_group(counts, ["channel_id"], [desc("video_count"), asc("channel_cluster")], top, "prime_seq")


def _channels(spark: SparkSession, base: str, channel_path: str) -> DataFrame:
    """The maintained channel table, or the raw one before the first run."""
    stored = mt.read_stored(spark, channel_path)
    return read_table(spark, base, CHANNEL_INFO) if stored is None else stored


def channel_cluster_update(spark: SparkSession, base: str, map_path: str | None = None,
                           channel_path: str | None = None) -> DataFrame:
    """Cluster map per channel (ten most frequent clusters with rank) and the
    primary-cluster update: all map rows of a changed channel are replaced, and the
    channel table's cluster becomes the rank-1 cluster."""
    vm = read_table(spark, base, VIDEO_META)
    ranks = channel_cluster_ranks(vm).select(
        "channel_id", F.col("channel_cluster").cast("int"), F.col("prime_seq").cast("int"), "video_count")
    map_path = map_path or new_table_dir(spark, "channel_cluster_map")
    current = mt.read_stored(spark, map_path)
    stored = mt.put_table(ranks if current is None else mt.replace_keys(current, stage(ranks, "cluster_ranks"), "channel_id"),
                          map_path)
    channel_path = channel_path or new_table_dir(spark, "channel_info")
    info = _channels(spark, base, channel_path)
    prime = stored.where(F.col("prime_seq") == 1).select("channel_id", "channel_cluster")
    updated = mt.update_from(info, prime, ["channel_id"], {"channel_cluster": "channel_cluster"})
    mt.put_table(updated, channel_path)
    return stored.select("channel_id", "channel_cluster", "prime_seq", "video_count")


def channel_keyword_table(vm: DataFrame, stop: list[str], particles: list[str], as_of, days: int = 90,
                          videos: int = 100, n: int = 5, min_count: int = 3, max_share: float = 0.8) -> DataFrame:
    """Top ``n`` keywords per (channel, source) of the channel's newest videos.

    Sources: 'title' (runs of 2+ letters/digits, lower-cased) and 'tag' (parsed tag
    items, lower-cased).  A token counts once per video; digit-only tokens and
    stopwords are dropped; kept when used by >= ``min_count`` videos and by at most
    ``max_share`` of them.  The first ``n`` by count desc, token asc are stripped
    of their first particle, upper-cased and de-duplicated in order.
    """
    a = as_date(as_of)
    latest = first_per_key(vm, ["video_id"], [desc("crawled_date"), asc("video_title")],
                           ["video_id", "channel_id", "video_title", "video_tags", "video_published"])
    window = latest.where((F.col("video_published") >= F.lit(a - _dt.timedelta(days=days)))
                          & (F.col("video_published") < F.lit(a)))
    newest = top_n_per_group(window, ["channel_id"], [desc("video_published"), asc("video_id")], videos, "_rn")
    totals = newest.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_videos"))
    title = newest.select("channel_id", "video_id", F.lit("title").alias("source"),
                          F.explode(F.array_distinct(tx.word_runs(F.col("video_title")))).alias("token"))
    tags = newest.select("channel_id", "video_id", F.lit("tag").alias("source"),
                         F.explode(F.array_distinct(F.transform(tk.parse_tag_list(F.col("video_tags")),
                                                                lambda x: F.lower(F.trim(x))))).alias("token"))
    toks = title.unionByName(tags).where((F.col("token") != "") & ~F.col("token").rlike(r"^\p{Nd}+$"))
    if stop:
        toks = toks.where(~F.array_contains(text_array([s.upper() for s in stop]), F.upper(F.col("token"))))
    counts = toks.groupBy("channel_id", "source", "token").agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.join(totals, "channel_id").where(
        (F.col("cnt") >= min_count) & (F.col("cnt") / F.col("_videos") <= max_share))
    top = top_n_per_group(counts, ["channel_id", "source"], [desc("cnt"), asc("token")], n, "_rank")
    top = top.withColumn("keyword", F.upper(tk.strip_first_particle(F.col("token"), particles)))
    lists = top.groupBy("channel_id", "source").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "keyword"))).alias("l"))
    ordered = lists.select("channel_id", "source",
                           F.array_distinct(F.transform("l", lambda x: x["keyword"])).alias("kws"))
    return ordered.select("channel_id", "source", F.posexplode("kws").alias("pos", "keyword")).select(
        "channel_id", "source", (F.col("pos") + 1).cast("int").alias("position"), "keyword")


def channel_keywords(spark: SparkSession, base: str, as_of=P.RUN_DAY, days: int = 90, videos: int = 100,
                     n: int = 5, channel_path: str | None = None) -> DataFrame:
    """Top keywords per channel from titles and tags of its latest videos; the channel
    table's keyword and tag columns are updated with them (', '-joined)."""
    words = read_table(spark, base, WORD_LISTS)
    stop, particles = ordered_terms(words, KEYWORD_STOP), ordered_terms(words, PARTICLE)
    vm = read_table(spark, base, VIDEO_META)
    table = channel_keyword_table(vm, stop, particles, as_of, days, videos, n)
    table = stage(table, "channel_keywords")
    joined = table.groupBy("channel_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("source") == "title",
                                                                    F.struct("position", "keyword")))),
                                 lambda x: x["keyword"]), ", ").alias("kw"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("source") == "tag",
                                                                    F.struct("position", "keyword")))),
                                 lambda x: x["keyword"]), ", ").alias("tg"))
    channel_path = channel_path or new_table_dir(spark, "channel_info")
    info = _channels(spark, base, channel_path)
    updated = mt.update_from(info, joined, ["channel_id"], {"mainly_used_keywords": "kw", "mainly_used_tags": "tg"})
    mt.put_table(updated, channel_path)
    return table
