"""Daily load and table-lifecycle jobs: dedupe, layer transfer, tiering, retention,
backups, upserts, mirrors, exports and crawl selection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import messages as msg
from clipstat.functions.dates import as_date, midnight, slice_date
from clipstat.functions.text import CONTROL_CLASS
from clipstat.operators import maintain as mt
from clipstat.operators.stored_table import StoredTable, upsert_parts
from clipstat.operators.select import asc, desc, first_per_key
from clipstat.plans import params as P
from clipstat.session import list_files, new_table_dir
from clipstat.sources.tables import (CHANNEL_INFO, CHANNEL_STATS, CRAWL_REQUESTS, CRAWL_RESPONSES,
                                     INVALID_VIDEOS, VIDEO_META, VIEW_SNAPSHOTS, read_table, slice_in)

SNAPSHOT_KEY = ["video_id", "year", "month", "day"]
FIRST_CRAWL = [asc("crawled_at"), asc("video_views"), asc("video_likes", nulls_last=True)]


def _day_rows(df: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return df.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))


def snapshot_insert_ignore(spark: SparkSession, base: str) -> DataFrame:
    """View history with one row per video and slice day: the first crawl wins."""
    snaps = read_table(spark, base, VIEW_SNAPSHOTS)
    return mt.dedupe(snaps, SNAPSHOT_KEY, FIRST_CRAWL)


def history_layer_transfer(spark: SparkSession, base: str, day=P.LOAD_DAY, ld_path: str | None = None,
                           svc_path: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Move one day raw -> load -> service with insert-ignore and report the counts.

    The load layer keeps the earliest crawl per (video, day); the service layer
    takes the load rows of the day.  Rerunning appends nothing: keys already in a
    layer are ignored.  An audit row of the three counts is appended.
    """
    raw = _day_rows(read_table(spark, base, VIEW_SNAPSHOTS), day)
    ld_path = ld_path or new_table_dir(spark, "history_ld")
    svc_path = svc_path or new_table_dir(spark, "history_svc")
    audit_path = audit_path or new_table_dir(spark, "transfer_log")
    order = [asc("crawled_at"), asc("video_views")]
    existing_ld = mt.read_stored(spark, ld_path)
    existing_ld = existing_ld if existing_ld is None else _day_rows(existing_ld, day)
    mt.insert_ignore(existing_ld, raw, SNAPSHOT_KEY, order).write.mode("append").parquet(ld_path)
    ld_day = _day_rows(spark.read.parquet(ld_path), day)
    existing_svc = mt.read_stored(spark, svc_path)
    existing_svc = existing_svc if existing_svc is None else _day_rows(existing_svc, day)
    mt.insert_ignore(existing_svc, ld_day, SNAPSHOT_KEY, order).write.mode("append").parquet(svc_path)
    svc_day = _day_rows(spark.read.parquet(svc_path), day)
    counts = (raw.select(F.lit("raw").alias("layer"))
              .unionByName(ld_day.select(F.lit("ld").alias("layer")))
              .unionByName(svc_day.select(F.lit("svc").alias("layer")))
              .groupBy("layer").agg(F.count(F.lit(1)).alias("row_count")))
    n = {r["layer"]: int(r["row_count"]) for r in counts.collect()}
    raw_n, ld_n, svc_n = n.get("raw", 0), n.get("ld", 0), n.get("svc", 0)
    match = svc_n == ld_n
    audit = spark.createDataFrame(
        [(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), "raw", "svc", svc_n, raw_n, svc_n, match)],
        "timestamp timestamp, source_table string, target_table string, transferred_count long, "
        "source_count long, target_count long, counts_match boolean")
    audit.write.mode("append").parquet(audit_path)
    return spark.createDataFrame([("raw", raw_n, match), ("ld", ld_n, match), ("svc", svc_n, match)],
                                 "layer string, row_count long, counts_match boolean")


def cold_tiering(spark: SparkSession, base: str, as_of=P.RUN_DAY, days: int = P.HOT_DAYS,
                 hot_path: str | None = None, cold_path: str | None = None) -> DataFrame:
    """Move view history older than ``days`` before ``as_of`` from hot to cold.

    Without a hot path the job starts from a copy of the raw history.  Returns every
    row of both tiers with its tier; each input row appears exactly once.
    """
    cols = ["video_id", "video_views", "year", "month", "day", "crawled_at"]
    if hot_path is None:
        hot_path = new_table_dir(spark, "history_hot")
        by = ["year", "month", "day"]
        mt.put_table(read_table(spark, base, VIEW_SNAPSHOTS).select(*cols).repartition(*by), hot_path, by)
    cold_path = cold_path or new_table_dir(spark, "history_cold")
    cut = as_date(as_of) - _dt.timedelta(days=days)
    sd = slice_date(F.col("year"), F.col("month"), F.col("day"))
    cold, hot_after = mt.cold_tier(spark, hot_path, cold_path, sd, cut)
    return (cold.select(*cols, F.lit("cold").alias("tier"))
            .unionByName(hot_after.select(*cols, F.lit("hot").alias("tier"))))


def retention_purge(spark: SparkSession, base: str, as_of=P.RUN_DAY, keep_days: int = P.RETENTION_DAYS,
                    table_path: str | None = None) -> DataFrame:
    """Daily video table without slices older than the retention window.

    Expired day partitions are taken out of the table; the others stay untouched.  Where
    there is no table yet it starts from the raw slices.  The result lists the remaining
    slice dates and row counts.
    """
    cut = as_date(as_of) - _dt.timedelta(days=keep_days)
    sd = slice_date(F.col("year"), F.col("month"), F.col("day"))
    table_path = table_path or new_table_dir(spark, "video_meta_retained")
    stored = mt.read_stored(spark, table_path)
    if stored is None:
        _, kept = mt.split_by_cut(read_table(spark, base, VIDEO_META), sd, cut)
        mt.put_table(kept, table_path, ["year", "month", "day"])
    else:
        expired = stored.select("year", "month", "day").distinct().where(sd < F.lit(cut)).collect()
        mt.drop_slices(spark, table_path, [tuple(r) for r in expired])
    stored = mt.read_stored(spark, table_path)
    return (stored.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
            .select(slice_date(F.col("year"), F.col("month"), F.col("day")).alias("slice_date"), "rows")
            .groupBy("slice_date").agg(F.sum("rows").cast("long").alias("rows")))


def snapshot_backup(spark: SparkSession, base: str, backup_path: str | None = None) -> DataFrame:
    """Full copy of the channel table to its backup table (created or replaced)."""
    info = read_table(spark, base, CHANNEL_INFO)
    backup_path = backup_path or new_table_dir(spark, "channel_info_backup")
    out = mt.backup_copy(spark, info, backup_path)
    return out.select("channel_id", "channel_name", "channel_cluster", "crawled_date", "channel_id_part")


def keyed_upsert(spark: SparkSession, base: str, since=_dt.date(2026, 10, 20)) -> DataFrame:
    """Channel table (first sighting per channel) upserted with the latest crawl of
    each channel crawled since ``since``: new rows win."""
    info = read_table(spark, base, CHANNEL_INFO).select("channel_id", "channel_name", "crawled_date")
    target = first_per_key(info, ["channel_id"], [asc("crawled_date"), asc("channel_name")])
    recent = info.where(F.col("crawled_date") >= midnight(since))
    new = first_per_key(recent, ["channel_id"], [desc("crawled_date"), desc("channel_name")])
    return mt.upsert(target, new, ["channel_id"])


def mirror_daily_window(spark: SparkSession, base: str, as_of=P.RUN_DAY, days_back: int = 2,
                        mirror_path: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Copy the last ``days_back`` days of channel counters into a text mirror.

    Values are written as text (null as '', control characters removed); repeated
    keys keep the row with the greatest (subscribers, total views).  The mirror is
    upserted on (channel_id, year, month, day) and an audit row is appended.
    """
    a = as_date(as_of)
    days = [a - _dt.timedelta(days=i) for i in range(1, days_back + 1)]
    src = read_table(spark, base, CHANNEL_STATS).where(slice_in(days))
    key = ["channel_id", "year", "month", "day"]
    picked = first_per_key(src, key, [desc("channel_subscribers", nulls_last=True),
                                      desc("channel_total_views", nulls_last=True)])
    cols = ["channel_id", "channel_subscribers", "channel_total_views", "channel_total_videos", "year", "month", "day"]
    text = mt.as_text_columns(picked.select(*cols), CONTROL_CLASS)
    mirror_path = mirror_path or new_table_dir(spark, "channel_history_mirror")
    out = upsert_parts(StoredTable(spark, mirror_path), text, key, by=key[1:])
    audit_path = audit_path or new_table_dir(spark, "mirror_log")
    copied = out.join(text.select(*key), key, "left_semi")
    source_n, target_n = picked.count(), copied.count()
    audit = spark.createDataFrame(
        [(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), CHANNEL_STATS, mirror_path, target_n,
          source_n, target_n, source_n == target_n)],
        "timestamp timestamp, source_table string, target_table string, transferred_count long, "
        "source_count long, target_count long, counts_match boolean")
    audit.write.mode("append").parquet(audit_path)
    return out


def json_export_chunks(spark: SparkSession, base: str, records_per_file: int = P.EXPORT_RECORDS_PER_FILE,
                       target: str | None = None) -> DataFrame:
    """Export the whole view history as JSON-lines files of at most ``records_per_file``
    records into a fresh target folder; returns each file with its record count."""
    target = target or new_table_dir(spark, "history_export")
    snaps = read_table(spark, base, VIEW_SNAPSHOTS)
    mt.set_aside(spark, target)
    (snaps.write.option("maxRecordsPerFile", records_per_file)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss").json(target))
    lines = spark.read.text(target).select(F.col("_metadata.file_name").alias("file"))
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("records"))


def crawl_extract(spark: SparkSession, base: str, as_of=P.RUN_DAY, window_days: int = P.CRAWL_WINDOW_DAYS,
                  partitions: int = P.TOPIC_PARTITIONS, topic_path: str | None = None) -> DataFrame:
    """Videos to crawl today: published within the window, not known invalid, kept and
    not bad.  The ids are published to the crawl topic over ``partitions`` partitions,
    each closed by one end marker."""
    a = as_date(as_of)
    vm = read_table(spark, base, VIDEO_META)
    recent_ids = vm.where(F.col("video_published") >= F.lit(a - _dt.timedelta(days=window_days))) \
                   .select("video_id").distinct()
    latest = first_per_key(vm.join(recent_ids, "video_id", "left_semi"), ["video_id"],
                           [desc("crawled_date"), asc("channel_id")], ["video_id", "channel_id", "video_cluster"])
    invalid = read_table(spark, base, INVALID_VIDEOS).select("video_id")
    req = read_table(spark, base, CRAWL_REQUESTS)
    blocked = req.where(~(F.coalesce(F.col("is_keep_crawling") == 1, F.lit(False)) & ~F.coalesce(F.col("is_bad_video") == 1, F.lit(False))))
    out = (latest.join(invalid, "video_id", "left_anti")
           .join(blocked.select("video_id"), "video_id", "left_anti"))
    topic_path = topic_path or new_table_dir(spark, "crawl_topic")
    publish_with_markers(spark, out, topic_path, partitions, a)
    return out


def publish_with_markers(spark: SparkSession, rows: DataFrame, topic_path: str, partitions: int, run_day) -> None:
    """Append rows as JSON messages spread over ``partitions`` topic partitions and, once all are
    written, one end marker per partition.  The folder stands in for a topic; with a Kafka
    connector the same frame (value, partition) goes to ``write.format('kafka')``."""
    part = F.pmod(F.xxhash64("video_id"), F.lit(partitions)).cast("int")
    msgs = rows.select(part.alias("partition"), F.to_json(F.struct(*rows.columns)).alias("value"),
                       F.lit(0).alias("seq"))
    d = as_date(run_day)
    marks = spark.range(partitions).select(
        F.col("id").cast("int").alias("partition"),
        F.to_json(F.struct(F.lit(d.isoformat()).alias("date"), F.lit("done").alias("msg"),
                           F.col("id").cast("int").alias("partition_no"),
                           F.lit("crawl_extract").alias("content"))).alias("value"),
        F.lit(1).alias("seq"))
    for part_of_topic in (msgs, marks.coalesce(1)):
        part_of_topic.write.mode("append").partitionBy("partition").json(topic_path)


def crawl_flag_update(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Crawl flags updated from crawl results: fetched videos need no crawl, videos
    reported gone become bad.  The request table is rewritten as a new version."""
    table_path = table_path or new_table_dir(spark, "crawl_requests")
    req = mt.read_stored(spark, table_path)
    req = read_table(spark, base, CRAWL_REQUESTS) if req is None else req
    res = msg.results(read_table(spark, base, CRAWL_RESPONSES))
    vid = F.col("m.data.video_id").alias("video_id")
    ok = res.where(F.col("m.code") == 200).select(vid)
    gone = res.where(F.col("m.code") == 404).select(vid)
    out = mt.set_flags(req, "video_id", {"is_need_crawling": (ok, 0), "is_bad_video": (gone, 1)})
    return mt.put_table(out, table_path)


def channel_list_refresh(spark: SparkSession, base: str, day=P.LOAD_DAY, list_path: str | None = None,
                         crawl_path: str | None = None) -> DataFrame:
    """Known-channel list from channel crawl rows: the first sighting of a channel
    wins (insert-ignore against the stored list); channels first seen on ``day`` are
    new and handed to the channel crawl."""
    info = read_table(spark, base, CHANNEL_INFO)
    d = as_date(day)
    rows = info.select("channel_id", F.col("channel_link").alias("channel_url"), "channel_name", "crawled_date")
    list_path = list_path or new_table_dir(spark, "channel_list")
    existing = mt.read_stored(spark, list_path)
    add = mt.insert_ignore(existing, rows, ["channel_id"], [asc("crawled_date"), asc("channel_name")])
    stored = StoredTable(spark, list_path).append(add) \
        .withColumn("is_new", F.coalesce(F.to_date("crawled_date") == F.lit(d), F.lit(False)))
    crawl_path = crawl_path or new_table_dir(spark, "new_channels")
    mt.put_table(stored.where(F.col("is_new")).select("channel_id", "channel_url"), crawl_path)
    return stored.select("channel_id", "channel_url", "channel_name", "crawled_date", "is_new")
