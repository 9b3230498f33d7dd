"""The nightly history run: crawl results into stored history, invalid videos and crawl flags."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import messages as msg
from clipstat.operators import routing as rt
from clipstat.operators.select import asc, desc, first_per_key
from clipstat.operators.stored_table import StoredTable, upsert_parts
from clipstat.plans import params as P
from clipstat.session import new_table_dir
from clipstat.sources.tables import CRAWL_REQUESTS, INVALID_VIDEOS, VIEW_SNAPSHOTS, read_table, slice_in
from clipstat.streaming.crawl_topic import HISTORY_COLUMNS, HISTORY_KEY, drain, read_topic

JOB = "nightly_history"
DAY = ["year", "month", "day"]
ROUTES = {"good": rt.GOOD, "missing": rt.DEAD, "requeued": rt.REQUEUE, "logged": rt.LOG, "bad": rt.BAD}


class NightlyTables:
    """The tables that the run keeps in one folder.

    ``changes`` holds what each run day adds to the others: it is written first, and every other table is
    changed from it.  A stopped run therefore goes on with the same rows, wherever it stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = lambda name: StoredTable(spark, f"{folder.rstrip('/')}/{name}")
        self.history, self.invalid, self.flags = table("history"), table("invalid_videos"), table("crawl_flags")
        self.changes, self.requeued, self.quarantine = table("changes"), table("requeued"), table("quarantine")
        self.markers, self.audit = table("end_markers"), table("audit")


def _start(spark: SparkSession, base: str, tables: NightlyTables) -> None:
    """Tables before the first run: what is stored already."""
    first = (JOB, "")
    if tables.history.read() is None:
        tables.history.replace(read_table(spark, base, VIEW_SNAPSHOTS).repartition(*DAY), DAY, first)
    if tables.invalid.read() is None:
        upsert_parts(tables.invalid, first_per_key(read_table(spark, base, INVALID_VIDEOS), ["video_id"], [
            desc("check_ymd"), asc(F.col("channel_id").isNull()), asc("channel_id")]), ["video_id"], step=first)
    if tables.flags.read() is None:
        upsert_parts(tables.flags, read_table(spark, base, CRAWL_REQUESTS), ["video_id"], step=first)


def _day_changes(tables: NightlyTables, messages: DataFrame, day: _dt.date) -> DataFrame:
    """What the messages of one day change, one row per change and table (``kind``)."""
    spark = messages.sparkSession
    video = F.col("m.data.video_id")
    routed = messages.withColumn("route", rt.route(F.col("kind"), F.col("m.code"), F.col("m.attempt"), P.RETRY_LIMIT))
    good = first_per_key(rt.good_history(messages), HISTORY_KEY, [asc("received_at"), asc("partition"), asc("offset")])
    stored = tables.history.read().where(slice_in([day])).select("video_id")
    history = good.join(stored, "video_id", "left_anti").select(
        F.lit("history").alias("kind"), *HISTORY_COLUMNS, F.col("received_at").alias("crawled_at"))

    gone = routed.where((F.col("route") == rt.DEAD) & video.isNotNull()).groupBy(video.alias("video_id")).agg(
        F.min("m.data.channel_id").alias("channel_id"))
    known = tables.invalid.read().select("video_id", F.col("channel_id").alias("known_channel"), F.lit(True).alias("known"))
    invalid = gone.join(known, "video_id", "left").select(
        F.when(F.col("known"), "known_invalid").otherwise("invalid").alias("kind"), "video_id",
        F.coalesce("channel_id", "known_channel").alias("channel_id"),
        F.lit(day.strftime("%Y%m%d")).alias("check_ymd"))

    seen = routed.where(F.col("route").isin(rt.GOOD, rt.DEAD) & video.isNotNull()).groupBy(video.alias("video_id")).agg(
        F.bool_or(F.col("route") == rt.GOOD).alias("fetched"), F.bool_or(F.col("route") == rt.DEAD).alias("missing"))
    flags = tables.flags.read().join(seen, "video_id").select(
        F.lit("flags").alias("kind"), "video_id", "is_keep_crawling",
        F.when(F.col("fetched"), 0).otherwise(F.col("is_need_crawling")).alias("is_need_crawling"),
        F.when(F.col("missing"), 1).otherwise(F.col("is_bad_video")).alias("is_bad_video"),
        (F.col("fetched") & ~F.col("is_need_crawling").eqNullSafe(F.lit(0))
         | F.col("missing") & ~F.col("is_bad_video").eqNullSafe(F.lit(1))).alias("altered")).where("altered").drop("altered")

    again = routed.where(F.col("route") == rt.REQUEUE).select(
        F.lit("requeue").alias("kind"), video.alias("video_id"), (F.col("m.attempt") + 1).alias("attempt"), "partition", "offset")
    bad = routed.where(F.col("route") == rt.BAD).select(F.lit("bad").alias("kind"), "partition", "offset", "value", "received_at")
    counts = routed.agg(F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("route") == route).alias(name)
                                                             for name, route in ROUTES.items()])
    changes = counts.withColumn("kind", F.lit("counts"))
    for part in (history, invalid, flags, again, bad):
        changes = changes.unionByName(part, allowMissingColumns=True)
    return changes.withColumn("run_day", F.lit(day))


def _apply(tables: NightlyTables, changes: DataFrame, step: tuple[str, str]) -> None:
    """Bring the changes of one step to all tables that have not taken them yet."""
    of = lambda kind, *columns: changes.where(F.col("kind") == kind).select(*columns)
    new = of("history", *HISTORY_COLUMNS, "crawled_at")
    tables.history.append(new.select(*tables.history.read().columns), DAY, step)
    upsert_parts(tables.invalid, of("invalid", "video_id", "channel_id", "check_ymd").unionByName(
        of("known_invalid", "video_id", "channel_id", "check_ymd")), ["video_id"], step=step)
    upsert_parts(tables.flags, of("flags", *[c for c in tables.flags.read().columns if c != "bucket"]), ["video_id"], step=step)
    tables.requeued.append(of("requeue", "run_day", "video_id", "attempt", "partition", "offset"), step=step)
    tables.quarantine.append(of("bad", "run_day", "partition", "offset", "value", "received_at"), step=step)


def report(tables: NightlyTables, partitions: int = P.TOPIC_PARTITIONS) -> DataFrame:
    """One row per run day, from the changes and end markers of all runs."""
    kind = F.col("kind")
    days = tables.changes.read().groupBy("run_day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("messages", *ROUTES)],
        F.count_if(kind == "history").alias("history_added"), F.count_if(kind == "invalid").alias("invalid_added"),
        F.count_distinct(F.when(kind == "flags", F.col("video_id"))).alias("flags_changed"))
    done = (tables.markers.read().where(F.col("partition_no").between(0, partitions - 1))
            .groupBy("run_day").agg((F.count_distinct("partition_no") == partitions).alias("complete")))
    return days.join(done, "run_day", "left").withColumn("complete", F.coalesce("complete", F.lit(False)))


def nightly_history_run(spark: SparkSession, base: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain the crawl-result topic day by day into the tables under ``folder`` and report each run day.

    Fetched videos enter the view history unless the day's row is there, missing ones the invalid-video table, and
    both change the crawl flags.  Messages to crawl again are queued with the next attempt number, unreadable
    ones are set aside.  Every day sees the days before it.  The report is kept in the audit table.  A run that
    stopped is resumed by calling this again with the same folder.
    """
    folder = folder or new_table_dir(spark, JOB)
    tables = NightlyTables(spark, folder)
    _start(spark, base, tables)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.with_message(batch).withColumn("run_day", F.to_date("received_at"))
        marks = parsed.where(F.col("kind") == "marker").select(
            F.to_date("m.date").alias("run_day"), F.col("m.partition_no").alias("partition_no")).distinct()
        tables.markers.append(marks, step=(JOB, f"{batch_id:010d}"))
        messages = parsed.where(F.col("kind") != "marker")
        for day in sorted(r["run_day"] for r in messages.select("run_day").distinct().collect()):
            step = (JOB, f"{batch_id:010d}-{day}")
            if not tables.changes.applied(step):
                tables.changes.append(_day_changes(tables, messages.where(F.col("run_day") == F.lit(day)), day)
                                      .withColumn("step", F.lit(step[1])), ["step"], step)
            _apply(tables, tables.changes.read_parts([f"step={step[1]}"]), step)

    drain(read_topic(spark, base, max_files), on_batch, f"{folder.rstrip('/')}/checkpoint")
    return tables.audit.replace(report(tables))
