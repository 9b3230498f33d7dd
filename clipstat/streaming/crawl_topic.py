"""Streaming jobs over the crawl-result topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import messages as msg
from clipstat.operators import routing as rt
from clipstat.operators.maintain import put_table
from clipstat.operators.select import asc, first_per_key
from clipstat.plans.message_jobs import end_marker_completeness
from clipstat.session import new_table_dir, path_exists
from clipstat.sources.tables import CRAWL_RESPONSES, VIEW_SNAPSHOTS, read_table, slice_in

HISTORY_KEY = ["video_id", "year", "month", "day"]
HISTORY_COLUMNS = ["video_id", "video_views", "video_likes", "video_comments", "video_performance",
                   "video_cluster", "year", "month", "day"]


def read_topic(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The crawl-result topic as a stream (rows: partition, offset, value, received_at).

    The topic table is a set of Parquet files named ``crawl_responses.parquet``
    (one file or a folder of parts) under ``base``; the stream takes the batch
    schema of the table and lists ``base`` with a name filter.
    """
    path = f"{base.rstrip('/')}/{CRAWL_RESPONSES}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    from clipstat.session import is_dir
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{CRAWL_RESPONSES}.parquet").parquet(base)


def drain(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``on_batch`` over everything available, then stop (restartable)."""
    q = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def history_stream_load(spark: SparkSession, base: str, table: str | None = None,
                        quarantine: str | None = None, checkpoint: str | None = None,
                        report_path: str | None = None) -> DataFrame:
    """Drain crawl results into the raw view-history table.

    Per micro-batch: code-200 results are reduced to one row per (video, slice
    day), the smallest (received_at, partition, offset) winning, keys already in
    the table are ignored, and the rest is written under the batch id (a replayed
    batch overwrites its own output, so a restart never doubles rows).
    Unparseable values go to a quarantine table; run days and partitions without an end
    marker are reported.
    """
    table = table or new_table_dir(spark, "history_raw")
    quarantine = quarantine or new_table_dir(spark, "history_quarantine")
    checkpoint = checkpoint or new_table_dir(spark, "history_raw_ckpt")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.with_message(batch)
        parsed.where(F.col("kind") == "bad").select("partition", "offset", "value", "received_at") \
              .write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        rows = rt.good_history(batch)
        first = first_per_key(rows, HISTORY_KEY, [asc("received_at"), asc("partition"), asc("offset")],
                              HISTORY_COLUMNS)
        existing = _other_batches(spark, table, batch_id)
        if existing is not None:
            days = [r["day"] for r in rows.select(F.to_date("received_at").alias("day")).distinct().collect()]
            stored = existing.where(slice_in([d for d in days if d])).select(*HISTORY_KEY)
            first = first.join(stored, HISTORY_KEY, "left_anti")
        first.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    drain(read_topic(spark, base), on_batch, checkpoint)
    unfinished = end_marker_completeness(spark, base).where(~F.col("done")).select("run_day", "partition", "messages")
    put_table(unfinished, report_path or new_table_dir(spark, "unfinished_partitions"))
    return _read_batches(spark, table, HISTORY_COLUMNS)


def _other_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, table):
        return None
    df = spark.read.parquet(table)
    return df.where(F.col("batch") != batch_id)


def _read_batches(spark: SparkSession, table: str, columns: list[str], schema: str | None = None) -> DataFrame:
    if not path_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*columns)


def response_routing(spark: SparkSession, base: str, table: str | None = None,
                     checkpoint: str | None = None, retry_limit: int = 2) -> DataFrame:
    """Route every crawl result (end markers aside) to good, dead letter, requeue, log
    or bad.  Each micro-batch is written partitioned by route (the good, dead-letter,
    requeue and quarantine outputs); requeued rows carry attempt + 1."""
    table = table or new_table_dir(spark, "routed")
    checkpoint = checkpoint or new_table_dir(spark, "routed_ckpt")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        out = rt.routed(batch, retry_limit).withColumn(
            "next_attempt", F.when(F.col("route") == rt.REQUEUE, F.col("attempt") + 1))
        out.write.mode("overwrite").partitionBy("route").parquet(_batch_path(table, batch_id))

    drain(read_topic(spark, base), on_batch, checkpoint)
    return _read_batches(spark, table, ["partition", "offset", "video_id", "code", "attempt", "route"])


def stream_history_lookup(spark: SparkSession, base: str, table: str | None = None,
                          checkpoint: str | None = None, days_back: int = 2) -> DataFrame:
    """For video ids arriving with code 200, the stored snapshots of the ``days_back``
    slice days before the run day (stream-static join).  Keys already looked up in an
    earlier batch are skipped, so repeated deliveries add nothing."""
    table = table or new_table_dir(spark, "history_lookup")
    checkpoint = checkpoint or new_table_dir(spark, "history_lookup_ckpt")
    snaps = read_table(spark, base, VIEW_SNAPSHOTS).select(
        "video_id", "year", "month", "day", "video_views", "crawled_at")
    from clipstat.functions.dates import slice_date
    snaps = snaps.withColumn("slice_date", slice_date(F.col("year"), F.col("month"), F.col("day"))) \
                 .where(F.col("slice_date").isNotNull())
    cols = ["video_id", "run_day", "year", "month", "day", "video_views", "crawled_at"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        r = msg.results(batch).where((F.col("m.code") == 200) & F.col("m.data.video_id").isNotNull())
        keys = r.select(F.col("m.data.video_id").alias("video_id"),
                        F.to_date("received_at").alias("run_day")).distinct()
        done = _other_batches(spark, table, batch_id)
        if done is not None:
            keys = keys.join(done.select("video_id", "run_day").distinct(), ["video_id", "run_day"], "left_anti")
        wanted = keys.select("video_id", "run_day",
                             F.explode(F.sequence(F.lit(1), F.lit(days_back))).alias("back"))
        wanted = wanted.withColumn("slice_date", F.date_sub("run_day", F.col("back")))
        days = [r["slice_date"] for r in wanted.select("slice_date").distinct().collect()]
        out = wanted.join(snaps.where(slice_in(days)), ["video_id", "slice_date"]).select(*cols)
        out.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    drain(read_topic(spark, base), on_batch, checkpoint)
    return _read_batches(spark, table, cols)
