"""What the crawl workers did, each of which handles one partition of the crawl-result topic."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstat.functions import messages as msg
from clipstat.operators.maintain import put_table, stage
from clipstat.session import new_table_dir
from clipstat.sources.tables import CRAWL_RESPONSES, read_table

#: Offsets are counted in blocks of 2 ** BLOCK, so that a partition of the topic is spread over many tasks.
BLOCK = 16


def broker_options(servers: str, topic: str, partition: int | None = None) -> dict[str, str]:
    """Reader options for all partitions of a broker's topic, or for the one assigned to a worker."""
    which = {"subscribe": topic} if partition is None else {"assign": json.dumps({topic: [partition]})}
    return {"kafka.bootstrap.servers": servers, "startingOffsets": "earliest", "endingOffsets": "latest"} | which


def topic_messages(spark: SparkSession, base: str, partition: int | None = None, broker: str | None = None,
                   topic: str = CRAWL_RESPONSES) -> DataFrame:
    """Messages (partition, offset, value, received_at) of the topic or of one partition of it.

    They are read from the stored files under ``base``, or from a broker's topic if ``broker`` names its servers
    (which needs Spark's Kafka connector).
    """
    if broker:
        return spark.read.format("kafka").options(**broker_options(broker, topic, partition)).load().select(
            "partition", "offset", F.col("value").cast("string").alias("value"), F.col("timestamp").alias("received_at"))
    rows = read_table(spark, base, topic)
    return rows if partition is None else rows.where(F.col("partition") == partition)


def number_runs(rows: DataFrame, marker: Column) -> DataFrame:
    """Add ``run_no``: 1 for the rows of a partition up to its first marker, 2 up to the next, and so on.

    Markers are counted per block of offsets, then over the blocks before it; only these counts are sorted by
    partition.
    """
    rows = rows.withColumn("_block", F.shiftright("offset", BLOCK))
    blocks = rows.groupBy("partition", "_block").agg(F.sort_array(F.collect_list(F.when(marker, F.col("offset")))).alias("_marks"))
    before = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum(F.size("_marks")).over(before), F.lit(0)))
    earlier = F.size(F.filter("_marks", lambda m: m < F.col("offset")))
    return rows.join(blocks, ["partition", "_block"]).withColumn("run_no", (F.col("_before") + earlier + 1).cast("int")) \
        .drop("_block", "_marks", "_before")


def partition_worker_runs(spark: SparkSession, base: str, partition: int | None = None, broker: str | None = None,
                          forward_path: str | None = None, failed_path: str | None = None) -> DataFrame:
    """What every worker handled from one end marker to the next.

    Offsets alone decide; a run of only a marker counts, and messages after the last marker are an open run.  Fetched
    and missing results and the end markers are passed on in ``forward_path`` (by ``route``), workers with an open run
    are listed in ``failed_path``.  ``partition`` restricts the job to one worker, ``broker`` reads a live topic.
    """
    parsed = msg.with_message(topic_messages(spark, base, partition, broker))
    marker, code = F.col("kind") == "marker", F.when(F.col("kind") == "result", F.col("m.code"))
    route = F.when(marker, "marker").when(code == 200, "good").when(code == 404, "missing").otherwise("unhandled")
    rows = stage(number_runs(parsed.select("partition", "offset", "value", "received_at", route.alias("route")),
                             F.col("route") == "marker"), "worker_runs")
    put_table(rows.where(F.col("route") != "unhandled"), forward_path or new_table_dir(spark, "worker_results"), ["route"])
    count = lambda name: F.count_if(F.col("route") == name).alias(name)
    runs = rows.groupBy("partition", "run_no").agg(
        F.count_if(F.col("route") != "marker").alias("messages"), count("good"), count("missing"), count("unhandled"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.bool_or(F.col("route") == "marker").alias("closed"))
    put_table(runs.where(~F.col("closed")).select("partition", "run_no", "messages", "last_offset"),
              failed_path or new_table_dir(spark, "failed_workers"))
    return runs
