"""Jobs over tables that are kept as daily shards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clipstat.operators.maintain import put_table
from clipstat.plans import params as P
from clipstat.session import new_table_dir
from clipstat.sources.shards import find_shards, unite_shards

HISTORY = ("video_id string, video_views long, video_likes long, video_comments long, video_performance double, year int, "
           "month int, day int, video_cluster int, crawled_at timestamp")


def unite_history(spark: SparkSession, database: str, start=P.SERIES_START, end=P.LOAD_DAY, table_path: str | None = None,
                  missing_path: str | None = None) -> DataFrame:
    """One history table from the daily ones of ``database``, from ``start`` to ``end``.

    A day whose table is gone is read from the table marked for removal; days with neither are listed in
    ``missing_path``.  Older tables that lack columns give nulls there.
    """
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    found, missing = find_shards(spark, database, days)
    put_table(spark.createDataFrame([(day,) for day in missing], "day date"), missing_path or new_table_dir(spark, "missing_days"))
    if not found:
        raise ValueError(f"{database} has no daily history table from {start} to {end}")
    return put_table(unite_shards(spark, database, list(found.values()), T.StructType.fromDDL(HISTORY)),
                     table_path or new_table_dir(spark, "united_history"), ["year", "month", "day"])
