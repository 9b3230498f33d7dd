"""Daily copy of the serving tables into a text-only mirror store."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.functions.dates import as_date
from clipstat.operators import maintain as mt
from clipstat.operators.stored_table import StoredTable, upsert_parts
from clipstat.plans import params as P
from clipstat.session import new_table_dir
from clipstat.sources.tables import CHANNEL_INFO, INVALID_VIDEOS, VIDEO_META, VIEW_SNAPSHOTS, read_table, slice_in

# Characters that the mirror store does not take; tabs and line ends stay.
UNSTORABLE = r"[\x00-\x08\x0E-\x1F\x7F]"

AUDIT = ("timestamp timestamp, source_table string, target_table string, transferred_count long, "
         "source_count long, target_count long, counts_match boolean")


def _days_before(n: int) -> Callable[[_dt.date], Column]:
    return lambda as_of: slice_in([as_of - _dt.timedelta(days=i) for i in range(1, n + 1)])


@dataclass(frozen=True)
class Mirrored:
    """A mirrored table: ``rows`` selects what a run on a day copies; of the rows of one key the
    one with the greatest ``latest`` wins."""
    name: str
    key: tuple[str, ...]
    rows: Callable[[_dt.date], Column]
    latest: str | None = None
    without: tuple[str, ...] = ()


MIRRORED = [
    Mirrored(CHANNEL_INFO, ("channel_id",), lambda as_of: F.lit(True), "crawled_date"),
    Mirrored(VIDEO_META, ("video_id", "year", "month", "day"), _days_before(2), "crawled_date", ("use_text", "text_vec")),
    Mirrored(VIEW_SNAPSHOTS, ("video_id", "year", "month", "day"), _days_before(3), "crawled_at", ("crawled_at",)),
    Mirrored(INVALID_VIDEOS, ("video_id",),
             lambda as_of: F.col("check_ymd") == (as_of - _dt.timedelta(days=1)).strftime("%Y%m%d")),
]

#: Computed figures: mirrored, but no part of what identifies a row.
DERIVED = ("video_performance",)


def _text(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType | T.TimestampNTZType):
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), UNSTORABLE, "").alias(field.name)


def mirror_rows(rows: DataFrame, table: Mirrored) -> DataFrame:
    """``rows`` as text, one per key: the latest one, of equally late ones that with the greatest cells."""
    fields = [f for f in rows.schema if f.name not in table.without]
    names = [f.name for f in fields]
    latest = F.col(table.latest) if table.latest else F.lit(0)
    text = rows.select(latest.alias("_latest"), F.struct(*map(_text, fields)).alias("_row"))
    order = F.struct("_latest", *[F.col("_row")[n] for n in names if n not in DERIVED], "_row")
    return text.groupBy(*[F.col("_row")[k].alias(k) for k in table.key]).agg(F.max_by("_row", order).alias("_row")) \
        .select("_row.*")


def mirror_all_tables(spark: SparkSession, base: str, as_of=P.RUN_DAY, mirror: str | None = None,
                      audit_path: str | None = None) -> DataFrame:
    """Upsert the latest days of every table in ``MIRRORED`` into its mirror under ``mirror``.

    All values are stored as text.  One audit row per table compares the rows to copy with those
    found in the mirror afterwards.  Returns all mirrored rows as (table_name, cells).
    """
    mirror = mirror or new_table_dir(spark, "mirror")
    audit_path = audit_path or new_table_dir(spark, "mirror_log")
    tables, audit = [], []
    for table in MIRRORED:
        source = read_table(spark, base, table.name).where(table.rows(as_date(as_of)))
        new = mt.stage(mirror_rows(source, table), f"mirror_{table.name}")
        path = f"{mirror.rstrip('/')}/{table.name}"
        stored = upsert_parts(StoredTable(spark, path), new, table.key, by=[k for k in table.key if k in ("year", "month", "day")])
        source_n = new.count()
        target_n = stored.join(new.select(*table.key), list(table.key), "left_semi").count()
        audit.append((_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), table.name, path, target_n,
                      source_n, target_n, source_n == target_n))
        tables.append(stored.select(F.lit(table.name).alias("table_name"),
                                    F.array(*[c for c in stored.columns if c not in DERIVED]).alias("cells")))
    spark.createDataFrame(audit, AUDIT).write.mode("append").parquet(audit_path)
    return reduce(DataFrame.unionByName, tables)
