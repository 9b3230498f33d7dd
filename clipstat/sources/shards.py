"""One table kept as many: daily shards in the catalog, found by their names."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Names of a day's table, in the order in which they are tried.  Tables marked for removal hold their day until then.
DAILY_HISTORY = ("video_history_{day:%Y%m%d}", "dropable_video_history_{day:%Y%m%d}")


def find_shards(spark: SparkSession, database: str, days: Iterable[_dt.date],
                names: Sequence[str] = DAILY_HISTORY) -> tuple[dict[_dt.date, str], list[_dt.date]]:
    """Name of each day's table, the first of ``names`` that exists, and the days that have none."""
    there = {t.name for t in spark.catalog.listTables(database)}
    days = list(days)
    tries = {day: [name.format(day=day) for name in names] for day in days}
    found = {day: next((n for n in tries[day] if n in there), None) for day in days}
    return {day: name for day, name in found.items() if name}, [day for day in days if not found[day]]


def unite_shards(spark: SparkSession, database: str, tables: Sequence[str], schema: T.StructType) -> DataFrame:
    """All rows of some tables in the columns of ``schema``, after ``source_table``, the table's name.  Columns that a
    table lacks are null, others are left out."""
    def rows(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        return table.select(F.lit(name).alias("source_table"), *[
            (F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    return reduce(DataFrame.union, map(rows, tables))
