"""Count reconciliation between two stores and its summary."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT_SCHEMA = "table_name string, left_count long, right_count long, is_equal boolean, error_msg string"


def _count(spark: SparkSession, path: str) -> tuple[int | None, str | None]:
    try:
        return spark.read.parquet(path).count(), None
    except Exception as exc:  # a missing or unreadable table is reported, not raised
        first = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return None, f"{type(exc).__name__}: {first[:300]}"


def count_reconcile(spark: SparkSession, left: Mapping[str, str], right: Mapping[str, str]) -> DataFrame:
    """Row counts of each table in two stores, with an equality flag.

    ``left`` and ``right`` map a table name to its path in each store.  Each count
    is one distributed job; a failed count gives a null count and an error text.
    """
    rows = []
    for name in sorted(left):
        lc, le = _count(spark, left[name])
        rc, re_ = _count(spark, right[name]) if name in right else (None, "missing in the right store")
        err = "; ".join(e for e in (le, re_) if e) or None
        rows.append((name, lc, rc, lc is not None and rc is not None and lc == rc, err))
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def record_counts(spark: SparkSession, counts: DataFrame, table_path: str) -> None:
    """Append reconciliation rows with the check time to the validation table."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    counts.withColumn("timestamp", F.lit(now)).write.mode("append").parquet(table_path)


def validation_summary(counts: DataFrame) -> DataFrame:
    """One row: tables, errors, mismatches, first mismatching and first failing table."""
    known = F.col("left_count").isNotNull() & F.col("right_count").isNotNull()
    mism = known & (F.col("left_count") != F.col("right_count"))
    err = F.col("error_msg").isNotNull()
    return counts.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(err).alias("errors"),
        F.count_if(mism).alias("mismatches"),
        F.min(F.when(mism, F.col("table_name"))).alias("first_mismatch"),
        F.min(F.when(err, F.col("table_name"))).alias("first_error"))
