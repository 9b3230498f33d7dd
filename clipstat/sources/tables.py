"""Table access.

Each raw table is one Parquet dataset under a base folder (``<base>/<name>.parquet``);
in production the same names point at partitioned datasets (by slice day or by video
cluster) and the filters below prune those partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions.dates import slice_date

VIDEO_META = "video_meta"
VIEW_SNAPSHOTS = "view_snapshots"
CHANNEL_INFO = "channel_info"
CHANNEL_STATS = "channel_stats"
CRAWL_RESPONSES = "crawl_responses"
INVALID_VIDEOS = "invalid_videos"
CRAWL_REQUESTS = "crawl_requests"
CATEGORY_RULES = "category_rules"
WORD_LISTS = "word_lists"
KEYWORD_WEEKS = "keyword_weeks"

# Word lists held in the word_lists table.
KEYWORD_STOP = "keyword_stop"
INDEX_STOP = "index_stop"
RELATED_STOP = "related_stop"
PARTICLE = "particle"

# A configuration list larger than this is not a word list; refuse to inline it.
MAX_INLINE_TERMS = 20_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from a base folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def with_slice_date(df: DataFrame, name: str = "slice_date") -> DataFrame:
    """Add the calendar date of the (year, month, day) slice; impossible dates give null."""
    return df.withColumn(name, slice_date(F.col("year"), F.col("month"), F.col("day")))


def word_terms(word_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct terms of one list, trimmed and upper-cased, as a one-column frame ``term``.

    Stopword tests compare upper-cased tokens against this column.
    """
    return (word_lists.where(F.col("list_name") == list_name)
            .select(F.upper(F.trim(F.col("term"))).alias("term"))
            .where(F.col("term") != "")
            .distinct())


def ordered_terms(word_lists: DataFrame, list_name: str) -> list[str]:
    """Terms of one list in ``ord`` order, trimmed, for inlining as a literal array.

    Word lists are small configuration tables; the size is checked so that a
    mistaken input never pulls an unbounded table to the driver.
    """
    rows = (word_lists.where(F.col("list_name") == list_name)
            .select("ord", F.trim(F.col("term")).alias("term"))
            .where(F.col("term") != "")
            .dropDuplicates(["ord", "term"])
            .orderBy("ord", "term")
            .limit(MAX_INLINE_TERMS + 1)
            .collect())
    if len(rows) > MAX_INLINE_TERMS:
        raise ValueError(f"word list {list_name!r} has more than {MAX_INLINE_TERMS} terms")
    seen: list[str] = []
    for r in rows:
        if r["term"] not in seen:
            seen.append(r["term"])
    return seen


def slice_days_present(df: DataFrame) -> DataFrame:
    """Distinct valid slice dates of a (year, month, day) table with their row counts."""
    return (df.groupBy("year", "month", "day").count()
            .select(slice_date(F.col("year"), F.col("month"), F.col("day")).alias("slice_date"),
                    F.col("count").alias("rows"))
            .where(F.col("slice_date").isNotNull())
            .groupBy("slice_date").agg(F.sum("rows").alias("rows")))


def slice_in(dates: list, year: Column | None = None, month: Column | None = None,
             day: Column | None = None) -> Column:
    """Predicate "(year, month, day) is one of these dates", written on the raw int
    columns so that it is pushed into the scan and prunes day partitions."""
    y = year if year is not None else F.col("year")
    m = month if month is not None else F.col("month")
    d = day if day is not None else F.col("day")
    cond = F.lit(False)
    for dt in dates:
        cond = cond | ((y == dt.year) & (m == dt.month) & (d == dt.day))
    return cond
