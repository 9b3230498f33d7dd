"""Captured URLs against dated filter lists.

List changes become intervals in which an entry was active; each capture is judged by the
entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host_and_folders(url: Column) -> tuple[Column, Column]:
    """Lower-cased host without port or user, and the parts of the path that are not empty."""
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_replace(F.split(rest, "/")[0], r"^.*@", ""), r":\d*$", ""))
    return host, F.filter(F.split(F.regexp_replace(rest, r"^[^/]*", ""), "/"), lambda x: x != "")


def entry_key(entry: Column) -> Column:
    """A list entry as ``url_keys`` writes it; null without a host.  An entry with a query is null too: it names
    less than a path, and keys have no queries."""
    host, folders = _host_and_folders(entry)
    return F.when((host != "") & ~entry.contains("?"), F.array_join(F.concat(F.array(host), folders), "/"))


def url_keys(url: Column) -> Column:
    """What a list can name to cover a URL: its host, the domains above it, and these with each leading
    part of the path.  Lower-cased host without port or user; an empty array for null or host-less URLs."""
    host, folders = _host_and_folders(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda k: F.concat(
        F.when(k > 0, F.lit("/")).otherwise(F.lit("")), F.array_join(F.slice(folders, 1, k), "/")))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def active_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``entry``, ``since`` and ``until`` (exclusive, null while active) from the dated
    changes (``list_name``, ``entry``, ``changed_at``, ``active``).

    Entries are written like the keys of URLs, so that capitals in the host, a port, a scheme or a last slash make
    no difference.  Changes at the same moment count as one, an addition winning over a removal; repeated additions
    extend the interval.  Changes with a null entry, moment or state are left out.
    """
    changes = changes.select("list_name", entry_key(F.col("entry")).alias("entry"), "changed_at", "active").dropna(subset=["entry", "changed_at", "active"])
    moments = changes.groupBy("list_name", "entry", "changed_at").agg(F.max("active").alias("active"))
    order = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = moments.withColumn("before", F.coalesce(F.lag("active").over(order), F.lit(False))).where("active != before")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("active") \
        .select("list_name", "entry", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: ``capture`` (all its columns), ``blocked`` and ``entries``, the list entries
    (``list_name``, ``entry``) that covered its URL at fetch time.

    A null URL or fetch time is covered by nothing.  Captures that repeat are judged one by one.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("capture"))
    keyed = rows.select("row", "capture", F.col("capture")[time_col].alias("at"),
                        F.explode_outer(url_keys(F.col("capture")[url_col])).alias("key"))
    intervals = active_intervals(changes)
    found = keyed.join(intervals, (F.col("key") == F.col("entry")) & (F.col("at") >= F.col("since"))
                       & (F.col("until").isNull() | (F.col("at") < F.col("until"))), "left")
    hits = F.collect_set(F.when(F.col("entry").isNotNull(), F.struct("list_name", "entry")))
    return found.groupBy("row").agg(F.first("capture").alias("capture"), F.sort_array(hits).alias("entries")) \
        .select("capture", (F.size("entries") > 0).alias("blocked"), "entries")
