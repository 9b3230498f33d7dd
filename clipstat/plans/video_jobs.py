"""Per-video and per-channel jobs over the daily video crawl."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import text as tx
from clipstat.functions import tokens as tk
from clipstat.functions.dates import as_date, prev_week_start, slice_date
from clipstat.operators.keywords import usable_cluster
from clipstat.operators.select import (asc, desc, first_per_key, global_position, later_extremes,
                                      top_n_per_group)
from clipstat.operators.snapshots import latest_video_rows, latest_views
from clipstat.plans import params as P
from clipstat.session import new_table_dir
from clipstat.sources.tables import (CATEGORY_RULES, CHANNEL_INFO, VIDEO_META, VIEW_SNAPSHOTS,
                                     read_table, slice_days_present, slice_in)


def slice_date_coerce(spark: SparkSession, base: str) -> DataFrame:
    """Slice dates built from (year, month, day) with impossible dates as null, counted."""
    s = read_table(spark, base, VIEW_SNAPSHOTS)
    counts = s.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("year", "month", "day",
                         slice_date(F.col("year"), F.col("month"), F.col("day")).alias("slice_date"), "rows")


def date_spine(spark: SparkSession, base: str, anchor=P.RUN_DAY, back: int = 40) -> DataFrame:
    """Days anchor-back .. anchor-1 with their year-month and snapshot row counts."""
    a = as_date(anchor)
    lo, hi = a - _dt.timedelta(days=back), a - _dt.timedelta(days=1)
    days = [a - _dt.timedelta(days=i) for i in range(1, back + 1)]
    present = slice_days_present(read_table(spark, base, VIEW_SNAPSHOTS).where(slice_in(days))
                                 .select("year", "month", "day"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    j = spine.join(present, spine["day"] == present["slice_date"], "left")
    return j.select("day", F.date_format("day", "yyyyMM").alias("yyyymm"),
                    F.col("rows").isNotNull().alias("has_rows"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def prev_week_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Previous Monday-Sunday week of each crawl day."""
    days = read_table(spark, base, VIDEO_META).select(F.to_date("crawled_date").alias("day")).distinct()
    start = prev_week_start(F.col("day"))
    return days.select("day", start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def exclude_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose cluster is usable for keyword jobs (known, not an excluded topic)."""
    vm = read_table(spark, base, VIDEO_META)
    return vm.where(usable_cluster(F.col("video_cluster"))).select("video_id", "crawled_date", "video_cluster")


def index_member_format(spark: SparkSession, base: str) -> DataFrame:
    """Token-index members 'yyyyMMdd:channel:video:cluster' and their decoding."""
    vm = read_table(spark, base, VIDEO_META)
    d = vm.select("video_id", "video_published", "channel_id", "video_cluster").distinct()
    cluster = F.when(F.col("video_cluster").isNotNull(), F.format_string("%02d", F.col("video_cluster"))) \
               .otherwise(F.lit("None"))
    published = F.coalesce(F.date_format("video_published", "yyyyMMdd"), F.lit("None"))
    member = F.concat_ws(":", published, F.coalesce(F.col("channel_id"), F.lit("None")), F.col("video_id"), cluster)
    out = d.select("video_id", member.alias("member"))
    return out.select("video_id", "member", F.get(F.split("member", ":"), 2).alias("decoded_video_id"))


def channel_request_urls(spark: SparkSession, base: str, site: str = "https://video.example/") -> DataFrame:
    """Request address per channel: handle form for '@' ids, channel form otherwise."""
    ch = read_table(spark, base, CHANNEL_INFO).select("channel_id").distinct()
    url = F.when(F.col("channel_id").startswith("@"), F.concat(F.lit(site), F.col("channel_id"))) \
           .otherwise(F.concat(F.lit(site + "channel/"), F.col("channel_id")))
    return ch.select("channel_id", url.alias("url"))


def latest_n_videos(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Each channel's ``n`` newest videos (published desc, ties larger id) as a list."""
    vm = read_table(spark, base, VIDEO_META)
    d = vm.select("channel_id", "video_id", "video_published").distinct()
    top = top_n_per_group(d, ["channel_id"], [desc("video_published"), desc("video_id")], n)
    lists = top.groupBy("channel_id").agg(F.sort_array(F.collect_list(F.struct("position", "video_id"))).alias("l"))
    return lists.select("channel_id", F.transform("l", lambda x: x["video_id"]).alias("videos"))


def _latest_cluster_rows(vm: DataFrame) -> DataFrame:
    """Each video once with its latest row (latest crawled_date, ties smallest
    cluster with nulls last)."""
    return first_per_key(vm, ["video_id"], [desc("crawled_date"), asc("video_cluster", nulls_last=True)],
                         ["video_id", "channel_id", "video_cluster"])


def channel_cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of videos per (channel, cluster); a null cluster is its own group."""
    latest = _latest_cluster_rows(read_table(spark, base, VIDEO_META))
    return (latest.groupBy("channel_id", F.col("video_cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("videos")))


def token_counts_topk(spark: SparkSession, base: str, min_count: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` most frequent title tokens per cluster (0..100 and 9999), count >= ``min_count``."""
    vm = read_table(spark, base, VIDEO_META)
    rows = vm.where(F.col("video_cluster").between(0, 100) | (F.col("video_cluster") == 9999))
    toks = rows.select(F.col("video_cluster").alias("cluster"),
                       F.explode(tx.upper_blank_tokens(F.col("video_title"))).alias("token"))
    counts = toks.groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("uses")) \
                 .where(F.col("uses") >= min_count)
    return top_n_per_group(counts, ["cluster"], [desc("uses"), asc("token")], k)


def doc_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Share of a channel's videos whose latest title uses each word."""
    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "video_title",
                               ["video_id", "channel_id", "video_title"])
    totals = latest.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_total"))
    words = latest.select("channel_id", "video_id",
                          F.explode(F.array_distinct(tx.word_runs(F.col("video_title")))).alias("word"))
    words = words.where(~F.col("word").rlike(r"^\p{Nd}+$"))
    per = words.groupBy("channel_id", "word").agg(F.count(F.lit(1)).alias("videos"))
    return per.join(totals, "channel_id").select(
        "channel_id", "word", "videos", (F.col("videos") / F.col("_total")).alias("share"))


def df_log_views(spark: SparkSession, base: str) -> DataFrame:
    """Word score: videos holding it x ln(sum of their latest views), 0 without views."""
    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "use_text", ["video_id", "use_text"])
    words = latest.select("video_id", F.explode(F.array_distinct(tk.entity_tokens(F.col("use_text")))).alias("word"))
    views = latest_views(read_table(spark, base, VIEW_SNAPSHOTS))
    wv = words.join(views, "video_id", "left").withColumn("views", F.coalesce(F.col("views"), F.lit(0)))
    per = wv.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("views").alias("views"))
    score = F.when(F.col("views") > 0, F.round(F.col("df") * F.log(F.col("views")), 6)).otherwise(F.lit(0.0))
    return per.select("word", "df", F.col("views").cast("long"), score.alias("score"))


def pack_text_chunks(spark: SparkSession, base: str, budget: int = 380) -> DataFrame:
    """Description lines packed greedily into chunks of at most ``budget`` characters.

    The packing is a left fold over the lines (``aggregate``), evaluated per row
    inside the JVM.
    """
    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "video_title",
                               ["video_id", "video_description"])
    lines = F.filter(F.split(F.coalesce(F.col("video_description"), F.lit("")), "\n"), lambda x: x != "")
    init = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("cur"))

    def step(acc, line):
        cur = acc["cur"]
        fits = F.length(cur) + 1 + F.length(line) <= budget
        return (F.when(cur.isNull(), F.struct(acc["done"].alias("done"), line.alias("cur")))
                .when(fits, F.struct(acc["done"].alias("done"), F.concat_ws("\n", cur, line).alias("cur")))
                .otherwise(F.struct(F.concat(acc["done"], F.array(cur)).alias("done"), line.alias("cur"))))

    def finish(acc):
        return F.when(acc["cur"].isNull(), acc["done"]).otherwise(F.concat(acc["done"], F.array(acc["cur"])))

    chunks = F.aggregate(lines, init, step, finish)
    return latest.select("video_id", F.posexplode(chunks).alias("pos", "chunk")).select(
        "video_id", (F.col("pos") + 1).cast("int").alias("chunk_no"), "chunk")


def split_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Title-entity tokens and tag tokens of each video, without the words of the
    channel's own name; order kept, repeats removed."""
    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "video_title",
                               ["video_id", "channel_id", "use_text", "video_tags"])
    names = (read_table(spark, base, CHANNEL_INFO)
             .select("channel_id", F.explode(tx.upper_blank_tokens(F.col("channel_name"))).alias("w"))
             .groupBy("channel_id").agg(F.collect_set("w").alias("name_words")))
    j = latest.join(names, "channel_id", "left")
    nw = F.coalesce(F.col("name_words"), F.array().cast("array<string>"))
    ents = F.coalesce(tk.decode_entities(F.col("use_text")), F.array().cast(tk.ENTITY_TYPE))
    title = F.transform(F.filter(ents, lambda e: ~F.coalesce(e["label"] == "TAG", F.lit(False))),
                        lambda e: F.upper(e["token"]))
    tags = F.transform(tk.parse_tag_list(F.col("video_tags")), lambda x: F.upper(x))

    def clean(a):
        return F.filter(F.array_distinct(a), lambda x: ~F.array_contains(nw, x))

    return j.select("video_id", clean(title).alias("title_tokens"), clean(tags).alias("tag_tokens"))


def taxonomy_load(spark: SparkSession, base: str) -> DataFrame:
    """Category taxonomy split into keyword rules (one row per keyword) and labels."""
    rules = read_table(spark, base, CATEGORY_RULES)
    cluster = F.coalesce(F.col("new_cluster"), F.col("cluster")).alias("cluster")
    kw = (rules.where(F.col("status") == 1)
          .select("rule_no", F.lit("rule").alias("kind"),
                  F.explode(F.split(F.coalesce(F.col("keywords"), F.lit("")), "/")).alias("keyword"),
                  "major", cluster)
          .withColumn("keyword", F.trim("keyword")).where(F.col("keyword") != ""))
    labels = rules.where(F.col("status") == 2).select(
        "rule_no", F.lit("label").alias("kind"), F.col("minor").alias("keyword"), "major", cluster)
    return kw.unionByName(labels).dropDuplicates(["rule_no", "keyword"])


def near_duplicate_titles(spark: SparkSession, base: str, threshold: float = 0.3, probes: int = 4) -> DataFrame:
    """Within each channel, keep a video when some later video of the channel (by
    published date, then id) has a title token set with Jaccard below ``threshold``;
    the channel's last video is never kept.

    Exact, without comparing all pairs of a channel: positions come from a
    range-partitioned global numbering (no per-channel sort in one task); each
    video is first compared with the next ``probes`` videos and with the channel's
    last video, which settles almost every video.  Videos similar to all of those
    are next decided by triangle-inequality bounds of the Jaccard distance through
    the channel's last video (a run of near-identical titles is dropped here
    without pair checks).  Only the rest are checked against the later videos
    sharing a token with them: a later video sharing no token has Jaccard 0 and
    keeps the video, so such a video is kept exactly when fewer later videos are
    similar than there are later videos.
    """
    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "video_title",
                               ["video_id", "channel_id", "video_published", "video_title"])
    items = latest.select("channel_id", "video_id", "video_published",
                          F.array_distinct(tx.upper_blank_tokens(F.col("video_title"))).alias("toks"))
    ranked = global_position(items, [asc("channel_id"), asc("video_published"), asc("video_id")], "g")
    stage = new_table_dir(spark, "title_positions")
    ranked.write.parquet(stage)
    ranked = spark.read.parquet(stage)
    last = ranked.groupBy("channel_id").agg(F.max("g").alias("last_g"))
    cand = ranked.join(last, "channel_id").where(F.col("g") < F.col("last_g"))

    def sim_below(a, b):
        return tx.jaccard(a, b) < threshold

    nxt = ranked.select("channel_id", F.col("toks").alias("jt"),
                        F.explode(F.sequence(F.col("g") - probes, F.col("g") - 1)).alias("g"))
    by_next = cand.join(nxt, ["channel_id", "g"]).where(sim_below(F.col("toks"), F.col("jt"))) \
                  .select("channel_id", "video_id")
    last_toks = ranked.join(last.withColumnRenamed("last_g", "g"), ["channel_id", "g"]) \
                      .select("channel_id", F.col("toks").alias("lt"))
    by_last = cand.join(last_toks, "channel_id").where(sim_below(F.col("toks"), F.col("lt"))) \
                  .select("channel_id", "video_id")
    settled = by_next.unionByName(by_last).distinct()
    unsettled = cand.join(settled, ["channel_id", "video_id"], "left_anti")
    # Jaccard distance d = 1 - J obeys the triangle inequality (with d = 1 for two
    # empty sets, the largest distance).  With the channel's last video L as pivot
    # and M / m the max / min of d(L, w) over the later videos w:
    #   d(v, L) + M <= 1 - threshold   -> every later video is similar: not kept;
    #   M - d(v, L) > 1 - threshold or d(v, L) - m > 1 - threshold
    #                                  -> some later video differs: kept.
    # A margin sends floating-point boundary cases on to the exact check.
    limit, eps = 1.0 - threshold, 1e-9
    dist = ranked.join(last_toks, "channel_id").select(
        "channel_id", "video_id", "g", (F.lit(1.0) - tx.jaccard(F.col("toks"), F.col("lt"))).alias("dl"))
    bounds = later_extremes(dist, "channel_id", "g", "dl").select("channel_id", "video_id", "dl",
                                                                  "later_max", "later_min")
    judged = unsettled.join(bounds, ["channel_id", "video_id"])
    sure_keep = F.coalesce((F.col("later_max") - F.col("dl") > limit + eps)
                           | (F.col("dl") - F.col("later_min") > limit + eps), F.lit(False))
    sure_drop = F.coalesce(F.col("dl") + F.col("later_max") <= limit - eps, F.lit(False))
    by_bound = judged.where(sure_keep).select("channel_id", "video_id")
    open_ = judged.where(~sure_keep & ~sure_drop).select(*cand.columns)
    ot = open_.select("channel_id", "g", "last_g", "toks", F.explode("toks").alias("token"))
    at = ranked.select("channel_id", F.col("g").alias("jg"), F.col("toks").alias("jt"),
                       F.explode("toks").alias("token"))
    sharing = (ot.join(at, ["channel_id", "token"]).where(F.col("jg") > F.col("g"))
               .select("channel_id", "g", "last_g", "toks", "jg", "jt").distinct())
    similar = (sharing.where(~sim_below(F.col("toks"), F.col("jt")))
               .groupBy("channel_id", "g", "last_g").agg(F.count(F.lit(1)).alias("similar")))
    by_count = (open_.join(similar, ["channel_id", "g", "last_g"], "left")
                .where(F.col("last_g") - F.col("g") > F.coalesce(F.col("similar"), F.lit(0)))
                .select("channel_id", "video_id"))
    return settled.unionByName(by_bound).unionByName(by_count).distinct()


def approx_embedding_neighbours(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Approximate top-``k`` cosine neighbours of every video's text vector (latest row,
    ties smallest title), by cells of near vectors (see ``operators.neighbours``)."""
    from clipstat.operators.neighbours import approx_top_k, unit_vectors

    latest = latest_video_rows(read_table(spark, base, VIDEO_META), "video_title", ["video_id", "text_vec"])
    latest = latest.where(F.col("text_vec").isNotNull())
    items = unit_vectors(latest, "video_id", "text_vec")
    stage = new_table_dir(spark, "text_vectors")
    items.write.parquet(stage)
    items = spark.read.parquet(stage)
    first = items.select(F.size("v").alias("d")).first()
    if first is None:
        return spark.createDataFrame([], "video_id string, neighbour_id string, cosine double, position int")
    out = approx_top_k(items, first["d"], k)
    return out.select(F.col("id").alias("video_id"), F.col("nb").alias("neighbour_id"), "cosine",
                      F.col("position").cast("int"))
