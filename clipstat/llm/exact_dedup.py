"""Exact duplicates by sorting content.

Rows are dealt to range partitions by their normalised text (Spark samples the splitters),
an external sort places equal texts next to each other, and the window operator compares
each text in full with its neighbour.  A text with so many copies that it would overload
one partition is split by a salt; the totals of these few texts come from a count that is
combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text counts as frequent when it holds more than 1 / (FREQUENT * partitions) of all rows;
#: at most FREQUENT * partitions texts can, which bounds the broadcast of their totals.
FREQUENT = 4

#: Leading characters that the range splitters compare before the digest of the whole text.
#: They keep the sampled splitters small however long the texts are.
PREFIX = 32


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (all input columns), ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.

    Of equal texts the row with the smallest id is kept.  Null and empty texts are equal.  Of
    rows that repeat the smallest id exactly one is kept; a null id is larger than any other and
    gives a null ``keep_id`` only where the whole group has null ids.  An empty table gives an
    empty result.
    """
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct("*").alias("row")).withColumns({
        "_id": F.col("row")[id_col], "_norm": normalised(F.col("row")[text_col])})
    rows = rows.select("row", "_id", F.sha2("_norm", 256).alias("_sha"),
                       F.substring("_norm", 1, PREFIX).alias("_prefix"))

    limit = max(docs.count() // (FREQUENT * pieces), 1)
    frequent = (rows.groupBy("_sha").agg(F.count(F.lit(1)).alias("_total"), F.min("_id").alias("_least"))
                .where(F.col("_total") > limit))
    rows = rows.join(F.broadcast(frequent), "_sha", "left").withColumn(
        "_salt", F.when(F.col("_total").isNotNull(), F.pmod(F.xxhash64("_id"), F.lit(pieces)))
        .otherwise(F.lit(0)))

    placed = (rows.repartitionByRange("_prefix", "_sha", "_salt")
              .withColumn("_norm", normalised(F.col("row")[text_col])))
    equal = Window.partitionBy("_prefix", "_sha", "_salt", "_norm")
    marked = placed.select(
        "row", "_id", "_sha",
        F.row_number().over(equal.orderBy(F.col("_id").asc_nulls_last())).alias("_nth"),
        F.when(F.col("_total").isNotNull(), F.col("_least"))
        .otherwise(F.min("_id").over(equal)).alias("keep_id"),
        F.coalesce("_total", F.count(F.lit(1)).over(equal)).alias("group_size"))
    return marked.select(
        "row", "keep_id", "group_size",
        ((F.col("_nth") == 1) & F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("_sha").alias("text_sha256"))


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row."""
    marked = mark_exact_copies(docs.select(id_col, text_col), id_col, text_col)
    return marked.select(F.col("row")[id_col].alias("doc_id"), "keep_id", "group_size", "kept",
                         "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with one row left of each group of equal texts."""
    return mark_exact_copies(docs, id_col, text_col).where("kept").select("row.*")
