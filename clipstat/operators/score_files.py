"""Related-word scores kept as one nested JSON object: keyword to related word to score.

Every keyword stands on a line of its own, so the object is written and read in parallel; its part
files, joined in the order of their names, are plain JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCORES = "map<string,map<string,double>>"


def write_scores(scores: DataFrame, path: str) -> None:
    """Write (keyword, related, score) rows, one per pair, to the new folder ``path``.  Rows without a keyword or
    related word have no place in the object and are left out."""
    words = F.map_from_entries(F.sort_array(F.collect_list(F.struct("related", F.col("score").cast("double")))))
    lines = (scores.where("keyword is not null and related is not null").groupBy("keyword").agg(words.alias("words"))
             .select("keyword", F.to_json(F.create_map("keyword", "words")).alias("json")))
    first = scores.where("related is not null").agg(F.min("keyword")).first()[0]
    entry = F.expr("substring(json, 2, length(json) - 2)")
    body = lines.select(F.lit(1).alias("place"), "keyword",
                        F.when(F.col("keyword") == F.lit(first), entry).otherwise(F.concat(F.lit(","), entry)).alias("value"))
    ends = scores.sparkSession.createDataFrame([(0, "", "{"), (2, "", "}")], "place int, keyword string, value string")
    body.unionByName(ends).orderBy("place", "keyword").select("value").write.text(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The (keyword, related, score) rows of a score file.

    Also takes files that hold the whole object on one line.  Anything else fails the job.
    """
    line = F.trim(F.col("value"))
    entry = F.regexp_replace(line, r"^,|,$", "")
    whole = F.when(line.startswith("{"), line).otherwise(F.concat(F.lit("{"), entry, F.lit("}")))
    parsed = F.from_json(whole, SCORES, {"mode": "FAILFAST"})
    return (spark.read.text(path).where(~line.isin("{", "}", "")).select(F.explode(parsed).alias("keyword", "words"))
            .select("keyword", F.explode("words").alias("related", "score")))
