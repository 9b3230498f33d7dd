"""What happens in videos: frequent predicate phrases of their titles."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.sources.tables import MAX_INLINE_TERMS, VIDEO_META, read_table

TITLE_TOKENS, TAG_PATTERNS, ENDING_RULES = "title_tokens", "tag_patterns", "ending_rules"

#: Word classes after which a phrase still lacks its ending.
OPEN_CLASSES = ["EP", "VV", "VX", "VA", "XSV", "JX", "ETM"]

#: Verbs that say nothing without an object.
BARE_VERBS = ["하다", "보다", "받다", "되다", "봤다", "나다", "났다", "가다", "있다", "없다", "많다", "그렇다", "그랬다", "저랬다"]

# A tagged title is written as "<tag> 0x01 <token> 0x02" per token, so that tag patterns are regular expressions.
_TAG_END, _TOKEN_END = "\x01", "\x02"


def _window(tags: str) -> str:
    """Expression for neighbouring tokens with these tags (blank-separated)."""
    return "".join(f"{re.escape(tag)}{_TAG_END}[^{_TOKEN_END}]*{_TOKEN_END}" for tag in tags.split())


def _rules(table: DataFrame, order: str) -> list:
    """Rows of a small rule table in order."""
    rows = table.orderBy(order).limit(MAX_INLINE_TERMS + 1).collect()
    if len(rows) > MAX_INLINE_TERMS:
        raise ValueError(f"a rule table has more than {MAX_INLINE_TERMS} rows")
    return rows


def title_phrases(tokens: Column, skip: list[str], match: list[str]) -> Column:
    """Phrases (``tags``, ``text``, ``last_class``) of a title's tagged tokens.

    ``skip`` patterns are cut out first, from left to right and the first listed one that fits; nothing matches across
    a cut.  Then every window with the tags of a ``match`` pattern is a phrase, also where windows overlap.
    """
    clean = lambda c: F.translate(F.coalesce(c, F.lit("")), _TAG_END + _TOKEN_END, "")
    title = F.array_join(F.transform(tokens, lambda t: F.concat(clean(t["tag"]), F.lit(_TAG_END), clean(t["token"]),
                                                               F.lit(_TOKEN_END))), "")
    start = f"(?<![^{_TOKEN_END}])"
    if skip:
        title = F.regexp_replace(title, start + f"(?:{'|'.join(map(_window, skip))})", f"{_TAG_END}{_TOKEN_END}")
    found = [F.transform(F.regexp_extract_all(title, F.lit(f"{start}(?=({_window(tags)}))"), 1),
                         lambda w: F.struct(
                             F.lit(tags).alias("tags"),
                             F.regexp_replace(w, f"[^{_TAG_END}{_TOKEN_END}]*{_TAG_END}([^{_TOKEN_END}]*){_TOKEN_END}", "$1").alias("text"),
                             F.lit(re.split(r"[ +]", tags)[-1]).alias("last_class")))
             for tags in match]
    return F.concat(*found)


def base_form(text: Column, last_class: Column, steps: list[list[tuple[str, str]]]) -> Column:
    """The phrase as it stands in a dictionary.  Open phrases get the ending; then in each step the first
    (ending, replacement) that fits is applied."""
    closed = F.concat(F.regexp_replace(text, "[을는]$", ""), F.lit("다"))
    text = F.when(last_class.isin(OPEN_CLASSES), closed).otherwise(text)
    for rules in steps:
        # Only the endings are compared, so the text itself is worked out once.
        text = F.transform(F.array(text), lambda t: reduce(
            lambda rest, rule: F.when(F.endswith(t, F.lit(rule[0])), F.concat(
                F.substring(t, F.lit(1), F.length(t) - len(rule[0])), F.lit(rule[1]))).otherwise(rest), reversed(rules), t))[0]
    return text


def predicate_phrases(spark: SparkSession, base: str, words: tuple[str, ...] = (), since=None, top: int | None = None) -> DataFrame:
    """Predicate phrases used more than once in titles, with their uses and number of videos, most frequent first.

    ``words`` restricts the titles to those that hold all of them, ``since`` to videos published from that date on,
    and ``top`` the result to the most frequent phrases.
    """
    patterns = _rules(read_table(spark, base, TAG_PATTERNS), "pattern_no")
    endings = _rules(read_table(spark, base, ENDING_RULES), "rule_no")
    kinds = {kind: [p["tags"] for p in patterns if p["kind"] == kind] for kind in ("skip", "match")}
    steps = [[(r["ending"], r["replacement"]) for r in endings if r["step"] == step] for step in sorted({r["step"] for r in endings})]
    titles = read_table(spark, base, TITLE_TOKENS)
    for word in words:
        titles = titles.where(F.exists("tokens", lambda t: F.upper(t["token"]) == word.upper()))
    if since:
        recent = read_table(spark, base, VIDEO_META).where(F.col("video_published") >= F.lit(since)).select("video_id")
        titles = titles.join(recent, "video_id", "left_semi")
    found = titles.select("video_id", F.explode(title_phrases(F.col("tokens"), kinds["skip"], kinds["match"])).alias("found"))
    phrases = found.select("video_id", base_form(F.col("found.text"), F.col("found.last_class"), steps).alias("phrase"))
    counts = (phrases.where(F.col("phrase").endswith("다") & ~F.col("phrase").isin(BARE_VERBS))
              .groupBy("phrase", "video_id").agg(F.count(F.lit(1)).alias("uses"))
              .groupBy("phrase").agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("videos")).where("uses > 1"))
    ordered = counts.orderBy(F.desc("uses"), "phrase")
    return ordered.limit(top) if top else ordered
