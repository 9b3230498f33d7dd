"""Row-level text jobs over the daily video crawl.

Each job maps every video_meta row (repeats kept) to cleaned or derived text,
keyed by (video_id, crawled_date).  They are single narrow stages: scan, project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions import text as tx
from clipstat.functions import tokens as tk
from clipstat.sources.tables import KEYWORD_STOP, PARTICLE, VIDEO_META, WORD_LISTS, ordered_terms, read_table


def _rows(spark: SparkSession, base: str, **cols: Column) -> DataFrame:
    vm = read_table(spark, base, VIDEO_META)
    return vm.select("video_id", "crawled_date", *[c.alias(n) for n, c in cols.items()])


def clean_special_text(spark: SparkSession, base: str) -> DataFrame:
    """Titles with special characters blanked and blanks squeezed, plus the same
    without the first two tokens."""
    t = F.col("video_title")
    return _rows(spark, base, clean=tx.clean_special(t), clean_skip2=tx.clean_special(t, 2))


def hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags of title then description, in order of appearance."""
    return _rows(spark, base, tags=tx.hashtags(F.col("video_title"), F.col("video_description")))


def strip_brackets(spark: SparkSession, base: str) -> DataFrame:
    """Titles without bracketed spans, bold markup and non-breaking spaces."""
    return _rows(spark, base, title=tx.strip_brackets(F.col("video_title")))


def script_flags(spark: SparkSession, base: str) -> DataFrame:
    """Has-Hangul, Latin-only and Hangul-only flags of each title."""
    t = F.col("video_title")
    return _rows(spark, base, has_hangul=tx.has_hangul(t), latin_only=tx.latin_only(t),
                 hangul_only=tx.hangul_only(t))


def fullwidth_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Titles with full-width Latin letters, digits and punctuation folded to ASCII."""
    return _rows(spark, base, title=tx.fullwidth_to_ascii(F.col("video_title")))


def parse_tag_list(spark: SparkSession, base: str) -> DataFrame:
    """Loosely written tag lists parsed into arrays."""
    return _rows(spark, base, tags=tk.parse_tag_list(F.col("video_tags")))


def tags_to_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Tag lists rendered as one '#tag' string, one-character tags dropped."""
    return _rows(spark, base, hashtags=tk.tags_to_hashtags(F.col("video_tags")))


def decode_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tagger output decoded into typed (token, label, score) entries."""
    return _rows(spark, base, entities=tk.decode_entities(F.col("use_text")))


def post_process_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Title tokens cleaned, stop-filtered and stripped of their first particle."""
    words = read_table(spark, base, WORD_LISTS)
    stop = ordered_terms(words, KEYWORD_STOP)
    particles = ordered_terms(words, PARTICLE)
    return _rows(spark, base, tokens=tk.post_process_tokens(F.col("video_title"), stop, particles))


def token_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Order-keeping distinct of title tokens, forward and from the end."""
    toks = tx.upper_blank_tokens(F.col("video_title"))
    return _rows(spark, base, forward=F.array_distinct(toks), backward=F.array_distinct(F.reverse(toks)))


def truncate_words(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions cut to 384 characters at a word end."""
    return _rows(spark, base, description=tx.truncate_words(F.col("video_description"), 384))


def strip_emoji(spark: SparkSession, base: str) -> DataFrame:
    """Titles with emoji runs replaced by a blank."""
    return _rows(spark, base, title=tx.strip_emoji(F.col("video_title")))


def strip_control(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions without control characters, null as ''."""
    return _rows(spark, base, description=tx.strip_control(F.col("video_description")))


def entity_filter(spark: SparkSession, base: str) -> DataFrame:
    """Tagger entities kept by score, length and stopwords, upper-cased."""
    stop = ordered_terms(read_table(spark, base, WORD_LISTS), KEYWORD_STOP)
    return _rows(spark, base, tokens=tk.filter_entities(tk.decode_entities(F.col("use_text")), stop))


def tag_token_merge(spark: SparkSession, base: str) -> DataFrame:
    """Tagger entities followed by short tags and title hashtags labelled by source."""
    return _rows(spark, base, tokens=tk.merge_tag_tokens(F.col("use_text"), F.col("video_tags"),
                                                         F.col("video_title")))
