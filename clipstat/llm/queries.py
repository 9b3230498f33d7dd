"""The text operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm import (byte_bpe, conversation_trie, decontaminate, exact_dedup, html_text, language_id, license_scan,
                          near_dedup, packing, quality, secret_scan, token_alignment)
from clipstat.sources.tables import read_table


def held_out(key: Column) -> Column:
    """True for the third of all keys that no model learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3 == 1


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_copy_groups(read_table(spark, sf_dir, "documents"))


def language_model(docs: DataFrame):
    """Language model of the labelled documents that are not held out."""
    return language_id.fit(docs.where(~held_out(F.col("doc_id"))))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with the languages mixed in its text."""
    docs = read_table(spark, sf_dir, "documents")
    found = language_id.detect(docs, language_model(docs), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.share").alias("score"),
        F.col("_found.languages").alias("languages"), F.col("_found.shares").alias("shares"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by word-pair sets that are at least 80 % similar."""
    return near_dedup.near_copy_groups(read_table(spark, sf_dir, "documents"), shingle_words=2)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    found = decontaminate.find_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                        read_table(spark, sf_dir, "benchmark"))
    hit, items = F.size("passages.hit_words").cast("long"), F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "passages.spans")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.find_licenses(read_table(spark, sf_dir, "documents"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all spans."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit_sample(docs.where(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shared openings of conversations.  Every conversation takes up to three first turns from the one
    whose id is the next lower multiple of 20, as chats do that start from one prompt."""
    turns = conversation_trie.conversation_turns(read_table(spark, sf_dir, "conversations"))
    conv = F.col("conv_id")
    branched = conversation_trie.branch(turns, conv - conv % 20, F.crc32(conv.cast("string")) % 4)
    return conversation_trie.prefix_trie(branched)


def byte_level_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("data"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut by a byte-level and by a piece tokenizer, and how common its token pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
