"""Byte-level BPE against the library that the vocabulary was made for, and back to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken

from clipstat.llm import byte_bpe, queries

PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PUBLISHED, mergeable_ranks=byte_bpe.vocabulary(ranks).ids, special_tokens={})


def texts():
    pick = random.Random(5)
    parts = ["a", "ab", "aa", " ", "  ", "the", "é", "你好", "\n", "12", "!", "'s", "==", "👍🏽", "՘", "\U0001246F", "\x00", "<|endoftext|>"]
    return ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(2000)] + [
        "", "a" * 40_000, " " * 9_000, "ab" * 9_000 + "\n" * 99, "".join(pick.choices("abcdefgh", k=50_000))]


def test_same_ids_as_the_library(ranks, library):
    own = byte_bpe.vocabulary(ranks)
    for text in texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_long_texts_are_cut_where_nothing_changes(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 50)
    text = " ".join(texts()[:300])
    assert len(list(byte_bpe.stretches(text))) > 100
    assert np.frombuffer(byte_bpe.vocabulary(ranks).encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_whole_table(spark, odd_dir, library):
    import hashlib
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.byte_level_tokens(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len({d["doc_id"] for d in docs})
    for doc in docs:
        ids = library.encode_ordinary(doc["text"] or "")
        assert found[doc["doc_id"]] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                        hashlib.sha256((doc["text"] or "").encode()).hexdigest())
