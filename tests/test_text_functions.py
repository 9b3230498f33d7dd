"""Column helpers on small literal rows, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F
from clipstat.functions import text as tx
from clipstat.functions import tokens as tk


def one(spark, col, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_clean_special(spark):
    got = one(spark, tx.clean_special(F.col("s")), ["  Hello,  세계!! 123 ", None, "ＡＢ #tag"])
    assert got == ["Hello 세계 123", "", "tag"]
    assert one(spark, tx.clean_special(F.col("s"), 2), ["a b c d", "a", None]) == ["c d", "", ""]


def test_hashtags_keep_order_case_and_bare_sign(spark):
    df = spark.createDataFrame([("x #Abc #한글 # end", "#d2 and #"), (None, None), ("none", "")], "t string, d string")
    got = [r[0] for r in df.select(tx.hashtags(F.col("t"), F.col("d"))).collect()]
    assert got == [["Abc", "한글", "", "d2", ""], [], []]


def test_strip_brackets(spark):
    got = one(spark, tx.strip_brackets(F.col("s")),
              ["a (b) [c] d", "【x】 y 【z】", "【x] y】 z", "<b>bold</b> x", None])
    assert got == ["a   d", "", "【x] y】 z", "bold x", None]


def test_script_flags(spark):
    df = spark.createDataFrame([("한글 제목",), ("english only!",), ("mixed 한 a",), ("mail a@b.com 한",),
                                ("12 34",), (None,)], "s string")
    rows = df.select(tx.has_hangul(F.col("s")), tx.latin_only(F.col("s")), tx.hangul_only(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [(True, False, True), (False, True, False), (True, False, False),
                                        (True, False, False), (False, False, False), (False, False, False)]


def test_fullwidth_is_idempotent(spark):
    got = one(spark, tx.fullwidth_to_ascii(F.col("s")), ["ＡＢＣ１２３！　한", None])
    assert got == ["ABC123! 한", None]
    twice = one(spark, tx.fullwidth_to_ascii(tx.fullwidth_to_ascii(F.col("s"))), ["ＡＢＣ１２３！　한"])
    assert twice == got[:1]


def test_truncate_words_at_384_and_385(spark):
    exact = "a" * 384
    cut_in_word = "word " * 76 + "abcdefgh"         # 388 chars, char 385 inside a word
    cut_at_blank = "x" * 384 + " tail"              # char 385 is a blank
    got = one(spark, tx.truncate_words(F.col("s")), [exact, cut_in_word, cut_at_blank, None, "short"])
    assert got[0] == exact
    assert got[1] == ("word " * 76).rstrip()
    assert got[2] == "x" * 384
    assert got[3] is None and got[4] == "short"


def test_strip_emoji_and_control(spark):
    assert one(spark, tx.strip_emoji(F.col("s")), ["a\U0001F600\U0001F602b☀c", None]) == ["a b c", None]
    assert one(spark, tx.strip_control(F.col("s")), ["a\x07b\tc\n\x1f", None]) == ["ab\tc\n", ""]


def test_decode_entities_json_literal_and_broken(spark):
    values = ['[["가나", "ORG", 0.5], ["AB", "TTL", 1]]', "[('x', 'LOC', 0.25)]", "[]",
              '[["a", "b", 0.1], ["c"', "junk", None]
    got = one(spark, tk.decode_entities(F.col("s")), values)
    assert [tuple(e) for e in got[0]] == [("가나", "ORG", 0.5), ("AB", "TTL", 1.0)]
    assert [tuple(e) for e in got[1]] == [("x", "LOC", 0.25)]
    assert got[2] == [] and got[3] is None and got[4] is None and got[5] is None


def test_parse_tag_list_and_hashtags(spark):
    values = ["['a', 'bb', ' c ']", "[]", "", "one, two,,three", "solo", None]
    assert one(spark, tk.parse_tag_list(F.col("s")), values) == [
        ["a", "bb", "c"], [], [], ["one", "two", "three"], ["solo"], []]
    assert one(spark, tk.tags_to_hashtags(F.col("s")), values) == ["#bb", "", "", "#one #two #three", "#solo", ""]


def test_first_listed_particle_wins(spark):
    # '로' is listed before '으로': the shorter, earlier particle is stripped.
    particles = ["로", "으로", "는"]
    got = one(spark, tk.strip_first_particle(F.col("s"), particles), ["학교으로", "나는", "서울로", "abc"])
    assert got == ["학교으", "나는", "서울", "abc"]


def test_post_process_tokens(spark):
    got = one(spark, tk.post_process_tokens(F.col("s"), ["stop"], ["는"]),
              ["Stop 학생는 part12 EP3 1abc a1 ok!! 12 가나다는", None])
    assert got[0] == ["학생", "OK", "가나다"]
    assert got[1] == []


def test_corpus_tokens_dedupes_and_limits_length(spark):
    df = spark.createDataFrame([(["abc", " ABC ", "x1", "verylongtoken", "가나는"],)], "t array<string>")
    got = df.select(tk.corpus_tokens(F.col("t"), [], ["는"])).first()[0]
    assert got == ["ABC", "가나"]


def test_bigrams_and_jaccard(spark):
    df = spark.createDataFrame([("abca", "x"), ("", "ab")], "a string, b string")
    rows = df.select(F.sort_array(tx.bigrams(F.col("a"))), tx.bigrams(F.col("b"))).collect()
    assert rows[0][0] == ["ab", "bc", "ca"] and rows[0][1] == []
    assert rows[1][0] == [] and rows[1][1] == ["ab"]
    j = spark.createDataFrame([(["A", "B"], ["B", "C"]), ([], [])], "a array<string>, b array<string>")
    assert [r[0] for r in j.select(tx.jaccard(F.col("a"), F.col("b"))).collect()] == [1 / 3, 0.0]


def test_emoji_are_no_punctuation(spark):
    texts = [("가나 👍",), ("가_나!",), ("👍",), ("ab 👍",), (None,)]
    found = spark.createDataFrame(texts, "t string").select(
        tx.has_hangul(F.col("t")), tx.latin_only(F.col("t")), tx.hangul_only(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(True, False, False), (True, False, True), (False, False, False), (False, True, False),
                                         (False, False, False)]


def test_literal_lists_with_both_quotes(spark):
    row = [("it's", "A", 0.5), ('say "x"', "B'", 1.0), ("plain", "C", 2.0)]
    found = spark.createDataFrame([(repr(row),)], "t string").select(tk.decode_entities(F.col("t")).alias("e")).first()["e"]
    assert [tuple(e) for e in found] == row
