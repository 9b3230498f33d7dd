"""Dated filter lists on literal captures."""

from pyspark.sql import functions as F

from clipstat.llm.url_filters import judge_captures, url_keys


def test_captures_see_the_list_of_their_day(spark):
    changes = spark.createDataFrame(
        [("bad", "evil.org", 10, True), ("bad", "evil.org", 15, True), ("bad", "evil.org", 20, False), ("bad", "evil.org", 30, True),
         ("spam", "a.com/x/y", 5, True), ("spam", "a.com/x/y", 5, False), ("bad", None, 1, True), (None, "n.org", 1, True)],
        "list_name string, entry string, changed_at int, active boolean")
    rows = [("http://www.EVIL.org:80/p", t) for t in (9, 10, 19, 20, 29, 30, 99)] + [
        ("https://u@a.com/x/y/z?q=/", 6), ("https://a.com/x/yy", 6), (None, 6), ("", 6), ("http://notevil.org", 12),
        ("evil.org#f", None), ("n.org", 3), ("n.org", 3)]
    captures = spark.createDataFrame([(u, t, "x") for u, t in rows], "url string, fetched_at int, entry string")
    out = judge_captures(captures, changes).collect()
    got = sorted([(r.capture.url or "", r.capture.fetched_at or 0, r.blocked) for r in out])
    want = [False, True, True, False, False, True, True, True, False, False, False, False, False, True, True]
    assert got == sorted((u or "", t or 0, w) for (u, t), w in zip(rows, want))
    assert judge_captures(captures, changes.limit(0)).where("blocked").count() == 0


def test_entries_are_compared_like_urls(spark):
    entries = ["Evil.org", "http://Port.org:8080", "https://a.com/x/", "b.com//Y#top", "c.com/x?q=1", "", "/z"]
    changes = spark.createDataFrame([("l", e, 1, True) for e in entries] + [("l", "EVIL.org:80", 5, False)],
                                    "list_name string, entry string, changed_at int, active boolean")
    urls = {"http://evil.org/p": True, "http://port.org/": True, "http://a.com/x/y": True, "http://a.com/xy": False,
            "http://b.com/Y": True, "http://b.com/y": False, "http://c.com/x": False, "http://d./z": False}
    captures = spark.createDataFrame([(u, t) for u in urls for t in (2, 6)], "url string, fetched_at int")
    got = {(r.capture.url, r.capture.fetched_at): r.blocked for r in judge_captures(captures, changes).collect()}
    assert got == {(u, t): hit and (t == 2 or "evil" not in u) for u, hit in urls.items() for t in (2, 6)}


def test_keys(spark):
    row = spark.range(1).select(url_keys(F.lit("http://b.a.com/x/")).alias("k")).first()
    assert sorted(row.k) == sorted(["b.a.com", "b.a.com/x", "a.com", "a.com/x", "com", "com/x"])
