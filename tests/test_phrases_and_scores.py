"""Predicate phrases against a walk over the tokens; score files and daily tables read back."""

import datetime as dt
import json
from collections import Counter, defaultdict
from glob import glob

import pytest

from clipstat.operators.maintain import read_stored
from clipstat.operators.score_files import read_scores, write_scores
from clipstat.plans import phrase_jobs, shard_jobs


def plain_phrases(titles, skip, match, steps):
    """{phrase: (uses, videos)} of {video: tokens}, window by window."""
    uses, videos = Counter(), defaultdict(set)
    for video, tokens in titles:
        rest, i = [], 0
        tokens = [(t["token"] or "", t["tag"] or "") for t in tokens or []]
        while i < len(tokens):
            fits = next((p for p in skip if [tag for _, tag in tokens[i:i + len(p)]] == p), None)
            rest.append(("", None) if fits else tokens[i])
            i += len(fits) if fits else 1
        for p in match:
            for i in range(len(rest)):
                window = rest[i:i + len(p)]
                if [tag for _, tag in window] != p:
                    continue
                text = "".join(token for token, _ in window)
                if p[-1].split("+")[-1] in phrase_jobs.OPEN_CLASSES:
                    text = (text[:-1] if text[-1:] in ("을", "는") else text) + "다"
                for rules in steps:
                    ending, new = next((r for r in rules if text.endswith(r[0])), ("", ""))
                    text = text[:len(text) - len(ending)] + new
                if text.endswith("다") and text not in phrase_jobs.BARE_VERBS:
                    uses[text] += 1
                    videos[text].add(video)
    return {text: (n, len(videos[text])) for text, n in uses.items() if n > 1}


@pytest.mark.parametrize("folder", ["odd_dir", "sf_mid"])
def test_phrases_equal_a_plain_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = lambda name, order: spark.read.parquet(f"{base}/{name}.parquet").orderBy(order).collect()
    patterns, rules = rows("tag_patterns", "pattern_no"), rows("ending_rules", "rule_no")
    want = plain_phrases([(r["video_id"], r["tokens"]) for r in rows("title_tokens", "video_id")],
                         *[[p["tags"].split() for p in patterns if p["kind"] == kind] for kind in ("skip", "match")],
                         [[(r["ending"], r["replacement"]) for r in rules if r["step"] == step] for step in (1, 2)])
    found = phrase_jobs.predicate_phrases(spark, base).collect()
    assert want and {r["phrase"]: (r["uses"], r["videos"]) for r in found} == want
    assert [-r["uses"] for r in found] == sorted(-r["uses"] for r in found)
    assert phrase_jobs.predicate_phrases(spark, base, since=dt.date(2026, 10, 20), top=3).count() <= 3


def test_overlapping_windows_and_cuts(spark):
    tokens = [("가", "A"), ("나", "A"), ("다", "A"), ("x", "S"), ("라", "A"), (None, "A")]
    row = spark.createDataFrame([(tokens,)], "t array<struct<token:string,tag:string>>")
    texts = lambda skip: [p["text"] for p in row.select(phrase_jobs.title_phrases(row.t, skip, ["A A", "A"]).alias("p")).first()["p"]]
    assert texts([]) == ["가나", "나다", "라", "가", "나", "다", "라", ""]
    assert texts(["A S"]) == ["가나", "라", "가", "나", "라", ""]


def test_score_files_are_one_json_object(spark, tmp_path):
    scores = {'quote "}, "': {"a": 1.5, "b,": 2.0}, "한국": {"}": 0.25}, "x": {"y": 1e-9}, "": {"": 3.0}}
    rows = [(k, w, s) for k, words in scores.items() for w, s in words.items()]
    write_scores(spark.createDataFrame([*rows, (None, "a", 1.0), ("z", None, 1.0)], "keyword string, related string, score double")
                 .repartition(5), str(tmp_path / "f"))
    text = "".join(open(f).read() for f in sorted(glob(f"{tmp_path}/f/part-*")))
    assert json.loads(text) == scores
    assert sorted(map(tuple, read_scores(spark, str(tmp_path / "f")).collect())) == sorted(rows)
    (tmp_path / "one.json").write_text(json.dumps(scores))
    assert sorted(map(tuple, read_scores(spark, str(tmp_path / "one.json")).collect())) == sorted(rows)
    (tmp_path / "cut.json").write_text(json.dumps(scores)[:-9])
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_scores(spark, str(tmp_path / "cut.json")).collect()


def test_unlike_daily_tables_are_united(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shard_test LOCATION '{tmp_path / 'db'}'")
    for name, columns in (("video_history_20261001", "'a' video_id, 1L video_views, 2026 year, 10 month, 1 day"),
                          ("dropable_video_history_20261001", "'no' video_id, 1L video_views, 2026 year, 10 month, 1 day"),
                          ("dropable_video_history_20261002", "2026 year, 10 month, 2 day, 'b' video_id, 2L video_likes, 7 extra"),
                          ("video_history_20261004_backup", "'no' video_id, 2026 year, 10 month, 4 day")):
        spark.sql(f"CREATE TABLE shard_test.{name} USING parquet AS SELECT {columns}")
    out = shard_jobs.unite_history(spark, "shard_test", dt.date(2026, 10, 1), dt.date(2026, 10, 4), missing_path=str(tmp_path / "missing"))
    assert sorted(r[:4] for r in map(tuple, out.collect())) == [
        ("dropable_video_history_20261002", "b", None, 2), ("video_history_20261001", "a", 1, None)]
    assert sorted(r["day"].day for r in read_stored(spark, str(tmp_path / "missing")).collect()) == [3, 4]
