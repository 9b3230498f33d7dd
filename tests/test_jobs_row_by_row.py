"""Jobs against plain Python over the same rows, written from what each job promises."""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clipstat.plans import  ingest_jobs, text_jobs, video_jobs
from clipstat.streaming import crawl_topic


class Tables:
    """Rows of a table folder as dictionaries, read once."""

    def __init__(self, spark, base):
        self.spark, self.base, self.read = spark, base, {}

    def __getitem__(self, name):
        if name not in self.read:
            self.read[name] = [r.asDict() for r in self.spark.read.parquet(f"{self.base}/{name}.parquet").collect()]
        return self.read[name]

    def terms(self, name):
        return [r["term"].strip().upper() for r in sorted(self["word_lists"], key=lambda r: (r["ord"], r["term"]))
                if r["list_name"] == name and r["term"].strip()]

    def latest(self):
        """Per video the row crawled last, of several that with the smallest title."""
        best = {}
        for r in self["video_meta"]:
            order = (-r["crawled_date"].timestamp(), r["video_title"] is None, r["video_title"] or "")
            if r["video_id"] not in best or order < best[r["video_id"]][0]:
                best[r["video_id"]] = order, r
        return [r for _, r in best.values()]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def entities(text):
    """(token, label, score) entries of tagger output, or None if it is neither JSON nor a literal list."""
    for read in (json.loads, ast.literal_eval):
        try:
            found = read(text)
        except (ValueError, SyntaxError, TypeError):
            continue
        return [(e[0], e[1], float(e[2])) for e in found] if isinstance(found, list) else None
    return None


def tokens(row):
    return [t for t in (e[0].strip(" ").upper() for e in entities(row["use_text"]) or []) if t]


def tag_items(text):
    return [t for t in (x.strip(" ") for x in re.sub(r"[\[\]'\"]", "", text or "").split(",")) if t]


def once(items):
    return list(dict.fromkeys(items))


def words(text):
    return [w for w in re.findall(r"[^\W_]{2,}", (text or "").lower()) if not w.isdigit()]


def rows(df):
    plain = lambda v: tuple(map(plain, v)) if isinstance(v, list | tuple) else round(v, 6) if isinstance(v, float) else v
    return Counter(plain(tuple(r)) for r in df.collect())


def same(df, expected):
    plain = lambda v: tuple(map(plain, v)) if isinstance(v, list | tuple) else round(v, 6) if isinstance(v, float) else v
    want, got = Counter(plain(tuple(r)) for r in expected), rows(df)
    assert want, "nothing to compare"
    assert not (got - want) and not (want - got), (list((got - want).items())[:3], list((want - got).items())[:3])


def test_word_lists_of_titles(spark, tables):
    split = [(r, (r["video_title"] or "").upper().split()) for r in tables["video_meta"]]
    same(text_jobs.token_dedupe(spark, tables.base),
         [(r["video_id"], r["crawled_date"], once(t), once(reversed(t))) for r, t in split])


def test_entities_are_filtered(spark, tables):
    stop = set(tables.terms("keyword_stop"))

    def kept(text):
        found = entities(text)
        return found if found is None else [t.strip(" ").upper() for t, _, score in found if score >= 0.5
                                            and 1 <= len(t.strip(" ")) <= 10 and t.strip(" ").upper() not in stop]
    same(text_jobs.entity_filter(spark, tables.base),
         [(r["video_id"], r["crawled_date"], kept(r["use_text"])) for r in tables["video_meta"]])


def test_share_of_videos_with_a_word(spark, tables):
    videos, holding = Counter(), Counter()
    for r in tables.latest():
        videos[r["channel_id"]] += 1
        holding.update((r["channel_id"], w) for w in set(words(r["video_title"])))
    same(video_jobs.doc_frequency(spark, tables.base), [(c, w, n, n / videos[c]) for (c, w), n in holding.items()])


def test_words_scored_by_videos_and_views(spark, tables):
    views = {}
    for r in tables["view_snapshots"]:
        views[r["video_id"]] = max(views.get(r["video_id"], ()), (r["crawled_at"], r["video_views"]))
    df, total = Counter(), Counter()
    for r in tables.latest():
        for w in set(tokens(r)):
            df[w] += 1
            total[w] += views.get(r["video_id"], (0, 0))[1]
    same(video_jobs.df_log_views(spark, tables.base),
         [(w, n, total[w], n * math.log(total[w]) if total[w] > 0 else 0.0) for w, n in df.items()])


def test_descriptions_in_chunks(spark, tables):
    out, told = [], defaultdict(set)
    for r in tables["video_meta"]:
        told[r["video_id"], r["crawled_date"], r["video_title"]].add(r["video_description"])
    open_ties = {video for (video, *_), texts in told.items() if len(texts) > 1}  # either row may be taken
    for r in tables.latest():
        chunks = []
        for line in filter(None, (r["video_description"] or "").split("\n")):
            if chunks and len(chunks[-1]) + 1 + len(line) <= 380:
                chunks[-1] += "\n" + line
            else:
                chunks.append(line)
        out += [(r["video_id"], i, c) for i, c in enumerate(chunks, 1) if r["video_id"] not in open_ties]
    same(video_jobs.pack_text_chunks(spark, tables.base).where(~F.col("video_id").isin(list(open_ties))), out)


def test_titles_and_tags_without_the_channels_name(spark, tables):
    names = defaultdict(set)
    for r in tables["channel_info"]:
        names[r["channel_id"]].update((r["channel_name"] or "").upper().split(" "))
    out = []
    for r in tables.latest():
        clean = lambda items: once(t for t in (i.upper() for i in items) if t not in names[r["channel_id"]])
        out.append((r["video_id"], clean(t for t, label, _ in entities(r["use_text"]) or [] if label != "TAG"),
                    clean(tag_items(r["video_tags"]))))
    same(video_jobs.split_by_label(spark, tables.base), out)


def ranked(tables, day, top):
    slice_rows = [r for r in tables["keyword_weeks"] if (r["year"], r["month"], r["day"]) == (2026, 10, day)]
    return [r["keyword"] for r in sorted(slice_rows, key=lambda r: (r["ranking"] is None, r["ranking"], r["keyword"]))[:top]]


def message(value):
    """(kind, code, message) of a topic value."""
    try:
        m = json.loads(value)
    except ValueError:
        return "bad", None, {}
    if not isinstance(m, dict):
        return "bad", None, {}
    code = m.get("code") if type(m.get("code")) is int else None
    return "marker" if m.get("msg") is not None else "result" if code is not None else "bad", code, m


def test_flags_follow_the_crawl(spark, tables):
    seen = defaultdict(set)
    for r in tables["crawl_responses"]:
        kind, code, m = message(r["value"])
        if kind == "result":
            seen[(m.get("data") or {}).get("video_id")].add(code)
    same(ingest_jobs.crawl_flag_update(spark, tables.base), [
        (r["video_id"], r["is_keep_crawling"], 0 if 200 in seen[r["video_id"]] else r["is_need_crawling"],
         1 if 404 in seen[r["video_id"]] else r["is_bad_video"]) for r in tables["crawl_requests"]])


def test_stored_days_before_a_result(spark, tables):
    wanted = set()
    for r in tables["crawl_responses"]:
        kind, code, m = message(r["value"])
        if kind == "result" and code == 200 and (m.get("data") or {}).get("video_id"):
            wanted.add((m["data"]["video_id"], r["received_at"].date()))
    days = defaultdict(list)
    for r in tables["view_snapshots"]:
        days[r["video_id"], r["year"], r["month"], r["day"]].append((r["video_views"], r["crawled_at"]))
    out = []
    for video, run_day in wanted:
        for back in (1, 2):
            d = run_day - dt.timedelta(days=back)
            out += [(video, run_day, d.year, d.month, d.day, *r) for r in days[video, d.year, d.month, d.day]]
    same(crawl_topic.stream_history_lookup(spark, tables.base), out)


def test_layers_hold_one_row_per_video(spark, tables, tmp_path):
    day = [r["video_id"] for r in tables["view_snapshots"] if (r["year"], r["month"], r["day"]) == (2026, 11, 4)]
    want = {("raw", len(day), True), ("ld", len(set(day)), True), ("svc", len(set(day)), True)}
    assert set(map(tuple, ingest_jobs.history_layer_transfer(spark, tables.base).collect())) == want


def test_backup_equals_the_table(spark, tables, tmp_path):
    columns = ["channel_id", "channel_name", "channel_cluster", "crawled_date", "channel_id_part"]
    for _ in range(2):
        same(ingest_jobs.snapshot_backup(spark, tables.base, str(tmp_path / "backup")),
             [[r[c] for c in columns] for r in tables["channel_info"]])
