"""The nightly history run and the workers' runs against row-by-row versions, also after stops."""

import datetime as dt
import json
import os
import time
from collections import defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from clipstat.operators import stored_table
from clipstat.plans import worker_jobs
from clipstat.streaming.nightly_history import NightlyTables, nightly_history_run


def table(spark, base, name):
    return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]


def parsed(value):
    """(is an end marker, integer code or None, message) of a topic value."""
    try:
        found = json.loads(value)
    except ValueError:
        return False, None, {}
    if not isinstance(found, dict):
        return False, None, {}
    code = found.get("code")
    return found.get("msg") is not None, code if type(code) is int else None, found


def plain_nights(spark, base):
    """The run's report, message by message."""
    stored = {(r["video_id"], r["year"], r["month"], r["day"]) for r in table(spark, base, "view_snapshots")}
    invalid = {r["video_id"] for r in table(spark, base, "invalid_videos")}
    flags = {r["video_id"]: r for r in table(spark, base, "crawl_requests")}
    days, marks = defaultdict(list), defaultdict(set)
    for r in table(spark, base, "crawl_responses"):
        marker, code, m = parsed(r["value"])
        if marker:
            marks[m.get("date")].add(m.get("partition_no"))
        else:
            days[r["received_at"].date()].append((code, m))
    report = []
    for day in sorted(days):
        n, good, gone, altered = defaultdict(int), set(), set(), set()
        for code, m in days[day]:
            video = (m.get("data") or {}).get("video_id")
            retry = code == 429 or code in (500, 502) and m.get("attempt") is not None and m["attempt"] < 2
            route = "bad" if code is None else {200: "good", 404: "missing"}.get(code, "requeued" if retry else "logged")
            n[route] += 1
            if video is not None and route in ("good", "missing"):
                (good if route == "good" else gone).add(video)
                if video in flags:
                    name, value = ("is_need_crawling", 0) if route == "good" else ("is_bad_video", 1)
                    if flags[video][name] != value:
                        flags[video][name] = value
                        altered.add(video)
        report.append((day, len(days[day]), *(n[r] for r in ("good", "missing", "requeued", "logged", "bad")),
                       sum((v, day.year, day.month, day.day) not in stored for v in good), len(gone - invalid), len(altered),
                       marks[day.isoformat()] >= set(range(9))))
        invalid |= gone
    return report, invalid, {v: (r["is_need_crawling"], r["is_bad_video"]) for v, r in flags.items()}


def check(spark, base, folder, report, want):
    nights, invalid, flags = want
    tables = NightlyTables(spark, folder)
    assert sorted(map(tuple, report.collect())) == nights
    assert sorted(r["video_id"] for r in tables.invalid.read().collect()) == sorted(invalid)
    assert {r["video_id"]: (r["is_need_crawling"], r["is_bad_video"]) for r in tables.flags.read().collect()} == flags
    before = spark.read.parquet(f"{base}/view_snapshots.parquet").count()
    assert tables.history.read().count() == before + sum(r[7] for r in nights)
    assert tables.requeued.read().count() == sum(r[4] for r in nights)
    assert tables.quarantine.read().count() == sum(r[6] for r in nights)


def test_nights_equal_a_plain_run(spark, odd_dir, tmp_path):
    want = plain_nights(spark, odd_dir)
    for _ in range(2):  # the second run finds nothing new
        check(spark, odd_dir, str(tmp_path), nightly_history_run(spark, odd_dir, str(tmp_path)), want)


class Stopped(Exception):
    """Raised in place of a table's change, as if the job had been killed there."""


def test_a_stopped_run_is_resumed(spark, sf_small, tmp_path, monkeypatch):
    """The topic comes in several files, and the run stops once at several different tables."""
    base, folder = tmp_path / "in", str(tmp_path / "out")
    for name in ("view_snapshots", "invalid_videos", "crawl_requests", "crawl_responses"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        path = f"{base}/{name}.parquet"
        if name != "crawl_responses":
            rows.write.parquet(path)
            continue
        middle = dt.datetime(2026, 11, 3, 2)  # two files, the older one first, that cut a day in two
        for age, part in ((0, rows.where(F.col("received_at") >= middle)), (1000, rows.where(F.col("received_at") < middle))):
            old = set(glob(f"{path}/*.parquet"))
            part.coalesce(1).write.mode("append").parquet(path)
            for file in set(glob(f"{path}/*.parquet")) - old:
                os.utime(file, (time.time() - age - 10,) * 2)
    want = plain_nights(spark, str(base))
    real, calls, stops = stored_table.write_text, [0], {2, 5, 7, 10, 14, 21, 29}

    def write_text(*args):
        calls[0] += 1
        if calls[0] in stops:
            raise Stopped(calls[0])
        real(*args)

    monkeypatch.setattr(stored_table, "write_text", write_text)
    stopped = 0
    while True:
        try:
            report = nightly_history_run(spark, str(base), folder, max_files=1)
            break
        except Exception as error:
            assert "Stopped" in str(error) or isinstance(error, Stopped), error
            stopped += 1
    assert stopped == len(stops)
    check(spark, str(base), folder, report, want)


def plain_runs(rows):
    runs = []
    for partition in sorted({r["partition"] for r in rows}):
        number, run = 1, []
        for r in sorted((r for r in rows if r["partition"] == partition), key=lambda r: r["offset"]):
            run.append((r["offset"], *parsed(r["value"])[:2]))
            if run[-1][1]:
                runs.append((partition, number, run))
                number, run = number + 1, []
        if run:
            runs.append((partition, number, run))
    out = []
    for partition, number, run in runs:
        codes = [code for _, marker, code in run if not marker]
        good, missing = codes.count(200), codes.count(404)
        out.append((partition, number, len(codes), good, missing, len(codes) - good - missing, run[0][0], run[-1][0], run[-1][1]))
    return out


@pytest.mark.parametrize("block", [16, 3])
def test_worker_runs_equal_a_plain_walk(spark, odd_dir, tmp_path, monkeypatch, block):
    monkeypatch.setattr(worker_jobs, "BLOCK", block)
    want = plain_runs(table(spark, odd_dir, "crawl_responses"))
    failed = str(tmp_path / "failed")
    out = worker_jobs.partition_worker_runs(spark, odd_dir, failed_path=failed)
    assert sorted(map(tuple, out.collect())) == want
    assert stored_table.StoredTable(spark, failed).read().count() == sum(not r[-1] for r in want)
    one = worker_jobs.partition_worker_runs(spark, odd_dir, partition=7)
    assert sorted(map(tuple, one.collect())) == [r for r in want if r[0] == 7]


def test_runs_of_a_few_messages(spark, tmp_path):
    """Made-up topic: a run of only a marker, an open run, an unreadable value."""
    done, good = json.dumps({"date": "2026-11-04", "msg": "done", "partition_no": 0}), json.dumps({"code": 200, "attempt": 0})
    rows = [(0, 5, done), (0, 6, done), (0, 9, good), (0, 10, "{"), (1, 0, good), (1, 70_000, done)]
    spark.createDataFrame(rows, "partition int, offset long, value string").withColumn(
        "received_at", F.lit(dt.datetime(2026, 11, 4))).write.parquet(str(tmp_path / "crawl_responses.parquet"))
    assert sorted(map(tuple, worker_jobs.partition_worker_runs(spark, str(tmp_path)).collect())) == [
        (0, 1, 0, 0, 0, 0, 5, 5, True), (0, 2, 0, 0, 0, 0, 6, 6, True), (0, 3, 2, 1, 0, 1, 9, 10, False),
        (1, 1, 1, 1, 0, 0, 0, 70_000, True)]


def test_broker_options_name_the_assigned_partition():
    assert worker_jobs.broker_options("host:1", "t", 3)["assign"] == '{"t": [3]}'
    assert worker_jobs.broker_options("host:1", "t")["subscribe"] == "t"
