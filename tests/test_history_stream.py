"""The history load from the crawl topic, stopped and started again.  All messages are made up for the test."""

import datetime as dt
import json

from clipstat.operators.maintain import read_stored
from clipstat.streaming.crawl_topic import history_stream_load


def result(video, views, code=200):
    return json.dumps({"code": code, "attempt": 0, "data": {"video_id": video, "video_views": views}})


def test_first_arrival_wins_and_a_restart_adds_only_new_rows(spark, tmp_path):
    topic = str(tmp_path / "crawl_responses.parquet")
    at = lambda hour: dt.datetime(2026, 11, 3, hour)

    def send(*rows):
        spark.createDataFrame(rows, "partition int, offset long, value string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(topic)

    paths = {k: str(tmp_path / k) for k in ("table", "quarantine", "checkpoint", "report_path")}
    load = lambda: sorted((r.video_id, r.video_views, r.day)
                          for r in history_stream_load(spark, str(tmp_path), **paths).collect())
    send((0, 0, result("a", 5), at(2)), (1, 0, result("a", 4), at(1)), (0, 1, "{broken", at(3)),
         (0, 2, result("b", 1, 404), at(3)), (0, 3, result(None, 1), at(3)),
         (0, 4, json.dumps({"msg": "done", "date": "2026-11-03", "partition_no": 0}), at(4)))
    assert load() == [("a", 4, 3)] == load()
    send((1, 1, result("a", 9), at(5)), (1, 2, result("c", 7), at(5)))
    assert load() == [("a", 4, 3), ("c", 7, 3)]
    assert [r.value for r in spark.read.parquet(paths["quarantine"]).collect()] == ["{broken"]
    assert sorted(r.partition for r in read_stored(spark, paths["report_path"]).collect()) == list(range(1, 9))
