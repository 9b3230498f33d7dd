"""Tables keep one whole version whatever step a job stops at."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clipstat.operators import stored_table
from clipstat.operators.maintain import backup_copy, cold_tier
from clipstat.operators.stored_table import StoredTable, upsert_parts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


class Stopped(Exception):
    """Raised in place of the nth change, as if the job had been killed there."""


def test_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.replace(spark.createDataFrame([(1, 1), (2, 2)], "v int, day int"), ["day"])
    table.append(spark.createDataFrame([(3, 2), (None, None)], "v int, day int"))
    before = files(table.path)
    assert rows(table.read()) == [(1, 1), (2, 2), (3, 2), (None, None)]
    table.replace_parts(spark.createDataFrame([(9, 1)], "v int, day int"))
    table.drop_parts(["day=2", "day=77"])
    assert rows(table.read()) == [(9, 1), (None, None)] and before <= files(table.path)
    assert len(table.unused_folders()) == 1
    assert table.replace(table.read().where("v > 100")).count() == 0 and table.read().columns == ["v", "day"]


def test_a_step_is_applied_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    for step in ("2026-01-01", "2026-01-01", "2026-01-02", "2026-01-01"):
        table.append(spark.range(1), step=("load", step))
    assert table.read().count() == 2


def test_a_plain_folder_is_taken_over(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 1), (2, 2)], "v int, day int").write.partitionBy("day").parquet(path)

    def stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stored_table, "write_text", stopped)
        StoredTable(spark, path).drop_parts(["day=1"])
    assert rows(StoredTable(spark, path).read()) == [(1, 1), (2, 2)]
    StoredTable(spark, path).replace_parts(spark.createDataFrame([(5, 2)], "v int, day int"))
    assert rows(StoredTable(spark, path).read()) == [(1, 1), (5, 2)]


def test_upsert_leaves_other_buckets_alone(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    first = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"))
    upsert_parts(table, first.unionByName(spark.createDataFrame([(None, "old")], "k string, v string")), ["k"], buckets=16)
    version = table.version()[1].parts
    out = upsert_parts(table, spark.createDataFrame([("7", "new"), ("x", "new"), (None, "new")], "k string, v string"), ["k"], buckets=16)
    assert rows(out.where("v = 'new'")) == [("7", "new"), ("x", "new"), (None, "new")] and out.count() == 1002
    after = table.version()[1].parts
    assert 1 <= sum(version[p] != after[p] for p in version) <= 3


@pytest.mark.parametrize("stop", range(3))
def test_a_stopped_job_loses_nothing(spark, tmp_path, monkeypatch, stop):
    old, new = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    data = spark.createDataFrame([(i, old if i < 5 else new, 1 if i < 5 else 3) for i in range(7)], "id int, at date, month int")
    hot, cold, backup = (StoredTable(spark, str(tmp_path / n)) for n in ("hot", "cold", "backup"))
    hot.replace(data, ["month"])
    backup_copy(spark, data.limit(1), backup.path)
    real, left = stored_table.write_text, [stop]

    def write_text(*args):
        left[0] -= 1
        if left[0] == -1:
            raise Stopped
        real(*args)

    def job():
        cold_tier(spark, hot.path, cold.path, F.col("at"), dt.date(2026, 2, 1))
        backup_copy(spark, cold.read(), backup.path)

    monkeypatch.setattr(stored_table, "write_text", write_text)
    with pytest.raises(Stopped):
        job()
    both = rows(hot.read()) + (rows(cold.read()) if cold.read() is not None else [])
    assert set(both) == set(rows(data)) and backup.read().count() == 1
    job()
    job()
    assert rows(hot.read()) == rows(data.where("id >= 5"))
    assert rows(cold.read()) == rows(backup.read()) == rows(data.where("id < 5"))
