"""Jobs that keep a table, run twice on the same paths."""

import datetime as dt

import pytest

from clipstat.functions.text import remove_mail_url_punct
from clipstat.operators.maintain import cold_tier, put_table, read_stored
from clipstat.operators.select import asc, global_position
from clipstat.plans import channel_jobs, ingest_jobs
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("n, files", [(30_000, 1), (200_000, 16)])
def test_positions_are_exact_at_any_size(spark, n, files):
    items = spark.range(n).select(F.xxhash64("id").alias("v"), F.lit("x").alias("other")).repartition(files)
    out = global_position(items, [asc("v")], "g")
    ordered = [r.v for r in out.orderBy("g").select("v").collect()]
    assert ordered == sorted(ordered)
    assert out.agg(F.min("g"), F.max("g"), F.countDistinct("g")).first()[:] == (1, n, n)


def test_a_table_can_be_replaced_by_what_was_read_from_it(spark, tmp_path):
    path = str(tmp_path / "t")
    put_table(spark.range(5), path)
    assert put_table(read_stored(spark, path).where("id > 2"), path).count() == 2


def test_tiers_are_the_same_after_a_second_run(spark, tmp_path):
    table = spark.createDataFrame([(1, None, dt.date(2026, 1, 1)), (1, None, dt.date(2026, 1, 1)), (2, "b", dt.date(2026, 3, 1)),
                                   (3, "c", None)], "id int, name string, at date")
    hot, cold = str(tmp_path / "hot"), str(tmp_path / "cold")
    put_table(table, hot)
    for cut, counts in ((dt.date(2026, 2, 1), (2, 2)), (dt.date(2026, 2, 1), (2, 2)), (dt.date(2026, 4, 1), (3, 1))):
        cold_tier(spark, hot, cold, F.col("at"), cut)
        assert (read_stored(spark, cold).count(), read_stored(spark, hot).count()) == counts


@pytest.mark.parametrize("job, names", [
    (ingest_jobs.crawl_flag_update, ["table_path"]), (ingest_jobs.retention_purge, ["table_path"]),
    (ingest_jobs.mirror_daily_window, ["mirror_path"]), (ingest_jobs.json_export_chunks, ["target"]),
    (ingest_jobs.channel_list_refresh, ["list_path", "crawl_path"]),
    (channel_jobs.channel_cluster_update, ["map_path", "channel_path"]), (channel_jobs.channel_keywords, ["channel_path"])])
def test_second_run_keeps_the_result(spark, sf_small, tmp_path, job, names):
    paths = {name: str(tmp_path / name) for name in names}
    first = rows(job(spark, sf_small, **paths).drop("file"))
    assert first and rows(job(spark, sf_small, **paths).drop("file")) == first


def test_addresses_end_at_hangul(spark):
    texts = ["메일a.b+c@mail.example.com문의", "보기 https://example.com/a?b=1#c다음", "HTTP://X.io 글", "a@b"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(F.trim(remove_mail_url_punct(F.col("t")))).collect()
    assert [r[0].split() for r in out] == [["메일문의"], ["보기", "다음"], ["글"], []]
