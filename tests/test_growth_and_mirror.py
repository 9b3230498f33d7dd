"""Growth reports against their reference SQL; the mirror against a row-by-row copy."""

import datetime as dt
import re

import duckdb
import pytest

from clipstat.operators.stored_table import StoredTable
from clipstat.plans import growth_jobs, mirror_jobs, reference_sql as R
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(growth_jobs.daily_view_series, R.DAILY_VIEW_SERIES),
                                      (growth_jobs.channel_weekly_growth, R.CHANNEL_WEEKLY_GROWTH)])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_gains_add_up(spark, sf_small):
    series = {}
    for r in growth_jobs.daily_view_series(spark, sf_small).orderBy("video_id", "day").collect():
        series.setdefault(r.video_id, []).append(r)
    for days in series.values():
        assert days[0].gain is None and not days[0].carried
        assert sum(r.gain for r in days[1:]) == days[-1].views - days[0].views
        assert [r.day for r in days] == [days[0].day + dt.timedelta(days=i) for i in range(len(days))]


def text(value):
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return re.sub("[\x00-\x08\x0e-\x1f\x7f]", "", "" if value is None else str(value))


def copied(base, name, key, where, latest, without):
    found = duckdb.sql(f"SELECT * FROM read_parquet('{base}/{name}.parquet') WHERE {where}")
    best = {}
    for values in found.fetchall():
        row = dict(zip(found.columns, values))
        cells = [text(v) for c, v in row.items() if c not in without]
        order = (row[latest] if latest else 0, cells)
        k = tuple(row[c] for c in key)
        best[k] = max(best.get(k, order), order)
    return [(name, tuple(cells)) for _, cells in best.values()]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_mirror_holds_the_latest_row_of_every_key(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    video = ["video_id", "year", "month", "day"]
    want = copied(base, "channel_info", ["channel_id"], "true", "crawled_date", [])
    want += copied(base, "video_meta", video, "year = 2026 AND month = 11 AND day IN (3, 4)", "crawled_date",
                   ["use_text", "text_vec"])
    want += copied(base, "view_snapshots", video, "year = 2026 AND month = 11 AND day IN (2, 3, 4)", "crawled_at",
                   ["crawled_at", "video_performance"])
    want += copied(base, "invalid_videos", ["video_id"], "check_ymd = '20261104'", None, [])
    for _ in range(2):
        out = mirror_jobs.mirror_all_tables(spark, base, mirror=str(tmp_path / "mirror"), audit_path=str(tmp_path / "log"))
        assert sorted((r.table_name, tuple(r.cells)) for r in out.collect()) == sorted(want)
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 8 and log.where("NOT counts_match").count() == 0


def test_a_daily_mirror_run_leaves_other_days_alone(spark, sf_small, tmp_path):
    run = lambda day: mirror_jobs.mirror_all_tables(spark, sf_small, day, str(tmp_path / "mirror"), str(tmp_path / "log"))
    parts = lambda: StoredTable(spark, str(tmp_path / "mirror" / "view_snapshots")).version()[1].parts
    run(dt.date(2026, 10, 20))
    first = parts()
    assert run(dt.date(2026, 10, 30)).where("table_name = 'view_snapshots'").count() > 0
    assert len(first) == 3 and {p: f for p, f in parts().items() if p in first} == first
