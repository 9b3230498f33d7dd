"""Date helpers: slice dates, week bounds and day spines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def midnight(day) -> Column:
    """Start of a day in the session's time zone (a datetime literal would follow the driver's)."""
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp")


def slice_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of a (year, month, day) triple; null when the date does not exist
    (2026-11-31, 2026-02-29) or a part is null.  ``make_date`` would raise under ANSI."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def ymd_key(year: Column, month: Column, day: Column) -> Column:
    """Integer yyyymmdd of a slice, for range tests on the raw columns."""
    return year * 10000 + month * 100 + day


def prev_week_start(day: Column) -> Column:
    """Monday of the week before the week of ``day`` (weeks start on Monday)."""
    return F.date_sub(F.to_date(F.date_trunc("week", day)), 7)


def prev_week(as_of) -> tuple[_dt.date, _dt.date]:
    """(Monday, Sunday) of the week before the week of a run day."""
    d = as_date(as_of)
    monday = d - _dt.timedelta(days=d.weekday())
    start = monday - _dt.timedelta(days=7)
    return start, start + _dt.timedelta(days=6)


def day_spine(anchor, back: int) -> Column:
    """Array of the ``back`` days before ``anchor`` (anchor-back .. anchor-1)."""
    a = F.lit(as_date(anchor))
    return F.sequence(F.date_sub(a, back), F.date_sub(a, 1))
