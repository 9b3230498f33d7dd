"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_as_py(r[c]) for c in cols))
    return out


def _as_py(v):
    if hasattr(v, "asDict"):
        return tuple(_as_py(x) for x in v)
    if isinstance(v, list):
        return [_as_py(x) for x in v]
    return v


def assert_same(df, base: str, sql: str, cols: list[str] | None = None) -> int:
    dcols, drows = duck_rows(base, sql)
    cols = cols or dcols
    got = normalise(spark_rows(df, cols))
    want = normalise([tuple(r[dcols.index(c)] for c in cols) for r in drows])
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = sorted(gs - ws, key=_key)[:5]
        only_duck = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(f"{len(got)} spark rows vs {len(want)} duckdb rows; "
                             f"only spark: {only_spark}; only duckdb: {only_duck}")
    return len(got)
