"""Comparing a Spark result with DuckDB reference SQL as multisets."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["location_pages", "latest_responses", "watchlist", "legacy_watchlist", "selection",
          "readings_history", "alert_limits"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows_key(r):
    return repr(_coarse(r))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return sorted((norm(tuple(r)) for r in df.select(*columns).collect()), key=rows_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((norm(tuple(r)) for r in rel.fetchall()), key=rows_key)


def assert_same(df, con, sql):
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df, cols)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not same(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
