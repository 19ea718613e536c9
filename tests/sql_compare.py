"""Compare a job's result with a SQL statement run by DuckDB over the same
Parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("search_requests", "search_responses", "entities", "labeling_rows", "rated_results", "service_answers", "blocklist")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "__fields__"):
            # a map read back as a list of (key, value) pairs
            return tuple(sorted((norm(a), norm(b)) for a, b in v))
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, data_dir: str, sql: str, drop: tuple[str, ...] = ()):
    cols, expected = sql_rows(data_dir, sql)
    got_df = df.drop(*drop) if drop else df
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols], (got_df.columns, cols)
    got = spark_rows(got_df)
    ce, cg = collections.Counter(expected), collections.Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert ce == cg, f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
