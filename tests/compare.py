"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("movies", "ratings", "posts", "language_controls")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_sql(tables_dir, sql, digits=9):
    con = duck(tables_dir)
    rel = con.execute(sql)
    return [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, tables_dir, sql, ordered=False, digits=9):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_sql(tables_dir, sql, digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != duckdb {b}"
