"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["lot_readings", "snapshot_files", "feed_responses", "published_predictions"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
