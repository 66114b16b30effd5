"""Comparison helpers: job output against an SQL statement run by DuckDB."""

import datetime as dt
import math
import os

import duckdb

from clubhouse.tables import SCHEMAS

DATA = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(root: str, sql: str):
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, root, sql, ordered=False):
    cols, expect = sql_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if ordered:
        assert got == expect
    else:
        def key(r):
            return tuple((x is None, str(type(x)), str(x)) for x in r)

        assert sorted(got, key=key) == sorted(expect, key=key)
