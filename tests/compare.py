"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listing_snaps", "pending_snaps", "sold_records", "zip_metros", "feed_lines")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{base}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime,)):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall())


def assert_same(df, base: str, sql: str, check_names: bool = True) -> None:
    names, expected = duck_rows(base, sql)
    got = spark_rows(df)
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        if a != b:
            same = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float)
                             and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
                for x, y in zip(a, b))
            assert same, (a, b)
