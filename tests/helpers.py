"""Shared helpers of the tests: DuckDB over a data folder and row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def as_bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(expected)
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
