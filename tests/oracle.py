"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

SHOP_TABLES = ("products", "customers", "shop_orders", "order_items", "web_events",
               "event_requests", "order_requests", "cart_actions")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols, digits=6):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return names, [tuple(_norm(r[i], digits) for i in idx) for r in got]


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else
                  (x if x is not None else 0)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int, Decimal)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, Decimal) and isinstance(b, (float, int, Decimal)):
        return Decimal(str(b)) == a if not isinstance(b, Decimal) else a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, digits=6):
    cols, mine = rows_of_spark(df, digits)
    names, theirs = rows_of_duck(con, sql, cols, digits)
    assert sorted(names) == sorted(cols), (names, cols)
    mine.sort(key=_key)
    theirs.sort(key=_key)
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    for a, b in zip(mine, theirs):
        assert _same(a, b), (a, b)
