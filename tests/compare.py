"""Helpers to compare Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("o", v)


def _key(row):
    return tuple(repr(x) if x[0] != "f" else repr(round(x[1], 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and isinstance(a[0], str) and a[0] in ("ts", "nan", "b", "o"):
            return a == b
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_tol), (a, b)
