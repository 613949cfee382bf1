"""Comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ontime", "ontime_lines", "schedules", "airports", "carriers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=max(abs_tol, 1e-6)), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare(df, sql: str, root: str):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
