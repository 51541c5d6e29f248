"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("oms_orders", "tms_deliveries", "state_regions", "kpi_goals")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(r[c].asDict(recursive=True) if hasattr(r[c], "asDict") else r[c]) for c in columns))
    return out


def assert_same_rows(df, data_dir: str, sql: str, tol: float = 1e-9, columns=None):
    cols, expected = duckdb_rows(data_dir, sql)
    columns = columns or cols
    got = spark_rows(df, columns)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if columns != cols:
        idx = [cols.index(c) for c in columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert _close(g, e, tol), f"first difference: spark {g} vs sql {e}"
