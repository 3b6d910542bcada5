"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "fulfillment_tasks",
    "installation_tasks",
    "qa_tasks",
    "deal_tasks",
    "churned_tasks",
    "staff_roster",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets (order free, floats approximately)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=lambda r: _key(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=lambda r: _key(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}; first spark {a[:3]} first duck {b[:3]}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"mismatch: spark {x} vs duck {y}"
    return True, ""
