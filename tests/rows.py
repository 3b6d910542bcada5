"""Small hand-built tables for tests; every unspecified column is NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opskpi.sources.tables import SCHEMAS

_DEFAULT_TS = dt.datetime(2025, 6, 1, 12, 0, 0)


def table(spark: SparkSession, name: str, rows: list[dict], fill_times: bool = True) -> DataFrame:
    schema = SCHEMAS[name]
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        if name != "staff_roster" and fill_times:
            r.setdefault("gid", f"{1000000000000000 + i}")
            r.setdefault("task_name", f"Task - Client {i}")
            r.setdefault("modified_at", r.get("completed_at") or r.get("created_at") or _DEFAULT_TS)
            r.setdefault("synced_at", r["modified_at"] + dt.timedelta(minutes=15))
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def roster(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"department": "Operations", "start_date": dt.date(2023, 1, 1)}
    return table(spark, "staff_roster", [{**base, **r} for r in rows])


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
