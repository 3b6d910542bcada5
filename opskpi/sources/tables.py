"""Declared schemas of the task tables and the staff roster, and scans.

Scans go through ``spark.read.parquet`` so that projections and filters built
on top are pushed into the Parquet reader (column pruning, row-group
skipping). Columns a table does not declare are ignored by callers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns every task table carries, in stored order.
COMMON_TASK_COLUMNS = [
    ("gid", T.StringType()),
    ("task_name", T.StringType()),
    ("assigne_name", T.StringType()),
    ("section_name", T.StringType()),
    ("completed", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
    ("completed_at", T.TimestampNTZType()),
    ("modified_at", T.TimestampNTZType()),
    ("synced_at", T.TimestampNTZType()),
]


def _schema(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "fulfillment_tasks": _schema([
        ("gid", _S), ("task_name", _S), ("assigne_name", _S), ("type_menu", _S),
        ("section_name", _S), ("completed", _B), ("created_at", _TS), ("completed_at", _TS),
        ("modified_at", _TS), ("synced_at", _TS), ("notes", _S),
    ]),
    "installation_tasks": _schema([
        ("gid", _S), ("task_name", _S), ("assigne_name", _S), ("country", _S),
        ("denied_reason", _S), ("section_name", _S), ("completed", _B), ("created_at", _TS),
        ("completed_at", _TS), ("modified_at", _TS), ("synced_at", _TS), ("notes", _S),
    ]),
    "qa_tasks": _schema([
        ("gid", _S), ("task_name", _S), ("assigne_name", _S), ("reason_pause", _S), ("reason_lost", _S),
        ("section_name", _S), ("completed", _B), ("created_at", _TS), ("completed_at", _TS),
        ("modified_at", _TS), ("synced_at", _TS),
    ]),
    "deal_tasks": _schema([
        ("gid", _S), ("task_name", _S), ("assigne_name", _S), ("section_name", _S),
        ("completed", _B), ("created_at", _TS), ("completed_at", _TS), ("modified_at", _TS),
        ("synced_at", _TS),
    ]),
    "churned_tasks": _schema([
        ("gid", _S), ("task_name", _S), ("assigne_name", _S), ("churn_reason", _S),
        ("country", _S), ("section_name", _S), ("completed", _B), ("monthly_fee", T.DoubleType()),
        ("created_at", _TS), ("completed_at", _TS), ("modified_at", _TS), ("synced_at", _TS),
        ("notes", _S),
    ]),
    "staff_roster": _schema([
        ("name", _S), ("team", _S), ("department", _S), ("role", _S), ("status", _S),
        ("start_date", T.DateType()), ("end_date", T.DateType()),
    ]),
}

TASK_TABLES = ["fulfillment_tasks", "installation_tasks", "qa_tasks", "deal_tasks", "churned_tasks"]

# Workflow name used in reports -> task table it reads.
WORKFLOW_TABLES = {
    "menus": "fulfillment_tasks",
    "installations": "installation_tasks",
    "qa": "qa_tasks",
    "deals": "deal_tasks",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table under a folder of ``<name>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as stored (its Parquet schema, extra columns kept)."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_declared(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema, in declared column order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(schema.fieldNames())
