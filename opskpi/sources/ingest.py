"""Validated loads: enforce a declared schema, keep valid rows as stored and
send invalid rows, with their reason, to a quarantine table.

Validation is a column expression evaluated on executors; kept and
quarantined rows are written by two filtered writes of the same scan, so
every row read lands in exactly one of them. Output folders must be new.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import local_date
from opskpi.sources.tables import COMMON_TASK_COLUMNS, TASK_TABLES, scan_declared

COMMON = [n for n, _ in COMMON_TASK_COLUMNS]


def task_reject_reason() -> Column:
    """First failed rule of a task row, NULL when the row is valid."""
    gid = F.col("gid")
    return (
        F.when(gid.isNull(), "gid_null")
        .when(~gid.rlike(r"^[0-9]{16}\z"), "gid_malformed")
        .when(F.col("modified_at").isNull(), "modified_at_null")
        .when(F.col("synced_at").isNull(), "synced_at_null")
        .when(F.col("completed_at") < F.col("created_at"), "completed_before_created")
    )


def roster_reject_reason() -> Column:
    name = F.col("name")
    return (
        F.when(name.isNull() | (F.trim(name) == ""), "name_missing")
        .when(F.col("start_date").isNull(), "start_date_null")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
    )


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``; quarantined rows carry ``reason``."""
    tagged = df.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def ingest_task_snapshots(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load the five task tables under their declared schemas.

    Writes valid rows to ``out_dir/<table>`` partitioned by local sync date,
    invalid rows with table and reason to ``out_dir/quarantine`` and a
    per-table count report (rows read, kept, quarantined) to
    ``out_dir/report``; returns the kept rows' common columns with
    ``source_table`` (the rows just written, without listing the written
    partitions again)."""
    def load(table: str):
        df = scan_declared(spark, tables_dir, table)
        valid, bad = split_valid(df, task_reject_reason())
        # Rows of a date are brought together first: a few files per date, large dates split.
        (valid.withColumn("sync_date", local_date("synced_at")).hint("rebalance", "sync_date")
         .write.partitionBy("sync_date").parquet(os.path.join(out_dir, table)))
        quarantined = bad.select(
            F.lit(table).alias("source_table"), "reason", *[F.col(c).cast("string").alias(c) for c in COMMON]
        )
        kept = valid.select(F.lit(table).alias("source_table"), *COMMON)
        tally = (
            df.select(F.lit(table).alias("source_table"), task_reject_reason().isNull().alias("_ok"))
            .groupBy("source_table")
            .agg(
                F.count(F.lit(1)).alias("read"),
                F.count_if(F.col("_ok")).alias("kept"),
                F.count_if(~F.col("_ok")).alias("quarantined"),
            )
        )
        return kept, quarantined, tally

    # The tables are independent: their writes run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(TASK_TABLES)) as pool:
        loaded = list(pool.map(load, TASK_TABLES))
    kept_frames = [k for k, _, _ in loaded]
    bad_frames = [b for _, b, _ in loaded]
    tallies = [t for _, _, t in loaded]
    reduce(lambda a, b: a.unionByName(b), bad_frames).write.parquet(os.path.join(out_dir, "quarantine"))
    reduce(lambda a, b: a.unionByName(b), tallies).write.parquet(os.path.join(out_dir, "report"))
    return reduce(lambda a, b: a.unionByName(b), kept_frames)


def ingest_roster(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load the roster under its declared schema; valid rows, as stored, go
    to ``out_dir/staff_roster``, invalid ones with a reason to
    ``out_dir/quarantine``."""
    df = scan_declared(spark, tables_dir, "staff_roster")
    valid, bad = split_valid(df, roster_reject_reason())
    valid.write.parquet(os.path.join(out_dir, "staff_roster"))
    bad.write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "staff_roster"))
