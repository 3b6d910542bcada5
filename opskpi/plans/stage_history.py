"""The stage history of every task as a table, kept up to date load by load.

Two sets of folders make up the table: the distinct snapshots seen so far
(``log``), and dated stage periods (``periods``). A load writes the snapshots that
are new to the log, then the periods of the tasks they belong to, worked out
again from all their snapshots. A late row thus splits or extends older periods,
and loads may come in any order or twice. Readers take each task's periods from
the newest load that touched it.

If a run stops in between, the next one also works out the tasks of the
snapshots that it left behind. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import ts_literal
from opskpi.operators.snapshots import stage_periods
from opskpi.sources.storage import complete_children, unique_name

KEYS = ("source_table", "gid")
LOG_SCHEMA = "source_table string, gid string, modified_at timestamp_ntz, synced_at timestamp_ntz, section_name string"
PERIOD_SCHEMA = (
    "source_table string, gid string, period_no int, stage string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _written_at(folder: str) -> str:
    return folder.split("-")[1]


def _read(spark: SparkSession, parent: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(parent, f) for f in folders])


def _period_folders(spark: SparkSession, history_dir: str) -> list[str]:
    """The newest whole history and the loads since."""
    names = sorted(complete_children(spark, os.path.join(history_dir, "periods")), key=_written_at)
    return names[max((i for i, n in enumerate(names) if n.startswith("whole-")), default=0) :]


def read_stage_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The periods of every task loaded so far."""
    folders = _period_folders(spark, history_dir)
    periods = _read(spark, os.path.join(history_dir, "periods"), folders, f"{PERIOD_SCHEMA}, load string")
    if len(folders) > 1:
        newest = periods.groupBy(*KEYS).agg(F.max("load").alias("load"))
        periods = periods.join(newest, [*KEYS, "load"], "left_semi")
    return periods.drop("load")


def add_snapshots(spark: SparkSession, snapshots: DataFrame, history_dir: str) -> DataFrame:
    """Add task rows (``source_table`` and the common task columns) to the
    history at ``history_dir`` and return the whole history. Run one load at a
    time."""
    log_dir, folder = os.path.join(history_dir, "log"), unique_name("load")
    seen = complete_children(spark, log_dir)
    known = _read(spark, log_dir, seen, LOG_SCHEMA)
    snapshots.select(known.columns).subtract(known).write.parquet(os.path.join(log_dir, folder))
    worked_out = max(map(_written_at, _period_folders(spark, history_dir)), default="")
    left = [f for f in seen if _written_at(f) > worked_out]
    new = _read(spark, log_dir, [*left, folder], LOG_SCHEMA)
    if not new.isEmpty():
        log = _read(spark, log_dir, [*seen, folder], LOG_SCHEMA)
        rows = log.join(new.select(*KEYS).distinct(), [*KEYS], "left_semi") if seen else log
        _write_periods(stage_periods(rows, KEYS), history_dir, folder)
    return read_stage_history(spark, history_dir)


def _write_periods(periods: DataFrame, history_dir: str, folder: str) -> None:
    # Only the time is compared, so that a whole history is newer than the loads before it.
    periods.withColumn("load", F.lit(_written_at(folder))).write.parquet(os.path.join(history_dir, "periods", folder))


def compact_stage_history(spark: SparkSession, history_dir: str) -> None:
    """Write the history as one folder that replaces all earlier ones for
    readers. Run it between loads, not beside one."""
    _write_periods(read_stage_history(spark, history_dir), history_dir, unique_name("whole"))


def board_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The board as it stood at ``instant`` (UTC): tasks per table and stage."""
    at = ts_literal(instant)
    there = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(there).groupBy("source_table", "stage").agg(F.count("gid").alias("tasks"))
