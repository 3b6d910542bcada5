"""Current-state tables maintained by merging snapshot loads.

A load batch is the set of rows of one table that share a ``synced_at``. Merging
is "keep the latest snapshot per task" (see
:func:`opskpi.operators.snapshots.current_state`), which is associative,
commutative and idempotent: batches may arrive late, out of order or twice, and
the result equals the current state of the whole table.

A merge writes only the tasks of the new batches, in a folder of its own, and
then records these batches. A run that stops in between merges them again next
time, which changes nothing. Readers take the latest row of each task over all
folders; :func:`compact_state` keeps their number small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opskpi.operators.snapshots import current_state
from opskpi.sources.storage import complete_children, unique_name
from opskpi.sources.tables import COMMON_TASK_COLUMNS

COMMON = [n for n, _ in COMMON_TASK_COLUMNS]
STATE_SCHEMA = "source_table string, " + ", ".join(f"{n} {t.simpleString()}" for n, t in COMMON_TASK_COLUMNS)
BATCH_SCHEMA = "source_table string, synced_at timestamp_ntz"
KEYS = ("source_table", "gid")


def _written_at(folder: str) -> str:
    return folder.split("-")[1]


def _state_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """The newest compacted state and the loads merged since."""
    names = sorted(complete_children(spark, os.path.join(state_dir, "rows")), key=_written_at)
    base = max((i for i, n in enumerate(names) if n.startswith("state-")), default=0)
    return [os.path.join(state_dir, "rows", n) for n in names[base:]]


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current row of every task merged so far."""
    rows = _read(spark, _state_folders(spark, state_dir), STATE_SCHEMA)
    return current_state(rows, keys=KEYS).select("source_table", *COMMON)


def merge_loads(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Merge the load batches of ``source`` that are not yet in the state at
    ``state_dir``; returns the current-state table.

    ``source`` holds ``source_table`` and the common task columns."""
    seen = os.path.join(state_dir, "batches")
    merged = _read(spark, [os.path.join(seen, n) for n in complete_children(spark, seen)], BATCH_SCHEMA)
    batches = source.select("source_table", "synced_at").distinct()
    folder = unique_name("load")
    # The new batches are fixed first: rows that arrive meanwhile wait for the next merge.
    new = os.path.join(state_dir, "pending", folder)
    batches.subtract(merged).write.parquet(new)
    pending = spark.read.schema(BATCH_SCHEMA).parquet(new)
    if not pending.isEmpty():
        known = (source["source_table"] == pending["source_table"]) & source["synced_at"].eqNullSafe(pending["synced_at"])
        rows = current_state(source.join(pending, known, "left_semi"), keys=KEYS)
        rows.select("source_table", *COMMON).write.parquet(os.path.join(state_dir, "rows", folder))
        pending.write.parquet(os.path.join(seen, folder))
    return read_state(spark, state_dir)


def compact_state(spark: SparkSession, state_dir: str) -> None:
    """Write the current state as one folder that replaces all earlier ones
    for readers. Run it between merges, not beside one."""
    read_state(spark, state_dir).write.parquet(os.path.join(state_dir, "rows", unique_name("state")))
