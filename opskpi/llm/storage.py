"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.sources.storage import new_run_dir

#: Rows up to which a table of a few short columns is broadcast (tens of MB).
BROADCAST_ROWS = 1_000_000


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that what a Python
    worker makes of whole texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in a fresh shared folder and read back.

    The result has no lineage: a lost executor costs only the tasks that
    were reading it. The folder stays until the caller's storage is cleaned.
    Spark deletes the shuffle files of finished steps when its driver collects
    garbage, which is asked for here; they would pile up otherwise. A step that
    has only just ended is still in use, so this is done before the next one.
    """
    path = new_run_dir(df.sparkSession, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; a larger
    table is joined as the planner sees fit. ``df`` should be a stored table
    of short columns, as counting reads it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def without(docs: DataFrame, dropped: DataFrame, on: list[str]) -> DataFrame:
    """``docs`` except the rows whose ``on`` columns equal a row of
    ``dropped``; NULL equals NULL. Column order and extra columns stay."""
    gone = dropped.select([F.col(c).alias(f"_gone_{c}") for c in on]).distinct()
    same = F.lit(True)
    for c in on:
        same = same & docs[c].eqNullSafe(gone[f"_gone_{c}"])
    return docs.join(gone, same, "left_anti")
