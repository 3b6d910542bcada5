"""Streaming counterparts of the batch reports.

All four jobs give, once the whole input has streamed through, exactly the
result of their batch counterpart, whatever the batch sizes and however
late a row arrives:

* menu monthly counts: a running ``groupBy(month).count()``;
* current task state: a running "latest snapshot per task" aggregate whose
  updated rows are upserted into a versioned table;
* late-row quarantine: two file sinks with complementary filters, each
  exactly-once through its own checkpoint;
* deal stage totals: per-measure de-duplication of task ids (the seen ids
  live in the checkpoint's state store), then counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opskpi.functions import local_date, month_start
from opskpi.operators.calendar import deal_event
from opskpi.operators.quality import delay_micros, is_late
from opskpi.operators.snapshots import ORDER_COLUMNS, TIE_BREAK, current_state, latest_first_key, values_of_key
from opskpi.plans.scorecards import DEAL_IN_PROGRESS_STAGES, MENUS, task_parts
from opskpi.sources.storage import complete_children, path_exists, unique_name


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


#: State lies on the executors' disks, not in their memory, as it grows with the
#: number of tasks. Settings that the session names itself stay as they are.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop."""
    conf = SparkSession.active().conf
    missing = STATE_STORE.keys() - conf.getAll.keys()
    for name in missing:
        conf.set(name, STATE_STORE[name])
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for name in missing:
            conf.unset(name)
    query.awaitTermination()


# Menu monthly counts ----------------------------------------------------------


def menu_monthly_counts(stream: DataFrame, year: int = 2025) -> DataFrame:
    """Running count of finished new menus per local completion month,
    counting rows as the menu scorecard does (repeats add again)."""
    prefilter, parts = task_parts(MENUS, year, period=False, extra=False)
    month_part = next(p for p in parts if p.kind == "month")
    rows = stream.where(prefilter & month_part.when)
    return rows.groupBy(month_start(local_date("completed_at")).alias("month")).agg(F.count(F.lit(1)).alias("total"))


def keep_menu_monthly_counts(
    spark: SparkSession, source_dir: str, schema: StructType, table_dir: str, checkpoint: str, year: int = 2025, files_per_batch: int = 1
) -> DataFrame:
    counts = menu_monthly_counts(read_stream(spark, source_dir, schema, files_per_batch), year)

    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_versions(table_dir))
    )
    latest = _latest_version(spark, table_dir)
    if latest is None:
        return spark.createDataFrame([], "month date, total long")
    return spark.read.parquet(latest)


# Current task state ------------------------------------------------------------


def latest_per_task(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Running latest snapshot per ``(source_table, gid)``."""
    extra = sorted(c for c in columns if c not in ("source_table", "gid", *ORDER_COLUMNS, *TIE_BREAK))
    latest = stream.groupBy("source_table", "gid").agg(F.min(latest_first_key(extra)).alias("_key"))
    values = values_of_key("_key", extra)
    return latest.select("source_table", "gid", *[values[c].alias(c) for c in columns if c in values])


def publish_versions(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for complete-mode results: every batch (the
    whole, small result) becomes a new version folder of the table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(os.path.join(table_dir, unique_name(f"v{batch_id:09d}")))

    return publish


def _latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> str | None:
    """Newest complete version folder (of a batch before ``below``)."""
    names = complete_children(spark, table_dir)
    if below is not None:
        names = [n for n in names if int(n[1:10]) < below]
    return os.path.join(table_dir, names[-1]) if names else None


def keep_current_task_state(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Every batch writes only the tasks it changed; the table is the latest
    row of each task over all batches, so a replayed batch changes nothing."""
    state = latest_per_task(stream, stream.columns)
    run_until_caught_up(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_versions(table_dir))
    )
    folders = [os.path.join(table_dir, name) for name in complete_children(spark, table_dir)]
    if not folders:
        return spark.createDataFrame([], stream.schema)
    return current_state(spark.read.parquet(*folders), keys=("source_table", "gid"))


# Late-row quarantine -------------------------------------------------------------


def late_row_columns(stream: DataFrame) -> DataFrame:
    return stream.select(
        "source_table", "gid", "section_name", "modified_at", "synced_at",
        (delay_micros() / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def split_late_rows(spark: SparkSession, stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str) -> DataFrame:
    """Send late rows to the quarantine sink and all others to the clean
    sink. The test uses the row alone, so batch sizes do not matter; each
    file sink is exactly-once through its own checkpoint."""
    late = is_late()
    on_time = stream.where(~F.coalesce(late, F.lit(False)))
    quarantined = late_row_columns(stream.where(late))
    w1 = on_time.writeStream.format("parquet").option("path", clean_dir).option("checkpointLocation", os.path.join(checkpoint, "clean"))
    w2 = quarantined.writeStream.format("parquet").option("path", quarantine_dir).option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
    q1 = w1.trigger(availableNow=True).start()
    q2 = w2.trigger(availableNow=True).start()
    q1.awaitTermination()
    q2.awaitTermination()
    columns = quarantined.schema
    return spark.read.schema(columns).parquet(quarantine_dir) if path_exists(spark, quarantine_dir) else spark.createDataFrame([], columns)


# Deal stage totals ------------------------------------------------------------------


def deal_measure_rows(stream: DataFrame, year: int = 2025) -> DataFrame:
    """``measure, gid`` for every total a deal row counts in."""
    done, open_, _ = deal_event(year)
    section = F.col("section_name")
    measures = F.array(
        F.when(done, F.lit("total_done")),
        F.when(open_ & section.isin(DEAL_IN_PROGRESS_STAGES), F.lit("total_in_progress")),
        F.when(open_ & (section == "Paused"), F.lit("total_paused")),
    )
    return stream.select("gid", F.explode(measures).alias("measure")).where(F.col("measure").isNotNull())


def keep_deal_totals(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str, year: int = 2025) -> DataFrame:
    seen = deal_measure_rows(stream, year).dropDuplicates(["measure", "gid"])
    counts = seen.groupBy("measure").agg(F.count(F.lit(1)).alias("tasks"))

    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_versions(table_dir))
    )
    latest = _latest_version(spark, table_dir)
    per = spark.read.parquet(latest) if latest else spark.createDataFrame([], "measure string, tasks long")
    return per.agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("tasks"))), F.lit(0)).cast("long").alias(m)
          for m in ("total_done", "total_in_progress", "total_paused")]
    )
