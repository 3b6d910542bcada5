"""Streaming jobs, fed load batch by load batch, end where the batch
reports end."""

import datetime as dt
import os
from collections import Counter

from opskpi.operators.snapshots import current_state
from opskpi.plans import scorecards as S
from opskpi.sources.tables import SCHEMAS
from opskpi.streaming import task_streams as TS
from tests.rows import table

T = dt.datetime


def write_batches(df, folder):
    """One file per load batch, oldest first."""
    for (synced,) in sorted(df.select("synced_at").distinct().collect()):
        df.where(df.synced_at == synced).coalesce(1).write.mode("append").parquet(folder)


def deal_rows(spark):
    # Made-up snapshots: a repeat, a late row and a row that moves stage.
    rows = [
        {"gid": "1000000000000001", "section_name": "Unassigned", "created_at": T(2025, 2, 1), "modified_at": T(2025, 2, 1), "synced_at": T(2025, 2, 1, 1)},
        {"gid": "1000000000000001", "section_name": "Done", "created_at": T(2025, 2, 1), "completed_at": T(2025, 3, 1), "modified_at": T(2025, 3, 1), "synced_at": T(2025, 3, 1, 1)},
        {"gid": "1000000000000001", "section_name": "Done", "created_at": T(2025, 2, 1), "completed_at": T(2025, 3, 1), "modified_at": T(2025, 3, 1), "synced_at": T(2025, 3, 1, 1)},
        {"gid": "1000000000000002", "section_name": "Paused", "created_at": T(2025, 4, 1), "modified_at": T(2025, 4, 1), "synced_at": T(2025, 6, 1)},
        {"gid": "1000000000000003", "section_name": " Done", "completed_at": T(2025, 4, 1), "modified_at": T(2025, 4, 1), "synced_at": T(2025, 4, 1, 1)},
    ]
    return table(spark, "deal_tasks", rows)


def test_stream_deal_totals_equal_batch(spark, tmp_path):
    df = deal_rows(spark)
    write_batches(df, str(tmp_path / "in"))
    stream = TS.read_stream(spark, str(tmp_path / "in"), SCHEMAS["deal_tasks"])
    got = TS.keep_deal_totals(spark, stream, str(tmp_path / "t"), str(tmp_path / "c")).first()
    assert tuple(got) == tuple(S.deal_stage_totals(df).first())


def test_stream_current_state_equals_batch_and_resumes(spark, tmp_path):
    df = deal_rows(spark).select("gid", *[c for c in SCHEMAS["deal_tasks"].fieldNames() if c != "gid"])
    src = str(tmp_path / "in")
    write_batches(df.where(df.synced_at < T(2025, 4, 1)), src)
    def stream():
        return TS.read_stream(spark, src, SCHEMAS["deal_tasks"]).selectExpr("'deal_tasks' AS source_table", "*")

    TS.keep_current_task_state(spark, stream(), str(tmp_path / "t"), str(tmp_path / "c"))
    # More loads arrive after a stop; the job resumes from its checkpoint.
    write_batches(df.where(df.synced_at >= T(2025, 4, 1)), src)
    got = TS.keep_current_task_state(spark, stream(), str(tmp_path / "t"), str(tmp_path / "c"))
    want = current_state(df.selectExpr("'deal_tasks' AS source_table", "*"), keys=("source_table", "gid"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_state_is_kept_on_disk_and_holds_each_value_once(spark, tmp_path):
    write_batches(deal_rows(spark), str(tmp_path / "in"))
    stream = TS.read_stream(spark, str(tmp_path / "in"), SCHEMAS["deal_tasks"]).selectExpr("'deal_tasks' AS source_table", "*")
    settings = spark.conf.getAll
    TS.keep_current_task_state(spark, stream, str(tmp_path / "t"), str(tmp_path / "c"))
    assert spark.conf.getAll == settings
    assert "RocksDBStateStoreProvider" in (tmp_path / "c" / "offsets" / "0").read_text()
    state = spark.read.format("statestore").load(str(tmp_path / "c")).select("value.*")
    assert state.schema.simpleString().count("string") == 3  # stage, assignee and name


def test_stream_menu_counts_equal_batch(spark, tmp_path):
    rows = [{"section_name": "Done", "type_menu": "New Menu", "completed_at": T(2025, m, 3, 12)} for m in (1, 1, 2, 5)]
    rows.append({"section_name": "Done", "type_menu": "New Menu", "completed_at": T(2024, 12, 31, 12)})
    df = table(spark, "fulfillment_tasks", rows)
    write_batches(df, str(tmp_path / "in"))
    got = TS.keep_menu_monthly_counts(spark, str(tmp_path / "in"), SCHEMAS["fulfillment_tasks"], str(tmp_path / "t"), str(tmp_path / "c"))
    assert sorted((r.month.month, r.total) for r in got.collect()) == [(1, 2), (2, 1), (5, 1)]


def test_late_rows_split(spark, tmp_path):
    df = deal_rows(spark).selectExpr("'deal_tasks' AS source_table", "*")
    src = str(tmp_path / "in")
    write_batches(df.drop("source_table"), src)
    stream = TS.read_stream(spark, src, SCHEMAS["deal_tasks"]).selectExpr("'deal_tasks' AS source_table", "*")
    late = TS.split_late_rows(spark, stream, str(tmp_path / "clean"), str(tmp_path / "late"), str(tmp_path / "c"))
    assert [r.gid for r in late.collect()] == ["1000000000000002"]
    assert spark.read.parquet(str(tmp_path / "clean")).count() == df.count() - 1
    assert os.path.isdir(str(tmp_path / "late"))
