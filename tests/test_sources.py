"""Sources and sinks: previews, JSON records with NULLs, the partitioned
JDBC extract, validated ingest, load merging and history runs."""

import datetime as dt
import json
import os
import uuid
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from opskpi.operators.snapshots import current_state
from opskpi.plans import history as H
from opskpi.plans import jobs as J
from opskpi.plans import merge as M
from opskpi.plans import scorecards as S
from opskpi.sources import ingest as I
from opskpi.sources.preview import json_records, preview
from opskpi.sources.tables import COMMON_TASK_COLUMNS, SCHEMAS, scan_table
from tests.rows import table

T = dt.datetime


def test_preview_sizes(spark):
    for n in (0, 3, 25):
        df = table(spark, "churned_tasks", [{"section_name": "Churned"} for _ in range(n)])
        got = preview(df).collect()
        assert len(got) == min(n, 10)
        assert preview(df).schema == df.schema


def test_preview_with_order_key(spark):
    df = table(spark, "churned_tasks", [{"gid": str(1000000000000000 + i)} for i in (5, 1, 9, 3)])
    assert [r.gid for r in preview(df, 2, ["gid"]).collect()] == ["1000000000000001", "1000000000000003"]


def test_json_records_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    obj = json.loads(json_records(df).first()[0])
    assert list(obj) == ["a", "b", "c"] and obj["b"] is None


def test_snapshot_ingest_stores_every_row_once(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "odd"), tmp_path / "ingest"
    J.task_snapshot_ingest_job(spark, folder, str(out))
    report = {r.source_table: r for r in spark.read.parquet(str(out / "report")).collect()}
    bad = spark.read.parquet(str(out / "quarantine"))
    for t in SCHEMAS:
        if t == "staff_roster":
            continue
        source, kept = scan_table(spark, folder, t), spark.read.parquet(str(out / t))
        rejected = bad.where(F.col("source_table") == t)
        texts = lambda df: Counter(tuple(r) for r in df.select([F.col(c).cast("string") for c in I.COMMON]).collect())
        assert texts(kept) + texts(rejected) == texts(source)
        assert (report[t].kept, report[t].quarantined) == (kept.count(), rejected.count())
        assert all(len(r.gid) == 16 and r.gid.isdigit() for r in kept.select("gid").distinct().collect())
        dates = kept.select("sync_date").distinct().count()
        assert len(list((out / t).rglob("*.parquet"))) <= dates + 8


def test_task_id_with_a_line_break_is_malformed(spark):
    row = "select '1234567890123456\\n' gid, now() modified_at, now() synced_at, now() completed_at, now() created_at"
    assert spark.sql(row).select(I.task_reject_reason()).first()[0] == "gid_malformed"


def test_roster_ingest(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    kept = J.roster_ingest_job(spark, folder, str(tmp_path / "roster"))
    bad = spark.read.parquet(str(tmp_path / "roster" / "quarantine"))
    assert kept.count() + bad.count() == scan_table(spark, folder, "staff_roster").count()


def test_loads_may_arrive_late_again_and_in_any_order(spark, data_dir, tmp_path):
    df = scan_table(spark, os.path.join(data_dir, "sf0.001"), "deal_tasks")
    src = df.select(F.lit("deal_tasks").alias("source_table"), *M.COMMON)
    state = str(tmp_path / "state")
    part = F.xxhash64("synced_at") % 3
    want = Counter(map(tuple, current_state(src, keys=M.KEYS).select("source_table", *M.COMMON).collect()))
    # Each call sees more of the loads, among them old ones of months merged before.
    M.merge_loads(spark, src.where(part == 0), state)
    M.merge_loads(spark, src.where(part >= 0), state)
    M.compact_state(spark, state)
    assert Counter(map(tuple, M.merge_loads(spark, src, state).collect())) == want
    # A stop before the batches were recorded: the same rows are merged again.
    again = src.withColumn("synced_at", F.col("synced_at") + F.expr("interval 0 second"))
    assert Counter(map(tuple, M.merge_loads(spark, again, str(tmp_path / "other")).collect())) == want
    folders = len(M._state_folders(spark, state))
    assert Counter(map(tuple, M.merge_loads(spark, src, state).collect())) == want
    assert len(M._state_folders(spark, state)) == folders


def test_a_second_load_in_a_merged_month_counts(spark, tmp_path):
    def load(gid, stage, at):
        values = [f"'{gid}'", "'t'", "'a'", f"'{stage}'", "false", "null", "null", f"'{at}'", f"'{at}'"]
        return spark.sql("select 'deal_tasks' source_table, " + ", ".join(
            f"cast({v} as {t.simpleString()}) {n}" for v, (n, t) in zip(values, COMMON_TASK_COLUMNS)
        ))

    state, first = str(tmp_path / "state"), load("1", "Paused", "2026-07-01 10:00:00")
    M.merge_loads(spark, first, state)
    both = first.unionAll(load("1", "Done", "2026-07-02 10:00:00")).unionAll(load("2", "Paused", "2026-07-02 10:00:00"))
    merged = M.merge_loads(spark, both, state).collect()
    assert {(r.gid, r.section_name) for r in merged} == {("1", "Done"), ("2", "Paused")}


def test_two_runs_on_one_day_are_both_kept(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = {t: scan_table(spark, folder, t) for t in ("fulfillment_tasks", "installation_tasks", "qa_tasks", "deal_tasks")}
    roster, out = scan_table(spark, folder, "staff_roster"), str(tmp_path / "history")
    H.run_scorecard_history(spark, tables, roster, out, [T(2025, 9, 1, 3)])
    rows = H.run_scorecard_history(spark, tables, roster, out, [T(2025, 9, 1, 15)]).collect()
    assert {r.as_of for r in rows} == {T(2025, 9, 1, 3), T(2025, 9, 1, 15)}


def test_history_rerun_replaces_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = {t: scan_table(spark, folder, t) for t in ("fulfillment_tasks", "installation_tasks", "qa_tasks", "deal_tasks")}
    roster = scan_table(spark, folder, "staff_roster")
    dates = [T(2025, 6, 1, 3), T(2025, 9, 1, 3)]
    out = str(tmp_path / "history")
    first = H.run_scorecard_history(spark, tables, roster, out, dates).collect()
    rerun = H.run_scorecard_history(spark, tables, roster, out, dates[:1], rerun=True).collect()
    assert sorted(first) == sorted(rerun)
    assert len({(r.report, r.as_of) for r in first}) == len(first) == 8


def _as_json_value(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def test_json_export_round_trips_the_scorecards(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = J.scorecard_json_export_job(spark, folder, str(tmp_path / "export"))
    payloads = {r.report: json.loads(r.payload) for r in out.collect()}
    cards = {
        "menus": J.menu_scorecard_job(spark, folder),
        "installations": J.installation_scorecard_job(spark, folder),
        "qa": J.qa_scorecard_job(spark, folder),
        "deals": J.deal_scorecard_job(spark, folder),
    }
    for report, df in cards.items():
        rows = df.collect()
        if not rows:
            assert report not in payloads
            continue
        want = {k: _as_json_value(v) for k, v in rows[0].asDict().items()}
        assert list(payloads[report]) == df.columns
        assert payloads[report] == want
    lines = spark.read.text(str(tmp_path / "export" / "json")).count()
    assert lines == len(payloads)


def test_history_payload_equals_scorecard_as_of_that_date(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    as_of = T(2025, 9, 1, 3)
    tables = {t: scan_table(spark, folder, t) for t in ("fulfillment_tasks", "installation_tasks", "qa_tasks", "deal_tasks")}
    roster = scan_table(spark, folder, "staff_roster")
    hist = H.run_scorecard_history(spark, tables, roster, str(tmp_path / "h"), [as_of]).collect()
    got = {r.report: json.loads(r.payload) for r in hist}
    cut = {t: df.where(F.col("synced_at") <= F.lit("2025-09-01 03:00:00").cast("timestamp_ntz")) for t, df in tables.items()}
    qa = S.qa_scorecard(cut["qa_tasks"], roster, 2025, as_of).first().asDict()
    assert got["qa"] == {k: _as_json_value(v) for k, v in qa.items()}
    assert all(r.as_of == as_of for r in hist)
