"""Approximate aggregates against their exact counterparts, and a held-out
check of the throughput forecast."""

import math
import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opskpi.plans import analytics as A
from opskpi.plans import approx as AP
from opskpi.plans import forecast as FC
from opskpi.plans import scorecards as S
from opskpi.sources.tables import TASK_TABLES, scan_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return {t: scan_table(spark, folder, t) for t in TASK_TABLES}


def test_approx_distinct_within_five_percent(tables):
    exact = {
        (r.workflow, r.bucket_start): r.total
        for r in S.workflow_throughput(tables).collect()
        if r.grain == "month" and r.workflow != "menus"
    }
    approx = {(r.workflow, r.month): r.approx_tasks for r in AP.approx_distinct_tasks_monthly(tables).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(tables):
    hours = {}
    for r in A.cycle_hours(tables).collect():
        hours.setdefault(r.workflow, []).append(r.hours)
    for r in AP.approx_cycle_time_quantiles(tables).collect():
        values = sorted(hours[r.workflow])
        n = len(values)
        assert r.tasks == n
        for p, got in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            target = math.ceil(p * n)
            lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert lo <= got <= hi


def test_heavy_assignees_bounds(tables):
    out = A.assignee_monthly_output(tables).where(F.col("assignee").isNotNull()).collect()
    totals, per = Counter(), Counter()
    for r in out:
        totals[r.workflow] += r.finished_tasks
        per[(r.workflow, r.assignee)] += r.finished_tasks
    got = {(r.workflow, r.assignee): r.approx_tasks for r in AP.heavy_assignees(tables).collect()}
    for (wf, who), n in per.items():
        share = n / totals[wf]
        if share >= 0.05:
            assert (wf, who) in got
        if (wf, who) in got:
            assert share >= 0.04 and n - 0.01 * totals[wf] <= got[(wf, who)] <= n


def test_forecast_on_held_out_months(spark, data_dir):
    tables = {t: scan_table(spark, os.path.join(data_dir, "sf0.01"), t) for t in TASK_TABLES}
    actual = {(r.workflow, r.month): r.total for r in FC.monthly_finished(tables).collect()}
    errors = []
    # Rolling origin: fit on the months before each cut, score the next month.
    for cut in ("2026-04-01", "2026-05-01", "2026-06-01", "2026-07-01"):
        before = F.lit(cut + " 05:00:00").cast("timestamp_ntz")
        seen = {t: df.where(F.col("completed_at").isNull() | (F.col("completed_at") < before)) for t, df in tables.items()}
        for r in FC.throughput_forecast(seen, dt.datetime.fromisoformat(cut + " 05:00:00")).collect():
            assert str(r.month) == cut
            truth = actual[(r.workflow, r.month)]
            assert r.forecast >= 0 and r.trend_forecast >= 0 and r.history_months >= 3
            errors.append(abs(r.forecast - truth) / truth)
    assert len(errors) == 16
    assert sum(errors) / len(errors) <= 0.15


def test_forecast_uses_complete_months_only(spark, data_dir):
    """A cut within a month, and one task with a date far ahead, change
    nothing; a month without finished tasks counts as zero."""
    tables = {t: scan_table(spark, os.path.join(data_dir, "sf0.001"), t) for t in TASK_TABLES}
    start = {tuple(r) for r in FC.throughput_forecast(tables, dt.datetime(2026, 7, 1, 5)).collect()}
    ahead = F.when(F.col("completed_at") >= F.lit("2026-07-05").cast("timestamp_ntz"), F.lit("2030-02-01").cast("timestamp_ntz"))
    moved = {t: df.withColumn("completed_at", F.coalesce(ahead, "completed_at")) for t, df in tables.items()}
    assert {tuple(r) for r in FC.throughput_forecast(moved, dt.datetime(2026, 7, 5)).collect()} == start
    idle = F.month("completed_at") == 6
    fewer = {t: df.where(~F.coalesce(idle, F.lit(False))) for t, df in tables.items()}
    assert all(r.last_total == 0 for r in FC.throughput_forecast(fewer, dt.datetime(2026, 7, 5)).collect())
