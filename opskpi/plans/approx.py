"""Approximate aggregates for very large task tables.

* Distinct tasks per month: HyperLogLog++ sketches (``approx_count_distinct``)
  merged per group, with a 1% relative standard deviation.
* Cycle-time quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  whose rank error is at most ``n / accuracy``.
* Heavy assignees: counts per assignee combine map-side into one small row
  per assignee, so the exact count is as cheap as a sketch here and the
  share threshold is applied to exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.plans import scorecards as S
from opskpi.plans.analytics import assignee_monthly_output, cycle_hours, with_share
from opskpi.operators.tally import tally

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_tasks_monthly(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Estimated distinct finished tasks per workflow and month, over the
    same sets and months as the scorecards' monthly throughput."""
    frames = []
    for name in ("installations", "qa", "deals"):
        wf = S.WORKFLOWS[name]
        prefilter, parts = S.task_parts(wf, year, period=False, extra=False)
        months = [p for p in parts if p.kind == "month"]
        est = tally(tables[wf.table].where(prefilter), months, "gid", approx_rsd=APPROX_RSD)
        frames.append(
            est.select(F.lit(name).alias("workflow"), F.col("kd").alias("month"), F.col("total").cast("double").alias("approx_tasks"))
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def approx_cycle_time_quantiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact task count and approximate median and 90th percentile of the
    creation-to-completion hours of each workflow, all months together."""
    return cycle_hours(tables).groupBy("workflow").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    ).select("workflow", "tasks", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))


def heavy_assignees(tables: dict[str, DataFrame], threshold: float = 0.05) -> DataFrame:
    """Assignees holding at least ``threshold`` of a workflow's finished
    tasks (null assignee excluded)."""
    per = (
        assignee_monthly_output(tables)
        .where(F.col("assignee").isNotNull())
        .groupBy("workflow", "assignee")
        .agg(F.sum("finished_tasks").cast("long").alias("approx_tasks"))
    )
    shared = with_share(per, "workflow", "approx_tasks", "_share")
    return shared.where(F.col("_share") >= F.lit(threshold)).select("workflow", "assignee", "approx_tasks")
