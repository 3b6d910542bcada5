"""Next-month throughput forecast per workflow.

History: finished tasks per local completion month, each task counted once in
its current state, from the workflow's first month to the last complete one
before ``as_of``; a month without finished tasks counts as 0.

``forecast`` is an exponentially weighted mean of all months: each counts
``DECAY`` times as much as the next one. Beside it, ``trend_forecast`` is a
least-squares line over all months (Spark's ``regr_slope`` aggregates), floored
at zero. On held-out months the weighted mean was the more accurate, so it leads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.functions import local_date, month_start, ts_literal
from opskpi.plans.analytics import FINISHED_STAGE, TABLE_OF_WORKFLOW, current_of, stage, union_all


DECAY = 0.7


def monthly_finished(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for wf in ("menus", "installations", "qa", "deals"):
        cur = current_of(tables[TABLE_OF_WORKFLOW[wf]], "completed_at")
        done = cur.where((stage() == FINISHED_STAGE[wf]) & F.col("completed_at").isNotNull())
        frames.append(
            done.groupBy(F.lit(wf).alias("workflow"), month_start(local_date("completed_at")).alias("month")).agg(
                F.count("gid").alias("total")
            )
        )
    return union_all(frames)


def last_load(tables: dict[str, DataFrame]) -> dt.datetime | None:
    """Load time of the newest rows (UTC): how far the tables are known."""
    newest = union_all([df.agg(F.max("synced_at").alias("at")) for df in tables.values()])
    return newest.agg(F.max("at")).first()[0]


def throughput_forecast(tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """One row per workflow with a complete month: the forecast for the month
    of ``as_of`` (UTC; by default that of the newest load). Completions dated
    in or after that month are ignored."""
    as_of = as_of or last_load(tables) or dt.datetime(1970, 1, 1)
    month = month_start(local_date(ts_literal(as_of)))
    done = monthly_finished(tables).where(F.col("month") < month)
    first = done.groupBy("workflow").agg(F.min("month").alias("first"))
    months = first.select(
        "workflow", F.explode(F.sequence("first", F.add_months(month, -1), F.expr("interval 1 month"))).alias("month")
    )
    series = months.join(done, ["workflow", "month"], "left").select(
        "workflow",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.months_between("month", month).cast("int").alias("x"),
    )
    weight = F.pow(F.lit(DECAY), -F.col("x"))
    mean = F.sum(weight * F.col("total")) / F.sum(weight)
    fit = series.groupBy("workflow").agg(
        mean.alias("forecast"),
        F.greatest(F.coalesce(F.regr_intercept("total", "x"), mean), F.lit(0.0)).alias("trend_forecast"),
        F.max(F.when(F.col("x") == -1, F.col("total"))).cast("long").alias("last_total"),
        F.count(F.lit(1)).alias("history_months"),
    )
    return fit.select("workflow", month.alias("month"), "forecast", "trend_forecast", "last_total", "history_months")
