"""Turnaround estimates for open tasks, learned from finished ones.

The model is a table of quantiles of creation-to-completion hours by workflow and
kind of task (the part of the title before `` - ``), both known when a task is
created. A kind with few finished tasks takes the figures of its workflow.

A fifth of the tasks is kept out of the quantiles and used to correct them: per
workflow, each estimate is multiplied by that quantile of true hours over estimated
hours, so that half and nine tenths of them lie below. Tasks created in the last
months before the cut-off are left out: of those, only the quick ones are known.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import hours_between, ts_literal
from opskpi.operators.quantiles import exact_quantiles
from opskpi.plans.analytics import FINISHED_STAGE, SCORECARD_WORKFLOWS, current_tasks, is_open, stage, union_all
from opskpi.plans.clients import title_parts

LEVELS = {"likely_hours": 0.5, "safe_hours": 0.9}
#: Finished tasks that a kind needs for figures of its own.
LEAST = 200
#: Smallest estimate, a second.
SHORTEST = 1 / 3600


@dataclass(frozen=True)
class Periods:
    """When tasks are learned from and tested (UTC)."""

    cut_off: dt.datetime = dt.datetime(2026, 4, 1, 5)
    test_end: dt.datetime = dt.datetime(2026, 7, 1, 5)
    #: Before the cut-off, time in which nearly all tasks get finished.
    settling: dt.timedelta = dt.timedelta(days=90)


def dated_tasks(tables: dict[str, DataFrame]) -> DataFrame:
    """``workflow, gid, kind, created_at, completed_at, open, hours`` of every
    task with a creation time; ``hours`` only for finished ones."""
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        finished = (stage() == FINISHED_STAGE[wf]) & (F.col("completed_at") >= F.col("created_at"))
        frames.append(
            current_tasks(tables, wf, "task_name", "created_at", "completed_at").where(F.col("created_at").isNotNull()).select(
                F.lit(wf).alias("workflow"),
                "gid",
                F.coalesce(title_parts(F.col("task_name"))[0], F.lit("")).alias("kind"),
                "created_at",
                "completed_at",
                is_open(wf).alias("open"),
                F.when(finished, hours_between("created_at", "completed_at")).alias("hours"),
            )
        )
    return union_all(frames)


def _kept_out() -> Column:
    return F.crc32(F.col("gid").cast("binary")) % 5 == 0


def fit_turnaround(tasks: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """``workflow, kind, likely_hours, safe_hours``; kind NULL stands for all
    kinds without a row."""
    known = tasks.where(
        F.col("hours").isNotNull()
        & (F.col("completed_at") < ts_literal(periods.cut_off))
        & (F.col("created_at") < ts_literal(periods.cut_off - periods.settling))
    )
    fitted = known.where(~_kept_out())
    by_kind = exact_quantiles(fitted, ["workflow", "kind"], "hours", LEVELS, {"tasks": F.count}).where(F.col("tasks") >= LEAST)
    overall = exact_quantiles(fitted, ["workflow"], "hours", LEVELS, {"tasks": F.count}).withColumn("kind", F.lit(None).cast("string"))
    raw = by_kind.unionByName(overall).drop("tasks").checkpoint()
    held = estimated(known.where(_kept_out()), raw)
    factors = None
    for name, level in LEVELS.items():
        ratio = held.select("workflow", "gid", (F.col("hours") / F.greatest(F.col(name), F.lit(SHORTEST))).alias("ratio"))
        one = exact_quantiles(ratio, ["workflow"], "ratio", {f"_{name}": level})
        factors = one if factors is None else factors.join(one, "workflow", "full")
    # One factor for each workflow and level.
    model = raw.join(F.broadcast(factors), "workflow", "left")
    right = {n: F.greatest(F.col(n) * F.coalesce(f"_{n}", F.lit(1.0)), F.lit(SHORTEST)) for n in LEVELS}
    return model.select(
        "workflow", "kind", right["likely_hours"].alias("likely_hours"), F.greatest(*right.values()).alias("safe_hours")
    )


def estimated(tasks: DataFrame, model: DataFrame) -> DataFrame:
    """``tasks`` plus the model's hours for their workflow and kind."""
    own = model.where(F.col("kind").isNotNull())
    overall = model.where(F.col("kind").isNull()).select("workflow", *[F.col(n).alias(f"_{n}") for n in LEVELS])
    found = tasks.join(own, ["workflow", "kind"], "left").join(overall, "workflow", "left")
    return found.select(*tasks.columns, *[F.coalesce(n, f"_{n}").alias(n) for n in LEVELS])


def coverage(estimates: DataFrame) -> DataFrame:
    """Share of finished test tasks within each estimate, per workflow."""
    within = [F.avg((F.col("hours") <= F.col(n)).cast("int")).alias(f"within_{n}") for n in LEVELS]
    return estimates.where("split = 'test'").groupBy("workflow").agg(F.count("gid").alias("tasks"), *within)


def turnaround_estimates(spark: SparkSession, tables: dict[str, DataFrame], model_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Learn, save the model in ``model_dir`` with its coverage report, and
    estimate: ``workflow, gid, split, likely_hours, safe_hours`` for open tasks and
    for finished ones of the test period."""
    tasks = dated_tasks(tables)
    fit_turnaround(tasks, periods).write.parquet(os.path.join(model_dir, "model"))
    created = F.col("created_at")
    tested = F.col("hours").isNotNull() & (created >= ts_literal(periods.cut_off)) & (created < ts_literal(periods.test_end))
    split = F.when(F.col("open"), "open").when(tested, "test")
    asked = tasks.withColumn("split", split).where(F.col("split").isNotNull())
    estimates = estimated(asked, spark.read.parquet(os.path.join(model_dir, "model")))
    coverage(estimates).write.parquet(os.path.join(model_dir, "coverage"))
    return estimates.select("workflow", "gid", "split", *LEVELS)
