"""How likely an installation is to fall through, learned from past ones.

The model is a table of counts: installed and lost tasks by country and kind of
task, both as they stood in the first row of a task, by country, and overall. An
estimate is the lost share of the narrowest group, pulled towards the wider one as
if ``WEIGHT`` tasks of that had been seen too. A group without history thus has
the estimate of the wider group, and with no history at all everyone gets a half.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import norm_key, ts_literal
from opskpi.plans.analytics import current_of, stage
from opskpi.plans.clients import title_parts
from opskpi.plans.turnaround import Periods

LOST = ["denied", "cancelled"]
WON = "installed"
WEIGHT = 20.0
GROUP = ["country", "kind"]


def risk_tasks(rows: DataFrame) -> DataFrame:
    """``gid, created_at, country, kind, lost`` of every installation; ``lost`` is
    NULL while it is open. Missing countries and kinds are empty text."""
    # The first row shows what was known when the task was created.
    first = F.min(F.struct("modified_at", "synced_at", "country", "task_name")).alias("first")
    known = rows.groupBy("gid").agg(first).select(
        "gid",
        F.coalesce(norm_key("first.country"), F.lit("")).alias("country"),
        F.coalesce(F.lower(title_parts(F.col("first.task_name"))[0]), F.lit("")).alias("kind"),
    )
    ended = F.when(stage().isin(LOST), 1).when(stage() == WON, 0).alias("lost")
    return current_of(rows, "created_at").select("gid", "created_at", ended).join(known, "gid")


def fit_loss_risk(tasks: DataFrame) -> DataFrame:
    """``country, kind, tasks, lost``: counts of ended tasks; NULL stands for all
    kinds, and for all countries."""
    ended = tasks.where(F.col("lost").isNotNull())
    return ended.rollup(*GROUP).agg(F.count("gid").alias("tasks"), F.sum("lost").alias("lost"))


def _pulled(share: Column, tasks: str, lost: str) -> Column:
    return (F.coalesce(lost, F.lit(0)) + WEIGHT * share) / (F.coalesce(tasks, F.lit(0)) + WEIGHT)


def with_risk(tasks: DataFrame, model: DataFrame) -> DataFrame:
    """``tasks`` plus ``loss_probability``."""
    total = model.where("country IS NULL").first()
    share = F.lit((total.lost + 0.5) / (total.tasks + 1) if total else 0.5)
    wide = model.where("country IS NOT NULL AND kind IS NULL").select("country", F.col("tasks").alias("_n1"), F.col("lost").alias("_l1"))
    narrow = model.where("kind IS NOT NULL").select(*GROUP, F.col("tasks").alias("_n2"), F.col("lost").alias("_l2"))
    found = tasks.join(wide, "country", "left").join(narrow, GROUP, "left")
    estimate = _pulled(_pulled(share, "_n1", "_l1"), "_n2", "_l2")
    return found.select(*tasks.columns, estimate.alias("loss_probability"))


def errors(estimates: DataFrame) -> DataFrame:
    """For the test tasks: their number, lost share, mean estimate and mean
    squared error."""
    missed = F.col("lost") - F.col("loss_probability")
    return estimates.where("split = 'test'").agg(
        F.count("gid").alias("tasks"),
        F.avg("lost").alias("lost_share"),
        F.avg("loss_probability").alias("mean_estimate"),
        F.avg(missed * missed).alias("squared_error"),
    )


def installation_loss_risk(spark: SparkSession, rows: DataFrame, model_dir: str, periods: Periods = Periods()) -> DataFrame:
    """Learn from what was loaded before the cut-off, save the model and its
    errors in ``model_dir``, and estimate: ``gid, split, loss_probability`` for open
    tasks and for ended ones of the test period."""
    cut_off = ts_literal(periods.cut_off)
    fit_loss_risk(risk_tasks(rows.where(F.col("synced_at") < cut_off))).write.parquet(os.path.join(model_dir, "model"))
    created = F.col("created_at")
    split = F.when(F.col("lost").isNull(), "open").when((created >= cut_off) & (created < ts_literal(periods.test_end)), "test")
    asked = risk_tasks(rows).withColumn("split", split).where(F.col("split").isNotNull())
    estimates = with_risk(asked, spark.read.parquet(os.path.join(model_dir, "model")))
    errors(estimates).write.parquet(os.path.join(model_dir, "errors"))
    return estimates.select("gid", "split", "loss_probability")
