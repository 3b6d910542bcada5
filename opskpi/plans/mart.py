"""The table behind the dashboards: one clean row per task.

A new version is written beside the old one and checked. Only then it is named as
published, and readers take the newest published version. A failed check or a
stopped run leaves readers with the old table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import hours_between, local_date
from opskpi.operators.roster import latest_team_by_person
from opskpi.plans.analytics import FINISHED_STAGE, SCORECARD_WORKFLOWS, TABLE_OF_WORKFLOW, clean_name, current_tasks, is_open, stage, union_all
from opskpi.plans.clients import title_parts
from opskpi.sources.storage import complete_children, unique_name

KEYS = ["workflow", "gid"]


def task_mart(tables: dict[str, DataFrame], roster: DataFrame) -> DataFrame:
    """``workflow, gid, kind, client, assignee, team, stage, state, created_on,
    completed_on, cycle_hours`` of every task, from its current row."""
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        kind, client = title_parts(F.col("task_name"))
        hours = hours_between("created_at", "completed_at")
        state = F.when(stage() == FINISHED_STAGE[wf], "finished").when(is_open(wf), "open").otherwise("closed")
        frames.append(
            current_tasks(tables, wf, "task_name", "assigne_name", "created_at", "completed_at").select(
                F.lit(wf).alias("workflow"),
                "gid",
                kind.alias("kind"),
                client.alias("client"),
                clean_name("assigne_name").alias("assignee"),
                stage().alias("stage"),
                state.alias("state"),
                local_date("created_at").alias("created_on"),
                local_date("completed_at").alias("completed_on"),
                F.when(hours >= 0, hours).alias("cycle_hours"),
            )
        )
    teams = latest_team_by_person(roster).withColumnRenamed("person", "assignee")
    columns = ["kind", "client", "assignee", "team", "stage", "state", "created_on", "completed_on", "cycle_hours"]
    return union_all(frames).join(teams, "assignee", "left").select(*KEYS, *columns)


def misplaced_tasks(mart: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Tasks that don't appear exactly once in ``mart``, or only there."""
    there = union_all([tables[TABLE_OF_WORKFLOW[wf]].select(F.lit(wf).alias("workflow"), "gid").distinct() for wf in SCORECARD_WORKFLOWS])
    sides = mart.select(*KEYS, F.lit(1).alias("rows"), F.lit(0).alias("tasks")).unionAll(
        there.select(*KEYS, F.lit(0).alias("rows"), F.lit(1).alias("tasks"))
    )
    return sides.groupBy(*KEYS).agg(F.sum("rows").alias("rows"), F.sum("tasks").alias("tasks")).where("rows <> 1 OR tasks <> 1")


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame | None:
    """The newest published version, or None before the first one."""
    published = complete_children(spark, os.path.join(mart_dir, "published"))
    return spark.read.parquet(os.path.join(mart_dir, "versions", published[-1])) if published else None


def publish_mart(spark: SparkSession, mart: DataFrame, tables: dict[str, DataFrame], mart_dir: str) -> DataFrame:
    """Write ``mart`` as a new version at ``mart_dir``, check it against the task
    tables, and put it in place of the old one. Raises ``ValueError`` if a task
    is missing or doubled."""
    name = unique_name("mart")
    path = os.path.join(mart_dir, "versions", name)
    mart.write.parquet(path)
    wrong = misplaced_tasks(spark.read.parquet(path), tables).limit(5).collect()
    if wrong:
        raise ValueError(f"tasks that don't appear exactly once, such as {wrong}")
    spark.createDataFrame([(name,)], "version string").write.parquet(os.path.join(mart_dir, "published", name))
    return read_mart(spark, mart_dir)
