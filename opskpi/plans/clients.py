"""Clients, as named in task titles (``<kind> - <client>``): their way through
the workflows, and tasks that were opened twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions import DEFAULT_AS_OF, local_date, local_ts, month_start, norm_key, to_micros, ts_literal
from opskpi.operators.ordering import filled, neighbour, sorted_rows
from opskpi.operators.snapshots import same_task
from opskpi.plans.analytics import FINISHED_STAGE, TABLE_OF_WORKFLOW, WORKFLOW_OF_TABLE, current_of, stage, union_all

MARK = " - "
DAY_MICROS = 86_400_000_000.0
#: Length of a step in a client's age.
AGE_DAYS = 30


def title_parts(title: Column) -> tuple[Column, Column]:
    """Kind and client: what stands before and after the first `` - ``, trimmed
    and NULL if empty. Without the mark there is no kind and all is the client."""
    at = F.instr(title, MARK)
    kind = F.trim(F.when(at > 0, F.substring(title, F.lit(1), at - 1)))
    client = F.trim(F.when(at > 0, F.substring(title, at + len(MARK), F.length(title))).otherwise(title))
    return F.when(kind != "", kind), F.when(client != "", client)


#: When a client first got through each workflow, in order.
STEPS = {
    "deals": "deal_done_at",
    "menus": "menu_done_at",
    "qa": "qa_approved_at",
    "installations": "installed_at",
    "churn": "churned_at",
}


def _client_tasks(tables: dict[str, DataFrame], workflow: str) -> DataFrame:
    """``client, at`` of every task that names a client; ``at`` is its completion
    if it got through the workflow."""
    current = current_of(tables[TABLE_OF_WORKFLOW[workflow]], "task_name", "completed_at")
    finished = stage() == FINISHED_STAGE[workflow]
    named = current.where(F.col("task_name").contains(MARK)).select(
        title_parts(F.col("task_name"))[1].alias("client"), F.when(finished, F.col("completed_at")).alias("at")
    )
    return named.where(F.col("client").isNotNull())


def client_journey(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per client of any table: its tasks, and the earliest completion
    in each workflow's finished stage. One grouping over all tables, so a client
    with very many tasks is summed up before the shuffle."""
    frames = [_client_tasks(tables, w).select("client", F.lit(w).alias("workflow"), "at") for w in WORKFLOW_OF_TABLE.values()]
    steps = [F.min(F.when(F.col("workflow") == w, F.col("at"))).alias(name) for w, name in STEPS.items()]
    found = union_all(frames).groupBy("client").agg(F.count(F.lit(1)).alias("tasks"), *steps)
    days = (to_micros("installed_at") - to_micros("deal_done_at")) / DAY_MICROS
    return found.withColumn("deal_to_install_days", days)


def client_retention_cohorts(tables: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Of the clients first installed in a month, how many are not yet lost after
    each further 30 days: ``cohort, age, clients, retained, retention``.

    A client is lost when it first churns at or after its start. An age is shown
    once every client of the month can have reached it by ``as_of`` (UTC).
    Clients are counted by month and by the age at which they were lost before
    those few counts are laid out over all ages."""
    starts = _client_tasks(tables, "installations").groupBy("client").agg(F.min("at").alias("start")).where(F.col("start").isNotNull())
    churn = _client_tasks(tables, "churn").join(starts, "client").where(F.col("at") >= F.col("start"))
    clients = starts.join(churn.groupBy("client").agg(F.min("at").alias("lost")), "client", "left")
    steps = lambda start, end: (to_micros(end) - to_micros(start)) / (AGE_DAYS * DAY_MICROS)
    cohort = month_start(local_date("start"))
    counts = clients.groupBy(
        cohort.alias("cohort"), F.when(F.col("lost").isNotNull(), F.greatest(F.ceil(steps("start", "lost")), F.lit(1))).alias("lost_age")
    ).agg(F.count("client").alias("n"))
    month_end = F.add_months("cohort", 1).cast("timestamp_ntz")
    ages = F.floor(steps(month_end, local_ts(ts_literal(as_of)))).cast("int")
    laid_out = counts.withColumn("ages", ages).where("ages >= 1").select("*", F.explode(F.sequence(F.lit(1), "ages")).alias("age"))
    there = F.col("lost_age").isNull() | (F.col("lost_age") > F.col("age"))
    return (
        laid_out.groupBy("cohort", "age")
        .agg(F.sum("n").alias("clients"), F.sum(F.when(there, F.col("n")).otherwise(0)).alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("clients"))
    )


def duplicate_tasks(tables: dict[str, DataFrame], within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Tasks opened again for the same title within a short time of the one
    before: ``source_table, gid, original_gid, days_after``.

    Titles compare trimmed and in any letter case. A chain of such tasks links
    to its first one, however long it gets. Tasks are sorted across the cluster,
    so a title that very many tasks share is spread over many partitions."""
    rows = union_all(
        [
            current_of(df, "task_name", "created_at").where(F.col("created_at").isNotNull()).select(
                F.lit(table).alias("source_table"), norm_key("task_name").alias("title"), "created_at", "gid"
            )
            for table, df in tables.items()
        ]
    )
    keys = ("source_table", "title")
    rows = neighbour(sorted_rows(rows, [F.col(c) for c in (*keys, "created_at", "gid")]), [*keys, "created_at"], "_before")
    gap = to_micros("created_at") - to_micros("_before.created_at")
    again = F.coalesce(same_task("_before", keys) & (gap <= within // dt.timedelta(microseconds=1)), F.lit(False))
    rows = filled(rows.withColumn("_again", again), F.when(~F.col("_again"), F.struct("gid", "created_at")), "_original")
    days = (to_micros("created_at") - to_micros("_original.created_at")) / DAY_MICROS
    return rows.where("_again").select("source_table", "gid", F.col("_original.gid").alias("original_gid"), days.alias("days_after"))
