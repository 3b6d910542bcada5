"""Work and the people who do it: even handovers of orphaned tasks, and output
by time since hire."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.functions import local_date
from opskpi.operators.ordering import counted, sorted_rows
from opskpi.operators.roster import ACTIVE, NOT_MANAGER, REPORT_TEAMS, person, team_scope
from opskpi.plans.analytics import SCORECARD_WORKFLOWS, clean_name, current_tasks, finished_rows, open_rows, union_all

#: Team and role rule of the staff that may take over tasks, by workflow.
STAFF = [*REPORT_TEAMS, ("installations", "Product Launch", NOT_MANAGER)]
#: Neighbouring tasks that are dealt out together when matched with people.
STRIP = 64


def eligible_staff(roster: DataFrame) -> DataFrame:
    """``workflow, person``: active staff of each workflow's team, once each."""
    return union_all(
        [
            roster.where(team_scope(team, rule) & (F.col("status") == ACTIVE))
            .select(F.lit(workflow).alias("workflow"), person().alias("person"))
            .distinct()
            for workflow, team, rule in STAFF
        ]
    )


def shares(loads: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many waiting tasks each person takes so that loads end up even.

    ``loads(workflow, person, load)`` and ``waiting(workflow, tasks)`` give
    ``workflow, person, first, last``: the person takes the tasks with these
    numbers (from 0, both included). The lowest loads are filled up to a common
    level; what is left goes to one person each, so whoever gets a task ends at
    most one above the smallest load. People without a share are left out.

    The windows run over the staff of a workflow, not over tasks."""
    by_load = Window.partitionBy("workflow").orderBy("load", "person")
    ranked = loads.join(waiting, "workflow").select(
        "*",
        F.row_number().over(by_load).alias("n"),
        F.sum("load").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("held"),
    )
    # The first n people take part if the tasks suffice to lift them to the n-th load.
    able = ranked.withColumn("able", F.col("n") * F.col("load") - F.col("held") <= F.col("tasks"))
    whole = Window.partitionBy("workflow")
    people = F.max(F.when(F.col("able"), F.col("n"))).over(whole)
    total = F.max(F.when(F.col("able"), F.col("held"))).over(whole) + F.col("tasks")
    level = F.expr("total div people") + F.when(F.col("n") <= F.col("total") % F.col("people"), 1).otherwise(0)
    taken = able.select("*", people.alias("people"), total.alias("total")).where("able").withColumn("takes", level - F.col("load"))
    last = F.sum("takes").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1
    return taken.where("takes > 0").withColumn("last", last).select(
        "workflow", "person", (F.col("last") - F.col("takes") + 1).alias("first"), "last"
    )


def open_task_reassignment(tables: dict[str, DataFrame], roster: DataFrame) -> DataFrame:
    """A new owner for every open task that nobody or only former staff holds:
    ``workflow, gid, old_assignee, new_assignee``.

    Assignees who aren't on the roster keep their tasks. Loads count the open
    tasks a person keeps; new owners are active staff of the workflow's team, and
    NULL if it has none. Tasks are numbered by a distributed sort and matched with
    each person's range of numbers, so neither the tasks of a workflow nor those
    of a person are ever gathered in one place."""
    open_tasks = union_all(
        [
            open_rows(current_tasks(tables, w, "assigne_name"), w).select(
                F.lit(w).alias("workflow"), "gid", clean_name("assigne_name").alias("assignee")
            )
            for w in SCORECARD_WORKFLOWS
        ]
    )
    active = F.max(F.coalesce(F.col("status") == ACTIVE, F.lit(False)))
    known = roster.groupBy(person().alias("assignee")).agg(active.alias("_active"))
    held = open_tasks.join(known, "assignee", "left")
    orphaned = F.col("assignee").isNull() | F.coalesce(~F.col("_active"), F.lit(False))
    kept = held.where(~orphaned).groupBy("workflow", F.col("assignee").alias("person")).agg(F.count("gid").alias("load"))
    numbered = counted(
        sorted_rows(held.where(orphaned).select("workflow", "gid", "assignee"), [F.col("workflow"), F.col("gid")]), "_no"
    )
    waiting = numbered.groupBy("workflow").agg(F.count("gid").alias("tasks"), F.min("_no").alias("_start"))
    loads = eligible_staff(roster).join(kept, ["workflow", "person"], "left").fillna(0, ["load"])
    # Each range is cut into strips, so that tasks find their owner by an equi-join.
    ranges = shares(loads, waiting.drop("_start")).join(waiting, "workflow").select(
        "workflow", "person", (F.col("first") + F.col("_start")).alias("first"), (F.col("last") + F.col("_start")).alias("last")
    )
    strips = ranges.withColumn("_strip", F.explode(F.expr(f"sequence(first div {STRIP}, last div {STRIP})")))
    tasks = numbered.withColumn("_strip", F.expr(f"_no div {STRIP}")).alias("t")
    o = strips.alias("o")
    owner = (
        (F.col("t.workflow") == F.col("o.workflow"))
        & (F.col("t._strip") == F.col("o._strip"))
        & F.col("t._no").between(F.col("o.first"), F.col("o.last"))
    )
    return tasks.join(o, owner, "left").select(
        "t.workflow", "t.gid", F.col("t.assignee").alias("old_assignee"), F.col("o.person").alias("new_assignee")
    )


def output_by_tenure(
    tables: dict[str, DataFrame], roster: DataFrame, first: dt.date, last: dt.date, days: int = 30
) -> DataFrame:
    """Finished tasks per person by time since hire: ``team, period, people,
    finished_tasks, tasks_per_person``.

    Period k of a stint covers its days ``k * days`` to ``(k + 1) * days - 1``. It
    counts if it lies wholly within the stint and between ``first`` and ``last``.
    A stint is a person, team and start date; it runs until the latest end date of
    its rows, or still if one is open. A day in two stints of a person counts in
    both. Tasks are counted by person and day before they meet the stints."""
    open_end = F.max(F.col("end_date").isNull())
    stints = (
        roster.where(F.col("start_date").isNotNull())
        .groupBy(person().alias("person"), "team", "start_date")
        .agg(F.when(~open_end, F.max("end_date")).alias("end"))
    )
    lo, hi = F.lit(first), F.least(F.coalesce("end", F.lit(last)), F.lit(last))
    # First period that begins in the span, and the first one that isn't over at its end.
    begin = F.greatest(F.lit(0), F.ceil(F.datediff(lo, "start_date") / days)).cast("int")
    stop = F.floor((F.datediff(hi, "start_date") + 1) / days).cast("int")
    stints = stints.select("person", "team", "start_date", begin.alias("begin"), stop.alias("stop")).where("begin < stop")
    periods = stints.select("team", F.explode(F.expr("sequence(begin, stop - 1)")).alias("period"))
    people = periods.groupBy("team", "period").agg(F.count(F.lit(1)).alias("people"))
    done = union_all(
        [
            finished_rows(current_tasks(tables, w, "assigne_name", "completed_at"), w).select(
                clean_name("assigne_name").alias("person"), local_date("completed_at").alias("day")
            )
            for w in SCORECARD_WORKFLOWS
        ]
    )
    per_day = done.where(F.col("person").isNotNull()).groupBy("person", "day").agg(F.count(F.lit(1)).alias("tasks"))
    period = F.floor(F.datediff("day", "start_date") / days).cast("int")
    finished = (
        per_day.join(stints, "person")
        .withColumn("period", period)
        .where((F.col("period") >= F.col("begin")) & (F.col("period") < F.col("stop")))
        .groupBy(F.col("team").alias("_team"), F.col("period").alias("_period"))
        .agg(F.sum("tasks").alias("finished_tasks"))
    )
    same = F.col("team").eqNullSafe(F.col("_team")) & (F.col("period") == F.col("_period"))
    total = F.coalesce("finished_tasks", F.lit(0))
    return people.join(finished, same, "left").select(
        "team", "period", "people", total.alias("finished_tasks"), (total / F.col("people")).alias("tasks_per_person")
    )
