"""Workflow analytics on the current state of each task.

Unlike the scorecards, which count snapshots as stored, these reports first
reduce every task to its current row (see :mod:`opskpi.operators.snapshots`)
and compare stages and text in normal form (trimmed of ASCII spaces, any
letter case), so each task counts once in its latest stage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.functions import ascii_trim, local_date, month_start, norm_key, to_micros
from opskpi.operators.quantiles import exact_quantiles
from opskpi.operators.snapshots import ORDER_COLUMNS, TIE_BREAK, current_state, latest_first_key

# Normalised stage that marks a task of each workflow as finished.
FINISHED_STAGE = {
    "menus": "done",
    "installations": "installed",
    "qa": "approved",
    "deals": "done",
    "churn": "churned",
}
# Normalised stages after which a task no longer waits for work.
CLOSED_STAGES = {
    "menus": ["done"],
    "installations": ["installed", "denied", "cancelled"],
    "qa": ["approved", "rejected", "archived"],
    "deals": ["done", "archived", "lost"],
}
WORKFLOW_OF_TABLE = {
    "fulfillment_tasks": "menus",
    "installation_tasks": "installations",
    "qa_tasks": "qa",
    "deal_tasks": "deals",
    "churned_tasks": "churn",
}
TABLE_OF_WORKFLOW = {v: k for k, v in WORKFLOW_OF_TABLE.items()}
SCORECARD_WORKFLOWS = ["menus", "installations", "qa", "deals"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage() -> Column:
    return norm_key("section_name")


def clean_name(c: str) -> Column:
    """Trimmed text with empty values turned into NULL (a group of its own)."""
    t = ascii_trim(c)
    return F.when(t != "", t)


def clean_upper(c: str) -> Column:
    t = F.upper(ascii_trim(c))
    return F.when(t != "", t)


def clean_lower(c: str) -> Column:
    t = norm_key(c)
    return F.when(t != "", t)


def finished_rows(current: DataFrame, workflow: str) -> DataFrame:
    """Current rows in the workflow's finished stage with a completion time,
    with the local completion ``month``."""
    return current.where((stage() == FINISHED_STAGE[workflow]) & F.col("completed_at").isNotNull()).withColumn(
        "month", month_start(local_date("completed_at"))
    )


def snapshot_columns(*cols: str) -> list[str]:
    """Columns to read for a current-state query: the ordering and
    tie-break columns plus ``cols``."""
    base = [*ORDER_COLUMNS, *TIE_BREAK]
    return base + [c for c in cols if c not in base]


def current_of(df: DataFrame, *cols: str) -> DataFrame:
    return current_state(df.select(*snapshot_columns(*cols)))


def _current(tables: dict[str, DataFrame], workflow: str, cols: list[str]) -> DataFrame:
    return current_of(tables[TABLE_OF_WORKFLOW[workflow]], *cols)


def current_tasks(tables: dict[str, DataFrame], workflow: str, *cols: str) -> DataFrame:
    """Current row of every task of a workflow, with ``cols``."""
    return _current(tables, workflow, list(cols))


def is_open(workflow: str) -> Column:
    """True for a stage in which a task still waits for work; never NULL."""
    return ~F.coalesce(stage().isin(CLOSED_STAGES[workflow]), F.lit(False))


def open_rows(current: DataFrame, workflow: str) -> DataFrame:
    return current.where(is_open(workflow))


def assignee_monthly_output(tables: dict[str, DataFrame]) -> DataFrame:
    """Finished tasks per workflow, assignee and local completion month."""
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        done = finished_rows(_current(tables, wf, ["assigne_name", "completed_at"]), wf)
        frames.append(
            done.groupBy(F.lit(wf).alias("workflow"), clean_name("assigne_name").alias("assignee"), "month").agg(
                F.count("gid").alias("finished_tasks")
            )
        )
    return union_all(frames)


def assignee_monthly_leaderboard(output: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` assignees per workflow and month with ties kept: rank is
    1 + the assignees of that month with strictly more finished tasks, share
    is of the month's finished tasks with a named assignee."""
    named = output.where(F.col("assignee").isNotNull())
    ranked = with_share_and_rank(named, ["workflow", "month"], "finished_tasks")
    return ranked.where(F.col("rank") <= k).select("workflow", "month", "assignee", "rank", "finished_tasks", "share")


def cycle_hours(tables: dict[str, DataFrame]) -> DataFrame:
    """``workflow, gid, month, assignee, hours`` of every finished task with a
    valid creation time (creation to completion, fractional hours)."""
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        done = finished_rows(_current(tables, wf, ["created_at", "completed_at"]), wf)
        valid = done.where(F.col("created_at").isNotNull() & (F.col("completed_at") >= F.col("created_at")))
        frames.append(
            valid.select(
                F.lit(wf).alias("workflow"),
                "gid",
                "month",
                clean_name("assigne_name").alias("assignee"),
                ((to_micros("completed_at") - to_micros("created_at")) / F.lit(3_600_000_000.0)).alias("hours"),
            )
        )
    return union_all(frames)


def cycle_time_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, exact median and 90th percentile (value at rank
    ceil(p*n)) and maximum of cycle hours per workflow and month.

    The quantiles come from a distributed sort (see
    :mod:`opskpi.operators.quantiles`), so a busy month is never gathered
    into one task."""
    q = exact_quantiles(
        cycle_hours(tables),
        ["workflow", "month"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        {"tasks": F.count, "mean_hours": F.avg, "max_hours": F.max},
    )
    return q.select("workflow", "month", "tasks", "mean_hours", "median_hours", "p90_hours", "max_hours")


def assignee_cycle_time(tables: dict[str, DataFrame]) -> DataFrame:
    """Per workflow and assignee (trimmed; NULL or empty is a group of its
    own): finished tasks, mean, exact median and 90th percentile (value at
    rank ceil(p*n)) of creation-to-completion hours, all months together."""
    q = exact_quantiles(
        cycle_hours(tables),
        ["workflow", "assignee"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        {"tasks": F.count, "mean_hours": F.avg},
    )
    return q.select("workflow", "assignee", "tasks", "mean_hours", "median_hours", "p90_hours")


def current_stage_distribution(tables: dict[str, DataFrame]) -> DataFrame:
    """Tasks per current normalised stage of every task table, with shares."""
    frames = []
    for table in WORKFLOW_OF_TABLE:
        cur = current_of(tables[table])
        counts = cur.groupBy(stage().alias("stage")).agg(F.count("gid").alias("tasks"))
        frames.append(counts.select(F.lit(table).alias("source_table"), "stage", "tasks"))
    return with_share(union_all(frames), "source_table", "tasks")


AGE_BUCKETS = [(7, "0-7"), (30, "8-30"), (90, "31-90"), (365, "91-365")]


def backlog_aging(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Open tasks per workflow by whole days since creation at ``as_of``."""
    frames = []
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    for wf in SCORECARD_WORKFLOWS:
        cur = _current(tables, wf, ["created_at"])
        open_ = cur.where(~F.coalesce(stage().isin(CLOSED_STAGES[wf]), F.lit(False)))
        days = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), as_of_col) / F.lit(86_400_000_000))
        bucket = F.when(F.col("created_at").isNull(), "unknown")
        for limit, name in AGE_BUCKETS:
            bucket = bucket.when(days <= limit, name)
        bucket = bucket.otherwise("over 365")
        frames.append(
            open_.groupBy(F.lit(wf).alias("workflow"), bucket.alias("age_bucket")).agg(
                F.count("gid").alias("open_tasks"), F.min("created_at").alias("oldest_created_at")
            )
        )
    return union_all(frames)


# Reason kinds: (kind, table, stage, reason column).
REASON_KINDS = [
    ("denied", "installation_tasks", "denied", "denied_reason"),
    ("paused", "qa_tasks", "paused", "reason_pause"),
    ("rejected", "qa_tasks", "rejected", "reason_lost"),
    ("churned", "churned_tasks", "churned", "churn_reason"),
]


def reason_ranking(tables: dict[str, DataFrame]) -> DataFrame:
    """Every normalised reason of each kind with tasks, share and rank."""
    frames = []
    for kind, table, st, col in REASON_KINDS:
        cur = current_of(tables[table], col)
        rows = cur.where(stage() == st).select("gid", clean_lower(col).alias("reason")).where(F.col("reason").isNotNull())
        frames.append(rows.groupBy(F.lit(kind).alias("kind"), "reason").agg(F.count("gid").alias("tasks")))
    counts = union_all(frames)
    return with_share_and_rank(counts, "kind", "tasks")


def with_share(counts: DataFrame, group: str | list[str], measure: str, name: str = "share") -> DataFrame:
    """Add ``measure`` divided by its group's total, the total coming from a
    per-group aggregate joined back (no window over the entries)."""
    keys = [group] if isinstance(group, str) else list(group)
    totals = counts.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    return counts.join(totals, keys).select(*counts.columns, (F.col(measure) / F.col("_total")).alias(name))


def with_share_and_rank(counts: DataFrame, group: str | list[str], measure: str) -> DataFrame:
    """Add ``share`` (of the group's total) and ``rank`` (1 + entries of the
    group with a strictly larger measure) without a window over the entries:
    a group may hold any number of free-text values. Totals come from a
    per-group aggregate; ranks from how many entries share each measure
    value, summed over larger values (one row per distinct measure value)."""
    keys = [group] if isinstance(group, str) else list(group)
    totals = counts.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    levels = counts.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_k"))
    above = Window.partitionBy(*keys).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(*keys, measure, (F.coalesce(F.sum("_k").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return (
        counts.join(totals, keys)
        .join(ranks, [*keys, measure])
        .select(*counts.columns, (F.col(measure) / F.col("_total")).alias("share"), "rank")
    )


def installs_by_country_month(installations: DataFrame) -> DataFrame:
    cur = current_of(installations, "country", "completed_at")
    done = finished_rows(cur, "installations")
    counts = done.groupBy(clean_upper("country").alias("country"), "month").agg(F.count("gid").alias("installations"))
    return with_share(counts, "month", "installations", "share_of_month")


def churn_by_reason_month(churned: DataFrame) -> DataFrame:
    cur = current_of(churned, "churn_reason", "monthly_fee", "completed_at")
    done = finished_rows(cur, "churn")
    return done.groupBy("month", clean_lower("churn_reason").alias("reason")).agg(
        F.count("gid").alias("churned"), F.sum("monthly_fee").alias("lost_fee")
    )


def churned_fee_by_country(churned: DataFrame) -> DataFrame:
    cur = current_of(churned, "country", "monthly_fee")
    done = cur.where(stage() == "churned")
    return done.groupBy(clean_upper("country").alias("country")).agg(
        F.count("gid").alias("churned"),
        F.sum("monthly_fee").alias("total_fee"),
        F.avg("monthly_fee").alias("avg_fee"),
        F.count_if(F.col("monthly_fee").isNull()).alias("fee_missing"),
    )


def menu_type_mix_monthly(fulfillment: DataFrame) -> DataFrame:
    cur = current_of(fulfillment, "type_menu", "completed_at")
    done = finished_rows(cur, "menus")
    counts = done.groupBy("month", clean_lower("type_menu").alias("menu_type")).agg(F.count("gid").alias("tasks"))
    return with_share(counts, "month", "tasks")


def denial_rate_by_country_month(installations: DataFrame) -> DataFrame:
    cur = current_of(installations, "country", "created_at")
    rows = cur.where(F.col("created_at").isNotNull())
    counts = rows.groupBy(clean_upper("country").alias("country"), month_start(local_date("created_at")).alias("month")).agg(
        F.count("gid").alias("created"),
        F.count_if(stage() == "installed").alias("installed"),
        F.count_if(stage() == "denied").alias("denied"),
    )
    decided = F.col("installed") + F.col("denied")
    return counts.withColumn("denial_rate", F.when(decided > 0, F.col("denied") / decided))


def qa_approval_rate_by_assignee(qa: DataFrame) -> DataFrame:
    cur = current_of(qa, "assigne_name")
    decided = cur.where(stage().isin("approved", "rejected"))
    counts = decided.groupBy(clean_name("assigne_name").alias("assignee")).agg(
        F.count_if(stage() == "approved").alias("approved"), F.count_if(stage() == "rejected").alias("rejected")
    )
    return counts.withColumn("approval_rate", F.col("approved") / (F.col("approved") + F.col("rejected")))


def deal_conversion_by_month(deals: DataFrame) -> DataFrame:
    cur = current_of(deals, "created_at")
    rows = cur.where(F.col("created_at").isNotNull())
    counts = rows.groupBy(month_start(local_date("created_at")).alias("month")).agg(
        F.count("gid").alias("created"),
        F.count_if(stage() == "done").alias("done"),
        F.count_if(stage().isin("lost", "archived")).alias("lost"),
    )
    return counts.select(
        "month",
        "created",
        "done",
        "lost",
        (F.col("created") - F.col("done") - F.col("lost")).alias("still_open"),
        (F.col("done") / F.col("created")).alias("conversion"),
    )


def assignee_open_workload(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        cur = _current(tables, wf, ["assigne_name", "created_at"])
        open_ = cur.where(~F.coalesce(stage().isin(CLOSED_STAGES[wf]), F.lit(False)))
        frames.append(
            open_.groupBy(F.lit(wf).alias("workflow"), clean_name("assigne_name").alias("assignee")).agg(
                F.count("gid").alias("open_tasks"), F.min("created_at").alias("oldest_created_at")
            )
        )
    return union_all(frames)


def workflow_monthly_overview(tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Created, finished and open-at-month-end tasks per workflow and month.

    Open tasks are counted with a difference series: a task adds one from
    its creation month and removes one from its finishing month; a running
    sum over the (small) monthly series then gives the tasks open at each
    month end, without pairing tasks with months."""
    spark = next(iter(tables.values())).sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    frames = []
    for wf in list(FINISHED_STAGE):
        cur = _current(tables, wf, ["created_at", "completed_at"])
        c_month = month_start(local_date("created_at"))
        finished = (stage() == FINISHED_STAGE[wf]) & F.col("completed_at").isNotNull()
        f_month = F.when(finished, month_start(local_date("completed_at")))
        per_task = cur.select(c_month.alias("c"), f_month.alias("f"))
        both = F.col("c").isNotNull() & F.col("f").isNotNull()
        events = per_task.select(
            F.explode(
                F.array(
                    # Created: counted in its month and open from then on.
                    F.struct(F.col("c").alias("month"), F.lit(1).alias("created"), F.lit(0).alias("finished"),
                             F.lit(1).alias("delta")),
                    # Finished: counted in its completion month.
                    F.struct(F.col("f").alias("month"), F.lit(0).alias("created"), F.lit(1).alias("finished"),
                             F.lit(0).alias("delta")),
                    # No longer open once both created and finished.
                    F.struct(F.when(both, F.greatest("c", "f")).alias("month"), F.lit(0).alias("created"),
                             F.lit(0).alias("finished"), F.lit(-1).alias("delta")),
                )
            ).alias("e")
        ).select("e.*").where(F.col("month").isNotNull())
        # Months before the span only feed the running count: their deltas
        # move to the first month of the span, their counts are dropped.
        lo, hi = F.lit(first), F.lit(last)
        before = F.col("month") < lo
        clipped = events.where(F.col("month") <= hi).select(
            F.greatest(F.col("month"), lo).alias("month"),
            F.when(before, 0).otherwise(F.col("created")).alias("created"),
            F.when(before, 0).otherwise(F.col("finished")).alias("finished"),
            "delta",
        )
        monthly = clipped.groupBy("month").agg(
            F.sum("created").alias("created"), F.sum("finished").alias("finished"), F.sum("delta").alias("delta")
        )
        # The running sum spans the calendar of the report (one row per month).
        w = Window.partitionBy(F.lit(wf)).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        frames.append(
            months.join(monthly, "month", "left").select(
                F.lit(wf).alias("workflow"),
                "month",
                F.coalesce("created", F.lit(0)).cast("long").alias("created"),
                F.coalesce("finished", F.lit(0)).cast("long").alias("finished"),
                F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("open_at_end"),
            )
        )
    return union_all(frames)


def team_monthly_output(tables: dict[str, DataFrame], roster: DataFrame) -> DataFrame:
    """Finished tasks per workflow, roster team and local completion month.

    Each task has exactly one current row, so it belongs to exactly one
    assignee: tasks are counted per assignee and month first, and only that
    summary is joined to the per-person team map (one row per roster
    person). The join's inputs are bounded by people and months, not tasks,
    and the planner broadcasts the map only when its measured size allows."""
    from opskpi.operators.roster import latest_team_by_person

    teams = latest_team_by_person(roster)
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        done = finished_rows(_current(tables, wf, ["assigne_name", "completed_at"]), wf)
        per = done.groupBy(ascii_trim("assigne_name").alias("person"), "month").agg(F.count("gid").alias("n"))
        frames.append(per.select(F.lit(wf).alias("workflow"), "person", "month", "n"))
    joined = union_all(frames).join(teams, "person", "left")
    return joined.groupBy("workflow", "team", "month").agg(F.sum("n").cast("long").alias("finished_tasks"))


def restated_monthly_output(tables: dict[str, DataFrame], hour: int = 5) -> DataFrame:
    """How each month's finished tasks changed after they were reported:
    ``workflow, month, reported, restated, added, removed``.

    A month is reported at ``hour`` UTC on the second day of the next one, from
    the rows loaded by then; ``restated`` judges by all rows. Both states of a
    task come from one pass over its rows in load order: every month in which a
    row says that it was finished adds a mark at that month's report, and the mark
    sees the row that was current then. Repeated rows are removed before."""
    frames = []
    for wf in SCORECARD_WORKFLOWS:
        rows = tables[TABLE_OF_WORKFLOW[wf]].select(*snapshot_columns()).distinct()
        done = (stage() == FINISHED_STAGE[wf]) & F.col("completed_at").isNotNull()
        month = F.when(done, month_start(local_date("completed_at")))
        report = F.add_months(month, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(hour))
        none = F.lit(None)
        key = F.struct(latest_first_key().alias("order"), month.alias("month"))
        events = rows.select(
            "gid",
            F.explode(
                F.array(
                    F.struct(F.col("synced_at").alias("at"), F.lit(0).alias("mark"), none.cast("date").alias("month"), key.alias("row")),
                    F.struct(report.alias("at"), F.lit(1).alias("mark"), month.alias("month"), F.when(F.lit(False), key).alias("row")),
                )
            ).alias("e"),
        ).select("gid", "e.*").where((F.col("mark") == 0) | F.col("month").isNotNull())
        task = Window.partitionBy("gid")
        then = F.min("row").over(task.orderBy("at", "mark").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        marks = events.select("gid", "mark", "month", then.alias("then"), F.min("row").over(task).alias("now")).where("mark = 1")
        same = lambda state: F.coalesce(F.col(f"{state}.month") == F.col("month"), F.lit(False))
        per_task = marks.select("gid", "month", same("then").alias("reported"), same("now").alias("restated")).distinct()
        counts = per_task.groupBy(F.lit(wf).alias("workflow"), "month").agg(
            F.count_if("reported").alias("reported"),
            F.count_if("restated").alias("restated"),
            F.count_if(F.col("restated") & ~F.col("reported")).alias("added"),
            F.count_if(F.col("reported") & ~F.col("restated")).alias("removed"),
        )
        frames.append(counts.where("reported > 0 OR restated > 0"))
    return union_all(frames)


def unrostered_assignees(tables: dict[str, DataFrame], roster: DataFrame) -> DataFrame:
    """Assignees of each task table whose trimmed name is not a trimmed
    roster name (byte for byte), with their rows and distinct tasks."""
    names = roster.select(ascii_trim("name").alias("assignee")).distinct()
    frames = []
    for table in WORKFLOW_OF_TABLE:
        per = (
            tables[table]
            .select("gid", clean_name("assigne_name").alias("assignee"))
            .where(F.col("assignee").isNotNull())
            .groupBy("assignee")
            .agg(F.count(F.lit(1)).alias("task_rows"), F.count_distinct("gid").alias("tasks"))
        )
        frames.append(per.join(names, "assignee", "left_anti").select(F.lit(table).alias("task_table"), "assignee", "task_rows", "tasks"))
    return union_all(frames)
