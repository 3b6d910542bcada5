"""The four team scorecards and the KPIs they are made of.

Each workflow is described by a :class:`Workflow` rule set: which rows form
its base and how they are dated, which rows count as finished work, how the
assignee and the other ranked keys are cleaned, and how the roster side is
scoped. The rules differ in many small ways between workflows on purpose
(raw vs trimmed stages, rows vs distinct tasks, blank assignees allowed or
not); they are spelled out per workflow below rather than harmonised.

Plan shape of a scorecard: one scan of the task table with the year filter on
the raw timestamp columns (pushed into Parquet), one :func:`tally` pass that
counts every KPI group, a one-row roster aggregate turned into the same
``(kind, key, total)`` rows, and one global aggregate over their union that
picks every winner and total. There is no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.functions import (
    ascii_trim,
    dashed_label,
    LOCAL_OFFSET_HOURS,
    in_year,
    local_date,
    local_today,
    month_label,
    month_start,
    non_blank,
    since_year,
    spaced_label,
    week_start,
)
from opskpi.operators import roster as R
from opskpi.operators.calendar import deal_event
from opskpi.operators.tally import (
    Part,
    groups_of,
    min_key,
    round2_ratio,
    tally,
    total_of,
    win_date,
    win_key,
    win_total,
    winner,
)

# Installation stages that form the backlog, compared as stored.
INSTALLATION_BACKLOG_STAGES = [
    "Pending Shipment",
    "Shipped (DEN)",
    "Pending",
    "Arrived",
    "First Contact",
    "15-30 Days",
    "Programada",
    "Momias",
]
DEAL_IN_PROGRESS_STAGES = ["Unassigned", "Loading Page", "In Progress"]
QA_TOTAL_STAGES = [("approved", "Approved"), ("in_progress", "In Progress"), ("paused", "Paused"), ("rejected", "Rejected")]

PEAK_COLUMNS = ["top_month_name", "top_month_total", "top_week_name", "top_week_total", "top_day_name", "top_day_total"]


@dataclass(frozen=True)
class Facts:
    """Task-side inputs of one workflow's KPIs for one year."""

    prefilter: Column  # pushable superset of every part's rows
    event: Column  # timestamp that dates a base row
    in_base: Column  # row belongs to the dated base
    finished: Column  # row counts as finished work (peaks, averages)
    parts: list[Part]  # extra KPI groups beyond peaks and period


@dataclass(frozen=True)
class Workflow:
    name: str
    table: str
    count_rows: bool  # rows (True) or distinct gid (False)
    label: Callable[[Column], Column]  # day and week label style
    manager_team: str
    staff_team: str
    role_rule: str
    facts: Callable[[int, int], Facts]


def _buckets(event: Column, offset: int) -> tuple[Column, Column, Column]:
    day = local_date(event, offset)
    return day, week_start(day), month_start(day)


def task_parts(
    wf: Workflow, year: int, peaks: bool = True, period: bool = True, extra: bool = True, offset: int = LOCAL_OFFSET_HOURS
) -> tuple[Column, list[Part]]:
    """Prefilter and KPI parts of a workflow: peaks (month, week, day and the
    keyless ``all``), the base's months for the period, and its own parts."""
    f = wf.facts(year, offset)
    day, week, month = _buckets(f.event, offset)
    parts: list[Part] = []
    if peaks:
        parts += [
            Part("month", f.in_base & f.finished, month),
            Part("week", f.in_base & f.finished, week),
            Part("day", f.in_base & f.finished, day),
            Part("all", f.in_base & f.finished),
        ]
    if period:
        parts.append(Part("period", f.in_base, month))
    if extra:
        parts += f.parts
    return f.prefilter, parts


def tally_workflow(tasks: DataFrame, wf: Workflow, year: int, **which: bool) -> DataFrame:
    prefilter, parts = task_parts(wf, year, **which)
    return tally(tasks.where(prefilter), parts, None if wf.count_rows else "gid")


# ---------------------------------------------------------------- workflows


def _menu_facts(year: int, offset: int) -> Facts:
    done_at = F.col("completed_at")
    in_base = done_at.isNotNull() & since_year(done_at, year, offset)
    done = F.col("section_name") == "Done"
    kind = F.col("type_menu")
    return Facts(
        prefilter=in_base,
        event=done_at,
        in_base=in_base,
        finished=done & (kind == "New Menu"),
        parts=[
            Part("updates", in_base & done & (kind == "Update")),
            Part(
                "person",
                in_base & done & kind.isin("New Menu", "Update") & F.col("assigne_name").isNotNull(),
                F.col("assigne_name"),
            ),
        ],
    )


def _installation_facts(year: int, offset: int) -> Facts:
    done_at = F.col("completed_at")
    in_base = done_at.isNotNull() & since_year(done_at, year, offset)
    installed = (ascii_trim("section_name") == "Installed") & (F.col("completed") == F.lit(True))
    raw = F.col("section_name")
    denied = (raw == "Denied") & F.col("created_at").isNotNull() & since_year("created_at", year, offset)
    backlog = raw.isin(INSTALLATION_BACKLOG_STAGES)
    return Facts(
        prefilter=in_base | denied | backlog,
        event=done_at,
        in_base=in_base,
        finished=installed,
        parts=[
            Part("person", in_base & installed & F.col("assigne_name").isNotNull(), ascii_trim("assigne_name")),
            Part("country", in_base & installed & F.col("country").isNotNull(), ascii_trim("country")),
            Part("denied", denied),
            Part("reason", denied & F.col("denied_reason").isNotNull(), F.col("denied_reason")),
            Part("backlog", backlog),
        ],
    )


def _qa_event_in_year(year: int, offset: int) -> Column:
    """Local date of ``created_at``, else ``completed_at``, inside ``year``;
    written as two pushable range tests instead of one on a coalesce."""
    created = F.col("created_at")
    return (created.isNotNull() & in_year(created, year, offset)) | (
        created.isNull() & in_year("completed_at", year, offset)
    )


def _qa_facts(year: int, offset: int) -> Facts:
    in_base = _qa_event_in_year(year, offset)
    stage = ascii_trim("section_name")
    return Facts(
        prefilter=in_base,
        event=F.coalesce(F.col("created_at"), F.col("completed_at")),
        in_base=in_base,
        finished=stage == "Approved",
        parts=[Part(kind, in_base & (stage == value)) for kind, value in QA_TOTAL_STAGES]
        + [
            Part("person", in_base & (stage == "Approved") & non_blank("assigne_name"), ascii_trim("assigne_name")),
            Part("pause", in_base & (stage == "Paused") & non_blank("reason_pause"), ascii_trim("reason_pause")),
            Part("lost", in_base & (stage == "Rejected") & non_blank("reason_lost"), ascii_trim("reason_lost")),
        ],
    )


def _deal_facts(year: int, offset: int) -> Facts:
    done, open_, event = deal_event(year, offset)
    in_base = done | open_
    stage = ascii_trim("section_name")
    return Facts(
        prefilter=in_base,
        event=event,
        in_base=in_base,
        finished=stage == "Done",
        parts=[
            Part("done", in_base & (stage == "Done")),
            Part("in_progress", in_base & stage.isin(DEAL_IN_PROGRESS_STAGES)),
            Part("paused", in_base & (stage == "Paused")),
            Part("person", in_base & (stage == "Done") & non_blank("assigne_name"), ascii_trim("assigne_name")),
        ],
    )


MENUS = Workflow("menus", "fulfillment_tasks", True, dashed_label, "Fulfillment", "Fulfillment", R.NOT_MANAGER, _menu_facts)
INSTALLATIONS = Workflow(
    "installations", "installation_tasks", False, dashed_label, "Google Integration", "Product Launch", R.NOT_MANAGER, _installation_facts
)
QA = Workflow("qa", "qa_tasks", False, spaced_label, "Quality Assurance", "Quality Assurance", R.NOT_MANAGER, _qa_facts)
DEALS = Workflow("deals", "deal_tasks", False, spaced_label, "Business Operation", "Business Operation", R.SYSTEM_SPECIALIST, _deal_facts)

WORKFLOWS = {wf.name: wf for wf in (MENUS, INSTALLATIONS, QA, DEALS)}


# ------------------------------------------------------------- components


def _date_key(kind: str) -> Column:
    return win_date(kind)


def _peak_columns(wf: Workflow) -> list[Column]:
    return [
        month_label(_date_key("month")).alias("top_month_name"),
        win_total("month").alias("top_month_total"),
        wf.label(_date_key("week")).alias("top_week_name"),
        win_total("week").alias("top_week_total"),
        wf.label(_date_key("day")).alias("top_day_name"),
        win_total("day").alias("top_day_total"),
    ]


def _average() -> Column:
    """Finished work per active month: for row counts this is the mean of
    the monthly counts; for distinct tasks a task in two months counts once."""
    return round2_ratio(F.col("t_all"), F.col("n_month")).alias("monthly_average")


def peaks(tasks: DataFrame, wf: Workflow, year: int = 2025) -> DataFrame:
    """Busiest month, week and day of finished work (and, for menus and
    installations, the average per active month). No row when nothing
    finished."""
    summary = tally_workflow(tasks, wf, year, period=False, extra=False).agg(
        winner("month"), winner("week"), winner("day"), total_of("all"), groups_of("month")
    )
    cols = ([_average()] if wf.name in ("menus", "installations") else []) + _peak_columns(wf)
    return summary.where(F.col("w_month").isNotNull()).select(*cols)


def _top(tasks: DataFrame, wf: Workflow, year: int, kind: str, key_name: str, total_name: str) -> DataFrame:
    prefilter, parts = task_parts(wf, year, peaks=False, period=False)
    parts = [p for p in parts if p.kind == kind]
    summary = tally(tasks.where(prefilter), parts, None if wf.count_rows else "gid").agg(winner(kind))
    return summary.where(F.col(f"w_{kind}").isNotNull()).select(
        win_key(kind).alias(key_name), win_total(kind).alias(total_name)
    )


def top_assignee(tasks: DataFrame, wf: Workflow, year: int = 2025) -> DataFrame:
    """Person with the most finished work of the workflow (0 or 1 row)."""
    return _top(tasks, wf, year, "person", "top_person_name", "top_person_total")


def top_installation_country(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _top(tasks, INSTALLATIONS, year, "country", "top_country", "top_country_total")


def top_denied_reason(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _top(tasks, INSTALLATIONS, year, "reason", "common_denied_reason", "total_reason_count")


def top_pause_reason(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _top(tasks, QA, year, "pause", "common_paused_reason", "total_reason_paused")


def top_rejection_reason(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _top(tasks, QA, year, "lost", "common_rejected_reason", "total_reason_rejected")


def _totals(tasks: DataFrame, wf: Workflow, year: int, kinds: list[tuple[str, str]]) -> DataFrame:
    prefilter, parts = task_parts(wf, year, peaks=False, period=False)
    wanted = {k for k, _ in kinds}
    parts = [p for p in parts if p.kind in wanted]
    summary = tally(tasks.where(prefilter), parts, None if wf.count_rows else "gid").agg(*[total_of(k) for k, _ in kinds])
    return summary.select(*[F.col(f"t_{k}").alias(name) for k, name in kinds])


def menu_type_totals(tasks: DataFrame, year: int = 2025) -> DataFrame:
    """Finished new menus and updates since ``year`` (rows, raw values)."""
    prefilter, parts = task_parts(MENUS, year, period=False)
    parts = [p for p in parts if p.kind in ("all", "updates")]
    summary = tally(tasks.where(prefilter), parts, None).agg(total_of("all"), total_of("updates"))
    return summary.select(F.col("t_all").alias("total_new_menus"), F.col("t_updates").alias("total_updated_menus"))


def installation_stage_totals(tasks: DataFrame, year: int = 2025) -> DataFrame:
    prefilter, parts = task_parts(INSTALLATIONS, year, period=False, extra=False)
    parts = [p for p in parts if p.kind == "all"]
    return tally(tasks.where(prefilter), parts, "gid").agg(total_of("all")).select(F.col("t_all").alias("total_installed"))


def installation_backlog(tasks: DataFrame) -> DataFrame:
    """Distinct installations in one of the eight open stages, undated."""
    return _totals(tasks, INSTALLATIONS, 2025, [("backlog", "total_in_progress")])


def installation_denied_total(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _totals(tasks, INSTALLATIONS, year, [("denied", "total_denied")])


def qa_stage_totals(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _totals(tasks, QA, year, [(k, f"total_{k}") for k, _ in QA_TOTAL_STAGES])


def deal_stage_totals(tasks: DataFrame, year: int = 2025) -> DataFrame:
    return _totals(tasks, DEALS, year, [("done", "total_done"), ("in_progress", "total_in_progress"), ("paused", "total_paused")])


def _period(as_of: dt.datetime | None, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """``Jan 2025 - 31 Jul 2026``: first month of the base to local today;
    NULL on an empty base."""
    first = F.col("m_period")
    return F.concat(month_label(first), F.lit(" - "), spaced_label(local_today(as_of, offset))).alias("period")


def scorecard_period(tables: dict[str, DataFrame], year: int = 2025, as_of: dt.datetime | None = None) -> DataFrame:
    """Reporting period label of each workflow's scorecard."""
    out = None
    for name, wf in WORKFLOWS.items():
        prefilter, parts = task_parts(wf, year, peaks=False, extra=False)
        one = tally(tables[wf.table].where(prefilter), parts, None).agg(min_key("period")).select(
            F.lit(name).alias("workflow"), _period(as_of)
        )
        out = one if out is None else out.unionByName(one)
    return out


def workflow_throughput(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Finished work per month, week and day of each workflow, counted as
    its scorecard counts it (rows for menus, distinct tasks otherwise)."""
    out = None
    for name, wf in WORKFLOWS.items():
        one = tally_workflow(tables[wf.table], wf, year, period=False, extra=False).where(
            F.col("kind") != "all"
        ).select(
            F.lit(name).alias("workflow"),
            F.col("kind").alias("grain"),
            F.col("kd").alias("bucket_start"),
            F.col("total"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# ------------------------------------------------------------- scorecards


@dataclass(frozen=True)
class Office:
    """What differs between the offices that read the scorecards: hours from
    UTC, and the words that mark voluntary exits and dismissals."""

    offset: int = LOCAL_OFFSET_HOURS
    voluntary: str = R.VOLUNTARY_WORD
    dismissal: str = R.DISMISSAL_WORD


HOME = Office()


def _scorecard_summary(tasks: DataFrame, roster: DataFrame, wf: Workflow, year: int, office: Office) -> DataFrame:
    """One row with every winner and total of the task side and the roster
    side. Both sides are reduced to ``(kind, kd, ks, total)`` rows, unioned
    and picked in one global aggregate, so no join is needed."""
    prefilter, parts = task_parts(wf, year, offset=office.offset)
    kinds = {p.kind for p in parts}
    keyed = [k for k in ("month", "week", "day", "person", "country", "reason", "pause", "lost") if k in kinds]
    keyless = [k for k in ("all", "updates", "denied", "backlog", "done", "in_progress", "paused", "approved", "rejected") if k in kinds]
    tallied = tally(tasks.where(prefilter), parts, None if wf.count_rows else "gid")
    people = R.roster_rows(roster, wf.manager_team, wf.staff_team, wf.role_rule, office.voluntary, office.dismissal)
    summary = tallied.unionByName(people).agg(
        *[winner(k) for k in keyed],
        *[total_of(k) for k in keyless],
        groups_of("month"),
        min_key("period"),
        F.min(F.when(F.col("kind") == "manager", F.col("ks"))).alias("manager"),
        *[total_of(f"r_{m}") for m in R.EXIT_MEASURES],
    )
    return summary.select("*", *[F.col(f"t_r_{m}").alias(m) for m in R.EXIT_MEASURES])


def menu_scorecard(
    tasks: DataFrame, roster: DataFrame, year: int = 2025, as_of: dt.datetime | None = None, office: Office = HOME
) -> DataFrame:
    """One-row menu fulfillment scorecard; empty when no new menu was
    finished or nobody qualifies as top person."""
    wf = MENUS
    summary = _scorecard_summary(tasks, roster, wf, year, office)
    return summary.where(F.col("w_month").isNotNull() & F.col("w_person").isNotNull()).select(
        _period(as_of, office.offset),
        F.col("t_all").alias("total_new_menus"),
        F.col("t_updates").alias("total_updated_menus"),
        _average(),
        *_peak_columns(wf),
        win_key("person").alias("top_person_name"),
        win_total("person").alias("top_person_total"),
        (F.col("voluntary") + F.col("dismissal")).alias("total_rotation"),
        "voluntary",
        "dismissal",
        "manager",
        F.col("active").alias("total_team"),
    )


def installation_scorecard(
    tasks: DataFrame, roster: DataFrame, year: int = 2025, as_of: dt.datetime | None = None, office: Office = HOME
) -> DataFrame:
    """One-row installation scorecard; empty when any of its top-1 parts
    (peaks, denial reason, person, country) has no row."""
    wf = INSTALLATIONS
    summary = _scorecard_summary(tasks, roster, wf, year, office)
    required = F.col("w_month").isNotNull() & F.col("w_reason").isNotNull() & F.col("w_person").isNotNull() & F.col("w_country").isNotNull()
    return summary.where(required).select(
        _period(as_of, office.offset),
        F.col("t_all").alias("total_installed"),
        F.col("t_backlog").alias("total_in_progress"),
        _average(),
        *_peak_columns(wf),
        F.col("t_denied").alias("total_denied"),
        win_key("reason").alias("common_denied_reason"),
        win_total("reason").alias("total_reason_count"),
        win_key("person").alias("top_person_name"),
        win_total("person").alias("top_person_total"),
        win_key("country").alias("top_country"),
        win_total("country").alias("top_country_total"),
        F.col("non_active").alias("total_rotation"),
        "voluntary",
        "dismissal",
        F.col("manager").alias("manager_name"),
        F.col("active").alias("total_team"),
    )


def qa_scorecard(
    tasks: DataFrame, roster: DataFrame, year: int = 2025, as_of: dt.datetime | None = None, office: Office = HOME
) -> DataFrame:
    """One-row QA scorecard, also on empty input (missing tops are NULL)."""
    wf = QA
    summary = _scorecard_summary(tasks, roster, wf, year, office)
    return summary.select(
        _period(as_of, office.offset),
        F.col("t_approved").alias("total_approved"),
        F.col("t_in_progress").alias("total_in_progress"),
        F.col("t_paused").alias("total_paused"),
        F.col("t_rejected").alias("total_rejected"),
        *_peak_columns(wf),
        win_key("person").alias("top_person_name"),
        win_total("person").alias("top_person_total"),
        win_key("pause").alias("common_paused_reason"),
        win_total("pause").alias("total_reason_paused"),
        win_key("lost").alias("common_rejected_reason"),
        win_total("lost").alias("total_reason_rejected"),
        (F.col("voluntary") + F.col("dismissal")).alias("total_rotation"),
        "voluntary",
        "dismissal",
        "manager",
        F.col("active").alias("total_team"),
    )


def deal_scorecard(
    tasks: DataFrame, roster: DataFrame, year: int = 2025, as_of: dt.datetime | None = None, office: Office = HOME
) -> DataFrame:
    """One-row deal creation scorecard, also on empty input."""
    wf = DEALS
    summary = _scorecard_summary(tasks, roster, wf, year, office)
    return summary.select(
        _period(as_of, office.offset),
        F.col("t_done").alias("total_done"),
        F.col("t_in_progress").alias("total_in_progress"),
        F.col("t_paused").alias("total_paused"),
        *_peak_columns(wf),
        win_key("person").alias("top_person_name"),
        win_total("person").alias("top_person_total"),
        (F.col("voluntary") + F.col("dismissal")).alias("total_rotation"),
        "voluntary",
        "dismissal",
        "manager",
        F.col("active").alias("total_team"),
    )


SCORECARDS = {
    "menus": menu_scorecard,
    "installations": installation_scorecard,
    "qa": qa_scorecard,
    "deals": deal_scorecard,
}


# ------------------------------------------------------------- breakdowns


def installation_backlog_by_stage(tasks: DataFrame) -> DataFrame:
    """The scorecard's installation backlog per open stage (as stored), with
    rows, distinct tasks and the oldest creation time."""
    return (
        tasks.where(F.col("section_name").isin(INSTALLATION_BACKLOG_STAGES))
        .groupBy(F.col("section_name").alias("stage"))
        .agg(
            F.count_distinct("gid").alias("tasks"),
            F.count(F.lit(1)).alias("rows"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


_YEARLY_MEASURES = {
    "qa": [("approved", "approved"), ("in_progress", "in_progress"), ("paused", "paused"), ("rejected", "rejected")],
    "deals": [("done", "done"), ("in_progress", "in_progress"), ("paused", "paused")],
}


def yearly_stage_totals(qa: DataFrame, deals: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """QA and deal stage totals for several years, one scan per table: the
    parts of every year are tallied together under year-tagged kinds."""
    frames = []
    for wf, df in ((QA, qa), (DEALS, deals)):
        measures = _YEARLY_MEASURES[wf.name]
        wanted = {k for k, _ in measures}
        parts: list[Part] = []
        prefilter = F.lit(False)
        for y in years:
            pre, ps = task_parts(wf, y, peaks=False, period=False)
            prefilter = prefilter | pre
            parts += [Part(f"y{y}_{p.kind}", p.when) for p in ps if p.kind in wanted]
        summary = tally(df.where(prefilter), parts, "gid").agg(*[total_of(f"y{y}_{k}") for y in years for k, _ in measures])
        rows = [
            F.struct(F.lit(wf.name).alias("workflow"), F.lit(y).alias("year"), F.lit(m).alias("measure"), F.col(f"t_y{y}_{k}").alias("tasks"))
            for y in years
            for k, m in measures
        ]
        frames.append(summary.select(F.inline(F.array(*rows))))
    return frames[0].unionByName(frames[1])


def recognized_stage(workflow: str) -> Column:
    """Whether a scorecard rule of the workflow matches the raw stage."""
    raw = F.col("section_name")
    trimmed = ascii_trim("section_name")
    if workflow == "menus":
        return raw == "Done"
    if workflow == "installations":
        return raw.isin(["Denied", *INSTALLATION_BACKLOG_STAGES]) | (trimmed == "Installed")
    if workflow == "qa":
        return trimmed.isin([v for _, v in QA_TOTAL_STAGES])
    if workflow == "deals":
        return raw.isin(["Done", *DEAL_IN_PROGRESS_STAGES, "Paused"])
    raise ValueError(workflow)


def monthly_stage_totals(qa: DataFrame, deals: DataFrame, year: int = 2025) -> DataFrame:
    """The QA and deal stage totals of the scorecards per local month of
    each row's event date (creation, else completion, for QA; completion
    for finished deals and creation for open ones): distinct tasks per
    workflow, month and measure, months with members only. A task in two
    months counts in each."""
    frames = []
    for wf, df in ((QA, qa), (DEALS, deals)):
        wanted = {k for k, _ in _YEARLY_MEASURES[wf.name]}
        f = wf.facts(year, LOCAL_OFFSET_HOURS)
        month = _buckets(f.event, LOCAL_OFFSET_HOURS)[2]
        parts = [Part(p.kind, p.when, month) for p in f.parts if p.kind in wanted]
        counted = tally(df.where(f.prefilter), parts, "gid")
        frames.append(
            counted.select(F.lit(wf.name).alias("workflow"), F.col("kd").alias("month"), F.col("kind").alias("measure"), F.col("total").alias("tasks"))
        )
    return frames[0].unionByName(frames[1])


def rolling_28_day_throughput(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Daily finished work of each workflow (counted as its scorecard counts
    it) and the sum over that day and the 27 days before, for every calendar
    day from the workflow's first to its last day with work (idle days 0).

    The calendar of each workflow comes from expanding its first-to-last
    day range; the window runs over that calendar, one row per day."""
    daily = workflow_throughput(tables, year).where(F.col("grain") == "day").select(
        "workflow", F.col("bucket_start").alias("day"), "total"
    )
    spans = daily.groupBy("workflow").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("workflow", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, ["workflow", "day"], "left").select(
        "workflow", "day", F.coalesce("total", F.lit(0)).cast("long").alias("daily_total")
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("workflow").orderBy(day_number).rangeBetween(-27, 0)
    return filled.withColumn("rolling_28", F.sum("daily_total").over(w).cast("long"))


def week_over_week_change(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Weekly finished work of each workflow against the week before
    (0 when that week had none); ``pct_change`` is NULL when it had none."""
    weekly = workflow_throughput(tables, year).where(F.col("grain") == "week").select(
        "workflow", F.col("bucket_start").alias("week"), "total"
    )
    prev = weekly.select("workflow", F.date_add("week", 7).alias("week"), F.col("total").alias("prev_total"))
    both = weekly.join(prev, ["workflow", "week"], "left").withColumn("prev_total", F.coalesce("prev_total", F.lit(0)).cast("long"))
    change = F.col("total") - F.col("prev_total")
    return both.select(
        "workflow",
        "week",
        "total",
        "prev_total",
        change.alias("change"),
        F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("pct_change"),
    )
