"""Staff roster measures: managers, headcount, exits and summaries.

The roster is a small hand-kept sheet (about a thousand rows that do not grow
with task volume). Every measure a scorecard needs is one conditional
aggregate, so a whole scorecard reads the roster once and reduces it to one
row before it meets the task side.

All comparisons are raw and case-sensitive, as stored, except the exit
words, which match in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPARTMENT = "Operations"
ACTIVE = "Activo"
# Words in the status of the two exit kinds (in any letter case).
VOLUNTARY_WORD = "voluntario"
DISMISSAL_WORD = "despido"

# Role rules of the reports: everyone but plain managers, or system specialists only.
NOT_MANAGER = "not_manager"
SYSTEM_SPECIALIST = "system_specialist"


def role_rule(rule: str) -> Column:
    role = F.col("role")
    if rule == NOT_MANAGER:
        return role != "Manager"
    if rule == SYSTEM_SPECIALIST:
        return role == "System Specialist"
    raise ValueError(f"unknown role rule {rule!r}")


def is_manager() -> Column:
    """Role contains ``Manager`` case-sensitively (``Assistant Manager`` too)."""
    return F.col("role").contains("Manager")


def has_word(status: Column, word: str) -> Column:
    """``status`` contains ``word``, in any letter case."""
    return F.lower(status).contains(word.lower())


EXIT_MEASURES = ("active", "non_active", "voluntary", "dismissal")


def exit_measures(
    scope: Column, voluntary: str = VOLUNTARY_WORD, dismissal: str = DISMISSAL_WORD
) -> dict[str, Column]:
    """Unaliased ``active, non_active, voluntary, dismissal`` counts within
    ``scope``. NULL statuses count in none; a status naming both exit words
    counts in both."""
    status = F.col("status")
    exited = scope & (status != ACTIVE)
    return {
        "active": F.count_if(scope & (status == ACTIVE)),
        "non_active": F.count_if(exited),
        "voluntary": F.count_if(exited & has_word(status, voluntary)),
        "dismissal": F.count_if(exited & has_word(status, dismissal)),
    }


def exit_counts(scope: Column, voluntary: str = VOLUNTARY_WORD, dismissal: str = DISMISSAL_WORD) -> list[Column]:
    return [c.alias(n) for n, c in exit_measures(scope, voluntary, dismissal).items()]


def team_scope(team: str, rule: str) -> Column:
    return (F.col("department") == DEPARTMENT) & (F.col("team") == team) & role_rule(rule)


def roster_measures(
    roster: DataFrame, manager_team: str, staff_team: str, rule: str, voluntary: str = VOLUNTARY_WORD, dismissal: str = DISMISSAL_WORD
) -> DataFrame:
    """One row: ``manager`` (smallest name of an Operations manager of
    ``manager_team``, departed ones included; NULL if none) and the exit
    counts of ``staff_team`` under ``rule``. Always exactly one row."""
    mgr = (F.col("department") == DEPARTMENT) & (F.col("team") == manager_team) & is_manager()
    return roster.agg(
        F.min(F.when(mgr, F.col("name"))).alias("manager"),
        *exit_counts(team_scope(staff_team, rule), voluntary, dismissal),
    )


def roster_rows(
    roster: DataFrame, manager_team: str, staff_team: str, rule: str, voluntary: str = VOLUNTARY_WORD, dismissal: str = DISMISSAL_WORD
) -> DataFrame:
    """The measures of :func:`roster_measures` as tally rows
    (``kind, kd, ks, total``): ``manager`` carries the name in ``ks``, the
    counts are keyless kinds. Lets a scorecard combine its task tally and
    its roster side with a union and one aggregate instead of a join."""
    one = roster_measures(roster, manager_team, staff_team, rule, voluntary, dismissal)
    rows = [F.struct(F.lit("manager").alias("kind"), F.lit(None).cast("date").alias("kd"), F.col("manager").alias("ks"), F.lit(0).cast("long").alias("total"))]
    rows += [
        F.struct(F.lit(f"r_{m}").alias("kind"), F.lit(None).cast("date").alias("kd"), F.lit(None).cast("string").alias("ks"), F.col(m).cast("long").alias("total"))
        for m in EXIT_MEASURES
    ]
    return one.select(F.inline(F.array(*rows)))


def team_managers(roster: DataFrame) -> DataFrame:
    """Roster rows of Operations managers, whatever their status."""
    return roster.where((F.col("department") == DEPARTMENT) & is_manager()).select(
        F.col("name").alias("manager_name"), "team", "department", "role"
    )


# Team and role rule of each scorecard's staff counts.
REPORT_TEAMS = [
    ("menus", "Fulfillment", NOT_MANAGER),
    ("qa", "Quality Assurance", NOT_MANAGER),
    ("deals", "Business Operation", SYSTEM_SPECIALIST),
]


def _per_report(roster: DataFrame) -> DataFrame:
    """One conditional aggregate for the three reports, unpivoted."""
    aggs = [
        c.alias(f"{report}__{name}")
        for report, team, rule in REPORT_TEAMS
        for name, c in exit_measures(team_scope(team, rule)).items()
    ]
    wide = roster.agg(*aggs)
    rows = [
        F.struct(F.lit(report).alias("report"), *[F.col(f"{report}__{m}").alias(m) for m in EXIT_MEASURES])
        for report, _, _ in REPORT_TEAMS
    ]
    return wide.select(F.inline(F.array(*rows)))


def team_headcount(roster: DataFrame) -> DataFrame:
    """Active staff of each scorecard's team under its role rule."""
    return _per_report(roster).select("report", F.col("active").alias("total_team"))


def team_attrition(roster: DataFrame) -> DataFrame:
    """Voluntary exits and dismissals of each scorecard's team."""
    return _per_report(roster).select(
        "report",
        (F.col("voluntary") + F.col("dismissal")).alias("total_rotation"),
        "voluntary",
        "dismissal",
    )


def product_launch_roster_summary(roster: DataFrame) -> DataFrame:
    """Active, non-active, voluntary and dismissed Product Launch staff."""
    return roster.agg(*exit_counts(team_scope("Product Launch", NOT_MANAGER)))


def roster_summary_by_team(roster: DataFrame) -> DataFrame:
    """Headcount and exits of every Operations team, managers excluded."""
    scoped = roster.where((F.col("department") == DEPARTMENT) & role_rule(NOT_MANAGER))
    return scoped.groupBy("team").agg(*exit_counts(F.lit(True))).withColumn(
        "exits", F.col("voluntary") + F.col("dismissal")
    )


# Stint history --------------------------------------------------------------


def person() -> Column:
    """A person is the roster name trimmed of ASCII spaces (case and accents
    matter)."""
    return F.trim(F.col("name"))


def _months_between(first: Column, last: Column) -> Column:
    """Months from ``first`` to ``last`` (first days), empty when reversed."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def covered_months(first_month: Column, last_month: Column, span_first: Column, span_last: Column) -> Column:
    """Months of ``[first_month, last_month]`` clipped to the span."""
    return _months_between(F.greatest(first_month, span_first), F.least(last_month, span_last))


def monthly_headcount(roster: DataFrame, span_first, span_last) -> DataFrame:
    """Distinct people per Operations team employed at each month end.

    A stint covers month m when it starts on or before m's last day and has
    not ended before that day. Each stint expands only into the months it
    covers (at most the span), so there is no roster-by-calendar pairing."""
    lo, hi = F.lit(span_first), F.lit(span_last)
    end = F.col("end_date")
    # Last covered month: the end month if the stint ends on its last day.
    last_cov = F.when(end.isNull(), hi).when(end == F.last_day(end), F.trunc(end, "month")).otherwise(
        F.add_months(F.trunc(end, "month"), -1)
    )
    stints = roster.where((F.col("department") == DEPARTMENT) & F.col("team").isNotNull() & F.col("start_date").isNotNull())
    months = stints.select(
        person().alias("person"),
        "team",
        F.explode(covered_months(F.trunc("start_date", "month"), last_cov, lo, hi)).alias("month"),
    )
    return months.groupBy("month", "team").agg(F.count_distinct("person").alias("headcount"))


def monthly_attrition(roster: DataFrame, span_first, span_last) -> DataFrame:
    """Exits (split into voluntary and dismissals) per team and month, with
    the exit rate over the people employed when the month opened."""
    lo, hi = F.lit(span_first), F.lit(span_last)
    scoped = roster.where((F.col("department") == DEPARTMENT) & F.col("team").isNotNull())
    status = F.col("status")
    exits = (
        scoped.where(F.col("end_date").isNotNull() & status.isNotNull() & (status != ACTIVE))
        .select(
            person().alias("person"),
            "team",
            F.trunc("end_date", "month").alias("month"),
            has_word(status, VOLUNTARY_WORD).alias("vol"),
            has_word(status, DISMISSAL_WORD).alias("dis"),
        )
        .where((F.col("month") >= lo) & (F.col("month") <= hi))
        .groupBy("month", "team")
        .agg(
            F.count_distinct("person").alias("exits"),
            F.count_distinct(F.when(F.col("vol"), F.col("person"))).alias("voluntary"),
            F.count_distinct(F.when(F.col("dis"), F.col("person"))).alias("dismissal"),
        )
    )
    end = F.col("end_date")
    # Open at the first day of m: started before it, not ended before it.
    first_open = F.add_months(F.trunc("start_date", "month"), 1)
    last_open = F.when(end.isNull(), hi).otherwise(F.trunc(end, "month"))
    opening = (
        scoped.where(F.col("start_date").isNotNull())
        .select(person().alias("person"), "team", F.explode(covered_months(first_open, last_open, lo, hi)).alias("month"))
        .groupBy("month", "team")
        .agg(F.count_distinct("person").alias("opening"))
    )
    both = opening.join(exits, ["month", "team"], "full_outer")
    out = both.select(
        "month",
        "team",
        F.coalesce("opening", F.lit(0)).alias("opening"),
        F.coalesce("exits", F.lit(0)).alias("exits"),
        F.coalesce("voluntary", F.lit(0)).alias("voluntary"),
        F.coalesce("dismissal", F.lit(0)).alias("dismissal"),
    )
    return out.withColumn("exit_rate", F.when(F.col("opening") > 0, F.col("exits") / F.col("opening"))).where(
        (F.col("opening") > 0) | (F.col("exits") > 0)
    )


def _days(c: str) -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rehired_staff(roster: DataFrame) -> DataFrame:
    """People with two or more distinct stint start dates, and their latest
    stint's team and status."""
    latest = F.coalesce(-_days("start_date"), F.lit(2**31))
    per = roster.groupBy(person().alias("name")).agg(
        F.count_distinct("start_date").alias("stints"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.min(F.struct(latest.alias("d"), F.col("team").isNull().alias("n"), F.col("team").alias("v"))).alias("t"),
        F.min(F.struct(latest.alias("d"), F.col("status").isNull().alias("n"), F.col("status").alias("v"))).alias("s"),
    )
    return per.where(F.col("stints") >= 2).select(
        "name", "stints", "first_start", "last_start", F.col("t.v").alias("last_team"), F.col("s.v").alias("last_status")
    )


def latest_team_by_person(roster: DataFrame) -> DataFrame:
    """``person, team``: the team of each person's latest stint (greatest
    start date, ties to the smallest team). One row per roster person, so
    its size is bounded by the roster, not by task volume."""
    latest = F.coalesce(-_days("start_date"), F.lit(2**31))
    return roster.groupBy(person().alias("person")).agg(
        F.min(F.struct(latest.alias("d"), F.col("team").isNull().alias("n"), F.col("team").alias("v"))).alias("t")
    ).select("person", F.col("t.v").alias("team"))
