"""Reference SQL (DuckDB dialect) for the scorecards and their KPIs, over
tables registered under their own names, for year 2025 and the reporting
instant 2026-08-01 03:00 UTC. Used by the tests as an independent statement
of what each query returns.

Dialect notes: ``trim(x, ' ')`` strips only ASCII spaces like Spark's
``trim``; the rounded average is computed in integers as
``(200*n + d) // (2*d) / 100`` to round half away from zero exactly.
"""

_LOCAL = "CAST({ts} - INTERVAL 5 HOUR AS DATE)"


def _local(ts: str) -> str:
    return _LOCAL.format(ts=ts)


# Dated bases of the four workflows, with a local `day` column.
MENU_BASE = f"""SELECT *, {_local('completed_at')} AS day FROM fulfillment_tasks
  WHERE completed_at IS NOT NULL AND {_local('completed_at')} >= DATE '2025-01-01'"""
INSTALLATION_BASE = f"""SELECT *, {_local('completed_at')} AS day FROM installation_tasks
  WHERE completed_at IS NOT NULL AND {_local('completed_at')} >= DATE '2025-01-01'"""
QA_BASE = f"""SELECT *, {_local('COALESCE(created_at, completed_at)')} AS day FROM qa_tasks
  WHERE year({_local('COALESCE(created_at, completed_at)')}) = 2025"""
DEAL_BASE = f"""SELECT *, {_local('completed_at')} AS day FROM deal_tasks
  WHERE section_name = 'Done' AND completed_at IS NOT NULL AND year({_local('completed_at')}) = 2025
  UNION ALL
  SELECT *, {_local('created_at')} AS day FROM deal_tasks
  WHERE section_name IN ('Unassigned', 'Loading Page', 'In Progress', 'Paused')
    AND created_at IS NOT NULL AND year({_local('created_at')}) = 2025"""

# Finished work of each workflow within its base, and how it is counted.
_FINISHED = {
    "menus": (MENU_BASE, "section_name = 'Done' AND type_menu = 'New Menu'", "count(*)", "%d - %b - %Y"),
    "installations": (INSTALLATION_BASE, "trim(section_name, ' ') = 'Installed' AND completed", "count(DISTINCT gid)", "%d - %b - %Y"),
    "qa": (QA_BASE, "trim(section_name, ' ') = 'Approved'", "count(DISTINCT gid)", "%d %b %Y"),
    "deals": (DEAL_BASE, "section_name = 'Done'", "count(DISTINCT gid)", "%d %b %Y"),
}


def _peaks(workflow: str, average: bool) -> str:
    base, finished, measure, fmt = _FINISHED[workflow]
    avg_col = "a.monthly_average, " if average else ""
    avg_from = "a, " if average else ""
    if workflow == "menus":
        avg_expr = "sum(n) AS num, count(*) AS den FROM bm"
    else:
        avg_expr = "count(DISTINCT gid) AS num, count(DISTINCT date_trunc('month', day)) AS den FROM d"
    return f"""WITH b AS ({base}),
d AS (SELECT * FROM b WHERE {finished}),
bm AS (SELECT CAST(date_trunc('month', day) AS DATE) AS k, {measure} AS n FROM d GROUP BY 1),
bw AS (SELECT CAST(date_trunc('week', day) AS DATE) AS k, {measure} AS n FROM d GROUP BY 1),
bd AS (SELECT day AS k, {measure} AS n FROM d GROUP BY 1),
tm AS (SELECT * FROM bm ORDER BY n DESC, k LIMIT 1),
tw AS (SELECT * FROM bw ORDER BY n DESC, k LIMIT 1),
td AS (SELECT * FROM bd ORDER BY n DESC, k LIMIT 1),
r AS (SELECT {avg_expr}),
a AS (SELECT CAST(((200 * num + den) // (2 * den)) / 100.0 AS DECIMAL(23, 2)) AS monthly_average FROM r WHERE den > 0)
SELECT {avg_col}strftime(tm.k, '%b %Y') AS top_month_name, tm.n AS top_month_total,
  strftime(tw.k, '{fmt}') AS top_week_name, tw.n AS top_week_total,
  strftime(td.k, '{fmt}') AS top_day_name, td.n AS top_day_total
FROM {avg_from}tm, tw, td"""


MENU_PEAKS_SQL = _peaks("menus", True)
INSTALLATION_PEAKS_SQL = _peaks("installations", True)
QA_PEAKS_SQL = _peaks("qa", False)
DEAL_PEAKS_SQL = _peaks("deals", False)


def _top(base: str, where: str, key: str, measure: str, key_name: str, total_name: str) -> str:
    return f"""WITH b AS ({base})
SELECT {key} AS {key_name}, {measure} AS {total_name} FROM b WHERE {where}
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


MENU_TOP_ASSIGNEE_SQL = _top(
    MENU_BASE,
    "section_name = 'Done' AND type_menu IN ('New Menu', 'Update') AND assigne_name IS NOT NULL",
    "assigne_name", "count(*)", "top_person_name", "top_person_total",
)
INSTALLATION_TOP_ASSIGNEE_SQL = _top(
    INSTALLATION_BASE,
    "trim(section_name, ' ') = 'Installed' AND completed AND assigne_name IS NOT NULL",
    "trim(assigne_name, ' ')", "count(DISTINCT gid)", "top_person_name", "top_person_total",
)
QA_TOP_ASSIGNEE_SQL = _top(
    QA_BASE,
    "trim(section_name, ' ') = 'Approved' AND trim(assigne_name, ' ') <> ''",
    "trim(assigne_name, ' ')", "count(DISTINCT gid)", "top_person_name", "top_person_total",
)
DEAL_TOP_ASSIGNEE_SQL = _top(
    DEAL_BASE,
    "section_name = 'Done' AND trim(assigne_name, ' ') <> ''",
    "trim(assigne_name, ' ')", "count(DISTINCT gid)", "top_person_name", "top_person_total",
)
TOP_INSTALLATION_COUNTRY_SQL = _top(
    INSTALLATION_BASE,
    "trim(section_name, ' ') = 'Installed' AND completed AND country IS NOT NULL",
    "trim(country, ' ')", "count(DISTINCT gid)", "top_country", "top_country_total",
)
DENIED_BASE = f"""SELECT * FROM installation_tasks WHERE section_name = 'Denied'
  AND created_at IS NOT NULL AND {_local('created_at')} >= DATE '2025-01-01'"""
TOP_DENIED_REASON_SQL = _top(
    DENIED_BASE, "denied_reason IS NOT NULL", "denied_reason", "count(DISTINCT gid)",
    "common_denied_reason", "total_reason_count",
)
TOP_PAUSE_REASON_SQL = _top(
    QA_BASE, "trim(section_name, ' ') = 'Paused' AND trim(reason_pause, ' ') <> ''",
    "trim(reason_pause, ' ')", "count(DISTINCT gid)", "common_paused_reason", "total_reason_paused",
)
TOP_REJECTION_REASON_SQL = _top(
    QA_BASE, "trim(section_name, ' ') = 'Rejected' AND trim(reason_lost, ' ') <> ''",
    "trim(reason_lost, ' ')", "count(DISTINCT gid)", "common_rejected_reason", "total_reason_rejected",
)

MENU_TYPE_TOTALS_SQL = f"""WITH b AS ({MENU_BASE})
SELECT count(*) FILTER (WHERE section_name = 'Done' AND type_menu = 'New Menu') AS total_new_menus,
       count(*) FILTER (WHERE section_name = 'Done' AND type_menu = 'Update') AS total_updated_menus FROM b"""
INSTALLATION_STAGE_TOTALS_SQL = f"""WITH b AS ({INSTALLATION_BASE})
SELECT count(DISTINCT gid) FILTER (WHERE trim(section_name, ' ') = 'Installed' AND completed) AS total_installed FROM b"""
INSTALLATION_BACKLOG_SQL = """SELECT count(DISTINCT gid) AS total_in_progress FROM installation_tasks
WHERE section_name IN ('Pending Shipment', 'Shipped (DEN)', 'Pending', 'Arrived', 'First Contact',
                       '15-30 Days', 'Programada', 'Momias')"""
INSTALLATION_DENIED_TOTAL_SQL = f"""SELECT count(DISTINCT gid) AS total_denied FROM ({DENIED_BASE})"""
QA_STAGE_TOTALS_SQL = f"""WITH b AS ({QA_BASE})
SELECT count(DISTINCT CASE WHEN trim(section_name, ' ') = 'Approved' THEN gid END) AS total_approved,
       count(DISTINCT CASE WHEN trim(section_name, ' ') = 'In Progress' THEN gid END) AS total_in_progress,
       count(DISTINCT CASE WHEN trim(section_name, ' ') = 'Paused' THEN gid END) AS total_paused,
       count(DISTINCT CASE WHEN trim(section_name, ' ') = 'Rejected' THEN gid END) AS total_rejected FROM b"""
DEAL_STAGE_TOTALS_SQL = f"""WITH b AS ({DEAL_BASE})
SELECT count(DISTINCT CASE WHEN section_name = 'Done' THEN gid END) AS total_done,
       count(DISTINCT CASE WHEN section_name IN ('Unassigned', 'Loading Page', 'In Progress') THEN gid END) AS total_in_progress,
       count(DISTINCT CASE WHEN section_name = 'Paused' THEN gid END) AS total_paused FROM b"""

MENU_CALENDAR_SQL = f"""SELECT gid, assigne_name, type_menu, section_name, day,
  CAST(date_trunc('week', day) AS DATE) AS week, CAST(date_trunc('month', day) AS DATE) AS month
FROM ({MENU_BASE})"""
DEAL_TIMELINE_SQL = f"""SELECT gid, trim(assigne_name, ' ') AS assigne_name, trim(section_name, ' ') AS section_name,
  completed, day, CAST(date_trunc('week', day) AS DATE) AS week, CAST(date_trunc('month', day) AS DATE) AS month
FROM ({DEAL_BASE})"""


def _throughput(workflow: str) -> str:
    base, finished, measure, _ = _FINISHED[workflow]
    parts = []
    for grain, expr in (("month", "date_trunc('month', day)"), ("week", "date_trunc('week', day)"), ("day", "day")):
        parts.append(
            f"SELECT '{workflow}' AS workflow, '{grain}' AS grain, CAST({expr} AS DATE) AS bucket_start, "
            f"{measure} AS total FROM ({base}) b WHERE {finished} GROUP BY 3"
        )
    return "\nUNION ALL\n".join(parts)


WORKFLOW_THROUGHPUT_SQL = "\nUNION ALL\n".join(_throughput(w) for w in _FINISHED)

_TODAY = "'31 Jul 2026'"


def _period(workflow: str) -> str:
    base = _FINISHED[workflow][0]
    return (
        f"SELECT '{workflow}' AS workflow, strftime(min(date_trunc('month', day)), '%b %Y') || ' - ' || {_TODAY} AS period "
        f"FROM ({base})"
    )


SCORECARD_PERIOD_SQL = "\nUNION ALL\n".join(_period(w) for w in _FINISHED)

# Roster side ---------------------------------------------------------------

TEAM_MANAGERS_SQL = """SELECT name AS manager_name, team, department, role FROM staff_roster
WHERE department = 'Operations' AND role LIKE '%Manager%'"""


def _staff(team: str, role: str) -> str:
    return f"department = 'Operations' AND team = '{team}' AND {role}"


_MENU_STAFF = _staff("Fulfillment", "role <> 'Manager'")
_QA_STAFF = _staff("Quality Assurance", "role <> 'Manager'")
_DEAL_STAFF = _staff("Business Operation", "role = 'System Specialist'")
_PL_STAFF = _staff("Product Launch", "role <> 'Manager'")

TEAM_HEADCOUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS report, count(*) FILTER (WHERE {s} AND status = 'Activo') AS total_team FROM staff_roster"
    for r, s in (("menus", _MENU_STAFF), ("qa", _QA_STAFF), ("deals", _DEAL_STAFF))
)
TEAM_ATTRITION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r}' AS report, v + d AS total_rotation, v AS voluntary, d AS dismissal FROM (
  SELECT count(*) FILTER (WHERE {s} AND status <> 'Activo' AND status ILIKE '%voluntario%') AS v,
         count(*) FILTER (WHERE {s} AND status <> 'Activo' AND status ILIKE '%despido%') AS d FROM staff_roster)"""
    for r, s in (("menus", _MENU_STAFF), ("qa", _QA_STAFF), ("deals", _DEAL_STAFF))
)
PRODUCT_LAUNCH_ROSTER_SUMMARY_SQL = f"""SELECT
  count(*) FILTER (WHERE {_PL_STAFF} AND status = 'Activo') AS active,
  count(*) FILTER (WHERE {_PL_STAFF} AND status <> 'Activo') AS non_active,
  count(*) FILTER (WHERE {_PL_STAFF} AND status ILIKE '%voluntario%') AS voluntary,
  count(*) FILTER (WHERE {_PL_STAFF} AND status ILIKE '%despido%') AS dismissal FROM staff_roster"""
ROSTER_SUMMARY_BY_TEAM_SQL = """SELECT team,
  count(*) FILTER (WHERE status = 'Activo') AS active,
  count(*) FILTER (WHERE status <> 'Activo') AS non_active,
  count(*) FILTER (WHERE status ILIKE '%voluntario%') AS voluntary,
  count(*) FILTER (WHERE status ILIKE '%despido%') AS dismissal,
  count(*) FILTER (WHERE status ILIKE '%voluntario%') + count(*) FILTER (WHERE status ILIKE '%despido%') AS exits
FROM staff_roster WHERE department = 'Operations' AND role <> 'Manager' GROUP BY team"""


def _manager(team: str) -> str:
    return f"(SELECT min(name) FROM staff_roster WHERE department = 'Operations' AND team = '{team}' AND role LIKE '%Manager%')"


def _exits(staff: str) -> str:
    return f"""(SELECT count(*) FILTER (WHERE {staff} AND status = 'Activo') AS active,
    count(*) FILTER (WHERE {staff} AND status <> 'Activo') AS non_active,
    count(*) FILTER (WHERE {staff} AND status <> 'Activo' AND status ILIKE '%voluntario%') AS voluntary,
    count(*) FILTER (WHERE {staff} AND status <> 'Activo' AND status ILIKE '%despido%') AS dismissal FROM staff_roster)"""


# Scorecards -----------------------------------------------------------------

MENU_SCORECARD_SQL = f"""SELECT p.period, t.total_new_menus, t.total_updated_menus, k.monthly_average,
  k.top_month_name, k.top_month_total, k.top_week_name, k.top_week_total, k.top_day_name, k.top_day_total,
  h.top_person_name, h.top_person_total, r.voluntary + r.dismissal AS total_rotation, r.voluntary, r.dismissal,
  {_manager('Fulfillment')} AS manager, r.active AS total_team
FROM ({MENU_TYPE_TOTALS_SQL}) t, ({MENU_PEAKS_SQL}) k, ({MENU_TOP_ASSIGNEE_SQL}) h, {_exits(_MENU_STAFF)} r,
  ({_period('menus')}) p"""

INSTALLATION_SCORECARD_SQL = f"""SELECT p.period, i.total_installed, g.total_in_progress, k.monthly_average,
  k.top_month_name, k.top_month_total, k.top_week_name, k.top_week_total, k.top_day_name, k.top_day_total,
  dn.total_denied, dr.common_denied_reason, dr.total_reason_count, h.top_person_name, h.top_person_total,
  c.top_country, c.top_country_total, r.non_active AS total_rotation, r.voluntary, r.dismissal,
  {_manager('Google Integration')} AS manager_name, r.active AS total_team
FROM ({INSTALLATION_STAGE_TOTALS_SQL}) i, ({INSTALLATION_BACKLOG_SQL}) g, ({INSTALLATION_PEAKS_SQL}) k,
  ({INSTALLATION_DENIED_TOTAL_SQL}) dn, ({TOP_DENIED_REASON_SQL}) dr, ({INSTALLATION_TOP_ASSIGNEE_SQL}) h,
  ({TOP_INSTALLATION_COUNTRY_SQL}) c, {_exits(_PL_STAFF)} r, ({_period('installations')}) p"""

QA_SCORECARD_SQL = f"""SELECT p.period, t.total_approved, t.total_in_progress, t.total_paused, t.total_rejected,
  k.top_month_name, k.top_month_total, k.top_week_name, k.top_week_total, k.top_day_name, k.top_day_total,
  h.top_person_name, h.top_person_total, ps.common_paused_reason, ps.total_reason_paused,
  rj.common_rejected_reason, rj.total_reason_rejected, r.voluntary + r.dismissal AS total_rotation,
  r.voluntary, r.dismissal, {_manager('Quality Assurance')} AS manager, r.active AS total_team
FROM ({QA_STAGE_TOTALS_SQL}) t
  LEFT JOIN ({QA_PEAKS_SQL}) k ON true LEFT JOIN ({QA_TOP_ASSIGNEE_SQL}) h ON true
  LEFT JOIN ({TOP_PAUSE_REASON_SQL}) ps ON true LEFT JOIN ({TOP_REJECTION_REASON_SQL}) rj ON true
  LEFT JOIN ({_period('qa')}) p ON true, {_exits(_QA_STAFF)} r"""

DEAL_SCORECARD_SQL = f"""SELECT p.period, t.total_done, t.total_in_progress, t.total_paused,
  k.top_month_name, k.top_month_total, k.top_week_name, k.top_week_total, k.top_day_name, k.top_day_total,
  h.top_person_name, h.top_person_total, r.voluntary + r.dismissal AS total_rotation,
  r.voluntary, r.dismissal, {_manager('Business Operation')} AS manager, r.active AS total_team
FROM ({DEAL_STAGE_TOTALS_SQL}) t
  LEFT JOIN ({DEAL_PEAKS_SQL}) k ON true LEFT JOIN ({DEAL_TOP_ASSIGNEE_SQL}) h ON true
  LEFT JOIN ({_period('deals')}) p ON true, {_exits(_DEAL_STAFF)} r"""

MONTHLY_STAGE_TOTALS_SQL = f"""SELECT 'qa' AS workflow, CAST(date_trunc('month', day) AS DATE) AS month, m.measure,
  count(DISTINCT gid) AS tasks
FROM ({QA_BASE}) b JOIN (VALUES ('approved', 'Approved'), ('in_progress', 'In Progress'), ('paused', 'Paused'),
                                ('rejected', 'Rejected')) m(measure, stage) ON trim(b.section_name, ' ') = m.stage
GROUP BY 1, 2, 3
UNION ALL
SELECT 'deals', CAST(date_trunc('month', day) AS DATE), m.measure, count(DISTINCT gid)
FROM ({DEAL_BASE}) b JOIN (VALUES ('done', 'Done'), ('in_progress', 'Unassigned'), ('in_progress', 'Loading Page'),
                                  ('in_progress', 'In Progress'), ('paused', 'Paused')) m(measure, stage) ON b.section_name = m.stage
GROUP BY 1, 2, 3"""

ROLLING_28_DAY_THROUGHPUT_SQL = f"""WITH d AS (SELECT workflow, bucket_start AS day, total FROM ({WORKFLOW_THROUGHPUT_SQL}) WHERE grain = 'day'),
s AS (SELECT workflow, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
c AS (SELECT s.workflow, CAST(g.day AS DATE) AS day FROM s, LATERAL generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(day))
SELECT c.workflow, c.day, COALESCE(d.total, 0) AS daily_total,
  (SELECT COALESCE(sum(d2.total), 0) FROM d d2 WHERE d2.workflow = c.workflow
     AND d2.day BETWEEN c.day - INTERVAL 27 DAY AND c.day) AS rolling_28
FROM c LEFT JOIN d ON d.workflow = c.workflow AND d.day = c.day"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH w AS (SELECT workflow, bucket_start AS week, total FROM ({WORKFLOW_THROUGHPUT_SQL}) WHERE grain = 'week')
SELECT a.workflow, a.week, a.total, COALESCE(b.total, 0) AS prev_total, a.total - COALESCE(b.total, 0) AS change,
  CASE WHEN COALESCE(b.total, 0) <> 0 THEN (a.total - b.total) / b.total END AS pct_change
FROM w a LEFT JOIN w b ON b.workflow = a.workflow AND b.week = a.week - INTERVAL 7 DAY"""
