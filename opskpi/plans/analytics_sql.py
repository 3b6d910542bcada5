"""Reference SQL (DuckDB dialect) for the current-state analytics, roster
history and data-quality reports, over tables registered under their own
names. Written as plain window and group queries (the brute-force form) so
the tests can check the distributed plans against them."""

from pyspark.sql import types as T

from opskpi.sources.tables import SCHEMAS

_TABLES = {
    "menus": "fulfillment_tasks",
    "installations": "installation_tasks",
    "qa": "qa_tasks",
    "deals": "deal_tasks",
    "churn": "churned_tasks",
}
_FINISHED = {"menus": "done", "installations": "installed", "qa": "approved", "deals": "done", "churn": "churned"}
_CLOSED = {
    "menus": "('done')",
    "installations": "('installed', 'denied', 'cancelled')",
    "qa": "('approved', 'rejected', 'archived')",
    "deals": "('done', 'archived', 'lost')",
}
_SCORECARD = ["menus", "installations", "qa", "deals"]


_TIE = ["completed_at", "created_at", "completed", "assigne_name", "task_name"]


def _cur(table: str, *cols: str) -> str:
    """Latest snapshot per gid; ties go to the smallest tie-break values,
    then to the smallest values of the query's own columns ``cols``."""
    extra = sorted(c for c in cols if c not in _TIE)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _TIE + extra)
    return f"""(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY gid
    ORDER BY modified_at DESC, synced_at DESC, section_name ASC NULLS LAST, {order}) = 1)"""


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', CAST({ts} - INTERVAL 5 HOUR AS DATE)) AS DATE)"


_STAGE = "lower(trim(section_name, ' '))"
_HOURS = "((epoch_us(completed_at) - epoch_us(created_at)) / 3600000000.0)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


ASSIGNEE_MONTHLY_OUTPUT_SQL = _union([
    f"""SELECT '{w}' AS workflow, NULLIF(trim(assigne_name, ' '), '') AS assignee, {_month('completed_at')} AS month,
  count(DISTINCT gid) AS finished_tasks FROM {_cur(_TABLES[w])}
WHERE {_STAGE} = '{_FINISHED[w]}' AND completed_at IS NOT NULL GROUP BY 1, 2, 3"""
    for w in _SCORECARD
])

ASSIGNEE_MONTHLY_LEADERBOARD_SQL = f"""WITH o AS (SELECT * FROM ({ASSIGNEE_MONTHLY_OUTPUT_SQL}) WHERE assignee IS NOT NULL)
SELECT * FROM (
  SELECT workflow, month, assignee,
    CAST(1 + (SELECT count(*) FROM o o2 WHERE o2.workflow = o.workflow AND o2.month = o.month
              AND o2.finished_tasks > o.finished_tasks) AS INTEGER) AS rank,
    finished_tasks,
    finished_tasks / sum(finished_tasks) OVER (PARTITION BY workflow, month) AS share
  FROM o) WHERE rank <= 3"""

_CYCLE = _union([
    f"""SELECT '{w}' AS workflow, {_month('completed_at')} AS month, NULLIF(trim(assigne_name, ' '), '') AS assignee,
  {_HOURS} AS hours FROM {_cur(_TABLES[w])}
WHERE {_STAGE} = '{_FINISHED[w]}' AND completed_at IS NOT NULL AND created_at IS NOT NULL AND completed_at >= created_at"""
    for w in _SCORECARD
])
CYCLE_TIME_BY_MONTH_SQL = f"""WITH h AS ({_CYCLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY workflow, month ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY workflow, month) AS n FROM h)
SELECT workflow, month, count(*) AS tasks, avg(hours) AS mean_hours,
  max(hours) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS median_hours,
  max(hours) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_hours,
  max(hours) AS max_hours
FROM r GROUP BY 1, 2"""

ASSIGNEE_CYCLE_TIME_SQL = f"""WITH h AS ({_CYCLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY workflow, assignee ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY workflow, assignee) AS n FROM h)
SELECT workflow, assignee, count(*) AS tasks, avg(hours) AS mean_hours,
  max(hours) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS median_hours,
  max(hours) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_hours
FROM r GROUP BY 1, 2"""

CURRENT_STAGE_DISTRIBUTION_SQL = _union([
    f"""SELECT '{t}' AS source_table, {_STAGE} AS stage, count(DISTINCT gid) AS tasks,
  count(DISTINCT gid) / (SELECT count(DISTINCT gid) FROM {t}) AS share FROM {_cur(t)} GROUP BY 2"""
    for t in _TABLES.values()
])

_AS_OF = "TIMESTAMP '2026-08-01 03:00:00'"
_AGE = f"floor((epoch_us({_AS_OF}) - epoch_us(created_at)) / 86400000000.0)"
BACKLOG_AGING_SQL = _union([
    f"""SELECT '{w}' AS workflow,
  CASE WHEN created_at IS NULL THEN 'unknown' WHEN {_AGE} <= 7 THEN '0-7' WHEN {_AGE} <= 30 THEN '8-30'
       WHEN {_AGE} <= 90 THEN '31-90' WHEN {_AGE} <= 365 THEN '91-365' ELSE 'over 365' END AS age_bucket,
  count(DISTINCT gid) AS open_tasks, min(created_at) AS oldest_created_at
FROM {_cur(_TABLES[w])} WHERE {_STAGE} IS NULL OR {_STAGE} NOT IN {_CLOSED[w]} GROUP BY 1, 2"""
    for w in _SCORECARD
])

_REASONS = [
    ("denied", "installation_tasks", "denied", "denied_reason"),
    ("paused", "qa_tasks", "paused", "reason_pause"),
    ("rejected", "qa_tasks", "rejected", "reason_lost"),
    ("churned", "churned_tasks", "churned", "churn_reason"),
]
REASON_RANKING_SQL = "WITH c AS (" + _union([
    f"""SELECT '{k}' AS kind, NULLIF(lower(trim({col}, ' ')), '') AS reason, count(DISTINCT gid) AS tasks
FROM {_cur(t, col)} WHERE {_STAGE} = '{st}' AND NULLIF(lower(trim({col}, ' ')), '') IS NOT NULL GROUP BY 1, 2"""
    for k, t, st, col in _REASONS
]) + """)
SELECT kind, reason, tasks, tasks / sum(tasks) OVER (PARTITION BY kind) AS share,
  CAST(rank() OVER (PARTITION BY kind ORDER BY tasks DESC) AS INTEGER) AS rank FROM c"""

INSTALLS_BY_COUNTRY_MONTH_SQL = f"""WITH c AS (
  SELECT NULLIF(upper(trim(country, ' ')), '') AS country, {_month('completed_at')} AS month, count(DISTINCT gid) AS installations
  FROM {_cur('installation_tasks', 'country')} WHERE {_STAGE} = 'installed' AND completed_at IS NOT NULL GROUP BY 1, 2)
SELECT *, installations / sum(installations) OVER (PARTITION BY month) AS share_of_month FROM c"""

CHURN_BY_REASON_MONTH_SQL = f"""SELECT {_month('completed_at')} AS month, NULLIF(lower(trim(churn_reason, ' ')), '') AS reason,
  count(DISTINCT gid) AS churned, sum(monthly_fee) AS lost_fee
FROM {_cur('churned_tasks', 'churn_reason', 'monthly_fee')} WHERE {_STAGE} = 'churned' AND completed_at IS NOT NULL GROUP BY 1, 2"""

CHURNED_FEE_BY_COUNTRY_SQL = f"""SELECT NULLIF(upper(trim(country, ' ')), '') AS country, count(DISTINCT gid) AS churned,
  sum(monthly_fee) AS total_fee, avg(monthly_fee) AS avg_fee, count(*) FILTER (WHERE monthly_fee IS NULL) AS fee_missing
FROM {_cur('churned_tasks', 'country', 'monthly_fee')} WHERE {_STAGE} = 'churned' GROUP BY 1"""

MENU_TYPE_MIX_MONTHLY_SQL = f"""WITH c AS (
  SELECT {_month('completed_at')} AS month, NULLIF(lower(trim(type_menu, ' ')), '') AS menu_type, count(DISTINCT gid) AS tasks
  FROM {_cur('fulfillment_tasks', 'type_menu')} WHERE {_STAGE} = 'done' AND completed_at IS NOT NULL GROUP BY 1, 2)
SELECT *, tasks / sum(tasks) OVER (PARTITION BY month) AS share FROM c"""

DENIAL_RATE_BY_COUNTRY_MONTH_SQL = f"""SELECT NULLIF(upper(trim(country, ' ')), '') AS country, {_month('created_at')} AS month,
  count(DISTINCT gid) AS created, count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'installed') AS installed,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'denied') AS denied,
  CASE WHEN count(DISTINCT gid) FILTER (WHERE {_STAGE} IN ('installed', 'denied')) > 0 THEN
    count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'denied') / count(DISTINCT gid) FILTER (WHERE {_STAGE} IN ('installed', 'denied')) END AS denial_rate
FROM {_cur('installation_tasks', 'country')} WHERE created_at IS NOT NULL GROUP BY 1, 2"""

QA_APPROVAL_RATE_BY_ASSIGNEE_SQL = f"""SELECT NULLIF(trim(assigne_name, ' '), '') AS assignee,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'approved') AS approved,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'rejected') AS rejected,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'approved') / count(DISTINCT gid) AS approval_rate
FROM {_cur('qa_tasks')} WHERE {_STAGE} IN ('approved', 'rejected') GROUP BY 1"""

DEAL_CONVERSION_BY_MONTH_SQL = f"""SELECT {_month('created_at')} AS month, count(DISTINCT gid) AS created,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'done') AS done,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} IN ('lost', 'archived')) AS lost,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} IS NULL OR {_STAGE} NOT IN ('done', 'lost', 'archived')) AS still_open,
  count(DISTINCT gid) FILTER (WHERE {_STAGE} = 'done') / count(DISTINCT gid) AS conversion
FROM {_cur('deal_tasks')} WHERE created_at IS NOT NULL GROUP BY 1"""

ASSIGNEE_OPEN_WORKLOAD_SQL = _union([
    f"""SELECT '{w}' AS workflow, NULLIF(trim(assigne_name, ' '), '') AS assignee, count(DISTINCT gid) AS open_tasks,
  min(created_at) AS oldest_created_at
FROM {_cur(_TABLES[w])} WHERE {_STAGE} IS NULL OR {_STAGE} NOT IN {_CLOSED[w]} GROUP BY 1, 2"""
    for w in _SCORECARD
])

_MONTHS = "(SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(m))"
WORKFLOW_MONTHLY_OVERVIEW_SQL = _union([
    f"""SELECT * FROM (WITH c AS (SELECT *, ({_STAGE} = '{_FINISHED[w]}' AND completed_at IS NOT NULL) IS TRUE AS fin
                              FROM {_cur(_TABLES[w])})
SELECT '{w}' AS workflow, m.month,
  (SELECT count(DISTINCT gid) FROM c WHERE {_month('created_at')} = m.month) AS created,
  (SELECT count(DISTINCT gid) FROM c WHERE fin AND {_month('completed_at')} = m.month) AS finished,
  (SELECT count(DISTINCT gid) FROM c WHERE created_at IS NOT NULL AND {_month('created_at')} <= m.month
     AND NOT (fin AND {_month('completed_at')} <= m.month)) AS open_at_end
FROM {_MONTHS} m)"""
    for w in _TABLES
])

TEAM_MONTHLY_OUTPUT_SQL = "WITH team AS (SELECT trim(name, ' ') AS person, team FROM staff_roster QUALIFY row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY start_date DESC NULLS LAST, team ASC NULLS LAST) = 1)\n" + _union([
    f"""SELECT '{w}' AS workflow, t.team, {_month('c.completed_at')} AS month, count(DISTINCT c.gid) AS finished_tasks
FROM {_cur(_TABLES[w])} c LEFT JOIN team t ON t.person = trim(c.assigne_name, ' ')
WHERE lower(trim(c.section_name, ' ')) = '{_FINISHED[w]}' AND c.completed_at IS NOT NULL GROUP BY 1, 2, 3"""
    for w in _SCORECARD
])

UNROSTERED_ASSIGNEES_SQL = _union([
    f"""SELECT '{t}' AS task_table, trim(assigne_name, ' ') AS assignee, count(*) AS task_rows, count(DISTINCT gid) AS tasks
FROM {t} WHERE trim(assigne_name, ' ') <> ''
  AND trim(assigne_name, ' ') NOT IN (SELECT trim(name, ' ') FROM staff_roster WHERE name IS NOT NULL) GROUP BY 1, 2"""
    for t in _TABLES.values()
])


def _history(t: str) -> str:
    return f"""(SELECT gid, {_STAGE} AS stage, modified_at,
    row_number() OVER w AS rn, lag({_STAGE}) OVER w AS prev_stage, lead(modified_at) OVER w AS next_modified,
    lead(1) OVER w AS has_next
  FROM (SELECT DISTINCT * FROM {t})
  WINDOW w AS (PARTITION BY gid ORDER BY modified_at ASC NULLS LAST, synced_at ASC NULLS LAST, section_name ASC NULLS LAST))"""


STAGE_TRANSITIONS_SQL = _union([
    f"""SELECT '{t}' AS source_table, prev_stage AS from_stage, stage AS to_stage, count(*) AS transitions,
  count(DISTINCT gid) AS tasks FROM {_history(t)} WHERE rn > 1 AND prev_stage IS DISTINCT FROM stage GROUP BY 2, 3"""
    for t in _TABLES.values()
])
TIME_IN_STAGE_SQL = _union([
    f"""SELECT '{t}' AS source_table, stage, count(*) AS stays, count(DISTINCT gid) AS tasks,
  avg((epoch_us(next_modified) - epoch_us(modified_at)) / 3600000000.0) AS mean_hours,
  max((epoch_us(next_modified) - epoch_us(modified_at)) / 3600000000.0) AS max_hours
FROM {_history(t)} WHERE has_next IS NOT NULL GROUP BY 2"""
    for t in _TABLES.values()
])

INSTALLATION_BACKLOG_BY_STAGE_SQL = """SELECT section_name AS stage, count(DISTINCT gid) AS tasks, count(*) AS rows,
  min(created_at) AS oldest_created_at FROM installation_tasks
WHERE section_name IN ('Pending Shipment', 'Shipped (DEN)', 'Pending', 'Arrived', 'First Contact', '15-30 Days',
                       'Programada', 'Momias') GROUP BY 1"""


def _in_local_year(ts: str, y: int) -> str:
    return f"year(CAST({ts} - INTERVAL 5 HOUR AS DATE)) = {y}"


def _yearly(y: int) -> str:
    qa = f"SELECT * FROM qa_tasks WHERE {_in_local_year('COALESCE(created_at, completed_at)', y)}"
    done = f"SELECT * FROM deal_tasks WHERE section_name = 'Done' AND completed_at IS NOT NULL AND {_in_local_year('completed_at', y)}"
    open_ = f"SELECT * FROM deal_tasks WHERE created_at IS NOT NULL AND {_in_local_year('created_at', y)}"
    rows = []
    for m, st in (("approved", "Approved"), ("in_progress", "In Progress"), ("paused", "Paused"), ("rejected", "Rejected")):
        rows.append(f"SELECT 'qa' AS workflow, {y} AS year, '{m}' AS measure, (SELECT count(DISTINCT gid) FROM ({qa}) WHERE trim(section_name, ' ') = '{st}') AS tasks")
    rows.append(f"SELECT 'deals', {y}, 'done', (SELECT count(DISTINCT gid) FROM ({done}))")
    rows.append(f"SELECT 'deals', {y}, 'in_progress', (SELECT count(DISTINCT gid) FROM ({open_}) WHERE section_name IN ('Unassigned', 'Loading Page', 'In Progress'))")
    rows.append(f"SELECT 'deals', {y}, 'paused', (SELECT count(DISTINCT gid) FROM ({open_}) WHERE section_name = 'Paused')")
    return _union(rows)


YEARLY_STAGE_TOTALS_SQL = _union([_yearly(y) for y in (2024, 2025, 2026)])

_OPS = "department = 'Operations' AND team IS NOT NULL"
MONTHLY_HEADCOUNT_SQL = f"""SELECT m.month, r.team, count(DISTINCT trim(r.name, ' ')) AS headcount
FROM {_MONTHS} m JOIN staff_roster r ON r.{_OPS.replace(' AND team', ' AND r.team')}
  AND r.start_date <= last_day(m.month) AND (r.end_date IS NULL OR r.end_date >= last_day(m.month))
GROUP BY 1, 2"""

MONTHLY_ATTRITION_SQL = f"""WITH r AS (SELECT trim(name, ' ') AS person, * FROM staff_roster WHERE {_OPS}),
o AS (SELECT m.month, r.team, count(DISTINCT r.person) AS opening FROM {_MONTHS} m JOIN r
  ON r.start_date < m.month AND (r.end_date IS NULL OR r.end_date >= m.month) GROUP BY 1, 2),
e AS (SELECT m.month, r.team, count(DISTINCT r.person) AS exits,
    count(DISTINCT r.person) FILTER (WHERE r.status ILIKE '%voluntario%') AS voluntary,
    count(DISTINCT r.person) FILTER (WHERE r.status ILIKE '%despido%') AS dismissal
  FROM {_MONTHS} m JOIN r ON CAST(date_trunc('month', r.end_date) AS DATE) = m.month
  WHERE r.status IS NOT NULL AND r.status <> 'Activo' GROUP BY 1, 2)
SELECT COALESCE(o.month, e.month) AS month, COALESCE(o.team, e.team) AS team, COALESCE(opening, 0) AS opening,
  COALESCE(exits, 0) AS exits, COALESCE(voluntary, 0) AS voluntary, COALESCE(dismissal, 0) AS dismissal,
  CASE WHEN COALESCE(opening, 0) > 0 THEN COALESCE(exits, 0) / opening END AS exit_rate
FROM o FULL JOIN e ON o.month = e.month AND o.team = e.team"""

REHIRED_STAFF_SQL = """WITH r AS (SELECT trim(name, ' ') AS person, * FROM staff_roster),
last AS (SELECT person, min(team) AS last_team, min(status) AS last_status FROM r
  WHERE start_date = (SELECT max(start_date) FROM r r2 WHERE r2.person = r.person) GROUP BY 1)
SELECT r.person AS name, count(DISTINCT start_date) AS stints, min(start_date) AS first_start, max(start_date) AS last_start,
  any_value(last.last_team) AS last_team, any_value(last.last_status) AS last_status
FROM r LEFT JOIN last USING (person) GROUP BY 1 HAVING count(DISTINCT start_date) >= 2"""

# Data quality ------------------------------------------------------------------

_ALL = list(_TABLES.values()) + ["staff_roster"]
_FIRST = {t: "gid" for t in _TABLES.values()} | {"staff_roster": "name"}
EXACT_DUPLICATE_ROWS_SQL = _union([
    f"""SELECT '{t}' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows,
  count(DISTINCT {_FIRST[t]}) AS keys, count(DISTINCT {_FIRST[t]}) FILTER (WHERE n > 1) AS keys_with_repeats
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in _ALL
])

LATE_ROWS_SQL = _union([
    f"""SELECT '{t}' AS source_table, gid, section_name, modified_at, synced_at,
  (epoch_us(synced_at) - epoch_us(modified_at)) / 3600000000.0 AS delay_hours FROM {t}
WHERE epoch_us(synced_at) - epoch_us(modified_at) > 7 * 86400000000"""
    for t in _TABLES.values()
])

_FIN_STAGES = {
    "fulfillment_tasks": "('done')",
    "installation_tasks": "('installed')",
    "qa_tasks": "('approved')",
    "deal_tasks": "('done')",
    "churned_tasks": "('churned', 'closed')",
}


def _kinds(t: str, kinds: list[tuple[str, str]]) -> str:
    return _union([
        f"SELECT '{t}' AS source_table, '{k}' AS kind, count(*) FILTER (WHERE {c}) AS rows, count(DISTINCT gid) FILTER (WHERE {c}) AS tasks FROM {t}"
        for k, c in kinds
    ])


COMPLETED_FLAG_MISMATCH_SQL = _union([
    _kinds(t, [
        ("flag_null", "completed IS NULL"),
        ("finished_flag_false", f"{_STAGE} IN {_FIN_STAGES[t]} AND completed = false"),
        ("open_flag_true", f"({_STAGE} IS NULL OR {_STAGE} NOT IN {_FIN_STAGES[t]}) AND completed = true"),
    ])
    for t in _TABLES.values()
])

TIMESTAMP_ANOMALIES_SQL = _union([
    _kinds(t, [
        ("created_null", "created_at IS NULL"),
        ("completed_before_created", "completed_at < created_at"),
        ("modified_before_created", "modified_at < created_at"),
        ("synced_before_modified", "synced_at < modified_at"),
        ("after_as_of", " OR ".join(f"({c} > {_AS_OF}) IS TRUE" for c in ("created_at", "completed_at", "modified_at", "synced_at"))),
        ("finished_without_time", f"{_STAGE} IN {_FIN_STAGES[t]} AND completed_at IS NULL"),
    ])
    for t in _TABLES.values()
])

ROSTER_ANOMALIES_SQL = _union([
    f"SELECT '{k}' AS kind, ({q}) AS rows"
    for k, q in [
        ("repeated_row", "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster)) FROM staff_roster"),
        ("name_padded", "SELECT count(*) FROM staff_roster WHERE trim(name, ' ') <> name"),
        ("department_variant", "SELECT count(*) FROM staff_roster WHERE lower(trim(department, ' ')) = 'operations' AND department <> 'Operations'"),
        ("status_variant", "SELECT count(*) FROM staff_roster WHERE lower(trim(status, ' ')) = 'activo' AND status <> 'Activo'"),
        ("role_null", "SELECT count(*) FROM staff_roster WHERE role IS NULL"),
        ("status_null", "SELECT count(*) FROM staff_roster WHERE status IS NULL"),
        ("end_before_start", "SELECT count(*) FROM staff_roster WHERE end_date < start_date"),
        ("active_with_end", "SELECT count(*) FROM staff_roster WHERE status = 'Activo' AND end_date IS NOT NULL"),
        ("exit_without_end", "SELECT count(*) FROM staff_roster WHERE status <> 'Activo' AND end_date IS NULL"),
    ]
])

LOAD_VOLUME_BY_DAY_SQL = _union([
    f"""SELECT '{t}' AS source_table, CAST(synced_at - INTERVAL 5 HOUR AS DATE) AS day, sum(n) AS rows,
  count(DISTINCT synced_at) AS batches, count(DISTINCT gid) AS tasks,
  COALESCE(sum(n) FILTER (WHERE epoch_us(synced_at) - epoch_us(modified_at) > 7 * 86400000000), 0) AS late_rows,
  sum(n) - count(*) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 2"""
    for t in _TABLES.values()
])

STAGE_VOCABULARY_SQL = _union([
    f"""SELECT '{t}' AS source_table, section_name, count(*) AS rows, count(DISTINCT gid) AS tasks,
  {_STAGE} AS normalized, COALESCE({rule}, false) AS recognized FROM {t} GROUP BY 2"""
    for t, rule in [
        ("fulfillment_tasks", "section_name = 'Done'"),
        ("installation_tasks", "section_name IN ('Denied', 'Pending Shipment', 'Shipped (DEN)', 'Pending', 'Arrived', 'First Contact', '15-30 Days', 'Programada', 'Momias') OR trim(section_name, ' ') = 'Installed'"),
        ("qa_tasks", "trim(section_name, ' ') IN ('Approved', 'In Progress', 'Paused', 'Rejected')"),
        ("deal_tasks", "section_name IN ('Done', 'Unassigned', 'Loading Page', 'In Progress', 'Paused')"),
    ]
])

ASSIGNEE_NAME_VARIANTS_SQL = "WITH a AS (" + _union([f"SELECT gid, assigne_name FROM {t}" for t in _TABLES.values()]) + """),
n AS (SELECT gid, assigne_name AS raw_value, lower(regexp_replace(trim(assigne_name, ' '), ' {2,}', ' ', 'g')) AS normalized
      FROM a WHERE assigne_name IS NOT NULL),
g AS (SELECT normalized, raw_value, count(*) AS rows, count(DISTINCT gid) AS tasks FROM n WHERE normalized <> '' GROUP BY 1, 2)
SELECT * FROM g WHERE normalized IN (SELECT normalized FROM g GROUP BY 1 HAVING count(*) >= 2)"""


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for col, text in columns:
        c = f'"{col}"'
        if text:
            extra = (
                f"count(*) FILTER (WHERE {c} = '') AS empty, "
                f"count(*) FILTER (WHERE {c} <> '' AND trim({c}, ' ') = '') AS blank, "
                f"count(*) FILTER (WHERE trim({c}, ' ') <> '' AND trim({c}, ' ') <> {c}) AS padded, "
                f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length"
            )
        else:
            extra = "CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS blank, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, {extra} FROM {table}"
        )
    return _union(parts)


def _columns(table: str) -> list[tuple[str, bool]]:
    return [(f.name, isinstance(f.dataType, T.StringType)) for f in SCHEMAS[table].fields]


COLUMN_PROFILE_SQL = _union([_profile(t, _columns(t)) for t in _ALL])

SNAPSHOT_CONFLICTS_SQL = _union([
    f"""SELECT '{t}' AS source_table, gid, modified_at,
  count(DISTINCT row({", ".join(c for c, _ in _columns(t) if c != "synced_at")})) AS versions, count(*) AS rows,
  min(synced_at) AS first_synced, max(synced_at) AS last_synced
FROM {t} GROUP BY 2, 3
HAVING count(DISTINCT row({", ".join(c for c, _ in _columns(t) if c != "synced_at")})) >= 2"""
    for t in _TABLES.values()
])

_SNAPSHOTS = _union([
    f"SELECT DISTINCT '{t}' AS source_table, gid, modified_at, synced_at, section_name, {_STAGE} AS stage FROM {t}"
    for t in _TABLES.values()
])

TASK_STAGE_HISTORY_SQL = f"""WITH marked AS (
  SELECT *, row_number() OVER w = 1 OR stage IS DISTINCT FROM lag(stage) OVER w AS starts FROM ({_SNAPSHOTS})
  WINDOW w AS (PARTITION BY source_table, gid ORDER BY modified_at, synced_at, section_name NULLS LAST)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, gid ORDER BY modified_at, synced_at, section_name NULLS LAST) AS n
  FROM marked WHERE starts
)
SELECT source_table, gid, CAST(n AS INTEGER) AS period_no, stage, modified_at AS valid_from,
  lead(modified_at) OVER (PARTITION BY source_table, gid ORDER BY n) AS valid_to
FROM numbered"""

_FINISHED_DAYS = _union([
    f"""SELECT trim(assigne_name, ' ') AS person, CAST(completed_at - INTERVAL 5 HOUR AS DATE) AS day FROM {_cur(_TABLES[w])}
WHERE {_STAGE} = '{_FINISHED[w]}' AND completed_at IS NOT NULL"""
    for w in _SCORECARD
])

OUTPUT_BY_TENURE_SQL = f"""WITH stints AS (
  SELECT trim(name, ' ') AS person, team, start_date, max(end_date) AS last_end, bool_or(end_date IS NULL) AS running
  FROM staff_roster WHERE start_date IS NOT NULL GROUP BY 1, 2, 3
), periods AS (
  SELECT person, team, CAST(k AS INTEGER) AS period, start_date + CAST(30 * k AS INTEGER) AS lo, start_date + CAST(30 * k + 29 AS INTEGER) AS hi
  FROM stints, range(0, 2000) t(k)
  WHERE start_date + CAST(30 * k AS INTEGER) >= DATE '2024-01-01' AND start_date + CAST(30 * k + 29 AS INTEGER) <= DATE '2026-07-31'
    AND (running OR start_date + CAST(30 * k + 29 AS INTEGER) <= last_end)
), done AS (SELECT person, day, count(*) AS n FROM ({_FINISHED_DAYS}) WHERE person <> '' GROUP BY 1, 2),
per AS (
  SELECT p.person, p.team, p.period, p.lo, coalesce(sum(n), 0) AS n FROM periods p
  LEFT JOIN done d ON d.person = p.person AND d.day BETWEEN p.lo AND p.hi GROUP BY ALL
)
SELECT team, period, count(*) AS people, CAST(sum(n) AS BIGINT) AS finished_tasks, sum(n) / count(*) AS tasks_per_person
FROM per GROUP BY team, period"""

def _restated(w: str) -> str:
    """Reported months from the rows loaded by each month's report, restated
    ones from all rows."""
    month = "CAST(date_trunc('month', CAST(completed_at - INTERVAL 5 HOUR AS DATE)) AS DATE)"
    done = f"{_STAGE} = '{_FINISHED[w]}' AND completed_at IS NOT NULL"
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _TIE)
    return f"""SELECT '{w}' AS workflow, coalesce(r.month, n.month) AS month, count(r.gid) AS reported, count(n.gid) AS restated,
  count(*) FILTER (r.gid IS NULL) AS added, count(*) FILTER (n.gid IS NULL) AS removed
FROM (SELECT gid, report AS month FROM (
  SELECT t.*, m.month AS report FROM {_TABLES[w]} t JOIN (SELECT DISTINCT {month} AS month FROM {_TABLES[w]} WHERE {done}) m
    ON t.synced_at <= CAST(m.month + INTERVAL 1 MONTH + INTERVAL 29 HOUR AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY gid, m.month ORDER BY modified_at DESC, synced_at DESC, section_name ASC NULLS LAST, {order}) = 1)
  WHERE {done} AND {month} = report) r
FULL JOIN (SELECT gid, {month} AS month FROM {_cur(_TABLES[w])} WHERE {done}) n ON r.gid = n.gid AND r.month = n.month
GROUP BY 1, 2"""


RESTATED_MONTHLY_OUTPUT_SQL = _union([_restated(w) for w in _SCORECARD])

_NAMED_TASKS = _union([
    f"SELECT '{t}' AS source_table, '{w}' AS workflow, *, {_STAGE} AS stage FROM "
    f"(SELECT gid, task_name, assigne_name, section_name, created_at, completed_at FROM {_cur(t)})"
    for w, t in _TABLES.items()
])

DUPLICATE_TASKS_SQL = f"""WITH t AS (
  SELECT source_table, gid, lower(trim(task_name, ' ')) AS title, created_at FROM ({_NAMED_TASKS}) WHERE created_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 7 DAY, true) AS starts FROM t
  WINDOW w AS (PARTITION BY source_table, title ORDER BY created_at, gid)
), grouped AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY source_table, title ORDER BY created_at, gid) AS g FROM marked
)
SELECT source_table, gid, first(gid) OVER w AS original_gid,
  (epoch_us(created_at) - epoch_us(first(created_at) OVER w)) / 86400000000.0 AS days_after
FROM grouped WINDOW w AS (PARTITION BY source_table, title, g ORDER BY created_at, gid) QUALIFY NOT starts"""

_SPLIT = "instr(task_name, ' - ')"
_CLIENT = f"NULLIF(trim(CASE WHEN {_SPLIT} > 0 THEN substr(task_name, {_SPLIT} + 3) ELSE task_name END, ' '), '')"


def _first_done(w: str) -> str:
    return f"min(completed_at) FILTER (workflow = '{w}' AND stage = '{_FINISHED[w]}')"


CLIENT_JOURNEY_SQL = f"""SELECT *, (epoch_us(installed_at) - epoch_us(deal_done_at)) / 86400000000.0 AS deal_to_install_days FROM (
  SELECT {_CLIENT} AS client, count(*) AS tasks, {_first_done('deals')} AS deal_done_at, {_first_done('menus')} AS menu_done_at,
    {_first_done('qa')} AS qa_approved_at, {_first_done('installations')} AS installed_at, {_first_done('churn')} AS churned_at
  FROM ({_NAMED_TASKS}) WHERE {_SPLIT} > 0 AND {_CLIENT} IS NOT NULL GROUP BY 1)"""

_OPEN = " OR ".join(f"(workflow = '{w}' AND coalesce(stage NOT IN {_CLOSED[w]}, true))" for w in _SCORECARD)
_DONE = " OR ".join(f"(workflow = '{w}' AND stage = '{_FINISHED[w]}')" for w in _SCORECARD)

TASK_MART_SQL = f"""WITH teams AS (
  SELECT trim(name, ' ') AS person, team FROM staff_roster
  QUALIFY row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY start_date DESC NULLS LAST, team NULLS LAST) = 1
)
SELECT workflow, gid, NULLIF(trim(CASE WHEN {_SPLIT} > 0 THEN substr(task_name, 1, {_SPLIT} - 1) END, ' '), '') AS kind, {_CLIENT} AS client,
  NULLIF(trim(assigne_name, ' '), '') AS assignee, team, stage,
  CASE WHEN {_DONE} THEN 'finished' WHEN {_OPEN} THEN 'open' ELSE 'closed' END AS state,
  CAST(created_at - INTERVAL 5 HOUR AS DATE) AS created_on, CAST(completed_at - INTERVAL 5 HOUR AS DATE) AS completed_on,
  CASE WHEN completed_at >= created_at THEN {_HOURS} END AS cycle_hours
FROM ({_NAMED_TASKS}) LEFT JOIN teams ON person = NULLIF(trim(assigne_name, ' '), '') WHERE workflow <> 'churn'"""

CLIENT_RETENTION_COHORTS_SQL = f"""WITH starts AS (
  SELECT client, installed_at AS start, {_month('installed_at')} AS cohort FROM ({CLIENT_JOURNEY_SQL}) WHERE installed_at IS NOT NULL
), churn AS (
  SELECT client, min(completed_at) AS lost FROM starts JOIN (
    SELECT {_CLIENT} AS client, completed_at FROM ({_NAMED_TASKS}) WHERE workflow = 'churn' AND stage = 'churned' AND {_SPLIT} > 0) USING (client)
  WHERE completed_at >= start GROUP BY client
)
SELECT cohort, CAST(age AS INTEGER) AS age, count(*) AS clients, count(*) FILTER (lost IS NULL OR lost > start + INTERVAL 30 DAY * age) AS retained,
  count(*) FILTER (lost IS NULL OR lost > start + INTERVAL 30 DAY * age) / count(*) AS retention
FROM starts LEFT JOIN churn USING (client), range(1, 1000) t(age)
WHERE cohort + INTERVAL 1 MONTH + INTERVAL 5 HOUR + INTERVAL 30 DAY * age <= TIMESTAMP '2026-08-01 03:00:00' GROUP BY 1, 2"""

_EVENING = "CAST(day + INTERVAL 29 HOUR AS TIMESTAMP)"

DAILY_BOARD_FLOW_SQL = f"""WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-12-31', DATE '2026-08-01', INTERVAL 1 DAY) t(d)
), board AS (
  SELECT source_table, gid, stage, day FROM ({TASK_STAGE_HISTORY_SQL}) JOIN days
    ON valid_from < {_EVENING} AND (valid_to IS NULL OR valid_to >= {_EVENING})
), steps AS (
  SELECT b.source_table, b.day, b.stage, a.stage AS old, a.gid IS NOT NULL AS known, a.gid IS NULL OR a.stage IS DISTINCT FROM b.stage AS moved
  FROM board b LEFT JOIN board a ON a.source_table = b.source_table AND a.gid = b.gid AND a.day + 1 = b.day WHERE b.day >= DATE '2024-01-01'
)
SELECT source_table, day, stage, CAST(sum(here) AS BIGINT) AS tasks, CAST(sum(came) AS BIGINT) AS moved_in, CAST(sum(went) AS BIGINT) AS moved_out
FROM (SELECT source_table, day, stage, 1 AS here, CAST(moved AS INTEGER) AS came, 0 AS went FROM steps
  UNION ALL SELECT source_table, day, old, 0, 0, 1 FROM steps WHERE known AND moved)
GROUP BY 1, 2, 3"""
