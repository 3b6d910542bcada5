"""Runnable jobs: each takes a Spark session and the folder holding the
tables (one ``<name>.parquet`` dataset per table), scans what it needs and
returns the result DataFrame lazily. Jobs that must write (exports, ingests,
merges, streams) write below the session's checkpoint folder or a folder
the caller passes in."""

from __future__ import annotations

import datetime as dt
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import DEFAULT_AS_OF, ts_literal
from opskpi.operators import calendar as C
from opskpi.operators import quality as Q
from opskpi.operators import roster as R
from opskpi.operators import snapshots as SN
from opskpi.plans import analytics as A
from opskpi.plans import approx as AP
from opskpi.plans import clients as CL
from opskpi.plans import evidence as EV
from opskpi.plans import forecast as FC
from opskpi.plans import history as H
from opskpi.plans import loss_risk as LR
from opskpi.plans import mart as MT
from opskpi.plans import merge as M
from opskpi.plans import scorecards as S
from opskpi.plans import sharing as SR
from opskpi.plans import stage_history as SH
from opskpi.plans import staffing as ST
from opskpi.plans import turnaround as TA
from opskpi.sources import ingest as I
from opskpi.sources import preview as P
from opskpi.sources.storage import new_run_dir
from opskpi.sources.tables import TASK_TABLES, WORKFLOW_TABLES, scan_declared, scan_table


def _tasks(spark: SparkSession, tables_dir: str, workflow: str) -> DataFrame:
    return scan_table(spark, tables_dir, WORKFLOW_TABLES[workflow])


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "staff_roster")


def _workflow_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: scan_table(spark, tables_dir, t) for t in WORKFLOW_TABLES.values()}


# Scorecards -------------------------------------------------------------


def _scorecard(
    spark: SparkSession, tables_dir: str, workflow: str, year: int, as_of: dt.datetime, office: S.Office, as_json: bool
) -> DataFrame:
    """A scorecard as typed columns, or as one JSON object with every column."""
    card = S.SCORECARDS[workflow](_tasks(spark, tables_dir, workflow), _roster(spark, tables_dir), year, as_of, office)
    return P.json_records(card) if as_json else card


def menu_scorecard_job(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2025,
    as_of: dt.datetime = DEFAULT_AS_OF,
    office: S.Office = S.HOME,
    as_json: bool = False,
) -> DataFrame:
    return _scorecard(spark, tables_dir, "menus", year, as_of, office, as_json)


def installation_scorecard_job(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2025,
    as_of: dt.datetime = DEFAULT_AS_OF,
    office: S.Office = S.HOME,
    as_json: bool = False,
) -> DataFrame:
    return _scorecard(spark, tables_dir, "installations", year, as_of, office, as_json)


def qa_scorecard_job(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2025,
    as_of: dt.datetime = DEFAULT_AS_OF,
    office: S.Office = S.HOME,
    as_json: bool = False,
) -> DataFrame:
    return _scorecard(spark, tables_dir, "qa", year, as_of, office, as_json)


def deal_scorecard_job(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2025,
    as_of: dt.datetime = DEFAULT_AS_OF,
    office: S.Office = S.HOME,
    as_json: bool = False,
) -> DataFrame:
    return _scorecard(spark, tables_dir, "deals", year, as_of, office, as_json)


def scorecard_period_job(spark: SparkSession, tables_dir: str, year: int = 2025, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return S.scorecard_period(_workflow_tables(spark, tables_dir), year, as_of)


# Scorecard components ----------------------------------------------------


def menu_calendar_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return C.menu_calendar(_tasks(spark, tables_dir, "menus"), year)


def deal_timeline_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return C.deal_timeline(_tasks(spark, tables_dir, "deals"), year)


def workflow_throughput_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.workflow_throughput(_workflow_tables(spark, tables_dir), year)


def menu_peaks_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.peaks(_tasks(spark, tables_dir, "menus"), S.MENUS, year)


def installation_peaks_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.peaks(_tasks(spark, tables_dir, "installations"), S.INSTALLATIONS, year)


def qa_peaks_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.peaks(_tasks(spark, tables_dir, "qa"), S.QA, year)


def deal_peaks_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.peaks(_tasks(spark, tables_dir, "deals"), S.DEALS, year)


def menu_top_assignee_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_assignee(_tasks(spark, tables_dir, "menus"), S.MENUS, year)


def installation_top_assignee_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_assignee(_tasks(spark, tables_dir, "installations"), S.INSTALLATIONS, year)


def qa_top_assignee_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_assignee(_tasks(spark, tables_dir, "qa"), S.QA, year)


def deal_top_assignee_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_assignee(_tasks(spark, tables_dir, "deals"), S.DEALS, year)


def top_installation_country_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_installation_country(_tasks(spark, tables_dir, "installations"), year)


def top_denied_reason_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_denied_reason(_tasks(spark, tables_dir, "installations"), year)


def top_pause_reason_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_pause_reason(_tasks(spark, tables_dir, "qa"), year)


def top_rejection_reason_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.top_rejection_reason(_tasks(spark, tables_dir, "qa"), year)


def menu_type_totals_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.menu_type_totals(_tasks(spark, tables_dir, "menus"), year)


def installation_stage_totals_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.installation_stage_totals(_tasks(spark, tables_dir, "installations"), year)


def installation_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.installation_backlog(_tasks(spark, tables_dir, "installations"))


def installation_denied_total_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.installation_denied_total(_tasks(spark, tables_dir, "installations"), year)


def qa_stage_totals_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.qa_stage_totals(_tasks(spark, tables_dir, "qa"), year)


def deal_stage_totals_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.deal_stage_totals(_tasks(spark, tables_dir, "deals"), year)


# Roster ------------------------------------------------------------------


def team_managers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_managers(_roster(spark, tables_dir))


def team_headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_headcount(_roster(spark, tables_dir))


def team_attrition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_attrition(_roster(spark, tables_dir))


def product_launch_roster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_launch_roster_summary(_roster(spark, tables_dir))


def roster_summary_by_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.roster_summary_by_team(_roster(spark, tables_dir))


# Current-state analytics ----------------------------------------------------


# Activity span of the monthly calendars: January 2024 to July 2026.
SPAN_FIRST = dt.date(2024, 1, 1)
SPAN_LAST = dt.date(2026, 7, 1)



def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: scan_table(spark, tables_dir, t) for t in TASK_TABLES}


def assignee_monthly_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assignee_monthly_output(_all_tables(spark, tables_dir))


def assignee_monthly_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assignee_monthly_leaderboard(A.assignee_monthly_output(_all_tables(spark, tables_dir)))


def cycle_time_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cycle_time_by_month(_all_tables(spark, tables_dir))


def current_stage_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.current_stage_distribution(_all_tables(spark, tables_dir))


def backlog_aging_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.backlog_aging(_all_tables(spark, tables_dir), as_of)


def reason_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reason_ranking(_all_tables(spark, tables_dir))


def installs_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installs_by_country_month(scan_table(spark, tables_dir, "installation_tasks"))


def churn_by_reason_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.churn_by_reason_month(scan_table(spark, tables_dir, "churned_tasks"))


def churned_fee_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.churned_fee_by_country(scan_table(spark, tables_dir, "churned_tasks"))


def menu_type_mix_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.menu_type_mix_monthly(scan_table(spark, tables_dir, "fulfillment_tasks"))


def denial_rate_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.denial_rate_by_country_month(scan_table(spark, tables_dir, "installation_tasks"))


def qa_approval_rate_by_assignee_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.qa_approval_rate_by_assignee(scan_table(spark, tables_dir, "qa_tasks"))


def deal_conversion_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.deal_conversion_by_month(scan_table(spark, tables_dir, "deal_tasks"))


def assignee_open_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assignee_open_workload(_all_tables(spark, tables_dir))


def workflow_monthly_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.workflow_monthly_overview(_all_tables(spark, tables_dir), SPAN_FIRST, SPAN_LAST)


def team_monthly_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.team_monthly_output(_all_tables(spark, tables_dir), _roster(spark, tables_dir))


def unrostered_assignees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unrostered_assignees(_all_tables(spark, tables_dir), _roster(spark, tables_dir))


def stage_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all(
        [SN.stage_transitions(df).select(F.lit(t).alias("source_table"), "*") for t, df in _all_tables(spark, tables_dir).items()]
    )


def time_in_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all(
        [SN.time_in_stage(df).select(F.lit(t).alias("source_table"), "*") for t, df in _all_tables(spark, tables_dir).items()]
    )


def installation_backlog_by_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.installation_backlog_by_stage(_tasks(spark, tables_dir, "installations"))


def yearly_stage_totals_job(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2024, 2025, 2026)) -> DataFrame:
    return S.yearly_stage_totals(_tasks(spark, tables_dir, "qa"), _tasks(spark, tables_dir, "deals"), years)


# Roster history ----------------------------------------------------------------


def monthly_headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_headcount(_roster(spark, tables_dir), SPAN_FIRST, SPAN_LAST)


def monthly_attrition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_attrition(_roster(spark, tables_dir), SPAN_FIRST, SPAN_LAST)


def rehired_staff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rehired_staff(_roster(spark, tables_dir))


# Data quality ---------------------------------------------------------------------


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = dict(_all_tables(spark, tables_dir), staff_roster=_roster(spark, tables_dir))
    return A.union_all([Q.column_profile(df, t) for t, df in tables.items()])


def exact_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = dict(_all_tables(spark, tables_dir), staff_roster=_roster(spark, tables_dir))
    return A.union_all([Q.exact_duplicate_rows(df, t) for t, df in tables.items()])


def snapshot_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all([Q.snapshot_conflicts(df, t) for t, df in _all_tables(spark, tables_dir).items()])


def late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all([Q.late_rows(df, t) for t, df in _all_tables(spark, tables_dir).items()])


def stage_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all(
        [Q.stage_vocabulary(_tasks(spark, tables_dir, wf), WORKFLOW_TABLES[wf], S.recognized_stage(wf)) for wf in WORKFLOW_TABLES]
    )


def assignee_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = A.union_all([df.select("gid", "assigne_name") for df in _all_tables(spark, tables_dir).values()])
    return Q.assignee_name_variants(rows)


def completed_flag_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all([Q.completed_flag_mismatch(df, t) for t, df in _all_tables(spark, tables_dir).items()])


def timestamp_anomalies_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.union_all([Q.timestamp_anomalies(df, t, ts_literal(as_of)) for t, df in _all_tables(spark, tables_dir).items()])


def roster_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.roster_anomalies(_roster(spark, tables_dir))


def load_volume_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.union_all([Q.load_volume_by_day(df, t) for t, df in _all_tables(spark, tables_dir).items()])


# Sources, sinks and scheduled runs --------------------------------------------


def churned_preview_job(
    spark: SparkSession, tables_dir: str, n: int = 10, order_by: list[str] | None = None, as_json: bool = False
) -> DataFrame:
    """Up to ``n`` churned tasks, as typed columns or as one JSON object each."""
    rows = P.preview(scan_table(spark, tables_dir, "churned_tasks"), n, order_by)
    return P.json_records(rows) if as_json else rows


def scorecard_json_export_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, year: int = 2025, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    out = out_dir or new_run_dir(spark, "scorecard-json")
    return H.export_scorecards(_workflow_tables(spark, tables_dir), _roster(spark, tables_dir), out, year, as_of)


#: Reporting year and customs of each office that gets the scorecards.
OFFICES = {"home": (2025, S.HOME), "north": (2026, S.Office(offset=-6, voluntary="retiro voluntario"))}


def scorecard_settings_run_job(
    spark: SparkSession,
    tables_dir: str,
    settings: dict[str, tuple[int, S.Office]] = OFFICES,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    return H.run_settings(_workflow_tables(spark, tables_dir), _roster(spark, tables_dir), settings, as_of)


def churned_records_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every churned-client row as a line of JSON; returns ``gid, record``."""
    rows = scan_declared(spark, tables_dir, "churned_tasks")
    return P.export_records(rows, "gid", out_dir or new_run_dir(spark, "churned-records"))


def task_snapshot_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return I.ingest_task_snapshots(spark, tables_dir, out_dir or new_run_dir(spark, "snapshot-ingest"))


def roster_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return I.ingest_roster(spark, tables_dir, out_dir or new_run_dir(spark, "roster-ingest"))


def task_current_state_merge_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every task table's load batches into its current-state table.
    The tables are independent, so their merges run as concurrent jobs."""
    base = state_dir or new_run_dir(spark, "current-state")

    def merge(item):
        table, df = item
        source = df.select(F.lit(table).alias("source_table"), *M.COMMON)
        return M.merge_loads(spark, source, f"{base}/{table}")

    with ThreadPoolExecutor(max_workers=len(TASK_TABLES)) as pool:
        frames = list(pool.map(merge, _all_tables(spark, tables_dir).items()))
    return A.union_all(frames)


def all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_table`` and the common columns of every task row."""
    return A.union_all([df.select(F.lit(t).alias("source_table"), *M.COMMON) for t, df in _all_tables(spark, tables_dir).items()])


def task_stage_history_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add the task rows that are new to the stage history at ``history_dir``."""
    return SH.add_snapshots(spark, all_snapshots(spark, tables_dir), history_dir or new_run_dir(spark, "stage-history"))


def scorecard_history_run_job(
    spark: SparkSession, tables_dir: str, history_dir: str | None = None, year: int = 2025, rerun: bool = False
) -> DataFrame:
    dates = H.monthly_run_dates(dt.date(2025, 2, 1), dt.date(2026, 8, 1))
    out = history_dir or new_run_dir(spark, "scorecard-history")
    return H.run_scorecard_history(spark, _workflow_tables(spark, tables_dir), _roster(spark, tables_dir), out, dates, year, rerun)


# Approximate aggregates and forecasts ---------------------------------------------


def approx_distinct_tasks_monthly_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return AP.approx_distinct_tasks_monthly(_workflow_tables(spark, tables_dir), year)


def approx_cycle_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_cycle_time_quantiles(_all_tables(spark, tables_dir))


def approx_heavy_assignees_job(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    return AP.heavy_assignees(_all_tables(spark, tables_dir), threshold)


def throughput_forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return FC.throughput_forecast(_all_tables(spark, tables_dir), as_of)


def monthly_stage_totals_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.monthly_stage_totals(_tasks(spark, tables_dir, "qa"), _tasks(spark, tables_dir, "deals"), year)


def rolling_28_day_throughput_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.rolling_28_day_throughput(_workflow_tables(spark, tables_dir), year)


def week_over_week_change_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return S.week_over_week_change(_workflow_tables(spark, tables_dir), year)


def assignee_cycle_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assignee_cycle_time(_all_tables(spark, tables_dir))


# Staff and tasks ------------------------------------------------------------------


def open_task_reassignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.open_task_reassignment(_workflow_tables(spark, tables_dir), _roster(spark, tables_dir))


def output_by_tenure_job(
    spark: SparkSession, tables_dir: str, first: dt.date = SPAN_FIRST, last: dt.date = dt.date(2026, 7, 31)
) -> DataFrame:
    return ST.output_by_tenure(_workflow_tables(spark, tables_dir), _roster(spark, tables_dir), first, last)


def restated_monthly_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.restated_monthly_output(_workflow_tables(spark, tables_dir))


def duplicate_tasks_job(spark: SparkSession, tables_dir: str, within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    return CL.duplicate_tasks(_all_tables(spark, tables_dir), within)


def client_journey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_journey(_all_tables(spark, tables_dir))


def task_mart_job(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build, check and publish the mart at ``mart_dir``; returns it as readers
    see it."""
    tables = _workflow_tables(spark, tables_dir)
    mart = MT.task_mart(tables, _roster(spark, tables_dir))
    return MT.publish_mart(spark, mart, tables, mart_dir or new_run_dir(spark, "task-mart"))


def task_turnaround_estimate_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return TA.turnaround_estimates(spark, _workflow_tables(spark, tables_dir), model_dir or new_run_dir(spark, "turnaround"))


def client_retention_cohorts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return CL.client_retention_cohorts(_all_tables(spark, tables_dir), as_of)


def daily_board_flow_job(
    spark: SparkSession, tables_dir: str, first: dt.date = SPAN_FIRST, last: dt.date = dt.date(2026, 7, 31)
) -> DataFrame:
    return SN.daily_board_flow(all_snapshots(spark, tables_dir), first, last)


def scorecard_evidence_job(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return EV.scorecard_evidence(_workflow_tables(spark, tables_dir), year)


def pseudonymous_export_job(
    spark: SparkSession, tables_dir: str, secret: bytes | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export tasks and staff without names. Without a ``secret`` one is drawn
    for this run and forgotten, so the codes match no other export."""
    tables, out = _all_tables(spark, tables_dir), out_dir or new_run_dir(spark, "pseudonymous-export")
    return SR.export(spark, tables, _roster(spark, tables_dir), secret or secrets.token_bytes(32), out)


def installation_loss_risk_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    rows = _tasks(spark, tables_dir, "installations")
    return LR.installation_loss_risk(spark, rows, model_dir or new_run_dir(spark, "loss-risk"))
