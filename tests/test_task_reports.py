"""Published marts, office settings, JSON records and turnaround estimates."""

import datetime as dt
import json
import os

import pytest

from opskpi.plans import jobs as J
from opskpi.plans import mart as MT
from opskpi.plans import scorecards as S
from opskpi.plans import turnaround as TA
from opskpi.sources.tables import SCHEMAS, WORKFLOW_TABLES
from tests.rows import empty, roster, table

T = dt.datetime


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_mart_is_replaced_only_after_its_check(spark, tmp_path):
    tables = {t: empty(spark, t) for t in WORKFLOW_TABLES.values()}
    tables["qa_tasks"] = table(spark, "qa_tasks", [{"gid": "1", "task_name": "QA -  Café "}, {"gid": "2", "task_name": "no mark"}])
    mart = MT.task_mart(tables, empty(spark, "staff_roster"))
    first = MT.publish_mart(spark, mart, tables, str(tmp_path / "m")).collect()
    assert sorted((r.gid, r.kind, r.client) for r in first) == [("1", "QA", "Café"), ("2", None, "no mark")]
    for wrong in (mart.where("gid = '1'"), mart.unionAll(mart), mart.withColumn("workflow", mart.gid)):
        with pytest.raises(ValueError):
            MT.publish_mart(spark, wrong, tables, str(tmp_path / "m"))
        assert MT.read_mart(spark, str(tmp_path / "m")).collect() == first


def test_scorecards_as_json(spark, small):
    for job in (J.menu_scorecard_job, J.installation_scorecard_job, J.qa_scorecard_job, J.deal_scorecard_job):
        row = job(spark, small).first().asDict()
        (record,) = job(spark, small, as_json=True).collect()
        got = json.loads(record.json)
        assert list(got) == list(row)
        assert {k: v for k, v in got.items() if k != "monthly_average"} == {k: v for k, v in row.items() if k != "monthly_average"}


def test_offices_have_their_own_dates_and_exit_words(spark):
    # Made-up deals: the first one is done at 05:30 UTC on New Year's Day.
    deals = table(spark, "deal_tasks", [
        {"section_name": "Done", "completed_at": T(2025, 1, 1, 5, 30)},
        {"section_name": "Done", "completed_at": T(2025, 3, 1, 5, 30)},
    ])
    staff = [{"name": "A", "status": "Retiro Voluntario"}, {"name": "B", "status": "involuntario"}, {"name": "C", "status": "BAJA_1"}]
    people = roster(spark, [{"team": "Business Operation", "role": "System Specialist", **s} for s in staff])
    home = S.deal_scorecard(deals, people, 2025, T(2025, 6, 1, 5, 30)).first()
    assert (home.total_done, home.top_day_name, home.voluntary, home.dismissal) == (2, "01 Jan 2025", 2, 0)
    office = S.Office(offset=-6, voluntary="retiro VOLUNTARIO", dismissal="_")
    north = S.deal_scorecard(deals, people, 2025, T(2025, 6, 1, 5, 30), office).first()
    assert (north.total_done, north.top_day_name, north.voluntary, north.dismissal) == (1, "28 Feb 2025", 1, 1)
    assert north.period == "Feb 2025 - 31 May 2025"


def test_settings_run_repeats_the_export_for_home(spark, small):
    rows = J.scorecard_settings_run_job(spark, small).collect()
    export = {r.report: json.loads(r.payload) for r in J.scorecard_json_export_job(spark, small).collect()}
    assert {r.report: json.loads(r.payload) for r in rows if r.setting == "home"} == export
    assert any(r.setting == "north" for r in rows)


def test_churned_records_round_trip(spark, small, tmp_path):
    got = J.churned_records_export_job(spark, small, str(tmp_path / "out")).collect()
    source = J.scan_declared(spark, small, "churned_tasks")
    back = spark.read.schema(SCHEMAS["churned_tasks"]).json(str(tmp_path / "out"))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, source.collect()), key=key)
    assert all(set(json.loads(r.record)) == set(source.columns) for r in got) and len(got) == source.count()


def test_turnaround_covers_the_test_tasks(spark, data_dir, tmp_path):
    got = J.task_turnaround_estimate_job(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path / "m"))
    assert got.where("NOT (likely_hours > 0 AND likely_hours <= safe_hours)").count() == 0
    assert got.groupBy("workflow", "gid").count().where("count > 1").count() == 0
    report = spark.read.parquet(str(tmp_path / "m" / "coverage")).collect()
    n = sum(r.tasks for r in report)
    for name, level in TA.LEVELS.items():
        assert abs(sum(r[f"within_{name}"] * r.tasks for r in report) / n - level) <= 0.05 + n**-0.5
