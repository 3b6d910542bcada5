"""Plan shape: the year filter reaches the Parquet scan, each scorecard
reads its task table once, and no Python runs per row."""

import os

import pytest

from opskpi.plans import jobs as J


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job,table", [
    (J.menu_scorecard_job, "fulfillment_tasks"),
    (J.installation_scorecard_job, "installation_tasks"),
    (J.qa_scorecard_job, "qa_tasks"),
    (J.deal_scorecard_job, "deal_tasks"),
])
def test_scorecard_scans_task_table_once_with_pushed_filters(spark, folder, job, table):
    plan = plan_text(job(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]
    assert len(scans) == 1, scans
    assert "PushedFilters: [" in scans[0] and "PushedFilters: []" not in scans[0]
    assert "notes" not in scans[0].split("ReadSchema")[-1]


def test_no_python_in_batch_plans(spark, folder):
    for name in ("menu_scorecard", "workflow_throughput", "assignee_monthly_output", "column_profile", "monthly_headcount"):
        plan = plan_text(getattr(J, name + "_job")(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_current_state_is_limited_before_the_shuffle(spark, folder):
    plan = plan_text(J.current_stage_distribution_job(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
