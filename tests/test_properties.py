"""Properties that hold on any input: row order and partitioning change
nothing, duplicating every row doubles only row counts, and a peak day never
exceeds its week's or month's peak."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opskpi.plans import scorecards as S
from opskpi.sources.tables import scan_table

AS_OF = dt.datetime(2026, 8, 1, 3)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = ["fulfillment_tasks", "installation_tasks", "qa_tasks", "deal_tasks", "staff_roster"]
    return {n: scan_table(spark, folder, n) for n in names}


def cards(t):
    r = t["staff_roster"]
    return {
        "menus": S.menu_scorecard(t["fulfillment_tasks"], r, as_of=AS_OF).collect(),
        "installations": S.installation_scorecard(t["installation_tasks"], r, as_of=AS_OF).collect(),
        "qa": S.qa_scorecard(t["qa_tasks"], r, as_of=AS_OF).collect(),
        "deals": S.deal_scorecard(t["deal_tasks"], r, as_of=AS_OF).collect(),
    }


def test_order_and_partitioning_change_nothing(tables):
    base = cards(tables)
    shuffled = {n: df.repartition(7).orderBy(F.rand(3)) for n, df in tables.items()}
    assert cards(shuffled) == base


def test_duplicating_rows(tables):
    base = cards(tables)
    doubled = cards({n: df.unionByName(df) for n, df in tables.items()})
    for report in ("installations", "qa", "deals"):
        a, b = base[report][0].asDict(), doubled[report][0].asDict()
        roster_cols = {"total_rotation", "voluntary", "dismissal", "total_team"}
        assert {k: v for k, v in a.items() if k not in roster_cols} == {k: v for k, v in b.items() if k not in roster_cols}
        assert all(b[k] == 2 * a[k] for k in roster_cols)
    a, b = base["menus"][0], doubled["menus"][0]
    for col in ("total_new_menus", "total_updated_menus", "top_month_total", "top_week_total", "top_day_total", "top_person_total"):
        assert b[col] == 2 * a[col]
    # Same months, twice the rows: the unrounded average doubles.
    assert abs(b.monthly_average - 2 * a.monthly_average) <= Decimal("0.01")


def test_peak_day_within_week_within_month(tables):
    for name, wf in S.WORKFLOWS.items():
        for p in S.peaks(tables[wf.table], wf).collect():
            assert p.top_day_total <= p.top_week_total
            assert p.top_day_total <= p.top_month_total


def test_fused_scorecard_equals_standalone_kpis(tables):
    t = tables["qa_tasks"]
    card = S.qa_scorecard(t, tables["staff_roster"], as_of=AS_OF).first()
    totals = S.qa_stage_totals(t).first()
    assert card.total_approved == totals.total_approved and card.total_paused == totals.total_paused
    person = S.top_assignee(t, S.QA).first()
    assert (card.top_person_name, card.top_person_total) == (person.top_person_name, person.top_person_total)


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    base = cards(tables)
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert cards(tables) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_current_state_reports_do_not_depend_on_session_time_zone(spark, data_dir):
    from opskpi.plans import jobs as J

    folder = os.path.join(data_dir, "sf0.001")
    names = ("assignee_monthly_output", "cycle_time_by_month", "backlog_aging", "time_in_stage")
    base = {n: sorted(map(tuple, getattr(J, n + "_job")(spark, folder).collect()), key=repr) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert sorted(map(tuple, getattr(J, n + "_job")(spark, folder).collect()), key=repr) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_single_scan_deal_timeline_equals_two_branch_union(tables):
    from collections import Counter

    from opskpi.functions import ascii_trim, in_year
    from opskpi.operators.calendar import DEAL_OPEN_STAGES, deal_timeline, with_buckets

    deals = tables["deal_tasks"]
    done = deals.where((F.col("section_name") == "Done") & F.col("completed_at").isNotNull() & in_year("completed_at", 2025))
    open_ = deals.where(F.col("section_name").isin(DEAL_OPEN_STAGES) & F.col("created_at").isNotNull() & in_year("created_at", 2025))
    cols = [F.col("gid"), ascii_trim("assigne_name").alias("assigne_name"), ascii_trim("section_name").alias("section_name"), "completed", "day", "week", "month"]
    branches = with_buckets(done, F.col("completed_at")).select(*cols).unionByName(with_buckets(open_, F.col("created_at")).select(*cols))
    assert Counter(map(tuple, deal_timeline(deals).collect())) == Counter(map(tuple, branches.collect()))
