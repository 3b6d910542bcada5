"""Edge cases of the scorecards on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opskpi.operators import roster as R
from opskpi.operators.tally import round2_ratio
from opskpi.plans import scorecards as S
from tests.rows import empty, roster, table

AS_OF = dt.datetime(2026, 8, 1, 3, 0)
T = dt.datetime


def menu(spark, rows):
    return table(spark, "fulfillment_tasks", [{"section_name": "Done", "type_menu": "New Menu", "assigne_name": "ana", **r} for r in rows])


def installs(spark, rows):
    base = {"section_name": "Installed", "completed": True, "assigne_name": "ana", "country": "US"}
    return table(spark, "installation_tasks", [{**base, **r} for r in rows])


def qa(spark, rows):
    return table(spark, "qa_tasks", [{"section_name": "Approved", "assigne_name": "ana", **r} for r in rows])


def deals(spark, rows):
    return table(spark, "deal_tasks", [{"section_name": "Done", "assigne_name": "ana", **r} for r in rows])


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_year_starts_at_local_midnight(spark):
    df = menu(spark, [{"completed_at": T(2025, 1, 1, 4, 59, 59)}, {"completed_at": T(2025, 1, 1, 5, 0, 0)}])
    assert one(S.menu_type_totals(df)).total_new_menus == 1


def test_year_end_open_ended_vs_exact(spark):
    stamps = [T(2026, 1, 1, 4, 59, 59), T(2026, 1, 1, 5, 0, 0)]
    m = menu(spark, [{"completed_at": t} for t in stamps])
    assert one(S.menu_type_totals(m)).total_new_menus == 2
    q = qa(spark, [{"created_at": t, "gid": str(1000000000000000 + i)} for i, t in enumerate(stamps)])
    assert one(S.qa_stage_totals(q)).total_approved == 1


def test_first_week_belongs_to_previous_year(spark, ):
    m = menu(spark, [{"completed_at": T(2025, 1, 1, 12)}])
    p = one(S.peaks(m, S.MENUS))
    assert (p.top_week_name, p.top_month_name) == ("30 - Dec - 2024", "Jan 2025")
    q = qa(spark, [{"created_at": T(2025, 1, 1, 12)}])
    assert one(S.peaks(q, S.QA)).top_week_name == "30 Dec 2024"


def test_ties_go_to_the_earliest_bucket(spark):
    m = menu(spark, [{"completed_at": T(2025, 4, 3, 12)}, {"completed_at": T(2025, 2, 3, 12)}])
    p = one(S.peaks(m, S.MENUS))
    assert (p.top_month_name, p.top_month_total) == ("Feb 2025", 1)


def test_smallest_manager_wins_departed_or_not(spark):
    r = roster(spark, [
        {"name": "B", "team": "Fulfillment", "role": "Manager", "status": "Activo"},
        {"name": "A", "team": "Fulfillment", "role": "Manager", "status": "Despido"},
    ])
    card = one(S.menu_scorecard(menu(spark, [{"completed_at": T(2025, 3, 1, 12)}]), r, as_of=AS_OF))
    assert card.manager == "A"


def test_empty_roster(spark):
    card = one(S.qa_scorecard(qa(spark, [{"created_at": T(2025, 3, 1)}]), empty(spark, "staff_roster"), as_of=AS_OF))
    assert card.manager is None and card.total_team == 0 and card.total_rotation == 0


def test_menu_scorecard_without_new_menus_is_empty(spark):
    m = menu(spark, [{"completed_at": T(2025, 3, 1, 12), "type_menu": "Update"}])
    assert S.menu_scorecard(m, empty(spark, "staff_roster"), as_of=AS_OF).count() == 0
    assert len(S.menu_scorecard(m, empty(spark, "staff_roster"), as_of=AS_OF).columns) == 17


def test_installation_scorecard_without_denials_is_empty(spark):
    i = installs(spark, [{"completed_at": T(2025, 3, 1, 12)}])
    assert S.installation_scorecard(i, empty(spark, "staff_roster"), as_of=AS_OF).count() == 0


def test_nothing_installed_gives_no_peaks(spark):
    i = installs(spark, [{"completed_at": T(2025, 3, 1, 12), "completed": False}])
    assert S.peaks(i, S.INSTALLATIONS).count() == 0
    assert one(S.installation_stage_totals(i)).total_installed == 0


def test_empty_qa_and_deal_scorecards_have_one_row(spark):
    r = empty(spark, "staff_roster")
    q = one(S.qa_scorecard(empty(spark, "qa_tasks"), r, as_of=AS_OF))
    assert (q.total_approved, q.total_rejected, q.period, q.top_person_name, q.top_month_total) == (0, 0, None, None, None)
    d = one(S.deal_scorecard(empty(spark, "deal_tasks"), r, as_of=AS_OF))
    assert (d.total_done, d.total_paused, d.period, d.top_day_name) == (0, 0, None, None)


def test_period_starts_at_first_month_of_any_stage(spark):
    q = qa(spark, [{"created_at": T(2025, 1, 20), "section_name": "Paused"}, {"created_at": T(2025, 3, 5), "gid": "1000000000000009"}])
    assert one(S.qa_scorecard(q, empty(spark, "staff_roster"), as_of=AS_OF)).period == "Jan 2025 - 31 Jul 2026"


def test_average_skips_idle_months(spark):
    m = menu(spark, [{"completed_at": T(2025, 1, d, 12)} for d in (3, 4, 5)] + [{"completed_at": T(2025, 3, 3, 12)}])
    assert one(S.peaks(m, S.MENUS)).monthly_average == Decimal("2.00")


def test_rounding_is_half_away_from_zero_and_exact(spark):
    got = spark.range(1).select(
        round2_ratio(F.lit(41), F.lit(40)).alias("a"),
        round2_ratio(F.lit(1), F.lit(8)).alias("b"),
        round2_ratio(F.lit(2), F.lit(3)).alias("c"),
        round2_ratio(F.lit(5), F.lit(0)).alias("d"),
    ).first()
    assert (got.a, got.b, got.c, got.d) == (Decimal("1.03"), Decimal("0.13"), Decimal("0.67"), None)


def test_assistant_manager_is_manager_and_staff(spark):
    r = roster(spark, [{"name": "Ana", "team": "Fulfillment", "role": "Assistant Manager", "status": "Activo"}])
    card = one(S.menu_scorecard(menu(spark, [{"completed_at": T(2025, 3, 1, 12)}]), r, as_of=AS_OF))
    assert (card.manager, card.total_team) == ("Ana", 1)


def test_exit_patterns(spark):
    rows = [{"name": n, "role": "Analyst", "status": s} for n, s in (("a", "Involuntario"), ("b", "despido voluntario"), ("c", "Fin de contrato"))]
    menus = one(R.roster_measures(roster(spark, [{**r, "team": "Fulfillment"} for r in rows]), "Fulfillment", "Fulfillment", R.NOT_MANAGER))
    assert (menus.voluntary, menus.dismissal, menus.voluntary + menus.dismissal) == (2, 1, 3)
    launch = one(R.product_launch_roster_summary(roster(spark, [{**r, "team": "Product Launch"} for r in rows])))
    assert (launch.voluntary, launch.dismissal, launch.non_active) == (2, 1, 3)


def test_null_role_or_status_counts_nowhere(spark):
    r = roster(spark, [
        {"name": "a", "team": "Quality Assurance", "role": None, "status": "Activo"},
        {"name": "b", "team": "Quality Assurance", "role": "Analyst", "status": None},
    ])
    m = one(R.roster_measures(r, "Quality Assurance", "Quality Assurance", R.NOT_MANAGER))
    assert (m.active, m.non_active, m.voluntary, m.dismissal) == (0, 0, 0, 0)


def test_padded_stage(spark):
    i = installs(spark, [{"completed_at": T(2025, 3, 1, 12), "section_name": " Installed"}])
    assert one(S.installation_stage_totals(i)).total_installed == 1
    m = menu(spark, [{"completed_at": T(2025, 3, 1, 12), "section_name": " Done"}])
    assert one(S.menu_type_totals(m)).total_new_menus == 0
    d = deals(spark, [{"completed_at": T(2025, 3, 1, 12), "section_name": " Done"}])
    assert one(S.deal_stage_totals(d)).total_done == 0


def test_blank_assignees(spark):
    names = ["", "", "a"]
    m = menu(spark, [{"completed_at": T(2025, 3, 1, 12), "assigne_name": n} for n in names])
    assert tuple(one(S.top_assignee(m, S.MENUS))) == ("", 2)
    i = installs(spark, [{"completed_at": T(2025, 3, 1, 12), "assigne_name": n, "gid": str(2000000000000000 + k)} for k, n in enumerate(names)])
    assert tuple(one(S.top_assignee(i, S.INSTALLATIONS))) == ("", 2)
    q = qa(spark, [{"created_at": T(2025, 3, 1, 12), "assigne_name": n, "gid": str(3000000000000000 + k)} for k, n in enumerate(names)])
    assert tuple(one(S.top_assignee(q, S.QA))) == ("a", 1)
    d = deals(spark, [{"completed_at": T(2025, 3, 1, 12), "assigne_name": n, "gid": str(4000000000000000 + k)} for k, n in enumerate(names)])
    assert tuple(one(S.top_assignee(d, S.DEALS))) == ("a", 1)


def test_repeated_id_across_months(spark):
    gid = "1000000000000042"
    m = menu(spark, [{"completed_at": T(2025, 1, 10, 12), "gid": gid}, {"completed_at": T(2025, 2, 10, 12), "gid": gid}])
    assert one(S.peaks(m, S.MENUS)).monthly_average == Decimal("1.00")
    assert one(S.menu_type_totals(m)).total_new_menus == 2
    i = installs(spark, [{"completed_at": T(2025, 1, 10, 12), "gid": gid}, {"completed_at": T(2025, 2, 10, 12), "gid": gid}])
    assert one(S.peaks(i, S.INSTALLATIONS)).monthly_average == Decimal("0.50")
    assert one(S.installation_stage_totals(i)).total_installed == 1


def test_null_id(spark):
    m = table(spark, "fulfillment_tasks", [{"gid": None, "section_name": "Done", "type_menu": "New Menu", "completed_at": T(2025, 3, 1), "assigne_name": "a", "task_name": "x", "modified_at": T(2025, 3, 1), "synced_at": T(2025, 3, 1)}], fill_times=False)
    assert one(S.menu_type_totals(m)).total_new_menus == 1
    q = table(spark, "qa_tasks", [{"gid": None, "section_name": "Approved", "created_at": T(2025, 3, 1), "assigne_name": "a", "task_name": "x", "modified_at": T(2025, 3, 1), "synced_at": T(2025, 3, 1)}], fill_times=False)
    assert one(S.qa_stage_totals(q)).total_approved == 0
    assert tuple(one(S.top_assignee(q, S.QA))) == ("a", 0)


def test_completed_flag(spark):
    i = installs(spark, [{"completed_at": T(2025, 3, 1, 12), "completed": False}])
    assert one(S.installation_stage_totals(i)).total_installed == 0
    q = qa(spark, [{"created_at": T(2025, 3, 1, 12), "completed": False}])
    assert one(S.qa_stage_totals(q)).total_approved == 1
    d = deals(spark, [{"completed_at": T(2025, 3, 1, 12), "completed": False}])
    assert one(S.deal_stage_totals(d)).total_done == 1


def test_event_time_per_workflow(spark):
    row = {"created_at": T(2024, 12, 15, 12), "completed_at": T(2025, 1, 15, 12)}
    assert one(S.qa_stage_totals(qa(spark, [row]))).total_approved == 0
    assert one(S.deal_stage_totals(deals(spark, [row]))).total_done == 1
    assert one(S.qa_stage_totals(qa(spark, [{"created_at": None, "completed_at": T(2025, 1, 15, 12)}]))).total_approved == 1


def test_old_backlog_counts(spark):
    i = installs(spark, [{"section_name": "Pending", "created_at": T(2019, 5, 1), "completed": False}])
    assert one(S.installation_backlog(i)).total_in_progress == 1


def test_name_ties_go_to_the_smallest_name(spark):
    m = menu(spark, [{"completed_at": T(2025, 3, 1, 12), "assigne_name": n} for n in ("bea", "Ana", "ana")])
    assert tuple(one(S.top_assignee(m, S.MENUS))) == ("Ana", 1)
    q = qa(spark, [
        {"created_at": T(2025, 3, 1), "section_name": "Paused", "reason_pause": r, "gid": str(5000000000000000 + k)}
        for k, r in enumerate(["Waiting", " Photos", "Photos "])
    ])
    assert tuple(one(S.top_pause_reason(q))) == ("Photos", 2)


def test_period_with_the_live_clock(spark):
    q = qa(spark, [{"created_at": T(2025, 2, 1, 12)}])
    period = one(S.qa_scorecard(q, empty(spark, "staff_roster"), as_of=None)).period
    assert period.startswith("Feb 2025 - ") and len(period) == len("Feb 2025 - 01 Jan 2027")
