"""Evidence adds up to the scorecards; shared tables hold codes for names; loss
estimates equal a plain version."""

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pytest

from opskpi.plans import evidence as EV
from opskpi.plans import jobs as J
from opskpi.plans import loss_risk as LR
from opskpi.plans import sharing as SR
from opskpi.sources.tables import WORKFLOW_TABLES
from tests.rows import empty, roster, table

T = dt.datetime
STAFF_FIGURES = {"total_rotation", "voluntary", "dismissal", "total_team"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evidence_adds_up_to_every_figure(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = defaultdict(Counter)
    for r in J.scorecard_evidence_job(spark, tables).collect():
        got[r.report][r.figure] += r.rows if r.report == "menus" else 1
    for report, job in {"menus": J.menu_scorecard_job, "installations": J.installation_scorecard_job, "qa": J.qa_scorecard_job, "deals": J.deal_scorecard_job}.items():
        card = job(spark, tables)
        row = card.first()
        figures = [c for c, kind in card.dtypes if kind == "bigint" and c not in STAFF_FIGURES]
        assert got[report] == ({c: row[c] for c in figures if row[c]} if row else {}), report


def test_evidence_names_the_rows_of_the_winner(spark):
    done = {"section_name": "Done", "type_menu": "New Menu"}
    tables = {t: empty(spark, t) for t in WORKFLOW_TABLES.values()}
    # Made-up tasks: task 1 was stored twice, task 3 is of another day and person.
    tables["fulfillment_tasks"] = table(spark, "fulfillment_tasks", [
        {"gid": "1", "assigne_name": "Ana", "completed_at": T(2025, 3, 3, 12), **done},
        {"gid": "1", "assigne_name": "Ana", "completed_at": T(2025, 3, 3, 12), **done},
        {"gid": "2", "assigne_name": "Ana", "completed_at": T(2025, 3, 3, 13), **done},
        {"gid": "3", "assigne_name": "Bo", "completed_at": T(2025, 3, 4, 12), **done},
    ])
    # One installation without a denial: that scorecard has no row.
    tables["installation_tasks"] = table(spark, "installation_tasks", [
        {"section_name": "Installed", "completed": True, "assigne_name": "Ana", "country": "US", "completed_at": T(2025, 3, 3)}
    ])
    got = {(r.report, r.figure, r.gid): r.rows for r in EV.scorecard_evidence(tables).collect()}
    everyone, best = {"1": 2, "2": 1, "3": 1}, {"1": 2, "2": 1}
    figures = {"total_new_menus": everyone, "top_month_total": everyone, "top_week_total": everyone, "top_day_total": best, "top_person_total": best}
    assert got == {("menus", f, g): n for f, rows in figures.items() for g, n in rows.items()}


def test_shared_tables_join_by_code_and_hold_no_names(spark, tmp_path):
    # Made-up people, clients and secret.
    secret = b"made-up secret for this test"
    rows = [("QA - Café Sol", "  José  Díaz"), ("Menu - café Sol", "JOSÉ DÍAZ "), ("Café Sol", "Jose Diaz"), (" - ", "  "), ("x - José Díaz", None)]
    tables = {"qa_tasks": table(spark, "qa_tasks", [{"gid": str(i), "task_name": t, "assigne_name": a} for i, (t, a) in enumerate(rows)] + [{"gid": "0", "task_name": rows[0][0]}])}
    people = roster(spark, [{"name": "josé díaz", "team": "QA"}, {"name": " "}])
    tasks = SR.export(spark, tables, people, secret, str(tmp_path / "a")).collect()
    by = defaultdict(list)
    for r in tasks:
        by[r.gid].append(r)
    one = {g: r[0] for g, r in by.items()}
    staff = spark.read.parquet(str(tmp_path / "a" / "staff_roster"))
    assert len(tasks) == 6 and "name" not in staff.columns
    assert {r.person_code for r in staff.collect()} == {one["1"].person_code, None}
    assert one["0"].client_code == one["2"].client_code != one["1"].client_code
    assert one["2"].person_code != one["1"].person_code and one["3"].person_code is one["3"].client_code is one["4"].person_code is None
    assert one["4"].client_code != one["1"].person_code
    key = hmac.digest(secret, b"person", "sha256")
    assert one["1"].person_code == hmac.new(key, "josé díaz".encode(), hashlib.sha256).hexdigest()
    other = SR.export(spark, tables, people, secret + b"2", str(tmp_path / "b")).collect()
    assert not {r.person_code for r in other if r.person_code} & {r.person_code for r in tasks}
    assert secret.decode() not in SR.pseudonymous_tasks(tables, secret)._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        SR.pseudonymous_tasks(tables, b"short")


def test_loss_risk_equals_a_plain_version(spark, data_dir, tmp_path):
    # Made-up installations with unseen groups, a changed country and an open task.
    ends = [("US", "Tablet", "Denied")] * 30 + [("us ", "Tablet", " installed")] * 10 + [("MX", "Tablet", "Installed")] * 7 + [(None, None, "cancelled")]
    rows = [{"gid": f"g{i}", "country": c, "task_name": f"{k} - A" if k else "A", "section_name": s} for i, (c, k, s) in enumerate(ends)]
    rows += [{"gid": "g0", "country": "MX", "section_name": "Denied", "modified_at": T(2025, 7, 1)}]
    asked = [("US", "Tablet"), ("US", "Move"), ("CL", "Tablet"), (None, None)]
    rows += [{"gid": f"open{i}", "country": c, "task_name": f"{k} - B" if k else "B", "section_name": None} for i, (c, k) in enumerate(asked)]
    tasks = LR.risk_tasks(table(spark, "installation_tasks", rows))
    got = {r.gid: r.loss_probability for r in LR.with_risk(tasks, LR.fit_loss_risk(tasks)).collect()}
    past = [((c or "").strip().lower(), (k or "").lower(), s.strip().lower() != "installed") for c, k, s in ends]
    for i, (c, k) in enumerate(asked):
        own = ((c or "").lower(), (k or "").lower())
        share = (sum(lost for *_, lost in past) + 0.5) / (len(past) + 1)
        for width in (1, 2):
            group = [lost for *key, lost in past if tuple(key[:width]) == own[:width]]
            share = (sum(group) + LR.WEIGHT * share) / (len(group) + LR.WEIGHT)
        assert got[f"open{i}"] == pytest.approx(share)
    nothing = LR.fit_loss_risk(tasks.limit(0))
    assert {r.loss_probability for r in LR.with_risk(tasks, nothing).collect()} == {0.5}

    J.installation_loss_risk_job(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path / "m"))
    e = spark.read.parquet(str(tmp_path / "m" / "errors")).first()
    assert abs(e.mean_estimate - e.lost_share) <= 0.05 + e.tasks**-0.5
    assert e.squared_error <= e.lost_share * (1 - e.lost_share) + 0.01 + 0.1 * e.tasks**-0.5
