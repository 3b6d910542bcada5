"""Handovers end up even; output by tenure is in the reference SQL tests."""

import os
import random
from collections import Counter, defaultdict

import pytest

from opskpi.plans import jobs as J
from opskpi.plans import staffing as ST
from opskpi.plans.analytics import WORKFLOW_OF_TABLE
from opskpi.sources.tables import WORKFLOW_TABLES
from tests.rows import empty, roster, table

CLOSED = {"menus": {"done"}, "installations": {"installed", "denied", "cancelled"}, "qa": {"approved", "rejected", "archived"}, "deals": {"done", "archived", "lost"}}


@pytest.mark.parametrize("seed", range(4))
def test_shares_fill_the_lowest_loads_first(spark, seed):
    rng = random.Random(seed)
    loads = [(w, f"p{i}", rng.randrange(30)) for w in "abc" for i in range(rng.randrange(1, 12))]
    waiting = {w: rng.choice([0, 1, 7, 300]) for w in "abc"}
    got = ST.shares(
        spark.createDataFrame(loads, "workflow string, person string, load long"),
        spark.createDataFrame([(w, n) for w, n in waiting.items() if n], "workflow string, tasks long"),
    ).collect()
    for w in "abc":
        own = sorted((r.first, r.last, r.person) for r in got if r.workflow == w)
        assert [n for a, b, _ in own for n in range(a, b + 1)] == list(range(waiting[w]))
        after = {p: n for x, p, n in loads if x == w}
        for a, b, p in own:
            after[p] += b - a + 1
        assert all(after[p] <= min(after.values()) + 1 for _, _, p in own)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_orphaned_task_gets_an_owner(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = J.open_task_reassignment_job(spark, tables).collect()
    people = spark.read.parquet(f"{tables}/staff_roster.parquet").collect()
    on_roster = {r.name.strip(" ") for r in people}
    active = {r.name.strip(" ") for r in people if r.status == "Activo"}
    able = defaultdict(set)
    for workflow, team, role in [("menus", "Fulfillment", None), ("installations", "Product Launch", None), ("qa", "Quality Assurance", None), ("deals", "Business Operation", "System Specialist")]:
        for r in people:
            role_fits = r.role == role if role else r.role not in (None, "Manager")
            if r.department == "Operations" and r.team == team and r.status == "Activo" and role_fits:
                able[workflow].add(r.name.strip(" "))
    orphans, loads = {}, defaultdict(Counter)
    for r in J.task_current_state_merge_job(spark, tables).collect():
        w = WORKFLOW_OF_TABLE[r.source_table]
        if w == "churn" or (r.section_name or "").strip(" ").lower() in CLOSED[w]:
            continue
        who = (r.assigne_name or "").strip(" ") or None
        if who is None or (who in on_roster and who not in active):
            orphans[w, r.gid] = who
        else:
            loads[w][who] += 1
    assert {(r.workflow, r.gid): r.old_assignee for r in got} == orphans and len(got) == len(orphans)
    for r in got:
        assert r.new_assignee in able[r.workflow]
        loads[r.workflow][r.new_assignee] += 1
    for w in WORKFLOW_TABLES:
        least = min(loads[w][p] for p in able[w])
        assert all(loads[r.workflow][r.new_assignee] <= least + 1 for r in got if r.workflow == w)


def test_no_staff_and_no_tasks(spark):
    one = {t: empty(spark, t) for t in WORKFLOW_TABLES.values()}
    people = roster(spark, [{"name": "Ana", "team": "Fulfillment", "role": "Analyst", "status": "Activo"}])
    assert ST.open_task_reassignment(one, people).count() == 0
    one["qa_tasks"] = table(spark, "qa_tasks", [{"section_name": "Paused"}])
    (row,) = ST.open_task_reassignment(one, people).collect()
    assert row.workflow == "qa" and row.new_assignee is None
