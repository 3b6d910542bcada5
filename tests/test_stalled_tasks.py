"""Alerts for stalled tasks against a plain version, however the rows are cut
into loads."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from opskpi.sources.tables import SCHEMAS, WORKFLOW_TABLES
from opskpi.streaming import stalled_tasks as ST
from opskpi.streaming.task_streams import read_stream
from tests.rows import table

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
AS_OF = T0 + 140 * DAY
DONE = {"menus": "Done", "installations": "Denied", "qa": "Approved", "deals": "Lost"}


def made_up_rows(seed, rows=120):
    """Rows of a few tasks with ties, repeats, and loads up to 60 days late."""
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        modified = T0 + rng.choice([rng.randrange(0, 130, 7), rng.randrange(130)]) * DAY
        synced = modified + rng.choice([0.01, 0.01, 60]) * DAY
        stage = rng.choice(["In Progress", " paused", None, "DONE"])
        out.append((rng.choice(list(DONE)), f"g{rng.randrange(6)}", modified, synced, stage))
    out = [(w, g, m, s, DONE[w] if x == "DONE" else x) for w, g, m, s, x in out]
    return sorted(out + out[:15], key=lambda r: r[3])


def plain_alerts(rows):
    touches = defaultdict(dict)
    for workflow, gid, modified, synced, section in rows:
        rank = (-synced.timestamp(), section is None, section or "")
        own = touches[workflow, gid]
        own[modified] = min(own.get(modified, (rank, section)), (rank, section), key=lambda x: x[0])
    out = set()
    for (workflow, gid), own in touches.items():
        times = sorted(own)
        for at, after in zip(times, times[1:] + [None]):
            section = own[at][1]
            if section != DONE[workflow] and (after or AS_OF) - at > ST.LIMIT:
                out.add((workflow, gid, at, section and section.strip().lower(), after))
    return out


def write_loads(spark, rows, folder, cuts):
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        for workflow, name in WORKFLOW_TABLES.items():
            own = [dict(gid=g, modified_at=m, synced_at=s, section_name=x) for w, g, m, s, x in rows[start:end] if w == workflow]
            table(spark, name, own).coalesce(1).write.mode("append").parquet(f"{folder}/{workflow}")


def run(spark, folder, as_of=AS_OF):
    streams = {w: read_stream(spark, f"{folder}/in/{w}", SCHEMAS[t]) for w, t in WORKFLOW_TABLES.items()}
    found = ST.keep_stalled_tasks(spark, streams, f"{folder}/table", f"{folder}/checkpoint", as_of)
    return {tuple(r) for r in found.collect()}


@pytest.mark.parametrize("seed", range(40))
def test_spells_equal_all_touches(seed):
    rows = made_up_rows(seed, 60)
    random.Random(seed).shuffle(rows)
    spells, micros = defaultdict(list), lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    limit = ST.LIMIT // dt.timedelta(microseconds=1)
    for w, g, m, s, x in rows:
        touch = ST.Spell(micros(m), micros(m), micros(s), x, x != DONE[w], x and x.strip().lower())
        spells[w, g] = ST.with_touch(spells[w, g], touch, limit)
    got = {
        (*key, since, stage, end)
        for key, own in spells.items()
        for since, (stage, end) in ST.alerts_of(own).items()
        if (end or micros(AS_OF)) - since > limit
    }
    assert got == {(w, g, micros(a), s, b and micros(b)) for w, g, a, s, b in plain_alerts(rows)}


def test_stream_resumes_and_withdraws(spark, tmp_path):
    rows = made_up_rows(3)
    write_loads(spark, rows[:70], tmp_path / "in", [40])
    first = run(spark, tmp_path)
    assert first == plain_alerts(rows[:70])
    write_loads(spark, rows[70:], tmp_path / "in", [20, 21])
    assert run(spark, tmp_path) == plain_alerts(rows)
    assert first - plain_alerts(rows)  # late rows disproved or ended some


def test_tasks_share_a_state(spark, tmp_path):
    rows = made_up_rows(5, 60)
    write_loads(spark, rows, tmp_path / "in", [30])
    streams = {w: read_stream(spark, f"{tmp_path}/in/{w}", SCHEMAS[t]) for w, t in WORKFLOW_TABLES.items()}
    found = ST.keep_stalled_tasks(spark, streams, f"{tmp_path}/table", f"{tmp_path}/checkpoint", AS_OF, groups=2)
    assert {tuple(r) for r in found.collect()} == plain_alerts(rows)
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() <= 2


def test_alert_is_raised_without_another_snapshot(spark, tmp_path):
    quiet = ("qa", "quiet", T0, T0, "Paused")
    others = [(w, "busy", T0 + 20 * DAY, T0 + 20 * DAY, "Backlog") for w in DONE]
    write_loads(spark, [quiet, *others], tmp_path / "in", [1])
    run(spark, tmp_path)
    said = spark.read.parquet(f"{tmp_path}/table/*").where("gid = 'quiet'").orderBy("batch").collect()
    assert [r.status for r in said] == ["waiting", "raised"]
