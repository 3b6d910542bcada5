"""The stage history kept load by load equals a full rebuild and a plain
version, whatever the order of the loads."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import pytest

from opskpi.operators.snapshots import stage_periods
from opskpi.plans import stage_history as SH

T0 = dt.datetime(2025, 3, 1)


def snapshots(seed, tasks=12, rows=400):
    """Made-up rows with ties, repeats, late loads and one very busy task."""
    rng = random.Random(seed)
    stages = ["Done", " done", "In Progress", "Backlog", None, ""]
    out = []
    for _ in range(rows):
        gid = "busy" if rng.random() < 0.4 else f"g{rng.randrange(tasks)}"
        modified = T0 + dt.timedelta(hours=rng.randrange(60))
        out.append((rng.choice(["deal_tasks", "qa_tasks"]), gid, modified, modified + dt.timedelta(hours=rng.choice([0, 1, 900])), rng.choice(stages)))
    return out + out[:30]


def plain_periods(rows):
    order = lambda r: (*r[:4], r[4] is None, (r[4] or "").encode())
    normal = lambda s: None if s is None else s.strip(" ").lower()
    out = []
    for key, own in groupby(sorted(set(rows), key=order), key=lambda r: r[:2]):
        starts = [(stage, next(g)[2]) for stage, g in groupby(own, key=lambda r: normal(r[4]))]
        ends = [at for _, at in starts[1:]] + [None]
        out += [(*key, n, stage, at, end) for n, ((stage, at), end) in enumerate(zip(starts, ends), 1)]
    return Counter(out)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, rows):
    return spark.createDataFrame(rows, SH.LOG_SCHEMA).repartition(5)


def test_periods_of_a_busy_task(spark):
    rows = snapshots(1, rows=1500)
    assert rows_of(stage_periods(frame(spark, rows))) == plain_periods(rows)


@pytest.mark.parametrize("seed", [2, 3])
def test_loads_in_any_order_equal_a_rebuild(spark, tmp_path, seed):
    rows = snapshots(seed)
    loads = [rows[:150], rows[100:260], rows[250:251], rows[251:]]
    random.Random(seed).shuffle(loads)
    seen = []
    for i, load in enumerate(loads):
        seen += load
        got = SH.add_snapshots(spark, frame(spark, load), str(tmp_path / "h"))
        assert rows_of(got) == plain_periods(seen)
        if i == 1:
            SH.compact_stage_history(spark, str(tmp_path / "h"))
    # A repeated load changes nothing.
    assert rows_of(SH.add_snapshots(spark, frame(spark, rows[:99]), str(tmp_path / "h"))) == plain_periods(rows)


def test_a_stopped_load_is_caught_up(spark, tmp_path, monkeypatch):
    rows = snapshots(5)
    SH.add_snapshots(spark, frame(spark, rows[:100]), str(tmp_path / "h"))
    with monkeypatch.context() as m:
        m.setattr(SH, "_write_periods", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            SH.add_snapshots(spark, frame(spark, rows[100:300]), str(tmp_path / "h"))
    got = SH.add_snapshots(spark, frame(spark, rows[300:]), str(tmp_path / "h"))
    assert rows_of(got) == plain_periods(rows)


def test_past_boards_count_every_task_once(spark):
    rows = snapshots(6)
    history = stage_periods(frame(spark, rows)).cache()
    for hours in (0, 7, 30, 400):
        at = T0 + dt.timedelta(hours=hours)
        known = {r[:2] for r in rows if r[2] <= at}
        assert sum(r.tasks for r in SH.board_at(history, at).collect()) == len(known)


def test_empty_history(spark, tmp_path):
    assert SH.add_snapshots(spark, frame(spark, []), str(tmp_path / "h")).count() == 0
