"""Alerts for open tasks that nobody has touched for a while, from a stream of
synced snapshots.

A touch is a modification time of a task. Its stage is that of the row which wins
among the rows of that time, as for the current state of a task. The state of a
task in the stream is a list of spells: stretches of touches that follow each other
within the limit. A late row can extend, join or add spells, never split one, so
the state stays small however many rows a task has: two spells are more than the
limit apart. Tasks are dealt into groups, and the stream keeps one state for each
group: a call into Python costs far more than the few rows of one task.

An alert belongs to the last touch of a spell whose stage is open. It is raised by
a timer as soon as the loads have moved past the limit, without waiting for the
task's next snapshot. Later rows can shorten it (``resumed_at``), change its stage
or withdraw it. The alert table holds the newest word on each alert.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opskpi.functions import norm_key, to_micros, ts_literal
from opskpi.plans.analytics import CLOSED_STAGES, SCORECARD_WORKFLOWS
from opskpi.sources.storage import complete_children, unique_name
from opskpi.streaming.task_streams import run_until_caught_up

LIMIT = dt.timedelta(days=14)
#: Loads may come so much later than ones with a later time; rows beyond are lost.
DISORDER = "1 hour"
KEYS = ["workflow", "gid"]
#: Groups of tasks with a state of their own; fixed once a checkpoint is in use.
GROUPS = 2048
#: The stream's clock when the group was last looked at, and as JSON the spells of
#: each of its tasks.
STATE = "clock long, tasks string"
#: ``raised``: open alerts that the stream's own clock has confirmed; ``waiting``
#: ones become alerts when the limit has passed.
ALERTS = "workflow string, gid string, since long, stage string, resumed long, status string"


class Spell(NamedTuple):
    """Touches from ``first`` to ``last`` (microseconds), and the winning row of
    the last one."""

    first: int
    last: int
    synced: int
    section: str | None
    open: bool
    stage: str | None


def _wins(row: Spell, other: Spell) -> bool:
    """Whether ``row`` decides the stage of a touch that both belong to."""
    if row.synced != other.synced:
        return row.synced > other.synced
    key = lambda s: (s.section is None, (s.section or "").encode())
    return key(row) < key(other)


def with_touch(spells: list[Spell], touch: Spell, limit: int) -> list[Spell]:
    """The spells of a task after one more row (a spell of one touch)."""
    before = [s for s in spells if s.last < touch.first - limit]
    after = [s for s in spells if s.first > touch.last + limit]
    merged = touch
    for spell in spells[len(before) : len(spells) - len(after)]:
        end = merged
        if spell.last > merged.last or (spell.last == merged.last and _wins(spell, merged)):
            end = spell
        merged = end._replace(first=min(spell.first, merged.first))
    return [*before, merged, *after]


def alerts_of(spells: list[Spell]) -> dict[int, tuple[str | None, int | None]]:
    """Stage and end of each silence after an open touch, by its start; the
    last one has no end."""
    ends = [s.first for s in spells[1:]] + [None]
    return {s.last: (s.stage, end) for s, end in zip(spells, ends) if s.open}


def _watch(limit: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def watch(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, kept = state.get if state.exists else (0, "[]")
        tasks = {(w, g): [Spell(*s) for s in spells] for w, g, spells in json.loads(kept)}
        clock = state.getCurrentWatermarkMs() * 1000
        touches = defaultdict(set)
        for rows in batches:
            for workflow, gid, *touch in zip(*[rows[c].tolist() for c in (*KEYS, "at", "synced", "section", "open", "stage")]):
                touches[workflow, gid].add(tuple(touch))
        out = []
        for key, rows in touches.items():
            spells = tasks.get(key, [])
            before = alerts_of(spells)
            for at, synced, section, is_open, stage in rows:
                text = lambda x: x if isinstance(x, str) else None
                spells = with_touch(spells, Spell(at, at, synced, text(section), is_open, text(stage)), limit)
            tasks[key] = spells
            now = alerts_of(spells)
            for since in before.keys() | now.keys():
                if since not in now:
                    out.append((*key, since, None, None, "withdrawn"))
                elif before.get(since) != now[since]:
                    stage, resumed = now[since]
                    due = resumed is not None or since + limit < clock
                    out.append((*key, since, stage, resumed, "raised" if due else "waiting"))
        timer = None
        for key, spells in tasks.items():
            last = spells[-1]
            if last.open:
                due = last.last + limit
                if due >= clock:
                    timer = due if timer is None else min(timer, due)
                elif due >= seen:
                    # It was waiting when the group was last looked at.
                    out.append((*key, last.last, last.stage, None, "raised"))
        state.update((clock, json.dumps([(*key, spells) for key, spells in tasks.items()])))
        if timer is not None:
            # A timer runs out once the loads are past it, in whole milliseconds.
            state.setTimeoutTimestamp(timer // 1000 + 1)
        if out:
            columns = dict(zip([*KEYS, "since", "stage", "resumed", "status"], zip(*out)))
            yield pd.DataFrame(columns | {"resumed": pd.array(columns["resumed"], dtype="Int64")})

    return watch


def stalled_tasks(streams: dict[str, DataFrame], limit: dt.timedelta = LIMIT, groups: int = GROUPS) -> DataFrame:
    """Changes of alerts (see ``ALERTS``) from the task stream of each workflow.
    Each stream must bring its loads in order, but for ``DISORDER``. The state of
    a group is read and written as a whole: take more ``groups`` when there are
    hundreds of millions of tasks."""
    rows = []
    # The clock is the load time that all streams have reached.
    clock = F.timestamp_micros(to_micros("synced_at"))
    for workflow in SCORECARD_WORKFLOWS:
        stage = norm_key("section_name")
        rows.append(
            streams[workflow].withColumn("clock", clock).withWatermark("clock", DISORDER).select(
                F.lit(workflow).alias("workflow"),
                "gid",
                "clock",
                to_micros("modified_at").alias("at"),
                to_micros("synced_at").alias("synced"),
                F.col("section_name").alias("section"),
                (~F.coalesce(stage.isin(CLOSED_STAGES[workflow]), F.lit(False))).alias("open"),
                stage.alias("stage"),
            )
        )
    union = rows[0]
    for other in rows[1:]:
        union = union.unionByName(other)
    micros = limit // dt.timedelta(microseconds=1)
    grouped = union.withColumn("group", F.pmod(F.xxhash64(*KEYS), F.lit(groups)))
    return grouped.groupBy("group").applyInPandasWithState(
        _watch(micros), ALERTS, STATE, "update", GroupStateTimeout.EventTimeTimeout
    )


def read_alerts(spark: SparkSession, table_dir: str, as_of: dt.datetime, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The alerts that hold at ``as_of`` (UTC): ``workflow, gid, stalled_since,
    stage, resumed_at``, the newest word on each."""
    columns = "workflow string, gid string, stalled_since timestamp_ntz, stage string, resumed_at timestamp_ntz"
    folders = complete_children(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], columns)
    changes = spark.read.schema(f"{ALERTS}, batch long").parquet(*[os.path.join(table_dir, f) for f in folders])
    newest = changes.groupBy(*KEYS, "since").agg(F.max_by(F.struct("stage", "resumed", "status"), "batch").alias("a"))
    time = lambda c: F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.col(c) / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    )
    silence = F.coalesce("a.resumed", to_micros(ts_literal(as_of))) - F.col("since")
    stalled = (F.col("a.status") != "withdrawn") & (silence > limit // dt.timedelta(microseconds=1))
    return newest.where(stalled).select(
        *KEYS, time("since").alias("stalled_since"), "a.stage", time("a.resumed").alias("resumed_at")
    )


def keep_stalled_tasks(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    table_dir: str,
    checkpoint: str,
    as_of: dt.datetime,
    limit: dt.timedelta = LIMIT,
    groups: int = GROUPS,
) -> DataFrame:
    """Take in all waiting loads and return the alerts that hold at ``as_of``.
    The streams' state is in ``checkpoint``: a later call goes on from there. A
    batch that is written twice says the same twice."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(os.path.join(table_dir, unique_name(f"v{batch_id:09d}")))

    run_until_caught_up(
        stalled_tasks(streams, limit, groups).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    )
    return read_alerts(spark, table_dir, as_of, limit)
