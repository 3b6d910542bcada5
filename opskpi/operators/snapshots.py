"""Task snapshots: the current row of each task and per-task histories
(stage transitions, time in stage, dated stage periods and daily boards).

A task table holds one row per synced snapshot; replayed load batches repeat
whole rows. The current row of a task is its row with the greatest
``modified_at``; ties go to the greatest ``synced_at``, then the smallest
``section_name`` with NULLs last, and what is still tied is an exact repeat.

The current row is the first in a window over the task's snapshots. Spark
applies such a limit before the shuffle too, so every scan task sends at most
one row of a task, however many snapshots it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.functions import hours_between, local_date, norm_key
from opskpi.operators.ordering import counted, filled, neighbour, next_rows, number_sorted, sorted_rows



# Common columns that settle ties between different versions of one
# snapshot (same gid, modification, sync and stage). Clean loads only tie on
# exact repeats; the fixed tie-break keeps a task's current row the same in
# every report even when they do not.
TIE_BREAK = ["completed_at", "created_at", "completed", "assigne_name", "task_name"]


ORDER_COLUMNS = ["gid", "modified_at", "synced_at", "section_name"]


def _far() -> Column:
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def _latest_first(col: str) -> list[Column]:
    """Ordering fields under which later values of a ``timestamp_ntz``
    column come first and NULLs last: the distance to a far-future instant
    is a zone-free, orderable day-time interval."""
    return [F.col(col).isNull().alias(f"{col}_null"), (_far() - F.col(col)).alias(f"{col}_back")]


def latest_first_key(extra: list[str] | None = None) -> Column:
    """Ordering key whose minimum is the current snapshot; remaining ties
    go to the smallest values of the tie-break columns, then of ``extra``
    (NULLs first)."""
    return F.struct(
        *_latest_first("modified_at"),
        *_latest_first("synced_at"),
        F.col("section_name").isNull().alias("n"),
        F.col("section_name").alias("x"),
        *[F.col(c).alias(f"t{i}") for i, c in enumerate(TIE_BREAK + (extra or []))],
    )


def values_of_key(key: str, extra: list[str] | None = None) -> dict[str, Column]:
    """The snapshot's values, by column, in a column ``key`` made by
    :func:`latest_first_key`; they need not be kept beside it."""
    times = {c: _far() - F.col(f"{key}.{c}_back") for c in ("modified_at", "synced_at")}
    rest = {c: F.col(f"{key}.t{i}") for i, c in enumerate(TIE_BREAK + (extra or []))}
    return times | {"section_name": F.col(f"{key}.x")} | rest


def current_state(tasks: DataFrame, keys: tuple[str, ...] = ("gid",)) -> DataFrame:
    """One row per task (per ``keys``): its latest snapshot, values unchanged.

    ``tasks`` must carry the ordering columns (``modified_at``,
    ``synced_at``, ``section_name``) and the tie-break columns; its other
    columns settle any tie left after those, in name order."""
    cols = [c for c in tasks.columns if c not in keys]
    extra = sorted(c for c in cols if c not in ORDER_COLUMNS and c not in TIE_BREAK)
    order = [
        F.col("modified_at").desc_nulls_last(),
        F.col("synced_at").desc_nulls_last(),
        F.col("section_name").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in TIE_BREAK + extra],
    ]
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return tasks.select("*", nth.alias("_nth")).where("_nth = 1").select(*keys, *cols)


def _history(tasks: DataFrame) -> DataFrame:
    """Exact repeats collapsed, numbered in per-task snapshot order
    (``modified_at``, ``synced_at``, ``section_name``, NULLs last), with
    the normalised stage.

    Positions come from a distributed sort, so a task with any number of
    snapshots is spread over many tasks instead of one window partition."""
    distinct = tasks.dropDuplicates().select("gid", "modified_at", "synced_at", "section_name")
    order = [
        F.col("gid").asc_nulls_last(),
        F.col("modified_at").asc_nulls_last(),
        F.col("synced_at").asc_nulls_last(),
        F.col("section_name").asc_nulls_last(),
    ]
    return number_sorted(distinct.withColumn("stage", norm_key("section_name")), order)


def stage_transitions(tasks: DataFrame) -> DataFrame:
    """Moves between consecutive distinct snapshots of a task whose
    normalised stages differ (NULL differs from any value)."""
    pairs = next_rows(_history(tasks), "gid", ["stage"])
    moves = pairs.where(~F.col("stage").eqNullSafe(F.col("next_stage")))
    return moves.groupBy(F.col("stage").alias("from_stage"), F.col("next_stage").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("gid").alias("tasks")
    )


def time_in_stage(tasks: DataFrame) -> DataFrame:
    """Stays between consecutive snapshots: the stage of each snapshot that
    has a successor and the hours until that successor's modification."""
    stays = next_rows(_history(tasks), "gid", ["modified_at"]).withColumn(
        "hours", hours_between("modified_at", "next_modified_at")
    )
    return stays.groupBy("stage").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("gid").alias("tasks"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )


def same_task(other: str, keys: tuple[str, ...]) -> Column:
    """Whether the struct ``other`` has the row's own ``keys``."""
    same = F.col(other).isNotNull()
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"{other}.{key}"))
    return same


def stage_periods(tasks: DataFrame, keys: tuple[str, ...] = ("source_table", "gid")) -> DataFrame:
    """Stage history of every task as dated periods: ``keys, period_no, stage,
    valid_from, valid_to``.

    Snapshots count in the order of their modification (then load, then stage
    name), repeated ones once. Neighbours in the same normal stage (NULL is one)
    form a period; it lasts until the next one begins, the last one has no end.
    A task with very many snapshots is spread over many sort partitions."""
    order = ["modified_at", "synced_at", "section_name"]
    log = tasks.select(*keys, *order).distinct().withColumn("stage", norm_key("section_name"))
    rows = neighbour(sorted_rows(log, [F.col(c).asc_nulls_last() for c in (*keys, *order)]), [*keys, "stage"], "_before")
    goes_on = same_task("_before", keys)
    starts = rows.where(~(goes_on & F.col("stage").eqNullSafe(F.col("_before.stage")))).select(
        *keys, "stage", F.col("modified_at").alias("valid_from"), (~goes_on).alias("_first"), "_p", "_i"
    )
    starts = counted(starts.checkpoint(), "_no")
    starts = filled(starts, F.when(F.col("_first"), F.col("_no")), "_from")
    starts = neighbour(starts, [*keys, "valid_from"], "_after", after=True)
    return starts.select(
        *keys,
        (F.col("_no") - F.col("_from") + 1).cast("int").alias("period_no"),
        "stage",
        "valid_from",
        F.when(same_task("_after", keys), F.col("_after.valid_from")).alias("valid_to"),
    )


def daily_board_flow(tasks: DataFrame, first: dt.date, last: dt.date, keys: tuple[str, str] = ("source_table", "gid")) -> DataFrame:
    """Every local day's board from ``first`` to ``last``: tasks per stage at the
    end of the day, and how many came and went since the evening before.

    Only the last row of a task and day counts, which is picked before the
    shuffle; repeated rows and the order of loads make no difference. A task
    then has at most one row a day, and a stage one count a day, so the windows
    stay small however much the tables grow."""
    table = keys[0]
    latest = F.max(F.struct("modified_at", *[x for c in ("synced_at", "section_name") for x in (F.col(c).isNull(), F.col(c))]))
    evenings = (
        tasks.where(F.col("modified_at").isNotNull())
        .groupBy(*keys, local_date("modified_at").alias("day"))
        .agg(latest.alias("_row"))
        .where(F.col("day") <= F.lit(last))
        .select(*keys, "day", F.struct(norm_key("_row.section_name").alias("stage")).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy(*keys).orderBy("day")))
    )
    moved = evenings.where(F.col("before").isNull() | ~F.col("now.stage").eqNullSafe(F.col("before.stage")))
    sides = F.array(
        F.struct(F.col("now.stage").alias("stage"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before.stage").alias("stage"), F.lit(0).alias("came"), F.lit(1).alias("went"))),
    )
    # All that happened earlier is the board of the evening before the first day.
    day = F.greatest(F.col("day"), F.lit(first - dt.timedelta(days=1)))
    moves = moved.select(table, day.alias("day"), F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("m"))
    moves = moves.groupBy(table, "m.stage", "day").agg(F.sum("m.came").alias("came"), F.sum("m.went").alias("went"))
    days = Window.partitionBy(table, "stage").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last))
    boards = moves.select("*", F.sum(F.col("came") - F.col("went")).over(days).alias("tasks"), until.alias("until")).select(
        table, "stage", "came", "went", "tasks", F.col("day").alias("_moved"), F.explode(F.sequence("day", "until")).alias("day")
    )
    that_day = lambda c: F.when(F.col("day") == F.col("_moved"), F.col(c)).otherwise(0)
    flow = boards.where(F.col("day") >= F.lit(first)).select(
        table, "day", "stage", "tasks", that_day("came").alias("moved_in"), that_day("went").alias("moved_out")
    )
    return flow.where("tasks > 0 OR moved_in > 0 OR moved_out > 0")
