"""The tasks behind every task figure of the scorecards.

Each figure counts the rows of one part of its scorecard's tally; a top figure
counts those of the winning month, person or reason. The winners are worked out
first. The same parts, expanded again and kept where they match a winner, are then
the evidence, so a figure and its evidence can't drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.operators.tally import expand, tally, winner
from opskpi.plans.analytics import union_all
from opskpi.plans.scorecards import WORKFLOWS, Workflow, task_parts

#: Figures of every scorecard and the part whose rows they count.
TOP_FIGURES = {"top_month_total": "month", "top_week_total": "week", "top_day_total": "day", "top_person_total": "person"}
#: Figures of one scorecard: parts without a key, then those of a winning country or reason.
TOTAL_FIGURES = {
    "menus": {"total_new_menus": "all", "total_updated_menus": "updates"},
    "installations": {"total_installed": "all", "total_in_progress": "backlog", "total_denied": "denied"},
    "qa": {"total_approved": "approved", "total_in_progress": "in_progress", "total_paused": "paused", "total_rejected": "rejected"},
    "deals": {"total_done": "done", "total_in_progress": "in_progress", "total_paused": "paused"},
}
OWN_TOP_FIGURES = {
    "installations": {"total_reason_count": "reason", "top_country_total": "country"},
    "qa": {"total_reason_paused": "pause", "total_reason_rejected": "lost"},
}
#: Winners without which a scorecard has no row.
REQUIRED = {"menus": ["month", "person"], "installations": ["month", "reason", "person", "country"]}


def _counted_keys(tasks: DataFrame, wf: Workflow, year: int) -> DataFrame:
    """``figure, kind, kd, ks``: what each figure of the scorecard counts, at
    most a dozen rows."""
    tops = TOP_FIGURES | OWN_TOP_FIGURES.get(wf.name, {})
    prefilter, parts = task_parts(wf, year, period=False)
    parts = [p for p in parts if p.kind in tops.values()]
    won = tally(tasks.where(prefilter), parts, None if wf.count_rows else "gid").agg(*[winner(k) for k in tops.values()])
    for kind in REQUIRED.get(wf.name, []):
        won = won.where(F.col(f"w_{kind}").isNotNull())
    named = lambda figure, kind, kd, ks: F.struct(F.lit(figure).alias("figure"), F.lit(kind).alias("kind"), kd.alias("kd"), ks.alias("ks"))
    keys = [named(f, k, F.lit(None).cast("date"), F.lit(None).cast("string")) for f, k in TOTAL_FIGURES[wf.name].items()]
    keys += [F.when(F.col(f"w_{k}").isNotNull(), named(f, k, F.col(f"w_{k}.kd"), F.col(f"w_{k}.ks"))) for f, k in tops.items()]
    return won.select(F.explode(F.array(*keys)).alias("key")).where(F.col("key").isNotNull()).select("key.*")


def scorecard_evidence(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """``report, figure, gid, rows``: the tasks that each figure of the four
    scorecards counts, with the number of their rows in it."""
    frames = []
    for name, wf in WORKFLOWS.items():
        tasks = tables[wf.table]
        prefilter, parts = task_parts(wf, year, period=False)
        rows = expand(tasks.where(prefilter), parts).alias("r")
        keys = F.broadcast(_counted_keys(tasks, wf, year)).alias("k")
        same = F.col("r.kind") == F.col("k.kind")
        for key in ("kd", "ks"):
            same = same & F.col(f"r.{key}").eqNullSafe(F.col(f"k.{key}"))
        counted = rows.join(keys, same).groupBy("figure", F.col("_id").alias("gid")).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counted.select(F.lit(name).alias("report"), "figure", "gid", "rows"))
    return union_all(frames)
