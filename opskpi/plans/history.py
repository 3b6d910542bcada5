"""Scheduled scorecard runs and JSON exports.

A run computes the four scorecards as of one instant and upserts them into a
history table keyed by report and run instant. The table is partitioned by
run date; each run adds an attempt folder for its date and readers take the
newest complete attempt, so rerunning a date replaces exactly that date's
rows without deleting anything; a restarted schedule skips the dates already
present.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions import ts_literal
from opskpi.plans.scorecards import HOME, SCORECARDS, WORKFLOWS, Office
from opskpi.sources.preview import json_records
from opskpi.sources.storage import child_dirs, complete_children, unique_name


def scorecard_payloads(
    tables: dict[str, DataFrame], roster: DataFrame, year: int, as_of: dt.datetime, office: Office = HOME
) -> DataFrame:
    """``report, payload``: each scorecard row as a JSON object with every
    column (NULLs kept), for the reports that have a row."""
    frames = []
    for report, build in SCORECARDS.items():
        card = build(tables[WORKFLOWS[report].table], roster, year, as_of, office)
        frames.append(json_records(card, "payload").select(F.lit(report).alias("report"), "payload"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_settings(
    tables: dict[str, DataFrame], roster: DataFrame, settings: dict[str, tuple[int, Office]], as_of: dt.datetime
) -> DataFrame:
    """``setting, report, payload``: the scorecards of each named line of a
    short settings list (reporting year and office)."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            scorecard_payloads(tables, roster, year, as_of, office).select(F.lit(name).alias("setting"), "report", "payload")
            for name, (year, office) in settings.items()
        ],
    )


def monthly_run_dates(first: dt.date, last: dt.date, hour: int = 3) -> list[dt.datetime]:
    """Run instants at ``hour`` UTC on the first day of each month."""
    out, d = [], dt.date(first.year, first.month, 1)
    while d <= last:
        out.append(dt.datetime(d.year, d.month, d.day, hour))
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


HISTORY_COLUMNS = "report string, as_of timestamp_ntz, payload string"


def _run_folders(spark: SparkSession, history_dir: str) -> dict[str, str]:
    """Newest complete attempt folder of each run instant (a short list)."""
    latest = {}
    for part in child_dirs(spark, history_dir):
        if part.startswith("as_of="):
            attempts = complete_children(spark, os.path.join(history_dir, part))
            if attempts:
                latest[part.split("=", 1)[1]] = os.path.join(history_dir, part, attempts[-1])
    return latest


def instant_key(as_of: dt.datetime) -> str:
    """Folder key of a run instant, to the microsecond."""
    return as_of.strftime("%Y%m%dT%H%M%S%f")


def written_instants(spark: SparkSession, history_dir: str) -> set[str]:
    """Keys of the run instants with a complete attempt (a short list)."""
    return set(_run_folders(spark, history_dir))


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history table: for each run instant, the rows of its newest complete
    attempt. Older attempts stay on storage but are not part of the table."""
    folders = _run_folders(spark, history_dir)
    if not folders:
        return spark.createDataFrame([], HISTORY_COLUMNS)
    return spark.read.schema(HISTORY_COLUMNS).parquet(*folders.values())


def run_scorecard_history(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    roster: DataFrame,
    history_dir: str,
    run_dates: list[dt.datetime],
    year: int = 2025,
    rerun: bool = False,
    parallel: int = 4,
) -> DataFrame:
    """Compute and upsert the scorecards for each run instant.

    For each instant, task rows synced after it are left out (the tables as
    they stood then); the roster is used whole. Each run writes a new
    attempt folder under ``as_of=<instant>``; the table shows only the
    newest complete attempt of each instant, so a rerun replaces that instant's
    rows and never duplicates them. Instants are independent and run as
    concurrent Spark jobs (``parallel`` at a time); a restarted schedule
    skips instants that already have a complete attempt, unless ``rerun``."""
    done = set() if rerun else written_instants(spark, history_dir)
    pending = [d for d in run_dates if instant_key(d) not in done]

    def run(as_of: dt.datetime) -> None:
        cut = {t: df.where(F.col("synced_at") <= ts_literal(as_of)) for t, df in tables.items()}
        payloads = scorecard_payloads(cut, roster, year, as_of)
        folder = os.path.join(history_dir, f"as_of={instant_key(as_of)}", unique_name("attempt"))
        payloads.select("report", ts_literal(as_of).alias("as_of"), "payload").coalesce(1).write.parquet(folder)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(run, pending))
    return read_history(spark, history_dir)


def export_scorecards(tables: dict[str, DataFrame], roster: DataFrame, out_dir: str, year: int, as_of: dt.datetime) -> DataFrame:
    """Write the scorecards as JSON records (one object per scorecard row,
    NULLs kept) to ``out_dir`` and return ``report, payload``."""
    payloads = scorecard_payloads(tables, roster, year, as_of)
    payloads.write.parquet(os.path.join(out_dir, "payloads"))
    written = payloads.sparkSession.read.parquet(os.path.join(out_dir, "payloads"))
    # The JSON files themselves: one object per line.
    written.select(F.col("payload").alias("value")).write.text(os.path.join(out_dir, "json"))
    return written
