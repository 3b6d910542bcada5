"""Task calendars: filter task rows to a reporting year and attach local
day, week and month buckets (the base of every scorecard)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions import LOCAL_OFFSET_HOURS, ascii_trim, in_year, local_date, month_start, since_year, week_start

# Open stages that date a deal by its creation instead of its completion.
DEAL_OPEN_STAGES = ["Unassigned", "Loading Page", "In Progress", "Paused"]


def with_buckets(df: DataFrame, event: Column) -> DataFrame:
    """Add ``day``, ``week`` (Monday) and ``month`` (first day) of the local
    date of ``event``."""
    return (
        df.withColumn("day", local_date(event))
        .withColumn("week", week_start(F.col("day")))
        .withColumn("month", month_start(F.col("day")))
    )


def menu_calendar(tasks: DataFrame, year: int = 2025) -> DataFrame:
    """Fulfillment rows completed on or after local ``year``-01-01, with
    their local day, week and month; text kept as stored, repeats kept."""
    done = tasks.where(F.col("completed_at").isNotNull() & since_year("completed_at", year))
    return with_buckets(done, F.col("completed_at")).select(
        "gid", "assigne_name", "type_menu", "section_name", "day", "week", "month"
    )


def deal_event(year: int, offset: int = LOCAL_OFFSET_HOURS) -> tuple[Column, Column, Column]:
    """``(done_branch, open_branch, event)`` of the deal timeline.

    Finished deals (stage exactly ``Done``) are dated by completion, open
    ones by creation, both within local ``year``. The two stage sets are
    disjoint, so one scan serves both branches instead of a self-union.
    """
    section = F.col("section_name")
    done = (section == "Done") & F.col("completed_at").isNotNull() & in_year("completed_at", year, offset)
    open_ = section.isin(DEAL_OPEN_STAGES) & F.col("created_at").isNotNull() & in_year("created_at", year, offset)
    event = F.when(done, F.col("completed_at")).when(open_, F.col("created_at"))
    return done, open_, event


def deal_timeline(tasks: DataFrame, year: int = 2025) -> DataFrame:
    """Deal rows of ``year``: finished ones by completion date, open ones by
    creation date; assignee and stage trimmed of ASCII spaces."""
    done, open_, event = deal_event(year)
    rows = tasks.where(done | open_)
    return with_buckets(rows, event).select(
        "gid",
        ascii_trim("assigne_name").alias("assigne_name"),
        ascii_trim("section_name").alias("section_name"),
        "completed",
        "day",
        "week",
        "month",
    )
