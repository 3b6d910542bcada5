"""Local time, calendar buckets and labels.

The business works at a fixed UTC-5 (no daylight saving). Task timestamps are
``timestamp_ntz`` values holding UTC wall time, so every local date is
``cast(ts - 5 hours as date)`` and does not depend on the session time zone.

Year filters are written against the raw column (``ts >= year-01-01 05:00``)
rather than against a shifted and truncated expression, so Catalyst can push
them into the Parquet scan as plain range predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = -5
# Reporting instant used when no clock is given: 2026-08-01 03:00 UTC,
# which is 31 Jul 2026 in local time.
DEFAULT_AS_OF = dt.datetime(2026, 8, 1, 3, 0, 0)



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (zone-free), foldable by the optimizer."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_ts(c: Column | str, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC wall time shifted to local wall time by a fixed offset in hours."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(offset))


def local_date(c: Column | str, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of a UTC ``timestamp_ntz``."""
    return local_ts(c, offset).cast("date")


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week containing ``day``."""
    return F.trunc(_col(day), "week")


def month_start(day: Column | str) -> Column:
    """First day of the month containing ``day``."""
    return F.trunc(_col(day), "month")


def year_start_utc(year: int, offset: int = LOCAL_OFFSET_HOURS) -> dt.datetime:
    """UTC instant at which local ``year``-01-01 begins."""
    return dt.datetime(year, 1, 1) - dt.timedelta(hours=offset)


def since_year(c: Column | str, year: int, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local date on or after ``year``-01-01 (later years included)."""
    return _col(c) >= ts_literal(year_start_utc(year, offset))


def in_year(c: Column | str, year: int, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local date inside ``year`` exactly."""
    col = _col(c)
    return (col >= ts_literal(year_start_utc(year, offset))) & (
        col < ts_literal(year_start_utc(year + 1, offset))
    )


def month_label(d: Column | str) -> Column:
    """``Sep 2025``."""
    return F.date_format(_col(d), "MMM yyyy")


def dashed_label(d: Column | str) -> Column:
    """``03 - Sep - 2025``."""
    return F.date_format(_col(d), "dd - MMM - yyyy")


def spaced_label(d: Column | str) -> Column:
    """``03 Sep 2025``."""
    return F.date_format(_col(d), "dd MMM yyyy")


def local_today(as_of: dt.datetime | None = None, offset: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local date of ``as_of`` (UTC wall time), or of the current instant.

    The current instant is converted to UTC wall time first so the result
    does not depend on the session time zone.
    """
    if as_of is None:
        now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
        return local_date(now, offset)
    return F.lit((as_of + dt.timedelta(hours=offset)).date())


def to_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, zone-free.

    Built from the date and the time-of-day fields, which Spark reads from a
    ``timestamp_ntz`` without any time zone (a plain ``timestamp_diff`` would
    go through the session zone). Used for exact durations and for ordering
    keys that are negated inside one aggregate."""
    ts = _col(c)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with micros
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative if end is earlier)."""
    return (to_micros(end) - to_micros(start)) / F.lit(3_600_000_000.0)

