"""Scalar column expressions shared by the operators: local time, calendar
buckets, labels and text normalisation. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from opskpi.functions.text import ascii_trim, is_blank, non_blank, norm_key, collapse_spaces
from opskpi.functions.time import (
    DEFAULT_AS_OF,
    LOCAL_OFFSET_HOURS,
    dashed_label,
    hours_between,
    in_year,
    local_date,
    local_today,
    local_ts,
    month_label,
    month_start,
    since_year,
    spaced_label,
    to_micros,
    ts_literal,
    week_start,
    year_start_utc,
)

__all__ = [
    "DEFAULT_AS_OF",
    "LOCAL_OFFSET_HOURS",
    "ascii_trim",
    "collapse_spaces",
    "dashed_label",
    "hours_between",
    "in_year",
    "is_blank",
    "local_date",
    "local_today",
    "local_ts",
    "month_label",
    "month_start",
    "non_blank",
    "norm_key",
    "since_year",
    "spaced_label",
    "to_micros",
    "ts_literal",
    "week_start",
    "year_start_utc",
]
