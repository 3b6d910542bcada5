"""Previews and JSON records.

A preview returns up to ``n`` rows of any table with every column unchanged.
Without an order key it is a plain ``limit`` (any ``n`` stored rows, the
cheapest plan: tasks stop reading once they have enough rows); with a key it
is a top-``n`` (``TakeOrderedAndProject``), which keeps only ``n`` rows per
partition before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df``; the first ``n`` in ``order_by`` order when given."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def json_object(cols: Sequence[str]) -> Column:
    """The row as one JSON object keyed by column name in column order, with
    NULL values written as JSON null instead of being dropped."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), options)


def json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object per row."""
    return df.select(json_object(df.columns).alias(column))


def export_records(df: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Write one JSON object per line to ``out_dir``; returns ``key, record``."""
    records = df.select(key, json_object(df.columns).alias("record"))
    records.select("record").write.text(out_dir)
    return records
