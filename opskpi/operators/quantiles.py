"""Exact per-group quantiles without gathering a group in one task.

Rows are numbered in ``(group, value)`` order by a distributed sort (see
:mod:`opskpi.operators.ordering`). A group of ``n`` rows starting at
position ``s`` has its value of rank ``r`` at position ``s + r - 1``, so each
requested quantile is one equi-join on the position; per-group counts and
other aggregates are ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.operators.ordering import number_sorted


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    aggs: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """``keys..., aggs..., probs...`` per group: ``aggs`` are ordinary
    aggregates of the value (e.g. mean), ``probs`` the values at rank
    ``ceil(p * n)`` (1-based, ascending). NULL values are ignored."""
    # The task id breaks ties, so that many equal values don't share one partition.
    ties = [F.col(c).alias("_tie") for c in ("gid",) if c in df.columns]
    rows = df.select(*keys, F.col(value).alias("_v"), *ties).where(F.col("_v").isNotNull())
    numbered = number_sorted(rows, [*[F.col(k) for k in keys], F.col("_v"), *[F.col("_tie") for _ in ties]])
    stats = numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_pos").alias("_s"),
        *[f(F.col("_v")).alias(name) for name, f in (aggs or {}).items()],
    )
    # Every requested rank of every group is one target position; a single
    # equi-join on the position picks them all.
    targets = stats.select(
        *keys,
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("q"), (F.col("_s") + F.ceil(F.lit(p) * F.col("_n")).cast("long") - 1).alias("_pos"))
                for name, p in probs.items()
            ])
        ).alias("t"),
    ).select(*keys, "t.q", "t._pos")
    picked = targets.join(numbered.select("_pos", "_v"), "_pos").groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == name, F.col("_v"))).alias(name) for name in probs]
    )
    # Group keys may be NULL (a group of its own): join them null-safely.
    s, p = stats.alias("s"), picked.alias("p")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    return s.join(p, on, "left").select("s.*", *[F.col(f"p.{name}") for name in probs]).drop("_n", "_s")
