"""Single-pass grouped counts for many KPIs at once, and top-1 selection.

A scorecard needs a dozen small aggregates over one task table: counts per
month, week and day, per assignee, per reason, stage totals, the earliest
month. Planning each as its own aggregate would scan the table once per KPI.
Instead every input row is expanded into one ``(kind, key)`` pair per KPI it
qualifies for (like the ``Expand`` node behind grouping sets) and a single
``groupBy(kind, key)`` counts them all. Distinct counts are planned by Spark as
a two-level aggregate keyed first by ``(kind, key, id)``, so a hot key (one
assignee holding a third of all rows) is spread over many tasks before its
partial counts are merged.

Winners are then chosen in one global aggregate: for each kind,
``min(struct(-total, key))`` gives the largest total, ties to the smallest key
in binary order. Date keys keep their date type, so ties go to the
earliest bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Part:
    """One KPI grouping: rows where ``when`` holds are counted under
    ``(kind, key)``; ``key=None`` counts them under a single empty key."""

    kind: str
    when: Column
    key: Column | None = None


def expand(df: DataFrame, parts: list[Part], id_col: str | None = "gid") -> DataFrame:
    """One row ``kind, kd, ks`` (and ``_id``) for each part that a row of ``df``
    qualifies for.

    Every condition and key is projected once per input row before the
    expansion, so expressions shared by several KPIs (the local date, the
    trimmed stage) are computed once."""
    cols = [F.col(id_col).alias("_id")] if id_col is not None else []
    for i, p in enumerate(parts):
        cols.append(p.when.alias(f"_c{i}"))
        if p.key is not None:
            cols.append(p.key.alias(f"_k{i}"))
    projected = df.select(*cols)
    types = dict((f.name, f.dataType) for f in projected.schema.fields)
    null_date, null_str = F.lit(None).cast("date"), F.lit(None).cast("string")
    entries = []
    for i, p in enumerate(parts):
        k = f"_k{i}"
        if k not in types:
            kd, ks = null_date, null_str
        elif isinstance(types[k], T.DateType):
            kd, ks = F.col(k), null_str
        else:
            kd, ks = null_date, F.col(k).cast("string")
        entries.append(F.struct(F.lit(p.kind).alias("kind"), kd.alias("kd"), ks.alias("ks"), F.col(f"_c{i}").alias("ok")))
    ids = ["_id"] if id_col is not None else []
    return projected.select(*ids, F.explode(F.array(*entries)).alias("p")).where(F.col("p.ok")).select(
        "p.kind", "p.kd", "p.ks", *ids
    )

def tally(df: DataFrame, parts: list[Part], id_col: str | None = "gid", approx_rsd: float | None = None) -> DataFrame:
    """Count rows (``id_col=None``) or distinct ids per ``(kind, key)``.

    Returns ``kind string, kd date, ks string, total bigint``: date keys
    (calendar buckets) land in ``kd`` and every other key, as a string, in
    ``ks``; keyless kinds have both NULL. One row per group with at least one
    qualifying row. NULL conditions drop the row (SQL three-valued logic);
    NULL ids are not counted but still create the group.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with
    that relative standard deviation: fixed-size sketches are merged instead
    of shuffling ids, for dashboards over very large tables.
    """
    expanded = expand(df, parts, id_col)
    if id_col is None:
        measure = F.count(F.lit(1))
    elif approx_rsd is not None:
        measure = F.approx_count_distinct("_id", approx_rsd)
    else:
        measure = F.count_distinct("_id")
    return expanded.groupBy("kind", "kd", "ks").agg(measure.alias("total"))


def winner(kind: str) -> Column:
    """Aggregate: ``struct(neg, key)`` of the group with the largest total of
    ``kind`` (ties to the smallest key); NULL when the kind has no group."""
    return F.min(
        F.when(F.col("kind") == kind, F.struct((-F.col("total")).alias("neg"), F.col("kd").alias("kd"), F.col("ks").alias("ks")))
    ).alias(f"w_{kind}")


def total_of(kind: str) -> Column:
    """Aggregate: the single total of a keyless ``kind``; 0 when absent."""
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("total"))), F.lit(0)).cast("long").alias(f"t_{kind}")


def groups_of(kind: str) -> Column:
    """Aggregate: number of groups of ``kind`` (e.g. active months)."""
    return F.count_if(F.col("kind") == kind).cast("long").alias(f"n_{kind}")


def min_key(kind: str) -> Column:
    """Aggregate: the smallest date key of ``kind`` (NULL when absent)."""
    return F.min(F.when(F.col("kind") == kind, F.col("kd"))).alias(f"m_{kind}")


def win_key(kind: str) -> Column:
    """Winning text key of ``kind``."""
    return F.col(f"w_{kind}.ks")


def win_date(kind: str) -> Column:
    """Winning date key (bucket start) of ``kind``."""
    return F.col(f"w_{kind}.kd")


def win_total(kind: str) -> Column:
    return (-F.col(f"w_{kind}.neg")).cast("long")


def top_group(df: DataFrame, key: Column, when: Column, id_col: str | None, key_name: str, total_name: str) -> DataFrame:
    """Top-1 group of ``df`` by count (rows or distinct ids), ties to the
    smallest key; zero rows when nothing qualifies."""
    summary = tally(df, [Part("top", when, key)], id_col).agg(winner("top"))
    return summary.where(F.col("w_top").isNotNull()).select(
        win_key("top").alias(key_name), win_total("top").alias(total_name)
    )


def round2_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to two places, exactly, as
    ``decimal(23,2)``; NULL when ``den`` is 0 or NULL (counts are >= 0).

    Integer arithmetic avoids the double rounding of a decimal average:
    ``floor((200*num + den) / (2*den)) / 100``.
    """
    n = num.cast("long")
    d = den.cast("long")
    a = F.lit(200) * n + d
    b = F.lit(2) * d
    # (a - a mod b) is a multiple of b, so this decimal division is exact.
    cents = F.when(d > 0, ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long"))
    # Decimal division by 100 is exact at scale 2.
    return (cents.cast("decimal(21,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(23,2)")
