"""Global row positions after a distributed sort.

``number_sorted`` sorts a DataFrame across the cluster (range partitioning)
and gives every row its 0-based position in that order:

* ``monotonically_increasing_id`` numbers rows inside each sorted partition
  (its low 33 bits are the row's index in the partition);
* a tiny aggregate counts rows per partition, and a running sum over those
  counts (one row per partition) gives each partition's first position.

The numbered rows are checkpointed to the session's checkpoint folder, which
fixes the numbering for every later use and cuts the input's lineage.

Positions turn "the k-th row of a group" and "the next row of the same task"
into equi-joins on a unique key, so no group, however large, is ever
gathered into one task.

``sorted_rows``, ``neighbour`` and ``filled`` look along the same order without a
join: windows run over the sorted partitions, whose sizes the sort evens out, and
one row for each partition carries values over its border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.sources.storage import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def sorted_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted across the cluster and stored, plus each row's partition
    ``_p`` and its place ``_i`` in there."""
    ensure_checkpoint_dir(df.sparkSession)
    return (
        df.orderBy(*order)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )


def number_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` plus ``_pos``: the row's 0-based position in ``order``."""
    ordered = sorted_rows(df, order)
    sizes = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a running sum over a few hundred rows at most.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # Its size is bounded by the number of partitions, so it is safe to broadcast.
    starts = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"))
    return ordered.join(F.broadcast(starts), "_p").withColumn("_pos", F.col("_start") + F.col("_i")).drop("_p", "_i", "_start")


def neighbour(rows: DataFrame, cols: list[str], name: str, after: bool = False) -> DataFrame:
    """:func:`sorted_rows` (or some of them) plus ``name``: a struct of ``cols``
    of the row before, or after, in the whole order; NULL at its end."""
    here = F.struct(*cols)
    shift, border = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    inside = shift(here, 1).over(Window.partitionBy("_p").orderBy("_i"))
    # One row per partition, as above.
    borders = rows.groupBy("_p").agg(border(here, F.col("_i")).alias("_b"))
    borders = borders.select("_p", shift("_b", 1).over(Window.orderBy("_p")).alias("_b"))
    both = rows.withColumn(name, inside).join(F.broadcast(borders), "_p", "left")
    return both.withColumn(name, F.coalesce(name, "_b")).drop("_b")


def filled(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """:func:`sorted_rows` (or some of them) plus ``name``: the last ``value``
    that is not NULL at or before the row in the whole order."""
    inside = F.last(value, ignorenulls=True).over(
        Window.partitionBy("_p").orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    borders = rows.groupBy("_p").agg(F.max_by(value, F.when(value.isNotNull(), F.col("_i"))).alias("_b"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    borders = borders.select("_p", F.last("_b", ignorenulls=True).over(before).alias("_b"))
    both = rows.withColumn(name, inside).join(F.broadcast(borders), "_p", "left")
    return both.withColumn(name, F.coalesce(name, "_b")).drop("_b")


def counted(rows: DataFrame, name: str) -> DataFrame:
    """:func:`sorted_rows` (or some of them) plus ``name``: how many of these
    rows stand before the row in the whole order."""
    inside = F.row_number().over(Window.partitionBy("_p").orderBy("_i")) - 1
    sizes = rows.groupBy("_p").agg(F.count(F.lit(1)).alias("_b"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_p", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_b"))
    return rows.withColumn(name, inside).join(F.broadcast(sizes), "_p").withColumn(name, F.col(name) + F.col("_b")).drop("_b")


def next_rows(numbered: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """For every numbered row whose successor in the order has the same
    ``key``, the row joined with that successor's ``cols`` (as
    ``next_<col>``). An equi-join on the unique position."""
    succ = numbered.select(
        (F.col("_pos") - 1).alias("_pos"), F.col(key).alias("_next_key"), *[F.col(c).alias(f"next_{c}") for c in cols]
    )
    return numbered.join(succ, "_pos").where(F.col(key).eqNullSafe(F.col("_next_key"))).drop("_next_key")
