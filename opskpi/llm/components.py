"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and
    ``b``); the component is its smallest node.

    Each round hangs a node's larger neighbours on its smallest one and then
    its smaller neighbours too (the "large star, small star" scheme), so the
    number of links never grows and the rounds grow with the logarithm of the
    longest chain. Links go to storage between rounds; nothing is collected.
    """
    both = lambda e: e.unionAll(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        near = both(edges)
        low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = near.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", "low"))
        edges = written(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
