"""Global row positions: exact quantiles and successor rows stay right when
one group dominates and spans many sort partitions."""

import math
import random

from pyspark.sql import functions as F

from opskpi.operators.ordering import next_rows, number_sorted
from opskpi.operators.quantiles import exact_quantiles


def test_quantiles_of_a_dominant_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.random() * 100) for _ in range(5000)] + [("cold", float(v)) for v in (3, 1, 2)]
    rows += [("hot", None), (None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, {"n": F.count}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in ("hot", "cold", None):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        assert got[g].n == n
        assert got[g].p50 == values[math.ceil(0.5 * n) - 1]
        assert got[g].p90 == values[math.ceil(0.9 * n) - 1]


def test_positions_are_a_permutation_and_successors_pair_up(spark):
    rows = [(k, i) for k in ("a", "b") for i in range(700)] + [("c", 0)]
    df = spark.createDataFrame(rows, "k string, i int").repartition(9)
    numbered = number_sorted(df, [F.col("k"), F.col("i")])
    positions = sorted(r._pos for r in numbered.collect())
    assert positions == list(range(len(rows)))
    pairs = next_rows(numbered, "k", ["i"]).collect()
    assert len(pairs) == len(rows) - 3
    assert all(p.next_i == p.i + 1 for p in pairs)
