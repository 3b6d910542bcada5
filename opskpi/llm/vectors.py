"""Embedding vectors as whole numbers, stored in blocks of many vectors a row.

Every component ``x`` becomes ``floor(scale * x)``; all later arithmetic is
exact, so results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 16_384
#: Components must stay below this, so that squared distances fit in 64 bits.
LIMIT = 1 << 27
#: Below this, products and sums of up to 2048 components are exact as doubles.
DOUBLE_LIMIT = 1 << 20


def finite(vector: Column) -> Column:
    """True for vectors without missing or infinite components; never NULL."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def whole(components: np.ndarray, scale: int) -> np.ndarray:
    values = np.floor(components.astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= LIMIT:
        raise OverflowError(f"vector components must be below {LIMIT / scale:g}")
    return values.astype(np.int32)


def blocks(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Up to ``BLOCK`` rows at a time with their vectors, which are the second
    column and have ``dims`` components each."""
    waiting, rows = [], 0

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        batch = table.to_batches(max_chunksize=table.num_rows)[0]
        return batch, whole(batch.column(1).flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, dims)

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, BLOCK - rows)
            batch = batch.slice(part.num_rows)
            waiting.append(part)
            rows += part.num_rows
            if rows == BLOCK:
                yield joined()
                waiting, rows = [], 0
    if waiting:
        yield joined()


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def first_vectors(vectors: DataFrame, order: list[Column], n: int, scale: int) -> np.ndarray:
    """The first ``n`` vectors (second column) in this order."""
    rows = vectors.orderBy(*order, vectors.columns[1]).limit(n).collect()
    return whole(np.array([r[1] for r in rows]), scale) if rows else np.zeros((0, 0), dtype=np.int32)


def totals(sums: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Sum and maximum by place over a column of equally long lists."""
    places = sums.select(F.posexplode(sums.columns[0]).alias("place", "value")).where("value <> 0")
    rows = places.groupBy("place").agg(F.sum("value"), F.max("value")).collect()
    return {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
