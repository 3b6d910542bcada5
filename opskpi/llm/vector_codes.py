"""Short codes for embedding vectors (product quantisation).

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for its position. Within a stored block of vectors,
the parts of one position are sorted along a Hilbert curve and cut into small flat
runs, each with the box around its parts and their sum. In each round, distances
between boxes and entries leave a short list of entries per run. A list of one
settles the whole run from its sum; parts of other runs are compared with the
listed entries only, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import broadcast_if_small, written
from opskpi.llm.vectors import blocks, finite, first_vectors, one_list, totals

#: Parts in a run.
RUN = 32
#: Components that the curve looks at, and bits of its place.
CURVE_DIMS, CURVE_BITS = 15, 60


def hilbert_place(points: np.ndarray) -> np.ndarray:
    """Place of each point on a Hilbert curve through the box around all."""
    points = points[:, :CURVE_DIMS].astype(np.int64)
    dims = points.shape[1]
    bits = min(10, CURVE_BITS // dims)
    low = points.min(0)
    span = np.maximum(points.max(0) - low + 1, 1)
    x = ((points - low) * (1 << bits) // span).T.copy()
    # From axes to the curve: undo the rotations of each level, then Gray-code.
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(dims):
            swap = np.where(x[i] & level, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] & level, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            place = (place << 1) | ((x[i] >> bit) & 1)
    return place


def runs_of(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``points`` along the curve, and for each run of the sorted
    points the lower and upper corner of its box and its sum."""
    order = np.argsort(hilbert_place(points), kind="stable")
    starts = np.arange(0, len(points), RUN)
    ordered = points[order]
    return order, *[f.reduceat(ordered, starts, dtype=np.int64) for f in (np.minimum, np.maximum, np.add)]


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each box the numbers of the entries that can be nearest to a
    point in it, ascending and filled up with the last one, and how many."""
    least = np.zeros((len(low), len(entries)), dtype=np.int64)
    most = np.zeros_like(least)
    for d in range(entries.shape[1]):
        under, over = low[:, d, None] - entries[:, d], entries[:, d] - high[:, d, None]
        outside = np.maximum(np.maximum(under, over), 0)
        across = np.maximum(-under, -over)
        least += outside * outside
        most += across * across
    able = least <= most.min(1)[:, None]
    many = able.sum(1)
    listed = np.argsort(~able, axis=1, kind="stable")
    last = listed[np.arange(len(low)), many - 1]
    return np.where(np.arange(len(entries)) < many[:, None], listed, last[:, None]), many


def nearest(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, entries: np.ndarray, distances: bool
) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Nearest entry of each sorted point (the lower number among equals), its
    squared distance if asked for, and per entry its points and their sum."""
    listed, many = short_lists(low, high, entries)
    sizes = np.minimum(RUN, len(points) - np.arange(len(low)) * RUN)
    width = points.shape[1]
    code = np.repeat(listed[:, 0], sizes)
    total = np.zeros((len(entries), width + 1), dtype=np.int64)
    alone = many == 1
    np.add.at(total, listed[alone, 0], np.column_stack([sizes[alone], sums[alone]]))
    places = np.arange(RUN)
    for size in np.unique(1 << np.ceil(np.log2(many[~alone])).astype(int)):
        at = np.flatnonzero((many <= size) & (many > size // 2) & ~alone)
        few = listed[at, :size]
        rows = np.minimum(at[:, None] * RUN + places, len(points) - 1)
        gap = np.zeros((len(at), RUN, few.shape[1]), dtype=np.int64)
        for d in range(width):
            one = points[rows, d].astype(np.int64)[:, :, None] - entries[few, d][:, None, :]
            gap += one * one
        best = np.take_along_axis(few, gap.argmin(2), axis=1)
        real = places < sizes[at, None]
        code[rows[real]] = best[real]
        # Points by entry: counts and sums of components.
        np.add.at(total, best[real], np.column_stack([np.ones(real.sum(), dtype=np.int64), points[rows[real]]]))
    if not distances:
        return code, None, total
    gap = points.astype(np.int64) - entries[code]
    return code, (gap * gap).sum(1), total


def _stored(batches: Iterator[pa.RecordBatch], dims: int, parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks with, for each part position, the order along the curve, the
    sorted parts, and the boxes and sums of the runs."""
    width = dims // parts
    for batch, vectors in blocks(batches, dims, scale):
        orders, points, boxes = [], [], []
        for p in range(parts):
            part = vectors[:, p * width : (p + 1) * width]
            order, *corners = runs_of(part)
            orders.append(order.astype(np.int32))
            points.append(part[order])
            boxes.append(np.stack(corners))
        columns = [one_list(batch.column(0)), one_list(batch.column(2))]
        columns += [pa.array([np.stack(x).tobytes()]) for x in (orders, points, boxes)]
        yield pa.RecordBatch.from_arrays(columns, names=["ids", "labels", "orders", "points", "boxes"])


def _parts(points: bytes, boxes: bytes, parts: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    sorted_parts = np.frombuffer(points, dtype=np.int32).reshape(parts, -1, width)
    corners = np.frombuffer(boxes, dtype=np.int64).reshape(parts, 3, -1, width)
    for p in range(parts):
        yield sorted_parts[p], *corners[p]


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Points and component sums of every entry, for the blocks of one task."""
    parts, entries, width = books.shape
    total = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for batch in batches:
        for points, boxes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for p, part in enumerate(_parts(points, boxes, parts, width)):
                total[p] += nearest(*part, books[p], False)[2]
    yield pa.RecordBatch.from_arrays([one_list(pa.array(total.ravel()))], names=["sums"])


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, id_col: str) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
            orders = np.frombuffer(batch.column(2)[i].as_py(), dtype=np.int32).reshape(parts, -1)
            codes, error = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
            for p, part in enumerate(_parts(batch.column(3)[i].as_py(), batch.column(4)[i].as_py(), parts, width)):
                code, gap, _ = nearest(*part, books[p], True)
                codes[orders[p], p] = code
                error[orders[p]] += gap
            digits = codes.tobytes().hex()
            text = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text), pa.array(error)], names=[id_col, "_label", "code", "error"])


def vector_codes(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: ``<id_col>, code, error, label_error,
    codebooks_sha256``.

    Components count as ``floor(scale * x)``. ``code`` has two hex digits for
    each of the ``parts``, ``error`` is the squared distance between vector and
    code, ``label_error`` its sum over all vectors with the same label (NULL is
    one). A codebook starts with the parts of the first ``entries`` (256 at most)
    vectors by id; fewer vectors give fewer entries.

    Missing vectors and those with missing or infinite components are left out,
    as are vectors of another length than the first one. No rows come of an empty
    table, or if that length can't be cut into equal parts. Repeated rows each
    count; other columns are ignored.
    """
    named = embeddings.select(id_col, vector_col, F.col(label_col).alias("_label"))
    usable = named.where(finite(F.col(vector_col)))
    types = dict(named.dtypes)
    result = f"`{id_col}` {types[id_col]}, code string, error long, label_error long, codebooks_sha256 string"
    first = usable.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    dims = first[0] if first else 0
    if not dims or dims % parts:
        return embeddings.sparkSession.createDataFrame([], result)
    kept = usable.where(F.size(vector_col) == dims)
    width = dims // parts
    books = first_vectors(kept, [F.col(id_col)], entries, scale).astype(np.int64)
    books = books.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    schema = f"ids array<{types[id_col]}>, labels array<{types['_label']}>, orders binary, points binary, boxes binary"
    stored = written(kept.mapInArrow(lambda b: _stored(b, dims, parts, scale), schema), "vector-runs")
    for _ in range(rounds):
        sums = stored.select("points", "boxes").mapInArrow(lambda b, x=books: _sums(b, x), "sums array<long>")
        total, _ = totals(sums)
        flat = books.reshape(-1, width).copy()
        for k in range(len(flat)):
            at = k * (width + 1)
            if n := total.get(at):
                flat[k] = [total.get(at + 1 + d, 0) // n for d in range(width)]
        books = flat.reshape(books.shape)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored.mapInArrow(
        lambda b: _coded(b, books, id_col), f"`{id_col}` {types[id_col]}, _label {types['_label']}, code string, error long"
    )
    coded = written(coded, "vector-codes")
    by_label = coded.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error"))
    by_label = broadcast_if_small(written(by_label, "label-errors"))
    return coded.join(by_label, F.col("_label").eqNullSafe(F.col("_of"))).select(
        id_col, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
