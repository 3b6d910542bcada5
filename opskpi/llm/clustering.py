"""Clusters of embedding vectors around moving centroids (exact k-means).

Each vector keeps a lower bound on its distance to every centroid but its own.
A moved centroid loosens the bound, but seldom by its whole drift: the vectors of
a cluster lie in a sphere, and in the plane through its centre and the old and
the new place of another centroid, the angle between drift and sphere limits how
much nearer that centroid can have come to any of them. A vector whose own
centroid is nearer than its bound keeps it; only the others are compared with all
centroids. The results are those of comparing all vectors in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import written
from opskpi.llm.vectors import DOUBLE_LIMIT, blocks, finite, first_vectors, one_list, totals

#: Slack for rounding in the bounds, which are doubles.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors to all centroids."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < DOUBLE_LIMIT
    kind = np.float64 if small and vectors.shape[1] <= 2048 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to
    any vector within ``radius`` of the cluster's old centroid.

    For a vector at ``x``, the distance to a centroid that moves from ``a`` to
    ``b`` falls by at most ``|b - a| * cos(angle)``, the angle between the drift
    and the line from the middle of ``a`` and ``b`` to ``x``. Over a sphere, that
    angle is smallest on the tangent towards the drift.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    drift = new - old
    length = np.sqrt((drift * drift).sum(1))
    away = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((away * away).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((away * drift).sum(2) / (far * length), -1, 1))
        width = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    nearer = length * np.clip(np.cos(np.maximum(angle - width, 0)), 0, 1)
    nearer = np.where(far > radius[:, None], nearer, length)
    nearer = np.where(length > 0, nearer, 0.0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1, initial=0) * (1 + SLACK)


def assigned(
    vectors: np.ndarray, centroids: np.ndarray, own: np.ndarray | None, bound: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid (the smaller number among equals), its squared
    distance, the bound on all others, and how many vectors were compared with
    every centroid. ``own`` and ``bound`` are those before, already loosened."""
    if own is None:
        own, bound = np.zeros(len(vectors), dtype=np.int32), np.full(len(vectors), -1.0)
    gap = vectors.astype(np.int64) - centroids[own]
    near = (gap * gap).sum(1)
    own, bound = own.copy(), bound.copy()
    unsure = np.flatnonzero(np.sqrt(near.astype(np.float64)) >= bound * (1 - SLACK))
    if len(unsure):
        all_of = squared_distances(vectors[unsure], centroids)
        best = all_of.argmin(1)
        rows = np.arange(len(unsure))
        near[unsure], own[unsure] = all_of[rows, best], best
        others = all_of.astype(np.float64)
        others[rows, best] = np.inf
        bound[unsure] = np.sqrt(others.min(1))
    return own, near, bound, len(unsure)


def _stored(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch, vectors in blocks(batches, dims, scale):
        columns = [one_list(batch.column(0)), pa.array([vectors.tobytes()]), *[pa.array([None], pa.binary())] * 2]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([None], pa.list_(pa.int64()))], names=["ids", "vectors", "own", "bound", "sums"])


def _round(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loose: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """One round over the stored blocks; ``sums`` has for each centroid the
    vectors, their squared distances, the largest one, and their components."""
    many, dims = centroids.shape
    for batch in batches:
        for i in range(batch.num_rows):
            ids, data, own, bound, _ = (batch.column(c).slice(i, 1) for c in range(5))
            vectors = np.frombuffer(data[0].as_py(), dtype=np.int32).reshape(-1, dims)
            if loose is None:
                before = None, None
            else:
                held = np.frombuffer(own[0].as_py(), dtype=np.int32)
                before = held, np.frombuffer(bound[0].as_py(), dtype=np.float64) - loose[held]
            own, near, bound, _ = assigned(vectors, centroids, *before)
            sums = np.zeros((many, dims + 3), dtype=np.int64)
            np.add.at(sums[:, 0], own, 1)
            np.add.at(sums[:, 1], own, near)
            np.maximum.at(sums[:, 2], own, near)
            order = np.argsort(own, kind="stable")
            there, first = np.unique(own[order], return_index=True)
            sums[there, 3:] = np.add.reduceat(vectors[order].astype(np.int64), first)
            columns = [ids, data, pa.array([own.astype(np.int32).tobytes()]), pa.array([bound.tobytes()])]
            yield pa.RecordBatch.from_arrays([*columns, one_list(pa.array(sums.ravel()))], names=["ids", "vectors", "own", "bound", "sums"])


def _labelled(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, inertia: list[int], digests: list[str], id_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch.column(1)[i].as_py(), dtype=np.int32).reshape(-1, centroids.shape[1])
            own = np.frombuffer(batch.column(2)[i].as_py(), dtype=np.int32)
            gap = vectors.astype(np.int64) - centroids[own]
            columns = [
                batch.column(0).slice(i, 1).flatten(),
                pa.array(own),
                pa.array((gap * gap).sum(1)),
                pa.array(np.array(inertia, dtype=np.int64)[own]),
                pa.array(np.full(len(own), sum(inertia), dtype=np.int64)),
                pa.array(digests).take(pa.array(own)),
            ]
            names = [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def clusters(
    embeddings: DataFrame,
    many: int = 40,
    rounds: int = 5,
    dims: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: ``<id_col>, cluster, distance, cluster_inertia,
    inertia, centroid_sha256``.

    Vectors without exactly ``dims`` finite components are left out, other
    columns are ignored, and repeated rows count as often as they occur. With
    fewer than ``many`` vectors each starts a cluster; an empty table gives no
    rows. Components count as ``floor(scale * x)``. The first centroids are the
    vectors whose ids come first in an order shuffled by ``seed``.
    """
    fits = (F.size(vector_col) == dims) & finite(F.col(vector_col))
    kept = embeddings.select(id_col, vector_col).where(fits)
    shuffled = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    centroids = first_vectors(kept, [shuffled], many, scale).astype(np.int64)
    id_type = dict(kept.dtypes)[id_col]
    result = (
        f"`{id_col}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    if not len(centroids):
        return embeddings.sparkSession.createDataFrame([], result)
    schema = f"ids array<{id_type}>, vectors binary, own binary, bound binary, sums array<long>"
    state = written(kept.mapInArrow(lambda b: _stored(b, dims, scale), schema), "vector-blocks")
    loose = None
    for step in range(rounds + 1):
        state = written(
            state.mapInArrow(lambda b, c=centroids, x=loose: _round(b, c, x), schema), "vector-clusters"
        )
        total, most = totals(state.select("sums"))
        at = lambda k, j: k * (dims + 3) + j
        if step < rounds:
            moved = centroids.copy()
            for k in range(len(centroids)):
                if n := total.get(at(k, 0)):
                    moved[k] = [total.get(at(k, 3 + j), 0) // n for j in range(dims)]
            radius = np.sqrt([float(most.get(at(k, 2), 0)) for k in range(len(centroids))])
            loose, centroids = loosening(centroids, moved, radius), moved
    inertia = [total.get(at(k, 1), 0) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return state.mapInArrow(lambda b: _labelled(b, centroids, inertia, digests, id_col), result)
