"""Vector codes and clusters against plain versions that compare everything."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from opskpi.llm import clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int, _label string"


def embeddings(spark, many, dims, seed=1, lumps=5):
    """Made-up vectors around a few centres, a third of them equal, some unusable."""
    r = np.random.default_rng(seed)
    centres = r.normal(0, 0.3, (lumps, dims))
    rows = []
    for i in range(many):
        v = centres[0] if i % 3 == 0 else centres[i % lumps] + r.normal(0, 0.08, dims)
        rows.append((i * 7, [float(x) for x in v.astype(np.float32)], i % 4 or None, "x", 1, "y"))
    odd = [None, [], [0.5] * (dims - 1), [None] + [0.1] * (dims - 1), [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    rows += [(10**6 + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_rows(rows, dims):
    good = [(i, v, label) for i, v, label, *_ in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(256 * x) for x in v], label) for i, v, label in good]


def gap(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def improved(points, entries, choice):
    out = []
    for k, entry in enumerate(entries):
        mine = [p for p, c in zip(points, choice) if c == k]
        out.append([sum(x) // len(mine) for x in zip(*mine)] if mine else entry)
    return out


def pick(points, entries):
    return [min(range(len(entries)), key=lambda k: (gap(p, entries[k]), k)) for p in points]


def test_clusters_equal_plain_rounds(spark):
    rows, df = embeddings(spark, 700, 8)
    kept = plain_rows(rows, 8)
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:9]
    centroids, points = [v for _, v, _ in first], [v for _, v, _ in kept]
    for _ in range(5):
        centroids = improved(points, centroids, pick(points, centroids))
    choice = pick(points, centroids)
    inertia = defaultdict(int)
    for p, k in zip(points, choice):
        inertia[k] += gap(p, centroids[k])
    want = {
        (i, k, gap(v, centroids[k]), inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, v, _), k in zip(kept, choice)
    }
    assert {tuple(r) for r in clustering.clusters(df, many=9, dims=8).collect()} == want


def test_clusters_of_few_vectors_and_none(spark):
    _, df = embeddings(spark, 3, 64)
    assert sorted(r.cluster for r in clustering.clusters(df).collect()) == [0, 1, 2]
    assert clustering.clusters(df.limit(0)).count() == 0


def test_bounds_hold_and_save_comparisons():
    r = np.random.default_rng(5)
    centres = r.integers(-200, 200, (12, 16))
    vectors = centres[r.integers(0, 12, 4000)] + r.integers(-25, 25, (4000, 16))
    old = centres + r.integers(-30, 30, centres.shape)
    new = old + r.integers(-12, 12, old.shape)
    own, near, bound, _ = clustering.assigned(vectors, old, None, None)
    radius = np.sqrt([near[own == k].max(initial=0) for k in range(12)])
    loose = clustering.loosening(old, new, radius)
    distances = np.sqrt(clustering.squared_distances(vectors, new).astype(float))
    distances[np.arange(4000), own] = np.inf
    assert (distances.min(1) >= bound - loose[own] - 1e-6).all()
    drift = np.sqrt(((new - old) ** 2).sum(1))
    assert (loose < max(drift)).all()
    again = clustering.assigned(vectors, new, own, bound - loose[own])
    assert (again[0] == clustering.assigned(vectors, new, None, None)[0]).all() and again[3] < 2000


@pytest.mark.parametrize("size", [3, 500, 900])
def test_codes_equal_plain_rounds(spark, size):
    rows, df = embeddings(spark, size, 12, seed=size)
    kept = sorted(plain_rows(rows, 12), key=lambda r: r[0])
    books, codes, errors = [], defaultdict(str), defaultdict(int)
    for p in range(4):
        points = [v[3 * p : 3 * p + 3] for _, v, _ in kept]
        entries = points[:20]
        for _ in range(2):
            entries = improved(points, entries, pick(points, entries))
        books.append(entries)
        for (i, _, _), point, k in zip(kept, points, pick(points, entries)):
            codes[i] += f"{k:02x}"
            errors[i] += gap(point, entries[k])
    labels = defaultdict(int)
    for i, _, label in kept:
        labels[label] += errors[i]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    want = {(i, codes[i], errors[i], labels[label], digest) for i, _, label in kept}
    assert {tuple(r) for r in vector_codes.vector_codes(df, parts=4, entries=20).collect()} == want


def test_codes_without_usable_vectors(spark):
    _, df = embeddings(spark, 10, 12)
    assert vector_codes.vector_codes(df.limit(0)).count() == 0
    assert vector_codes.vector_codes(df, parts=5).count() == 0


def test_curve_keeps_neighbours_together():
    grid = np.array([(a, b) for a in range(16) for b in range(16)])
    walk = grid[np.argsort(vector_codes.hilbert_place(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
