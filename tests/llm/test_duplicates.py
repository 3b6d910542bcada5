"""Exact and near duplicates against direct comparison of all texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from opskpi.llm.components import components
from opskpi.llm.exact_duplicates import CuckooIndex, drop_exact_duplicates, exact_duplicates
from opskpi.llm.near_duplicates import drop_near_duplicates, near_duplicates


def test_index_inserts_deletes_and_grows():
    index, live, rng = CuckooIndex(), {}, random.Random(1)
    keys = [hashlib.sha256(bytes([0, 0]) + str(i).encode()).digest() for i in range(2000)]
    for _ in range(8000):
        key = rng.choice(keys)
        assert index.find(key) == live.get(key)
        if key in live:
            assert index.delete(key)
            del live[key]
        else:
            assert not index.delete(key)
            index.insert(key, live.setdefault(key, [rng.random()]))
    assert all(index.find(k) == live.get(k) for k in keys)


def test_exact_duplicates(documents, no_documents):
    rows = documents.collect()
    ids, sizes = defaultdict(list), Counter(r.text or "" for r in rows)
    for r in rows:
        ids[r.text or ""].append(r.doc_id)
    want = Counter()
    for r in rows:
        t = r.text or ""
        keep = max((i for i in ids[t] if i is not None), default=None)
        want[r.doc_id, keep, sizes[t], r.doc_id == keep, hashlib.sha256(t.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(documents).collect())) == want
    assert exact_duplicates(no_documents).count() == 0

    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(sizes.keys())


def test_forgotten_texts_leave_the_index(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    found = exact_duplicates(docs, spark.createDataFrame([("a",), ("c",)], "text string"))
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {(1, None, False), (2, None, False), (3, 3, True)}


def linked(rows):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for r in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m.group().lower(), r.text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = {r.doc_id: r.doc_id for r in rows if r.doc_id is not None}

    def top(x):
        while low[x] != x:
            x = low[x]
        return x

    for i, a in enumerate(rows):
        for j in range(i):
            b, both = rows[j], len(sets[i] & sets[j])
            if None not in (a.doc_id, b.doc_id) and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                x, y = top(a.doc_id), top(b.doc_id)
                low[max(x, y)] = min(x, y)
    return Counter((r.doc_id, len(s), None if r.doc_id is None else top(r.doc_id)) for r, s in zip(rows, sets))


def test_near_duplicates(documents, no_documents):
    want = linked(documents.collect())
    assert Counter(map(tuple, near_duplicates(documents).collect())) == want
    assert near_duplicates(no_documents).count() == 0
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want}


def test_large_group_of_near_copies(spark):
    """Copies that differ from each other more than from their original."""
    rng, base = random.Random(2), [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 300):
        words = list(base)
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates(docs).collect())) == linked(docs.collect())


def test_components_of_long_chains(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b").unionAll(spark.sql("select 500L a, 400L b"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 400, 400: 400}
