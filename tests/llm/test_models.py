"""Toxicity and quality on held-out documents, packing by exact round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from opskpi.llm import jobs, packing, quality, toxicity
from opskpi.sources.tables import scan_table


def area(positive, negative):
    p, n = np.array(positive)[:, None], np.array(negative)
    return (p > n).mean() + 0.5 * (p == n).mean()


def test_misspelled_terms_are_found():
    weights = toxicity.Weights({"worthless": 4.0, "moron*": 3.0, "bad": 2.0})
    assert weights["worthless"] == 4.0 and weights["moronic"] == 3.0 and weights["bad"] == 2.0
    for wrong in ("worthles", "wortless", "worrthless", "vorthless", "worthlesss"):
        assert weights[wrong] == toxicity.EDIT_WORTH * 4.0, wrong
    assert not any(weights[w] for w in ("worth", "wrthles", "bed", "ba", "", "more"))
    plain, quoted = (toxicity.features(t, weights)[0] for t in ("you are worthless now", 'they said "worthless" there'))
    assert 0 < quoted < plain


def test_toxicity_on_held_out_documents(spark, data_dir, documents):
    folder = os.path.join(data_dir, "sf0.01")
    found = jobs.toxicity_job(spark, folder).join(scan_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert area([r.score for r in found if r.toxic], [r.score for r in found if not r.toxic]) > 0.85
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = toxicity.scored(documents, model)
    assert scores.columns == [*documents.columns, "toxicity"] and scores.where("toxicity between 0 and 0.1").count() == documents.count()


def test_all_documents_predicted_toxic_are_dropped(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = jobs.toxicity_job(spark, folder).collect()
    kept = jobs.drop_toxic(spark, scan_table(spark, folder, "documents"), folder).select("doc_id").collect()
    assert any(0.3 <= r.score < 0.5 for r in found)
    assert sorted(r.doc_id for r in kept) == sorted(r.doc_id for r in found if not r.predicted)


def test_quality_on_labelled_documents(spark, data_dir, documents):
    folder = os.path.join(data_dir, "sf0.01")
    labels = scan_table(spark, folder, "labels").where(jobs.held_out())
    found = jobs.quality_job(spark, folder).join(labels, "doc_id").collect()
    assert area([r.perplexity for r in found if not r.quality], [r.perplexity for r in found if r.quality]) > 0.9
    ids = documents.select("doc_id")
    assert quality.quality(documents, ids.limit(0)).where("kept").count() == documents.count()


def test_run_weights_add_up_to_text_probabilities(spark):
    trusted = ["a b c a b d", "b c", "a b c", "d a b", None]
    lines = [["<", *(t or "").split(), ">"] for t in trusted]
    three = Counter(run for s in lines for run in zip(s, s[1:], s[2:]))
    two = Counter(run for s in lines for run in zip(s, s[1:]))
    two = {run: sum(t[1:] == run for t in three) or n for run, n in two.items()}
    levels = [{(w,): sum(t[1] == w for t in two) for w in "abcd>"}, two, three]

    def discount(level, count):
        n = [sum(c == k for c in level.values()) for k in range(1, 5)]
        k, y = min(count, 3) - 1, n[0] / max(n[0] + 2 * n[1], 1)
        return min(max(k + 1 - (k + 2) * y * n[k + 1] / max(n[k], 1), 0.1), k + 0.9)

    def probability(run):
        if not run:
            return 1 / 6
        level = levels[len(run) - 1]
        peers = {r: n for r, n in level.items() if r[:-1] == run[:-1]}
        off, total = {r: discount(level, n) for r, n in peers.items()}, sum(peers.values())
        lower = probability(run[1:])
        return (peers.get(run, 0) - off.get(run, 0) + sum(off.values()) * lower) / total if peers else lower

    for context in [(), ("a",), ("a", "b"), ("<", "d"), ("c", "c")]:
        assert np.isclose(sum(probability((*context, w)) for w in "abcd>?"), 1)
    texts = [*trusted[:4], "a b a", "c c x a b", "x"]
    found = quality.perplexities(
        spark.createDataFrame([*enumerate(texts), (0, texts[0])], "key long, text string"),
        spark.createDataFrame([(t,) for t in trusted], "text string"),
    )
    found = {r.key: r.perplexity for r in found.collect()}
    for i, text in enumerate(texts):
        s = ["<", *text.split(), ">"]
        logs = [np.log(probability(tuple(s[max(0, k - 2) : k + 1]))) for k in range(1, len(s))]
        assert np.isclose(found[i], np.exp(-np.mean(logs))), text


def test_scoring_stores_no_table_of_word_runs(spark, monkeypatch):
    stored, written = [], quality.written
    monkeypatch.setattr(quality, "written", lambda df, name: stored.append(written(df, name)) or stored[-1])
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))) for i in range(100)]
    docs = spark.createDataFrame(texts, "key long, text string")
    assert quality.perplexities(docs, docs.select("text")).count() == 100
    assert sum(df.count() for df in stored) < 3000


def test_quality_tells_texts_of_any_script_apart(spark):
    greek, russian, chinese = "η γάτα κάθεται στο χαλί", "кошка сидит на ковре", "猫坐在地毯上"
    rows = [(i, t, "x") for i, t in enumerate([greek, russian, chinese] * 4)]
    mixed = [" ".join(reversed(greek.split())), " ".join(reversed(russian.split())), chinese[::-1]]
    rows += [(100 + i, t, "x") for i, t in enumerate(mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.perplexity for r in quality.quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert all(found[100 + i] > 1.5 * found[i] for i in range(3)) and found[0] == found[3]


def test_words_are_cut_as_the_tokenizer_does():
    path, rng = jobs.tokenizer_file(), random.Random(3)
    texts = ["".join(rng.choice("ab's re'll \n\t.1é  ßŁ一") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = [e.ids for e in tokenizer.encode_batch([*texts, "<|endoftext|>"], add_special_tokens=False)]
    assert [list(x) for x in packing.WordTokenizer(path).encode([*texts, "<|endoftext|>"])] == want


def test_packing_keeps_every_token(documents, no_documents):
    path = jobs.tokenizer_file()
    pieces = packing.pack_sequences(documents, path, capacity=256).collect()
    tokenizer, want = Tokenizer.from_file(path), Counter()
    for r in documents.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = len(ids) % 256 or 256
        for k, start in enumerate([0, *range(first, len(ids), 256)]):
            part = ids[start : first if k == 0 else start + 256]
            want[r.doc_id, k, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(p)[:5] for p in pieces) == want
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for spans in places.values():
        assert [o for o, _ in sorted(spans)] == [sum(n for _, n in sorted(spans)[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 256
    assert len(places) <= 1.05 * sum(p.length for p in pieces) / 256 + 1
    assert packing.pack_sequences(no_documents, path).count() == 0


def test_plan_holds_exactly_the_pieces():
    rng = random.Random(4)
    for _ in range(5):
        counts = {rng.randint(1, 100): rng.choice([1, 2, 1000]) for _ in range(rng.randint(0, 40))}
        held = Counter()
        for times, pattern in packing.plan_patterns(counts, 100):
            assert sum(n * k for n, k in pattern.items()) <= 100
            for n, k in pattern.items():
                held[n] += times * k
        assert held == Counter(counts)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_never_worse_than_best_fit(seed):
    r = np.random.default_rng(seed)
    lengths = r.integers(1, 97, 3000) if seed % 2 else np.clip(np.exp(r.normal(3, 0.7, 3000)).astype(int), 1, 96)
    counts = Counter(lengths.tolist())
    plan = packing.plan_patterns(counts, 96)
    held = Counter()
    for times, pattern in plan:
        assert sum(n * k for n, k in pattern.items()) <= 96
        held.update({n: times * k for n, k in pattern.items()})
    assert held == counts
    assert packing.sequences(plan) <= packing.sequences(packing._best_fit(dict(counts), 96))
