"""Toxicity scores from a lexicon, misspellings and the context of each hit.

The lexicon is learned from labelled texts: words, and word beginnings that
inflect, which are far more frequent in toxic texts. Its terms form a trie. For
each word of a text a Levenshtein automaton accepts everything within one edit;
walking automaton and trie together finds all terms that the word spells, right
or wrong, without comparing it with each term.

A hit between quotation marks, or shortly after a verb of reporting, counts for
less: it is more likely quoted than meant. Weighted hits, their density and the
length of the text enter a logistic model that gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.llm.storage import sliced

#: Labelled texts that a model is fitted on, at most.
SAMPLE = 20_000
TERMS = 300
STEMS = range(4, 10)
#: Log odds beyond which a term is no better evidence; texts times log odds that a term needs.
CLEAR_ODDS, LEAST_GAIN = 2.5, 12
#: Shortest term that may be misspelled, and what a misspelled hit is worth.
EDIT_LENGTH, EDIT_WORTH = 5, 0.7
CONTEXT = 8
QUOTED_WORTH = 0.3
TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says called wrote quoted quote reported dijo dice dit disait sagte schrieb nannte".split())
REMEMBERED = 1_000_000


@dataclass
class Trie:
    """Terms by their letters; ``word`` and ``stem`` are weights of terms that
    end here, a stem also matching longer words."""

    next: dict[str, Trie] = field(default_factory=dict)
    word: float = 0.0
    stem: float = 0.0

    def add(self, term: str, weight: float) -> None:
        node = self
        for letter in term.rstrip("*"):
            node = node.next.setdefault(letter, Trie())
        if term.endswith("*"):
            node.stem = weight
        else:
            node.word = weight

    def match(self, word: str) -> float:
        """Weight of the best term within one edit of ``word``, or 0.

        The automaton's states are the positions reached in ``word`` with no
        edit and with one, as bit sets.
        """
        best, end = 0.0, 1 << len(word)
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        todo = [(self, 0, 1, 2 if word else 0)]
        while todo:
            node, depth, right, wrong = todo.pop()
            if node.stem > best and right:
                best = node.stem
            if node.word > best and right & end:
                best = node.word
            if depth >= EDIT_LENGTH and (right | wrong):
                if node.stem:
                    best = max(best, EDIT_WORTH * node.stem)
                if node.word and (right | wrong) & end:
                    best = max(best, EDIT_WORTH * node.word)
            for letter, child in node.next.items():
                same = places.get(letter, 0)
                exact = (right & same) << 1
                # One edit: a letter replaced or left out, then one too many.
                edited = (wrong & same) << 1 | (right << 1) | right | exact << 1
                edited &= (end << 1) - 1
                if exact or edited:
                    todo.append((child, depth + 1, exact, edited))
        return best


class Weights(dict):
    """Lexicon weight of every word seen; looked up once per word."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.trie = Trie()
        self.heads = {t.rstrip("*")[:2] for t in lexicon}
        self.middles = {t[2:5] for t in lexicon if len(t.rstrip("*")) >= EDIT_LENGTH}
        for term, weight in lexicon.items():
            self.trie.add(term, weight)

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        # One edit leaves the first two letters or the next three of a term as they are.
        near = word[:2] in self.heads or any(word[i : i + 3] in self.middles for i in (1, 2, 3))
        found = self[word] = self.trie.match(word) if near else 0.0
        return found


@lru_cache(maxsize=1)
def _weights(lexicon: tuple[tuple[str, float], ...]) -> Weights:
    """The weights of this Python worker; words seen by one task serve the next."""
    return Weights(dict(lexicon))


def _quoted(tokens: list[str], at: int) -> bool:
    before, after = tokens[max(0, at - CONTEXT) : at], tokens[at + 1 : at + 1 + CONTEXT]
    return not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after) or not REPORTING.isdisjoint(before[-3:])


def features(text: str | None, weights: Weights) -> tuple[float, ...]:
    """Evidence of one text: summed and largest weight, hits, density, length."""
    tokens = TOKEN.findall((text or "").lower())
    hits = [(i, w) for i, w in enumerate(map(weights.__getitem__, tokens)) if w]
    worth = [w * (QUOTED_WORTH if _quoted(tokens, i) else 1.0) for i, w in hits]
    total, size = sum(worth), math.log1p(len(tokens))
    return (math.log1p(total), max(worth, default=0.0), math.log1p(len(hits)), total / math.sqrt(len(tokens) + 20), size)


@dataclass
class ToxicityModel:
    """A fitted lexicon and the logistic model over :func:`features`."""

    lexicon: dict[str, float]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, rows: list[tuple[float, ...]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(np.array(rows), self.centre, self.scale) @ self.weights, -30, 30)))


def _design(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = (x.reshape(-1, len(centre)) - centre) / scale
    pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
    return np.column_stack([np.ones(len(z)), z, *pairs])


def _terms(text: str | None) -> set[str]:
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= 3}
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def _term_counts(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Texts with each term, toxic and clean ones, combined per batch."""
    for batch in sliced(batches):
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(_terms(text))
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            schema=schema,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> ToxicityModel:
    """Fit lexicon and model on texts labelled 0 or 1 in ``labels.toxic``.

    At most ``sample`` labelled ids are used, picked by a hash of the id. Rows
    without id or label are ignored. With no toxic or no clean text the model
    scores everything as clean.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    chosen = labels.where(F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(sample)
    known = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "toxic")

    schema = T.StructType().add("term", "string").add("clean", "long").add("toxic", "long")
    arrow = to_arrow_schema(schema)
    size = known.groupBy("toxic").count().collect()
    totals = {r["toxic"]: r["count"] for r in size}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    lexicon: dict[str, float] = {}
    if n1 and n0:
        counts = known.mapInArrow(lambda b: _term_counts(b, arrow), schema)
        counts = counts.groupBy("term").agg(F.sum("clean").alias("n0"), F.sum("toxic").alias("n1"))
        odds = F.log((F.col("n1") + 0.5) / (n1 + 1.0)) - F.log((F.col("n0") + 0.5) / (n0 + 1.0))
        # Texts that speak for the term. Very lopsided odds count no more than clear
        # ones, so a common stem beats its rarer inflections.
        gain = F.col("n1") * F.least(odds, F.lit(CLEAR_ODDS))
        best = (
            counts.where(F.col("n1") >= max(3, 0.005 * n1))
            .select("term", odds.alias("odds"), gain.alias("gain"))
            .where(f"odds > 1.8 and gain >= {LEAST_GAIN}")
            .orderBy(F.desc("gain"), F.desc(F.length("term")), "term")
            .limit(20 * TERMS)
            .collect()
        )
        for row in best:
            stem = row["term"].rstrip("*")
            if len(lexicon) < TERMS and not any(
                stem.startswith(t.rstrip("*")) or t.startswith(stem) for t in lexicon
            ):
                lexicon[row["term"]] = min(row["odds"], 6.0)

    width = len(features("", Weights({})))
    model = ToxicityModel(lexicon, np.zeros(width), np.ones(width), np.zeros(1 + width + width * (width + 1) // 2))
    model.weights[0] = -6.0
    if not lexicon:
        return model
    rows = scored(known, model, text_col, evidence=True).select("toxic", "evidence").collect()
    x, y = np.array([r["evidence"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    design = _design(x, model.centre, model.scale)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ model.weights, -30, 30)))
        slope = design.T @ (y - p) - 0.5 * model.weights
        curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 0.5 * np.eye(design.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step * min(1.0, 4.0 / np.abs(step).max())
    return model


def scored(docs: DataFrame, model: ToxicityModel, text_col: str = "text", evidence: bool = False) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic (or
    with ``evidence``, the model's input). NULL counts as empty text, which has
    a score too. All columns stay; one named like the new one is replaced."""
    name = "evidence" if evidence else "toxicity"
    kind = T.ArrayType(T.DoubleType()) if evidence else T.DoubleType()
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _weights(tuple(shared.value.lexicon.items()))
        for batch in sliced(batches):
            rows = [features(text, weights) for text in batch.column(at).to_pylist()]
            new = pa.array(rows, pa.list_(pa.float64())) if evidence else shared.value.probability(rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new)], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(name, kind)]))
