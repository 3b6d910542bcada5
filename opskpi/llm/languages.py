"""Languages of texts, also of texts that mix several.

A text is cut into words: runs of letters of one script. Every word gets a score
for each language from runs of one to three of its characters. Only languages that
are written in the word's script are candidates for it. The best sequence of
languages over a text's words, where each switch costs a fixed penalty, labels its
spans (Viterbi); the language of most letters is that of the text.

The model counts character runs in all labelled texts. It has one table of a fixed
size, whatever the number of texts or languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import sliced

#: Scripts and the code points of their letters; letters elsewhere are "other".
SCRIPTS = {
    "latin": [(0x41, 0x250), (0x1E00, 0x1F00), (0x2C60, 0x2C80), (0xA720, 0xA800), (0xFF21, 0xFF5B)],
    "greek": [(0x370, 0x400), (0x1F00, 0x2000)],
    "cyrillic": [(0x400, 0x530), (0x1C80, 0x1C90), (0x2DE0, 0x2E00), (0xA640, 0xA6A0)],
    "armenian": [(0x530, 0x590)],
    "hebrew": [(0x590, 0x600), (0xFB1D, 0xFB50)],
    "arabic": [(0x600, 0x700), (0x750, 0x780), (0x8A0, 0x900), (0xFB50, 0xFE00), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x980)],
    "bengali": [(0x980, 0xA00)],
    "tamil": [(0xB80, 0xC00)],
    "thai": [(0xE00, 0xE80)],
    "georgian": [(0x10A0, 0x1100), (0x1C90, 0x1CC0)],
    "hangul": [(0x1100, 0x1200), (0x3130, 0x3190), (0xAC00, 0xD7B0)],
    "kana": [(0x3040, 0x3100), (0x31F0, 0x3200), (0xFF66, 0xFFA0)],
    "han": [(0x2E80, 0x2FE0), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0x20000, 0x32000)],
}
OTHER, MARK = len(SCRIPTS) + 1, 255
#: Lengths of the character runs that are scored.
RUNS = (1, 2, 3)
#: Cells of the model's table: languages times slots for character runs.
CELLS, MOST_SLOTS = 1 << 21, 1 << 15
#: Characters that are scored together; a longer text is cut after a word.
PIECE = 1 << 20
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log probability by slot of a character run and language; the last row is 0.
    weights: np.ndarray
    #: By script: 0 for candidate languages, minus infinity for the others.
    candidates: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its script (0: no letter) and its lower-case form.
    Accents and vowel signs take the script of the letter before them."""
    script, lower = np.zeros(0x110000, dtype=np.uint8), np.arange(0x110000, dtype=np.uint32)
    for i in range(0x32000):
        letter = chr(i)
        if (kind := unicodedata.category(letter)[0]) in "LM":
            script[i] = OTHER if kind == "L" else MARK
            lower[i] = ord(letter.lower()[0])
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for start, end in ranges:
            script[start:end][script[start:end] == OTHER] = k
    return script, lower


def scored_runs(text: str, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start, end and script of each word, where its runs begin, and for each
    run length the slot of the run at every place. Runs may take in the edge
    before or after a word; a place where none fits has the slot ``slots``."""
    scripts, lower = _characters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    script = scripts[codes]
    marks = script == MARK
    if marks.any():
        letter = np.maximum.accumulate(np.where(marks, 0, np.arange(len(codes))))
        script = script[letter]
        script[script == MARK] = 0
    at = np.flatnonzero(script)
    own = script[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) > 1) | (own[1:] != own[:-1])
    first = np.flatnonzero(new)
    starts, ends = at[first], at[np.append(first[1:], len(at)) - 1] + 1 if len(at) else at
    # The words alone, with one edge (0) before each and after the last.
    value = np.zeros(len(at) + len(first) + 1, dtype=np.uint32)
    value[np.arange(len(at)) + np.cumsum(new)] = lower[codes[at]]
    places = first + np.arange(len(first))
    edge = value == 0
    crosses = np.zeros(len(value), dtype=bool)
    total, runs = np.zeros(len(value), dtype=np.uint32), []
    shift = np.uint32(33 - slots.bit_length())
    for size in RUNS:
        many = max(len(value) - size + 1, 0)
        total = total[:many] * np.uint32(0x01000193) + value[size - 1 :] + np.uint32(size)
        if size > 2:
            crosses = crosses[:many] | edge[size - 2 : size - 2 + many]
        slot = np.full(len(value), slots, dtype=np.uint32)
        slot[:many] = (total ^ (total >> np.uint32(15))) * np.uint32(0x9E3779B1) >> shift
        slot[:many][crosses[:many]] = slots
        runs.append(slot)
    return starts, ends, own[first], places, runs


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """The text in parts of at most ``PIECE`` characters, cut at a space if
    there is one in the second half of a part."""
    start = 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            end = max(text.rfind(" ", start + PIECE // 2, end), text.rfind("\n", start + PIECE // 2, end)) + 1 or end
        yield start, text[start:end]
        start = end


def _counted(batches: Iterator[pa.RecordBatch], languages: list[str], slots: int) -> Iterator[pa.RecordBatch]:
    """Character runs by language and slot, then letters by language and
    script, over the texts of one task."""
    place = {x: i for i, x in enumerate(languages)}
    counts = np.zeros((len(languages), slots + OTHER + 1), dtype=np.int64)
    for batch in sliced(batches):
        by_language: dict[int, list[str]] = {}
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(place[language], []).append(text)
        for k, texts in by_language.items():
            for _, piece in _pieces("\n".join(texts)):
                starts, ends, script, _, runs = scored_runs(piece, slots)
                for slot in runs:
                    counts[k, :slots] += np.bincount(slot, minlength=slots + 1)[:slots]
                counts[k, slots:] += np.bincount(script, ends - starts, minlength=OTHER + 1).astype(np.int64)
    language, slot = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(language.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(counts[language, slot])],
        names=["language", "slot", "n"],
    )


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language. A language counts as
    written in the scripts that hold at least 2% of its letters."""
    rows = labelled.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    languages = sorted(r[0] for r in rows.select(lang_col).distinct().collect())
    slots = MOST_SLOTS
    while slots * max(len(languages), 1) > CELLS:
        slots //= 2
    counted = rows.mapInArrow(lambda b: _counted(b, languages, slots), "language int, slot int, n long")
    counts = np.zeros((len(languages), slots + OTHER + 1))
    # At most one row for each cell of the table.
    found = counted.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["language"].to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
    runs, letters = counts[:, :slots] + 0.5, counts[:, slots:]
    weights = np.zeros((slots + 1, len(languages)), dtype=np.float32)
    weights[:slots] = np.log(runs / runs.sum(1, keepdims=True)).T
    share = letters / np.maximum(letters.sum(1, keepdims=True), 1)
    able = (share >= SCRIPT_SHARE).T
    able[~able.any(1)] = True  # a script that nobody wrote rules out nobody
    return LanguageModel(languages, weights, np.where(able, 0.0, -np.inf))


def best_sequences(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word. ``scores`` has a row per word, text after text;
    ``sizes`` are the words of each text. All texts advance together."""
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    # Texts that have a word at each step; the longest come first.
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    starts = np.cumsum(active) - active
    text = np.arange(len(scores)) - np.repeat(starts, active)
    rows = first[text] + np.repeat(np.arange(len(active)), active)
    scores, before = scores[rows], np.empty(scores.shape, dtype=scores.dtype)
    held = last = np.zeros((len(sizes), scores.shape[1]), dtype=scores.dtype)
    for start, many in zip(starts.tolist(), active.tolist()):
        held = held[:many]
        before[start : start + many] = held
        np.maximum(held, held.max(1, keepdims=True) - penalty, out=held)
        held += scores[start : start + many]
    # Where each language came from: itself, or the best one before.
    best = before.argmax(1)
    stay = before >= before.max(1, keepdims=True) - penalty
    came = np.where(stay, np.arange(scores.shape[1]), best[:, None]).astype(np.int32)
    chosen, now = np.zeros(len(scores), dtype=np.int32), last.argmax(1)
    for start, many in zip(starts[::-1].tolist(), active[::-1].tolist()):
        chosen[start : start + many] = now[:many]
        now[:many] = came[np.arange(start, start + many), now[:many]]
    result = np.empty_like(chosen)
    result[rows] = chosen
    return result


def _word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and scores of each word."""
    parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(model.languages)), dtype=np.float32))]
    for at, piece in _pieces(text):
        starts, ends, script, places, runs = scored_runs(piece, len(model.weights) - 1)
        if len(starts):
            total = model.weights.take(runs[0], axis=0)
            for slots in runs[1:]:
                total += model.weights.take(slots, axis=0)
            scores = np.add.reduceat(total, places) + model.candidates[script]
            # Only differences between languages count; the sums would grow without end.
            parts.append((starts + at, ends + at, (scores - scores.max(1, keepdims=True)).astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _labelled(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, dtype=object)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    for batch in sliced(batches, 4000):
        texts = [text or "" for text in batch.column(1).to_pylist()]
        edges = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts, ends, scores = _word_scores("\n".join(texts), model) if len(names) else (np.zeros(0, int),) * 3
        sizes = np.diff(np.searchsorted(starts, edges))
        chosen = best_sequences(scores, sizes, penalty) if len(starts) else starts
        language, score, spans, at = [], [], [], 0
        for edge, size in zip(edges.tolist(), sizes.tolist()):
            own, a, b = chosen[at : at + size], starts[at : at + size] - edge, ends[at : at + size] - edge
            at += size
            if not size:
                language.append("und"), score.append(0.0), spans.append([])
                continue
            letters = np.bincount(own, b - a, minlength=len(names))
            language.append(names[letters.argmax()])
            score.append(float(letters.max() / letters.sum()))
            new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            last = np.append(new[1:], size) - 1
            found = zip(a[new].tolist(), b[last].tolist(), names[own[new]])
            spans.append([{"start": x, "end": y, "lang": z} for x, y, z in found])
        columns = [batch.column(0), pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "lang_pred", "score", "spans"])


def language_spans(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, lang_pred, score, spans``.

    ``spans(start, end, lang)`` are the stretches of one language in code
    points, ``lang_pred`` is that of most letters (the first by name among
    equals) and ``score`` its share of all letters. A NULL text or one without
    letters is ``und`` with score 0 and no spans, and so is every text if the
    model knows no language. Other columns are ignored; very long texts are
    scored in parts but labelled as one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        lambda b: _labelled(b, shared.value, penalty),
        f"`{id_col}` {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>",
    )
