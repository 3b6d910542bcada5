"""Packing of tokenised texts into training sequences of a fixed length.

Texts become pieces of at most ``capacity`` tokens. How many pieces there are
of each length is all that the plan needs: a histogram of ``capacity`` numbers,
whatever the size of the corpus. Sequences are filled by *patterns*, such as
"two pieces of 700 tokens and one of 648":

* the configuration linear program (fewest patterns that cover all lengths) is
  solved by multiplicative weights: each round prices the lengths, finds the most
  valuable pattern by a knapsack over the capacity, uses it, and lowers the
  prices of what it covered;
* rounds go on until the patterns cover all lengths; each round covers at least
  one, so there are at most as many rounds as lengths;
* the fractional solution is rounded down, and the pieces left over are placed
  best-fit, longest first, again by length and count. Should best-fit alone need
  fewer sequences, its plan is taken.

The plan says which pattern the k-th piece of a length belongs to, so pieces
find their places in parallel.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.llm.storage import sliced, written
from opskpi.llm.wordhash import GROUP_BYTES, run_hashes

#: Words whose ids a Python worker remembers (about 50 bytes each).
REMEMBERED = 1_500_000
#: Below this code point the tokenizer's letter, digit and space classes are stable across Unicode versions.
PLAIN = 0x180
LETTER, DIGIT, SPACE, OTHER = range(4)


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    found = [kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(PLAIN)]
    for i in (*range(9, 14), 0x20, 0x85, 0xA0):
        found[i] = SPACE
    return np.array(found, dtype=np.uint8)


_CLASS = _classes()
_VALUE = np.random.default_rng(7).integers(1, 2**63, PLAIN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where byte-level BPE cuts texts into words: runs of letters, digits or
    other signs with one space before them, English contractions, and white
    space. ``codes`` are plain code points of texts joined end to end."""
    n = len(codes)
    kind = _CLASS[codes]
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    change = first.copy()
    change[1:n] |= kind[1:] != kind[:-1]
    blank = (codes == 0x20) & ~first[1:]
    after_blank = np.concatenate(([False], blank[:-1])) & ~first[:n]
    space = kind == SPACE
    cut = first[:n] | (change[:n] & (space | ~after_blank))
    # The last white space before a word starts a new piece; a space joins the word.
    cut |= space & change[1:] & ~first[1:]
    quotes = np.flatnonzero((codes == 0x27) & change[:n] & ~(after_blank & ~space))
    for at in quotes:
        tail = codes[at + 1 : at + 3].tobytes()
        stop = np.flatnonzero(first[at + 1 : at + 3])
        tail = tail[: 4 * (stop[0] if len(stop) else 2)].decode("utf-32-le")
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if size and tail:
            cut[at + 1] = False
            if at + 1 + size < n:
                cut[at + 1 + size] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Token ids of texts by a byte-level BPE file of the ``tokenizers``
    library. Each distinct word is encoded once and remembered; texts with
    characters beyond :data:`PLAIN` go to the tokenizer whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bpe = Tokenizer.from_file(path)
        self.bpe.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)
        self.offsets = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.bpe.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode(words)
        sizes = np.array([len(x) for x in ids], dtype=np.int64)
        new = len(self.offsets) - 1 + np.arange(len(words))
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], dtype=np.uint32)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.places = np.insert(self.known, at, hashes), np.insert(self.places, at, new)

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        bounds = np.cumsum([0, *map(len, texts)])
        if not len(codes):
            yield from (np.zeros(0, dtype=np.uint32) for _ in texts)
            return
        starts = word_starts(codes, bounds[:-1][np.diff(bounds) > 0])
        ends = np.append(starts[1:], len(codes))
        hashes = run_hashes(_VALUE[codes], starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            text = "".join(texts)
            self._learn(distinct[new], [text[starts[i] : ends[i]] for i in example[new]])
        word = self.places[np.searchsorted(self.known, distinct)][which]
        sizes = self.offsets[word + 1] - self.offsets[word]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.offsets[word] - (stops - sizes), sizes) + np.arange(stops[-1])]
        cuts = np.concatenate(([0], stops))[np.searchsorted(starts, bounds)]
        yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found: list = [None] * len(texts)
        group, size = [], 0
        for i, text in enumerate(texts):
            if not text.isascii() and ord(max(text)) >= PLAIN:
                found[i] = np.array(self._encode([text])[0], dtype=np.uint32)
                continue
            if group and size + len(text) > GROUP_BYTES:
                for k, ids in zip(group, self._plain([texts[k] for k in group])):
                    found[k] = ids
                group, size = [], 0
            group.append(i)
            size += len(text)
        for k, ids in zip(group, self._plain([texts[k] for k in group])):
            found[k] = ids
        return found


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; what it remembers serves later tasks too."""
    return WordTokenizer(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, schema: pa.Schema):
    """Pieces of every text, numbered by length within the scan task."""
    tokenizer, part, seen = _tokenizer(path), TaskContext.get().partitionId(), defaultdict(int)
    end = np.zeros(1, dtype="<u4")
    for batch in sliced(batches):
        keys = batch.column(0).to_pylist()
        rows = []
        for key, ids in zip(keys, tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])):
            ids = np.concatenate([ids, end]).astype("<u4")
            start, length = 0, len(ids) % capacity or capacity
            piece = 0
            while start < len(ids):
                crc = zlib.crc32(ids[start : start + length].tobytes())
                rows.append((key, piece, start, length, crc, part, seen[length]))
                seen[length] += 1
                start, length, piece = start + length, capacity, piece + 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable multiset of lengths that fits, as index: count."""
    best = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1, dtype=np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fits[room]:
            values = best[room - lengths[:k]] + prices[:k]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], pick[room] = values[top], top
    found, room = defaultdict(int), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            found[int(pick[room])] += 1
            room -= int(lengths[pick[room]])
    return dict(found)


def sequences(plan: list[tuple[int, dict[int, int]]]) -> int:
    return sum(times for times, _ in plan)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(times, {length: count})`` that hold exactly ``counts``
    pieces of each length, each within ``capacity``."""
    left = {n: c for n, c in counts.items() if c > 0}
    full = [(left.pop(capacity), {capacity: 1})] if capacity in left else []
    plain = _best_fit(dict(left), capacity)
    solved = _covering_patterns(left, capacity)
    return full + (solved if sequences(solved) <= sequences(plain) else plain)


def _covering_patterns(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """The rounded solution of the linear program, and best-fit for the rest."""
    plan: list[tuple[int, dict[int, int]]] = []
    left = dict(left)
    lengths = np.array(sorted(left), dtype=np.int64)
    demand = np.array([left[n] for n in lengths], dtype=float)
    # Long pieces are harder to place; at first they are worth a little more for their length.
    prices, open_demand = (lengths / capacity) ** 1.2, demand.copy()
    uses: dict[tuple, float] = defaultdict(float)
    while (open_demand > 0).any():
        pattern = _best_pattern(lengths, prices, capacity)
        index, many = np.array(list(pattern)), np.array(list(pattern.values()))
        step = (open_demand[index] / many).min()
        open_demand[index] -= step * many
        open_demand[open_demand < 1e-9 * demand] = 0
        uses[tuple(sorted(pattern.items()))] += step
        prices[index] *= np.exp(-step * many / demand[index])
        prices[open_demand == 0] = 0
    for pattern, use in sorted(uses.items(), key=lambda x: -x[1]):
        times = min([int(use + 1e-9), *(left[int(lengths[i])] // k for i, k in pattern)])
        if times:
            plan.append((times, {int(lengths[i]): k for i, k in pattern}))
            for i, k in pattern:
                left[int(lengths[i])] -= times * k
    return plan + _best_fit({n: c for n, c in left.items() if c}, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over counts: equal sequences are kept as one."""
    room: dict[int, list] = defaultdict(list)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            times, held = room[free].pop() if free is not None else (count, {})
            free = capacity if free is None else free
            each = min(free // length, count)
            use = min(times, count // each)
            if times > use and held:
                room[free].append((times - use, held))
            room[free - each * length].append((use, held | {length: each}))
            count -= use * each
    return [x for group in room.values() for x in group]


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For runs of equal pieces: length and first rank (one sort key), first
    sequence, pieces per sequence and offset."""
    rows, used, sequence = [], defaultdict(int), 0
    for times, pattern in plan:
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append(((length << 44) + used[length], used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("key", "rank", "sequence", "each", "offset"), table.T.copy()))


def _placed(batches: Iterator[pa.RecordBatch], places, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    at = places.value
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        run = np.searchsorted(at["key"], (length << 44) + rank, side="right") - 1
        sequence, place = np.divmod(rank - at["rank"][run], at["each"][run])
        columns = [*batch.columns[:-1], at["sequence"][run] + sequence, at["offset"][run] + place * length]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``<id_col>``, ``piece`` (from 0), ``start`` (tokens
    of the text before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it.

    ``tokenizer`` is the path of a ``tokenizers`` file that all executors can
    read. Each text is followed by id 0. Texts of more than ``capacity`` tokens
    are cut into full pieces, the first of which may be shorter. Every piece
    keeps its row's id, NULL and repeated ones too; a NULL text is empty (one
    token). Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = docs.select(F.col(id_col), F.col(text_col))
    schema = T.StructType([texts.schema[id_col]]).add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids_crc32", "long")
    cut = T.StructType(list(schema)).add("part", "integer").add("nth", "long")
    arrow_cut = to_arrow_schema(cut)
    pieces = written(texts.mapInArrow(lambda b: _pieces(b, tokenizer, capacity, arrow_cut), cut), "token-pieces")

    # A row per length and scan task; running sums give each piece its rank.
    parts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_patterns(counts, capacity)))

    out = T.StructType(list(schema)).add("sequence_id", "long").add("offset", "long")
    arrow_out = to_arrow_schema(out)
    ranked = pieces.join(parts, ["length", "part"]).select(*schema.names, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(lambda b: _placed(b, places, arrow_out), out)
