"""Text quality as perplexity under a language model of trusted texts.

The model predicts each word from the two before it, with interpolated modified
Kneser-Ney smoothing. Runs of three words are dealt out by their middle word,
those of the trusted texts together with those to be scored: all counts that a
run needs then meet in one part, and no table of runs is ever stored. This is
done for a share of the middle words at a time, which bounds what is dealt out
at once. Only the table of single trusted words is sent everywhere. A text is
kept when its perplexity lies between two quantiles of the trusted texts in its
language.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import broadcast_if_small, sliced, written
from opskpi.llm.wordhash import mix, run_hashes

#: From here on (Chinese, Japanese and Korean signs, emoji) each character is a word.
SINGLE = 0x2E80
#: Scripts below that which write words without spaces: Thai to Tibetan, Myanmar, Khmer.
UNSPACED = [(0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800)]
SPACE, INSIDE, ALONE = 0, 1, 2
START, END = np.uint64(1), np.uint64(2)
_FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)]
GROUP = 1 << 20
#: Shares of the middle words that are dealt out one after the other.
SHARES = 6
#: Characters of text dealt to a part: at least the first number while there are few parts, and about the second.
PART, LARGE_PART, FEW_PARTS = 1_000_000, 24_000_000, 24
#: Runs that are scored at a time.
SLICE = 1 << 18
#: Columns of what is dealt out for scoring, and of what comes back.
DEALT = pa.schema(
    [("part", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("first", "middle", "last", "text"))]
    + [("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("logs", pa.list_(pa.float64()))]
)
DEALT_SQL = (
    "part int, chunk long, first binary, middle binary, last binary, text binary, "
    "keys array<long>, sizes array<long>, logs array<double>"
)
RESULT = ["chunk", "text", "keys", "sizes", "logs"]
RESULT_SQL = "chunk long, text binary, keys array<long>, sizes array<long>, logs array<double>"


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its part in words and its value; letter case and
    which digit it is make no difference."""
    part = np.full(0x110000, ALONE, dtype=np.uint8)
    same = np.arange(0x110000, dtype=np.uint64)
    for i in range(SINGLE):
        letter = chr(i)
        if letter.isspace():
            part[i] = SPACE
        elif unicodedata.category(letter)[0] in "LMN" and not any(a <= i < b for a, b in UNSPACED):
            part[i] = INSIDE
        same[i] = ord("0") if letter.isdigit() else ord(letter.lower()[0])
    return part, mix(same + _FACTORS[0]) | np.uint64(1)


def word_lines(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: the first one's position, the hashes of all words,
    and the text of each. Every text has a mark before and after its words."""
    part, value = _characters()
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at + len(group) < len(texts) and (not group or size < GROUP):
            group.append(texts[at + len(group)] or "")
            size += len(group[-1]) + 1
        codes = np.frombuffer("\n".join([*group, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        parts = part[codes]
        inside = parts == INSIDE
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        alone = parts == ALONE
        starts, ends = np.flatnonzero(first | alone), np.flatnonzero(last | alone) + 1
        words = run_hashes(value[codes], starts, ends)
        many = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)])))
        stops = np.cumsum(many + 2)
        line = np.zeros(stops[-1], dtype=np.uint64)
        line[np.arange(len(words)) + 2 * np.repeat(np.arange(len(group)), many) + 1] = words
        line[stops - many - 2], line[stops - 1] = START, END
        yield at, line, np.repeat(np.arange(len(group)), many + 2)
        at += len(group)


def _cuts(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with its slice."""
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1)) if len(places) else []
    for i, j in zip(edges[:-1], edges[1:]):
        yield int(places[i]), slice(i, j)


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted array, and whether they are there."""
    if not len(known):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _trusted_runs(batches: Iterator[pa.RecordBatch], share: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of three words, dealt by the middle one."""
    for batch in sliced(batches):
        for _, line, owner in word_lines(batch.column(0).to_pylist()):
            last = np.flatnonzero(owner[1:] == owner[:-1]) + 1
            place = ((line[last - 1] >> np.uint64(32)) * np.uint64(parts * SHARES) >> np.uint64(32)).astype(np.int64)
            last = last[place // parts == share]
            last = last[np.argsort(line[last - 1])]
            middle = line[last - 1]
            place = ((middle >> np.uint64(32)) * np.uint64(parts * SHARES) >> np.uint64(32)).astype(np.int64)
            runs = np.stack([np.where(middle == START, np.uint64(0), line[last - 2]), middle, line[last]])
            cuts = list(_cuts(place))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in cuts], pa.int32()), pa.array([runs[:, c].tobytes() for _, c in cuts], pa.binary())],
                names=["part", "runs"],
            )


def _tallied(table: pa.Table) -> pa.Table:
    """Different words before each word (``words`` 1), and how many runs of two
    and three words were counted one to four times."""
    first, middle, last = np.concatenate([np.frombuffer(r, np.uint64).reshape(3, -1) for r in table["runs"].to_pylist()], axis=1)
    two = mix(middle * _FACTORS[0] + last * _FACTORS[1])
    _, at, n = np.unique(mix(two + first * _FACTORS[2]), return_index=True, return_counts=True)
    begins = middle[at] == START
    three = np.bincount(np.minimum(n[~begins], 5), minlength=6)[1:5]
    # A shorter run counts once for each different word before it; at the start of a text there is none.
    _, pair, group = np.unique(two[at], return_index=True, return_inverse=True)
    pairs = np.bincount(np.minimum(np.bincount(group, np.where(begins, n, 1)).astype(np.int64), 5), minlength=6)[1:5]
    words, before = np.unique(last[at][pair], return_counts=True)
    return pa.table(
        {
            "words": pa.array(np.repeat([1, 2, 3], [len(words), 4, 4]), pa.int32()),
            "run": np.concatenate([words.view(np.int64), np.arange(1, 5), np.arange(1, 5)]),
            "n": np.concatenate([before, pairs, three]),
        }
    )


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken from counts of none, one, two and more for unseen runs,
    given how many runs were counted one to four times."""
    y = n[0] / max(n[0] + 2 * n[1], 1)
    return np.array([0.0, *(min(max(k + 1 - (k + 2) * y * n[k + 1] / max(n[k], 1), 0.1), k + 0.9) for k in range(3))])


def _words(trusted: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Sorted hashes of the trusted words, their probabilities (then those of
    the mark before a text and of unknown words), and the discounts for runs
    of two and three words."""
    tallies = []
    for share in range(SHARES):
        runs = trusted.mapInArrow(lambda b, share=share: _trusted_runs(b, share, parts), "part int, runs binary")
        found = runs.groupBy("part").applyInArrow(_tallied, "words int, run long, n long")
        tallies.append(written(found.groupBy("words", "run").agg(F.sum("n").alias("n")), "word-tallies"))
    found = reduce(DataFrame.unionAll, tallies).groupBy("words", "run").agg(F.sum("n").alias("n")).toArrow()
    level, run, n = (found[c].to_numpy() for c in ("words", "run", "n"))
    if not len(n):
        return None
    words, n1 = run[level == 1].view(np.uint64), n[level == 1]
    order = np.argsort(words)
    words, n1 = words[order], n1[order]
    off = _discounts(np.bincount(np.minimum(n1, 5), minlength=6)[1:5])[np.minimum(n1, 3)]
    unknown = off.sum() / n1.sum() / (len(n1) + 1)
    longer = [_discounts(n[level == k][np.argsort(run[level == k])]) for k in (2, 3)]
    return words, np.append((n1 - off) / n1.sum() + unknown, [unknown, unknown]), *longer


def _packed(ids: np.ndarray) -> bytes:
    """Low and high halves apart, as the high ones compress well."""
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of three words in a table, and which are from trusted texts."""
    columns = []
    for name in ("first", "middle", "last"):
        halves = [np.frombuffer(b, "<u2").reshape(2, -1) for b in table[name].to_pylist()]
        low, high = np.concatenate(halves, axis=1).astype(np.int64)
        columns.append(low + (high << 16))
    trusted = np.frombuffer(b"".join(table["text"].to_pylist()), "<u2") & 1
    return *columns, trusted.astype(bool)


def _dealt(batches: Iterator[pa.RecordBatch], share: int, parts: int, model) -> Iterator[pa.RecordBatch]:
    """Every word with the two before it, dealt by the middle one. Parts below
    0 have the keys and sizes of the texts, and what words after unknown ones add."""
    words, p, _, _ = model.value
    task, chunk = TaskContext.get().partitionId(), 0
    for batch in sliced(batches):
        keys, trusted = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
        for at, line, owner in word_lines(batch.column(1).to_pylist()):
            coded = pa.array(line).dictionary_encode()
            distinct = coded.dictionary.to_numpy()
            place, there = _find(words, distinct)
            ids = np.where(distinct == START, len(words), np.where(there, place, len(words) + 1))[coded.indices.to_numpy()]
            last = np.flatnonzero(owner[1:] == owner[:-1]) + 1
            middle, sizes = ids[last - 1], np.bincount(owner)
            after = last[middle > len(words)] if share == 0 else last[:0]
            alone = np.bincount(owner[after], np.log(p[ids[after]]), minlength=len(sizes))
            last = last[middle * (parts * SHARES) // (len(words) + 1) // parts == share]
            last = last[np.argsort(ids[last - 1], kind="stable")]
            middle = ids[last - 1]
            text = (2 * owner[last] + trusted[at + owner[last]]).astype("<u2")
            cuts = list(_cuts(middle * (parts * SHARES) // (len(words) + 1)))
            number = (task << 32) + chunk
            rows = [(-1 - (task + chunk) % parts, number, None, None, None, None, keys[at : at + len(sizes)].to_pylist(), sizes - 1, alone)]
            for k, c in cuts:
                x, a, b = (_packed(ids[last[c] - back]) for back in (2, 1, 0))
                rows.append((k, number, x, a, b, text[c].tobytes(), None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DEALT)], schema=DEALT)
            chunk += 1


def _scored(table: pa.Table, model) -> pa.Table:
    """Log probabilities of the words dealt to one part, added up by text. All
    runs around a middle word are here, so that the trusted ones among them
    give the counts."""
    words, p, off_two, off_three = model.value
    base, start = len(words) + 2, len(words)
    # A common middle word has many runs: those to be scored are unpacked a slice at a time.
    step = max(1, table.num_rows * SLICE // max(1, table["text"].nbytes // 2))
    slices = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    learned = [np.stack(runs)[:, trusted] for *runs, trusted in map(_unpacked, slices)]
    first, middle, last = np.concatenate(learned, axis=1)
    begins = middle == start
    begun = middle[begins] * base + last[begins]
    contexts, at = np.unique((middle * base + first)[~begins], return_inverse=True)
    runs, n = np.unique(at * base + last[~begins], return_counts=True)
    del learned, first, middle, last, begins, at
    of, off = runs // base, off_three[np.minimum(n, 3)]
    total = np.bincount(of, n, minlength=len(contexts))
    left, seen = np.bincount(of, off, minlength=len(contexts)) / total, (n - off) / total[of]

    # A shorter run counts once for each different word before it; at the start of a text there is none.
    pairs, n = np.unique(np.concatenate([contexts[of] // base * base + runs % base, begun]), return_counts=True)
    off = off_two[np.minimum(n, 3)]
    middles, of = np.unique(pairs // base, return_inverse=True)
    total = np.bincount(of, n)
    left_two, seen_two = np.bincount(of, off) / total, (n - off) / total[of]

    rows = []
    for part in slices:
        first, middle, last, _ = _unpacked(part)
        result = left_two[np.searchsorted(middles, middle)] * p[last]
        place, there = _find(pairs, middle * base + last)
        result[there] += seen_two[place[there]]
        at, known = _find(contexts, middle * base + first)
        result[known] *= left[at[known]]
        place, there = _find(runs, at * base + last)
        there &= known
        result[there] += seen[place[there]]
        logs, done = np.log(result), 0
        for text in part["text"].to_pylist():
            text = np.frombuffer(text, "<u2") >> 1
            sums = np.bincount(text, logs[done : done + len(text)])
            done += len(text)
            found = np.flatnonzero(sums)
            rows.append((found.astype("<u2").tobytes(), sums[found]))
    return pa.table(
        {"chunk": table["chunk"], "text": pa.array([r[0] for r in rows], pa.binary()), "keys": pa.nulls(len(rows), DEALT.field("keys").type),
         "sizes": pa.nulls(len(rows), DEALT.field("sizes").type), "logs": pa.array([r[1] for r in rows], pa.list_(pa.float64()))}
    )


def _summed(table: pa.Table) -> pa.Table:
    """The texts of one chunk with the sums of all parts."""
    rows = table.to_pylist()
    head = next(r for r in rows if r["keys"] is not None)
    logs = np.array(head["logs"])
    for r in rows:
        if r["keys"] is None:
            logs[np.frombuffer(r["text"], "<u2")] += r["logs"]
    found = pa.table({"key": pa.array(head["keys"], pa.int64()), "n": pa.array(head["sizes"], pa.int64()), "log": logs})
    return found.filter(found["key"].is_valid())


def _perplexities(texts: DataFrame) -> DataFrame:
    """``(key, perplexity)`` of each distinct key in ``texts(key, text,
    trusted)``; trusted rows without a key are only learned from."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(min(FEW_PARTS, math.ceil(size / SHARES / PART)), math.ceil(size / SHARES / LARGE_PART), 1)
    words = _words(texts.where("trusted").select("text"), parts)
    if words is None:
        return spark.createDataFrame([], "key long, perplexity double")
    model, sums = spark.sparkContext.broadcast(words), []
    for share in range(SHARES):
        dealt = texts.mapInArrow(lambda b, share=share: _dealt(b, share, parts, model), DEALT_SQL)
        found = dealt.groupBy("part").applyInArrow(
            lambda t: t.select(RESULT) if t["part"][0].as_py() < 0 else _scored(t, model), RESULT_SQL
        )
        found = found.groupBy("chunk").applyInArrow(_summed, "key long, n long, log double")
        sums.append(written(found, "text-logs"))
    total = reduce(DataFrame.unionAll, sums).groupBy("key").agg(F.max("n").alias("n"), F.avg("log").alias("log"))
    return total.select("key", F.exp(-F.col("log") * SHARES / F.col("n")).alias("perplexity"))


def perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(key, perplexity)`` of each distinct text in ``texts(key, text)``
    under a model of the ``trusted`` column of texts. Equal keys mean equal
    texts. Without trusted texts there are no rows."""
    learned = trusted.select(F.lit(None).cast("long"), trusted.columns[0], F.lit(True))
    return _perplexities(texts.select("key", "text", F.lit(False).alias("trusted")).unionAll(learned))


def quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantiles: tuple[float, float] = (0.005, 0.99),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``<lang_col>``,
    ``perplexity`` and ``kept``. A text without words has perplexity 1.

    ``trusted_ids`` names the documents to learn from. A language (NULL is one
    too) without trusted texts is judged by the quantiles of all of them, and
    with none at all everything is kept.
    """
    ids = broadcast_if_small(written(trusted_ids.select(id_col).distinct(), "trusted-ids"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(id_col, lang_col, F.xxhash64(text).alias("key"), text.alias("_text"))
    words = F.when(F.col("_text").rlike(r"\S"), F.col("key"))
    marked = keyed.join(ids.withColumn("_trusted", F.lit(True)), id_col, "left")
    marked = marked.select(words.alias("key"), F.col("_text").alias("text"), F.coalesce("_trusted", F.lit(False)).alias("trusted"))
    scores = _perplexities(marked.where("key is not null or trusted"))
    found = keyed.drop("_text").join(scores, "key", "left")
    found = written(found.select(id_col, lang_col, F.coalesce("perplexity", F.lit(1.0)).alias("perplexity")), "perplexities")
    ends = lambda rows: rows.agg(F.percentile_approx("perplexity", list(quantiles), 10_000).alias("ends"))
    known = found.join(ids, id_col, "left_semi")
    overall = ends(known).first()["ends"] or [0.0, float("inf")]
    own = ends(known.groupBy(F.col(lang_col).alias("_lang")))
    limits = F.coalesce("ends", F.array(*[F.lit(float(x)) for x in overall]))
    return found.join(own, F.col(lang_col).eqNullSafe(F.col("_lang")), "left").select(
        id_col, lang_col, "perplexity", F.col("perplexity").between(limits[0], limits[1]).alias("kept")
    )
