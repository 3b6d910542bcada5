"""Benchmark passages in training texts, found by winnowing.

Texts and benchmark items are sequences of lower-cased words. Of every
``WINDOW`` consecutive ``GRAM``-word hashes the smallest is kept as a
fingerprint, so two texts that share ``GRAM + WINDOW - 1`` = 13 consecutive
words always share a fingerprint, while only about a quarter of the positions
are compared. Texts with a fingerprint of the benchmark are then compared
exactly: each of their 13-word windows against those of the items, and every
word inside a matching window counts as hit.

All work is done by built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.spans import bound
from opskpi.llm.storage import broadcast_if_small, without, written

SPAN = 13
GRAM = 7
WINDOW = SPAN - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters,
    A-Z lower-cased. NULL has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def grams(word_list: Column, size: int, salt: int = 0) -> Column:
    """Hashes of all runs of ``size`` consecutive words, by position."""
    last = F.size(word_list) - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(salt), F.slice(word_list, i, size)))


def fingerprints(gram_list: Column, window: int = WINDOW) -> Column:
    """Distinct smallest hashes of all ``window`` consecutive grams."""

    def smallest(hashes: Column) -> Column:
        last = F.size(hashes) - window + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, window)))

    return F.array_distinct(bound(gram_list, smallest))


def _windows(word_list: Column, size: int) -> Column:
    """``(size, start, a, b)`` of all windows; a and b are independent
    hashes that together identify the window's words."""
    starts = F.sequence(F.lit(1), F.size(word_list) - size + 1)
    window = F.transform(
        starts,
        lambda i: F.struct(
            F.lit(size).alias("size"),
            i.alias("start"),
            F.xxhash64(F.lit(1), F.slice(word_list, i, size)).alias("a"),
            F.xxhash64(F.lit(2), F.slice(word_list, i, size)).alias("b"),
        ),
    )
    return F.when(F.size(word_list) >= size, window)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    one_in: int = 20,
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``n_words``, ``n_hit``
    (words inside a window of an item), ``n_items`` (items with such
    windows), ``items_sha256`` (of their sorted, comma-joined ids) and
    ``contaminated`` (at least one word in ``one_in`` is hit).

    An item of fewer than 13 words is one window; an item without words
    matches nothing. NULL texts have no words. Repeated documents, repeated
    items and items without an id (they hit words but are not counted) are
    fine. Other columns are ignored.
    """
    items = written(
        benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("w")).where(
            F.size("w") > 0
        ),
        "benchmark-words",
    )
    short = sorted(r[0] for r in items.where(F.size("w") < SPAN).select(F.size("w")).distinct().collect())

    def marks(word_list: Column) -> Column:
        """Fingerprints, and all runs as long as one of the short items."""
        found = fingerprints(grams(word_list, GRAM))
        return F.concat(found, *[grams(word_list, n, salt=n) for n in short]) if short else found

    item_marks = F.when(F.size("w") >= SPAN, fingerprints(grams(F.col("w"), GRAM)))
    for n in short:
        item_marks = item_marks.when(F.size("w") == n, grams(F.col("w"), n, salt=n))
    marked = items.select(F.explode(item_marks).alias("mark")).distinct()

    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]
    measured = bound(
        words(F.col(text_col)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), marks(w).alias("marks")),
    )
    scanned = written(
        docs.select(F.col(id_col).alias("_id"), *keys, measured.alias("m")).select("_id", "_k1", "_k2", "m.*"),
        "text-fingerprints",
    )
    suspects = written(
        scanned.select("_k1", F.explode("marks").alias("mark"))
        .join(broadcast_if_small(written(marked, "benchmark-fingerprints")), "mark", "left_semi")
        .select("_k1")
        .distinct(),
        "suspect-texts",
    )

    sizes = [*short, SPAN]
    item_windows = F.when(F.size("w") >= SPAN, _windows(F.col("w"), SPAN))
    for n in short:
        item_windows = item_windows.when(F.size("w") == n, _windows(F.col("w"), n))
    wanted = written(items.select("item", F.inline(item_windows)).drop("start").distinct(), "benchmark-windows")
    inside = bound(
        words(F.col("text")), lambda w: F.flatten(F.array_compact(F.array(*[_windows(w, n) for n in sizes])))
    )
    hits = (
        docs.select(*keys, F.col(text_col).alias("text"))
        .join(broadcast_if_small(suspects), "_k1", "left_semi")
        .select("_k1", "_k2", F.inline(inside))
        .join(broadcast_if_small(wanted), ["size", "a", "b"])
        .groupBy("_k1", "_k2")
        .agg(
            F.collect_set(F.struct("start", "size")).alias("spans"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
        .select(
            "_k1",
            "_k2",
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
                )
            ).alias("n_hit"),
            "items",
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.drop("marks").join(hits, ["_k1", "_k2"], "left").select(
        F.col("_id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay. An id that
    repeats with different texts goes as a whole."""
    found = contamination(docs, benchmark, id_col).where("contaminated").select(id_col)
    return without(docs, broadcast_if_small(written(found, "contaminated")), [id_col])
