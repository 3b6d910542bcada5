"""Secrets in texts: known formats, and strings that look random.

Assignments to password-like names, access keys and long hexadecimal strings
are always reported. For other long strings two character-level Markov models
are compared: one of random strings (the values of secrets found in known
formats), one of ordinary words. A string is added when its log-likelihood
ratio per character is beyond that of nearly all ordinary strings.

All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.spans import apart, bound, count, find, in_pieces, listed
from opskpi.llm.storage import written

NAME = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""{NAME}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Strings that may be secrets without a known format.
LONG = "[A-Za-z0-9+/_=-]{20,}"
ORDINARY = "[A-Za-z0-9+/_=-]{6,}"
BASE = ["assign", "access", "hex"]
KINDS = [*BASE, "random"]
#: Code points of the characters above: "+" to "z".
FIRST, SIZE = 43, 80
#: Share of ordinary strings that may score above the threshold.
FALSE_ALARMS = 0.0005
#: Steps per unit in which scores are counted to find the threshold.
STEPS = 1000


def known_formats(text: Column) -> Column:
    """Spans of secrets in known formats."""
    assigned = F.filter(find(text, ASSIGN, "assign", part=1), lambda s: F.length(s["part"]) >= 6)
    return F.concat(assigned, find(text, ACCESS, "access"), find(text, HEX, "hex"))


def _pairs(word: Column) -> Column:
    """Each two neighbouring characters as one number."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - FIRST)
    pair = lambda all_of: F.transform(F.slice(all_of, 1, F.length(word) - 1), lambda c, i: c * SIZE + all_of[i + 1])
    return bound(codes, pair)


def _described(text: Column) -> Column:
    """Secrets in known formats, and long strings that touch none of them."""

    def search(piece: Column, earlier: Column, later: Column) -> Column:
        return bound(known_formats(piece), lambda base: F.concat(base, apart(find(piece, LONG, "random"), base)))

    return in_pieces(text, search)


def _ordinary_words(text: Column) -> Column:
    """Strings that aren't part of a secret in a known format."""
    rest = F.regexp_replace(text, "|".join([ASSIGN, ACCESS, HEX]), " ")
    return F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))


def _pair_counts(words: DataFrame) -> np.ndarray:
    """Counts of neighbouring characters in ``words(word, n)``: 6,400 numbers."""
    counts = np.zeros(SIZE * SIZE)
    pairs = words.select("n", F.explode(_pairs(F.col("word"))).alias("pair"))
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    return counts.reshape(SIZE, SIZE)


def _transitions(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True))


def _threshold(scores: DataFrame) -> float:
    """Score that at most a share of :data:`FALSE_ALARMS` of ``scores(score,
    n)`` is above, rounded up to the next step."""
    steps = scores.groupBy(F.ceil(F.col("score") * STEPS).alias("step")).agg(F.sum("n").alias("n")).collect()
    above, total = 0, sum(row["n"] for row in steps)
    for row in sorted(steps, key=lambda row: -row["step"]):
        above += row["n"]
        if above > FALSE_ALARMS * total:
            return row["step"] / STEPS
    return 0.0


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``base`` (spans of known
    formats) and ``added`` (random strings elsewhere). A NULL text is empty;
    repeated rows and NULL ids stay; other columns are ignored. A corpus without
    secrets in known formats has nothing to learn from and adds none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = written(docs.select(F.col(id_col), _described(text).alias("all")), "secrets")
    found = found.select(
        id_col,
        F.filter("all", lambda s: s["kind"] != "random").alias("base"),
        F.filter("all", lambda s: s["kind"] == "random").alias("long"),
    )
    value = lambda s: F.when(s["kind"] == "assign", s["part"]).otherwise(s["text"])
    random = found.select(F.explode(F.transform("base", value)).alias("word")).where(f"word rlike '^{ORDINARY}$'")
    ordinary = written(
        docs.select(F.explode(_ordinary_words(text)).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "ordinary-words"
    )
    random_pairs = _pair_counts(random.withColumn("n", F.lit(1)))
    if not random_pairs.any():
        return found.select(id_col, "base", F.filter("long", lambda s: F.lit(False)).alias("added"))
    ratio = (_transitions(random_pairs) - _transitions(_pair_counts(ordinary))).ravel()
    table = F.lit([float(x) for x in ratio])
    mean = lambda word: F.aggregate(_pairs(word), F.lit(0.0), lambda s, p: s + table[p]) / (F.length(word) - 1)
    least = _threshold(ordinary.select(mean(F.col("word")).alias("score"), "n"))
    added = F.filter("long", lambda s: mean(s["text"]) > max(least, 0.0))
    return found.select(id_col, "base", added.alias("added"))


def report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and positions of the spans of :func:`secrets`."""
    return found.select(
        id_col,
        *[count(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(F.col("base"), KINDS).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "added"), KINDS).alias("spans"),
    )
