"""Personal data in texts: validated formats plus a learned second look.

E-mail addresses, IP addresses, card and phone numbers in their regular formats
are always reported. High-recall generators also propose anything that looks
like an address or a long number, overlapping or not. Boosted trees judge them
by format and surroundings. They learn from labelled examples, among them national
phone numbers and addresses without a full domain, which the regular formats miss;
candidates above a threshold calibrated on held-out examples are added.

All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm import boosting
from opskpi.llm.spans import CONTEXT, apart, bound, count, find, in_pieces, listed, replaced
from opskpi.llm.storage import written

# Quantifiers are possessive where that changes no match: Java's matcher then
# needs neither stack nor second attempts on very long runs.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ["email", "ip", "card", "phone"]
#: Candidates: any word with an "@", any number of seven or more digits and separators.
LOOSE = {"address": r"[^\s@]{1,64}@[^\s@]{1,255}", "number": r"(?<![0-9])\+?[0-9(][0-9().\x20/-]{5,30}[0-9](?![0-9])"}
KINDS = [*BASE, *LOOSE]
HINT = r"(?i)(mail|contact|call|phone|tel|mobile|fax|card|visa|account|address|reach)"
FEATURES = 8
#: Share of held-out examples above the threshold that must be personal data.
PRECISION = 0.9
#: Labelled examples, all made up: every span in every sentence. Phone numbers are
#: personal data after words such as "call"; other numbers never are.
PHONES = ["555 123 4567", "(555) 123-4567", "555-123-4567", "555.123.4567", "030 12345678", "0171/2345678", "01 23 45 67 89"]
NUMBERS = ["1990-2005", "2024-01-31", "10.000.000", "3.1415926", "100 200 300", "1234567890123456"]
ADDRESSES = ["jane.doe@localhost", "ann@müller.de", "info@company"]
PRICES = ["5@3", "10@250", "2@1.50"]
ASKING = ["call {} now", "phone: {}", "Tel. {}", "my mobile is {}", "fax {}", "reach us at {}"]
OTHER = ["order {} now", "sum: {}", "No. {}", "the total is {}", "part {}", "look at {}"]
#: Sentences of each kind that are held out, from the end.
HELD_OUT = 2


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the
    right counts double, less 9 when over 9."""

    def total(digits: Column) -> Column:
        value = lambda d, i: d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        worth = F.transform(digits, lambda d, i: value(d, i) - F.when(value(d, i) > 9, 9).otherwise(0))
        return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0

    return bound(F.split(F.reverse(_digits(text)), ""), lambda d: total(F.filter(d, lambda x: x != "")))


def _byte(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(short) <= 3) & (F.lpad(short, 3, "0") <= "255")


def validated(text: Column) -> Column:
    """Spans of personal data in regular formats."""
    ips = F.filter(find(text, IP, "ip"), lambda s: F.forall(F.split(s["text"], r"\."), _byte))
    sized = lambda s, low, high: F.length(_digits(s["text"])).between(low, high)
    cards = F.filter(find(text, CARD, "card"), lambda s: sized(s, 14, 19) & _luhn(s["text"]))
    phones = F.filter(find(text, PHONE, "phone"), lambda s: sized(s, 10, 15))
    return F.concat(find(text, EMAIL, "email"), ips, cards, phones)


def _features(span: Column) -> Column:
    """Format and context of a candidate, as small numbers."""
    found, digits = span["text"], F.length(_digits(span["text"]))
    values = [
        (span["kind"] == "address").cast("int"),
        F.least(digits, F.lit(20)),
        F.least(F.size(F.split(found, r"\.")) - 1, F.lit(4)),
        F.least(F.size(F.split(found, r"[\x20-]")) - 1, F.lit(4)),
        F.contains(found, F.lit("(")).cast("int"),
        F.startswith(found, F.lit("+")).cast("int"),
        span["part"].rlike(HINT).cast("int"),
        span["part"].rlike(r"\w\n").cast("int") + 2 * span["part"].rlike(r"\n\w$").cast("int"),
    ]
    return F.struct(*[v.alias(f"f{i}") for i, v in enumerate(values)])


def examples() -> list[tuple[str, bool, bool]]:
    """Texts with one candidate each, whether it is personal data, and whether
    the text is held out."""
    rows = []
    for sentences, asking in ((ASKING, True), (OTHER, False)):
        for i, sentence in enumerate(sentences):
            for spans, personal in ((PHONES, asking), (NUMBERS, False), (ADDRESSES, True), (PRICES, False)):
                rows += [(sentence.format(span), personal, i >= len(sentences) - HELD_OUT) for span in spans]
    return rows


def _described(text: Column) -> Column:
    """Validated spans, whose ``x`` is NULL, and other candidates that touch
    none of them, with their features ``x``."""
    numbers = "struct<" + ",".join(f"f{i}:int" for i in range(FEATURES)) + ">"

    def search(piece: Column, earlier: Column, later: Column) -> Column:
        around = F.right(earlier, F.lit(CONTEXT)), F.left(later, F.lit(1))
        loose = F.concat(*[find(piece, pattern, kind, around=around) for kind, pattern in LOOSE.items()])

        def judged(base: Column) -> Column:
            known = F.transform(base, lambda s: s.withField("x", F.lit(None).cast(numbers)))
            return F.concat(known, F.transform(apart(loose, base), lambda s: s.withField("x", _features(s).cast(numbers))))

        return bound(validated(piece), judged)

    return in_pieces(text, search)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", redact: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``base`` (validated spans) and
    ``added`` (learned ones), with ``redact`` also ``redacted``, the text with
    all of them replaced. A NULL text is empty; repeated rows and NULL ids stay;
    other columns are ignored. What is added to a text depends on that text alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = written(
        docs.select(F.col(id_col), text.alias("t")).select(id_col, _described(F.col("t")).alias("all"), *(["t"] if redact else [])),
        "personal-data",
    )
    labelled = docs.sparkSession.createDataFrame(examples(), "t string, yes boolean, held boolean")
    cases = labelled.select("yes", "held", F.explode(_described(F.col("t"))).alias("c")).select("yes", "held", "c.x").where("x IS NOT NULL").collect()
    x = np.array([list(r["x"]) for r in cases], dtype=float).reshape(-1, FEATURES)
    yes, held = (np.array([r[c] for r in cases], dtype=bool) for c in ("yes", "held"))
    model = boosting.fit(x[~held], yes[~held].astype(float), (~yes[~held]).astype(float))
    least = threshold(model.predict(x[held]), yes[held].astype(float), (~yes[held]).astype(float))
    plain = lambda s: s.dropFields("x")
    base = F.transform(F.filter("all", lambda s: s["x"].isNull()), plain)
    added = F.transform(F.filter("all", lambda s: s["x"].isNotNull() & (model.score(s["x"]) >= F.lit(least))), plain)
    out = found.withColumn("base", base).withColumn("added", added).drop("all")
    if redact:
        out = out.withColumn("redacted", replaced(F.col("t"), F.concat("base", "added"))).drop("t")
    return out


def threshold(scores: np.ndarray, yes: np.ndarray, no: np.ndarray, precision: float = PRECISION) -> float:
    """Lowest score above which at least ``precision`` of the cases are
    positive; beyond all scores if there is none."""
    order = np.argsort(-scores, kind="stable")
    hits, all_cases = np.cumsum(yes[order]), np.cumsum((yes + no)[order])
    last = np.append(scores[order][1:] != scores[order][:-1], True) if len(order) else np.zeros(0, dtype=bool)
    good = np.flatnonzero(last & (hits >= precision * all_cases))
    return float(scores[order][good[-1]]) if len(good) else 1e9


def report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and positions of the spans of :func:`personal_data`."""
    return found.select(
        id_col,
        *[count(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(F.col("base"), KINDS).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "added"), KINDS).alias("spans"),
    )
