"""Positions of pattern matches in texts, with built-in SQL functions.

A span has a ``start``, an exclusive ``end`` (code points from 0), its ``kind``
and the matched ``text``. Long texts are searched in pieces, so that the work
grows with their length alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:string,text:string,part:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row: a lambda's argument
    is never inlined into the places that read it."""
    return F.element_at(F.transform(F.array(value), use), 1)


#: At least 2000 characters, up to the next place that no match spans: after a
#: line break or tab, or before a space between a letter or digit and a letter.
PIECE = r"(?s).{1,2000}+.*?(?:(?<=[\t-\r])|(?<=[A-Za-z0-9])(?=\x20[A-Za-z])|\z)"
#: Characters before a match that count as near it.
CONTEXT = 16
#: Numbers that are summed up one by one.
BLOCK = 64


def running(values: Column) -> Column:
    """For each of an array's numbers the sum of those before it; sums of whole
    blocks spare the way from the start."""
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)

    def sums(v: Column) -> Column:
        many = F.ceil(F.size(v) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(many - 1, F.lit(0))), lambda k: total(F.slice(v, k * BLOCK + 1, BLOCK)))
        starts = bound(blocks, lambda b: F.transform(b, lambda _, k: total(F.slice(b, 1, k))))
        place = lambda i: (i - i % BLOCK) / BLOCK
        return bound(
            starts, lambda s: F.transform(v, lambda _, i: s[place(i).cast("int")] + total(F.slice(v, i - i % BLOCK + 1, i % BLOCK)))
        )

    return bound(values, sums)


def find(
    text: Column, pattern: str, kind: str, part: int = 0, around: tuple[Column, Column] | None = None
) -> Column:
    """Leftmost non-overlapping matches of a Java pattern, from left to
    right; ``part`` of a span is that group of the match. The text between
    matches tells where they are.

    Given the texts ``around`` this one, ``part`` is instead what stands near the
    match: up to ``CONTEXT`` characters before it, a line break, and one after."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = bound(gaps, lambda g: F.transform(found, lambda m, i: F.length(g[i]) + F.length(m)))

        def near(g: Column, i: Column) -> Column:
            before = F.concat(F.coalesce(F.get(found, i - 1), around[0]), g[i])
            after = F.concat(g[i + 1], F.coalesce(F.get(found, i + 1), around[1]))
            return F.concat(F.right(before, F.lit(CONTEXT)), F.lit("\n"), F.left(after, F.lit(1)))

        if around is None:
            parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part))
        else:
            parts = bound(gaps, lambda g: F.transform(found, lambda _, i: near(g, i)))

        def span(match: Column, i: Column, known: Column) -> Column:
            end = known["before"][i] + known["steps"][i]
            return F.struct(
                (end - F.length(match)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("text"),
                known["parts"][i].alias("part"),
            )

        known = bound(steps, lambda x: F.struct(x.alias("steps"), running(x).alias("before"), parts.alias("parts")))
        spans = bound(known, lambda k: F.transform(found, lambda m, i: span(m, i, k)))
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def in_pieces(text: Column, search: Callable[[Column, Column, Column], Column]) -> Column:
    """All structs with ``start`` and ``end`` that ``search(piece, before,
    after)`` finds in the pieces of ``text``, placed in the whole text. ``before``
    and ``after`` are the neighbouring pieces, empty at the edges."""

    def all_of(pieces: Column) -> Column:
        def one(starts: Column) -> Column:
            def placed(piece: Column, i: Column) -> Column:
                before = F.coalesce(F.get(pieces, i - 1), F.lit(""))
                after = F.coalesce(F.get(pieces, i + 1), F.lit(""))
                move = lambda s: s.withField("start", s["start"] + starts[i]).withField("end", s["end"] + starts[i])
                return F.transform(search(piece, before, after), move)

            return F.flatten(F.transform(pieces, placed))

        return bound(running(F.transform(pieces, F.length)), one)

    return bound(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), all_of)


def apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of ``others``."""
    clash = lambda s: F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    return F.filter(spans, lambda s: ~clash(s))


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then by the
    kind's place in ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets. Of
    overlapping spans the later one keeps its end, the earlier one its start."""
    start = F.struct(text.alias("text"), F.length(text).alias("last"))

    def cut(done: Column, span: Column) -> Column:
        end = F.least(span["end"], done["last"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        left = F.concat(F.substring(done["text"], F.lit(1), span["start"]), label)
        rest = F.substring(done["text"], end + 1, F.length(done["text"]))
        return F.struct(F.concat(left, rest).alias("text"), span["start"].alias("last"))

    return F.aggregate(F.reverse(F.array_sort(spans)), start, cut)["text"]
