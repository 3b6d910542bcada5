"""Lines that many sites repeat, such as menus and notices, and their removal.

How widely a line is spread is estimated by a HyperLogLog sketch of the sites
that carry it; sketches are combined where the lines are read and merged by
aggregation, so a line on a billion pages is a few hundred bytes per task. Only
lines whose estimate is close to the threshold are counted exactly.

All work is done by built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import written

#: Sketches have 2**10 registers; their error is rarely over a tenth.
REGISTERS, ERROR = 10, 0.1
#: Stripped from both ends of a line: ASCII white space and the no-break space.
WHITE_SPACE = " \t\r\n\f\v\u00a0"


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space and letter case."""
    return F.xxhash64(F.lower(F.trim(line, F.lit(WHITE_SPACE))))


def common_lines(lines: DataFrame, sites: int) -> DataFrame:
    """``line`` keys in ``lines(line, site)`` that are on at least so many
    distinct sites. Rows without a site don't count."""
    lines = lines.where("site is not null")
    # Most lines are on one site and need no sketch.
    spread = lines.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high"))
    several = written(spread.where("low < high" if sites > 1 else "true").select("line"), "spread-lines")
    merged = lines.join(several, "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("about")
    )
    merged = written(merged, "line-spread")
    sure = merged.where(F.col("about") > sites * (1 + ERROR)).select("line")
    near = merged.where(F.col("about").between(sites * (1 - ERROR) - 1, sites * (1 + ERROR))).select("line")
    exact = lines.join(near, "line").groupBy("line").agg(F.count_distinct("site").alias("n")).where(F.col("n") >= sites)
    return sure.unionAll(exact.select("line"))


def without_boilerplate(
    docs: DataFrame, sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``n_lines``, ``n_removed`` and
    ``clean_text``, the text without the lines found on at least ``sites``
    different sites (compared without outer white space and letter case).

    A line counts on every site that has it, in copied texts too. Blank lines
    stay. A NULL text is empty. Rows without a site are cleaned but
    don't count. Repeated rows and NULL ids stay; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col), F.col(site_col).cast("string").alias("site"), text.alias("text"))
    keys = F.transform(F.split("text", "\n"), _line_key)
    blank = F.xxhash64(F.lit(""))
    same = [F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")]
    lines = texts.select("site", F.explode(F.array_distinct(keys)).alias("line")).where(F.col("line") != blank)
    common = written(common_lines(lines, sites), "common-lines")

    # Removal depends on the text alone, so it is worked out once per text.
    marked = texts.select(*same, F.explode(F.array_distinct(keys)).alias("line")).join(common, "line")
    marked = written(marked.groupBy("k1", "k2").agg(F.collect_set("line").alias("gone")), "texts-with-common-lines")
    joined = texts.select("*", *same).join(marked, ["k1", "k2"], "left")
    gone = F.coalesce("gone", F.array().cast("array<bigint>"))
    split = F.split("text", "\n")
    left = F.when(F.col("gone").isNull(), split).otherwise(
        F.filter(split, lambda line: ~F.array_contains(gone, _line_key(line)))
    )
    return joined.select(id_col, F.size(split).cast("long").alias("n_lines"), left.alias("left")).select(
        id_col,
        "n_lines",
        (F.col("n_lines") - F.size("left")).alias("n_removed"),
        F.array_join("left", "\n").alias("clean_text"),
    )
