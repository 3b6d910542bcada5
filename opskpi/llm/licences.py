"""Licences of files: notices in the files, else the nearest directory's.

Whole licence files and the comments that files begin with are compared with the
full texts and usual headers of common licences, and single lines that speak of
licences with known short notices, by the cosine of their TF-IDF vectors. The
vectors are sparse: a text meets only the notices that share a word with it. A file without a notice inherits the licence of the
licence file in the closest directory above it; directories are joined with
their ancestors once, however many files they hold.

All work is done by built-in SQL functions.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import written

#: Usual short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution-NonCommercial License"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
    "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later "
    "version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more "
    "details. You should have received a copy of the GNU {1} Public License along with this {0}"
)
#: Usual headers of source files whose licence is too long to repeat.
HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("GPL-3.0", _GNU.format("program", "General", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General", "3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
#: Least similarity of a whole header or licence file; legal texts share many words.
WHOLE = 0.7
#: Comments and blank lines at the start of a file.
HEADER = r"^(?:[\x20\t]*+(?:(?:#|//|/?\*|--|;|%|<!--)[^\n]*+)?(?:\n|$))++"
SPEAKS = r"(?i)licen[cs]e|permission is hereby|spdx"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)(\.(txt|md))?$"


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0)))


def full_texts() -> list[tuple[str, str]]:
    """Headers and full texts of common licences by SPDX identifier."""
    folder = Path(__file__).parent / "licence_texts"
    return HEADERS + [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(folder.glob("*.txt"))]


def notices_found(lines: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """``(line, licence, similarity)``: the most similar notice of each of
    the distinct ``lines(line, words)``, at least ``least`` similar; ties go to the first name."""
    terms = notices.select("licence", F.xxhash64("notice").alias("id"), F.explode(_words(F.col("notice"))).alias("word"))
    many = notices.count()
    weights = terms.groupBy("word").agg((F.log(F.lit(many + 1.0) / F.count("*")) + 0.1).alias("idf"))
    weighted = terms.join(weights, "word")
    norms = weighted.groupBy("id").agg(F.sqrt(F.sum(F.pow("idf", F.lit(2)))).alias("norm"))
    vectors = written(weighted.join(norms, "id"), "notice-vectors")
    # A word that no notice has is as telling as the rarest one.
    rarest = math.log(many + 1.0) + 0.1
    words = lines.select("line", F.explode("words").alias("word"))
    idf = F.coalesce("idf", F.lit(rarest))
    own = words.join(F.broadcast(weights), "word", "left")
    size = own.groupBy("line").agg(F.sqrt(F.sum(F.pow(idf, F.lit(2)))).alias("size"))
    common = words.join(F.broadcast(vectors), "word").groupBy("line", "licence", "id", "norm")
    cosine = common.agg(F.sum(F.pow("idf", F.lit(2))).alias("dot")).join(size, "line")
    cosine = cosine.select("line", "licence", (F.col("dot") / (F.col("norm") * F.col("size"))).alias("similarity"))
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best")
    best = cosine.where(F.col("similarity") >= least).groupBy("line").agg(best)
    return best.select("line", "best.licence", (-F.col("best.far")).alias("similarity"))


def licences(
    files: DataFrame, notices: DataFrame | None = None, least: float = 0.5, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``files``: ``<path_col>``, ``licence``, ``similarity``
    of its best notice and ``inherited_from``, the directory whose licence file
    applies when the file has no notice. Without either, all three are NULL.

    ``notices`` (columns ``licence``, ``notice``) are compared with lines and
    default to :data:`NOTICES`; :func:`full_texts` are compared with whole
    headers and licence files.
    A NULL text has no notice; a NULL path inherits nothing. Of several licence
    files in a directory the first licence by name counts. Other columns are ignored.
    """
    spark = files.sparkSession
    notices = notices if notices is not None else spark.createDataFrame(NOTICES, "licence string, notice string")
    text = F.coalesce(F.col(text_col), F.lit(""))
    speaking = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPEAKS))
    named = F.element_at(F.split(F.col(path_col), "/"), -1).rlike(LICENCE_FILE)
    whole = F.when(named, text).otherwise(F.regexp_extract(text, HEADER, 0))
    # A whole text is known by its digest among the lines.
    digest = F.when(F.length(F.trim("whole")) > 0, F.sha2(F.col("whole").cast("binary"), 256))
    files = files.select(F.col(path_col).alias("path"), speaking.alias("lines"), whole.alias("whole"))
    held = files.select("path", F.array_compact(F.array_append("lines", digest)).alias("lines"))
    held = written(held, "licence-lines")
    lines = files.select(F.explode("lines").alias("line")).distinct().withColumn("words", _words(F.col("line")))
    texts = files.select(digest.alias("line"), _words(F.col("whole")).alias("words")).where("line is not null")
    templates = spark.createDataFrame(full_texts(), "licence string, notice string")
    known = notices_found(lines, notices, least).unionAll(notices_found(texts.dropDuplicates(["line"]), templates, WHOLE))
    known = written(known, "licence-notices")
    texts = held.select(F.col("lines").alias("key"), F.explode("lines").alias("line")).distinct().join(known, "line")
    best = texts.groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("own"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    own = written(
        held.join(best, F.col("lines") == F.col("key"), "left").select("path", folder.alias("folder"), "own"), "own-licences"
    )

    name = F.element_at(F.split("path", "/"), -1)
    given = own.where(name.rlike(LICENCE_FILE) & F.col("own").isNotNull())
    given = given.groupBy(F.col("folder").alias("above")).agg(F.min("own.licence").alias("given"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        own.where("folder is not null").select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("from"))
    )
    inherits = F.col("own").isNull()
    return own.join(nearest, "folder", "left").select(
        F.col("path").alias(path_col),
        F.coalesce("own.licence", "from.given").alias("licence"),
        (-F.col("own.far")).alias("similarity"),
        F.when(inherits, F.col("from.above")).alias("inherited_from"),
    )
