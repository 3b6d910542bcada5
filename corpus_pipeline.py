"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: toxic documents, exact
duplicates, near duplicates and documents with benchmark passages are removed,
and the rest is packed. Every stage's result is stored, so a lost executor or a
restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opskpi.llm.decontamination import drop_contaminated
from opskpi.llm.exact_duplicates import drop_exact_duplicates
from opskpi.llm.jobs import drop_toxic, tokenizer_file
from opskpi.llm.near_duplicates import drop_near_duplicates
from opskpi.llm.packing import pack_sequences
from opskpi.llm.storage import written
from opskpi.sources.tables import scan_table

STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", lambda spark, docs, tables_dir: drop_exact_duplicates(docs)),
    ("near duplicates", lambda spark, docs, tables_dir: drop_near_duplicates(docs)),
    (
        "benchmark passages",
        lambda spark, docs, tables_dir: drop_contaminated(docs, scan_table(spark, tables_dir, "benchmark")),
    ),
    ("packing", lambda spark, docs, tables_dir: pack_sequences(docs, tokenizer_file())),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = scan_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
