"""Corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.llm import (
    boilerplate,
    clustering,
    decontamination,
    exact_duplicates,
    languages,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    toxicity,
    vector_codes,
)
from opskpi.sources.tables import scan_table


#: Score from which a document counts as toxic.
TOXIC = 0.3


def held_out(id_col: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """One of ``parts`` shares of the documents, by id, that a model doesn't
    learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def _toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    labels = scan_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity(docs, labels)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; trained on the labelled documents
    that are not held out."""
    docs = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = toxicity.scored(docs, _toxicity_model(spark, docs, tables_dir))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(scan_table(spark, tables_dir, "documents"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    return exact_duplicates.exact_duplicates(scan_table(spark, tables_dir, "documents"))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in every document."""
    docs, items = (scan_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination(docs, items)


def tokenizer_file() -> str:
    """The tokenizer used for packing, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_sequences(scan_table(spark, tables_dir, "documents"), tokenizer_file())


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the toxic ones."""
    found = toxicity.scored(docs, _toxicity_model(spark, docs, tables_dir))
    return found.where(F.col("toxicity") < TOXIC).select(docs.columns)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.report(personal_data.personal_data(scan_table(spark, tables_dir, "documents")))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.report(secret_scan.secrets(scan_table(spark, tables_dir, "documents")))


def boilerplate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten sources or more repeat."""
    return boilerplate.without_boilerplate(scan_table(spark, tables_dir, "documents"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document; the model learns from the documents
    labelled as good that are not held out."""
    good = scan_table(spark, tables_dir, "labels").where((F.col("quality") == 1) & ~held_out())
    return quality.quality(scan_table(spark, tables_dir, "documents"), good)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out."""
    docs = scan_table(spark, tables_dir, "documents")
    unseen = held_out(parts=5, part=0)
    model = languages.fit_languages(docs.where(~unseen))
    return languages.language_spans(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16-byte code of every embedding vector."""
    return vector_codes.vector_codes(scan_table(spark, tables_dir, "embeddings"))


def clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding vector."""
    return clustering.clusters(scan_table(spark, tables_dir, "embeddings"))
