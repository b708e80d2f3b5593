"""Cleans a document table for language-model training and packs it.

Every stage works on all rows that the one before kept; its result is stored as
Parquet before the next begins, so a lost executor costs at most one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.common import settle
from limnoframe.llm.decontamination import find_passages
from limnoframe.llm.packing import packed_pieces
from limnoframe.llm.repetition import drop_repetitive
from limnoframe.llm.secrets import fit_secret_tagger, redact_secrets
from limnoframe.llm.similarity import similar_documents
from limnoframe.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of equal or
    similar texts. Repeated rows count as one; rows without an id stay."""
    surplus = similar_documents(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(settle(surplus, "surplus").hint("merge"), "doc_id", "left_anti").distinct()


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    leaks = find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(settle(leaks, "leaks").hint("merge"), "doc_id", "left_anti")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped."""
    clean = redact_secrets(docs, fit_secret_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of at most 1024 tokens."""
    return packed_pieces(docs)


STAGES = [("quality rules", quality_rules), ("n-gram Jaccard join", near_duplicates),
          ("benchmark decontamination", benchmark_decontamination), ("secret scans", secret_scan),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
