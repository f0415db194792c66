"""The corpus pipeline: documents through cleaning, deduplication and decontamination to token ids.

Each stage is a function of (spark, documents, tables_dir); what it returns is written to the
cluster's shared folder and read back for the next one, so a lost executor or a stopped
run costs one stage at most. A stage's files go once the next one is stored. Every stage returns the columns of the documents, except the
last, which returns each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, decontamination, line_runs, quality, simhash
from paddock.operators.tables import RoundCopy


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def clean_by_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; the others lose the lines that fail."""
    return _recounted(quality.clean_documents(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take later copies of repeated line runs and long lines out of the texts; every document stays."""
    return _recounted(line_runs.without_repeated_runs(docs, min_lines=2, min_words=20).drop("n_lines", "n_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the ``benchmark`` table."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, token_ids as little-endian unsigned 32-bit integers, n_tokens)."""
    encoded = bpe.encode_documents(docs, bpe.tokenizer_spec())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", clean_by_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = RoundCopy()
    for _, stage in STAGES:
        docs = kept.write(stage(spark, docs, tables_dir))
    return docs
