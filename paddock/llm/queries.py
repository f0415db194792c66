"""The corpus operators applied to whole tables, each a function of (spark, tables_dir).

``tables_dir`` holds ``documents.parquet`` (doc_id, text, ...), ``benchmark.parquet``
(item_id, text), ``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id,
embedding). Each function runs one operator with production parameters and returns one row per
document, page or vector: ids, counts and digests of what the operator made, for audits and
comparisons between runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    bpe,
    clustering,
    decontamination,
    line_runs,
    mixing,
    packing,
    quality,
    repeated_bytes,
    repeated_passages,
    simhash,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (hexadecimal) and near-duplicate group."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, radius=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' counts and verdict on every document."""
    return quality.judge_documents(_documents(spark, tables_dir)).drop("clean_text")


def line_run_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses as later copies, and a digest of the text that stays."""
    kept = line_runs.without_repeated_runs(_documents(spark, tables_dir), min_lines=2, min_words=20)
    return kept.select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and its edit distance."""
    return decontamination.find_passages(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def repeated_passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses to passages seen earlier, and a digest of the rest."""
    kept = repeated_passages.without_repeated_passages(_documents(spark, tables_dir), length=20)
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def repeated_byte_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and runs each document loses as copies (every copy goes), and a digest of the rest."""
    kept = repeated_bytes.without_repeated_bytes(_documents(spark, tables_dir), length=200, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training rows of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), packing.load_ranks(), row_tokens=2048)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster of eight, its squared distance, the cluster's and the total inertia, and its centroid's digest."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = clustering.integer_vectors(rows, size=64, scale=1024)
    start = clustering.starting_vectors(vectors, number=8, seed=3)
    labels, centroids = clustering.cluster_vectors(vectors, start, rounds=10)
    spread = dict(labels.groupBy("cluster").agg(F.try_sum("distance")).collect())
    whole = None if None in spread.values() else sum(spread.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return labels.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster([spread.get(c) for c in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(whole).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, the sources weighing 5, 2, 1, 5, 2, 1, ... by name."""
    docs = _documents(spark, tables_dir)
    return mixing.mix_sources(docs, mixing.repeating_weights(docs, [5, 2, 1]), most_copies=3)
