"""Token counts of the documents in flat token files that have no index.

A flat file holds nothing but token ids, with a separator id after each document. It is read
in blocks that may start and end inside a document; a task reads the byte ranges of its own blocks only, so
one long file spreads over many tasks. Each block reports where its separators
are, found with one vectorised comparison. A prefix scan over one small row for each block turns
these into places in the whole file and tells each block where the last separator before it
was, so a document's length is the distance between two separators, however many
blocks it spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 1 << 26


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a file, and the file's place in it, for reading and writing inside a task."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def read_token_files(spark: SparkSession, path: str, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, block, tokens) of flat binary files of little-endian ids, ``width`` bytes each, of any length.

    Spark lists the files. Their byte ranges are read through pyarrow, which knows local and mounted
    folders, HDFS, S3 and Google Cloud Storage. An empty file is one empty block.
    """
    step = width * block_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, place = file_store(file)
                with store.open_input_file(place) as content:
                    content.seek(block * step)
                    row = [pa.array([file]), pa.array([block], pa.int64()), pa.array([content.read(step)], pa.binary())]
                yield pa.RecordBatch.from_arrays(row, ["file", "block", "tokens"])

    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    tasks = 1 + (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    last = F.expr(f"greatest(length - 1, 0L) DIV {step}")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    return blocks.repartition(tasks, "file", "block").mapInArrow(read, "file string, block bigint, tokens binary")


def count_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(file, document, n_tokens): the length of every document, separators not counted, in file order from 0.

    ``blocks`` has one row (file, block, tokens) for each block; blocks of one file are in the order of
    ``block``. NULL and empty blocks hold no tokens. Two separators in a row enclose an empty
    document; tokens after a file's last separator are a document too. Other columns are not read.
    """
    kind = blocks.schema["file"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [np.frombuffer(t or b"", f"<u{width}") for t in batch.column(2).to_pylist()]
            places = [np.flatnonzero(b == separator) for b in blocks]
            columns = [*batch.columns[:2], pa.array(map(len, blocks), pa.int64()), pa.array(places, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["file", "block", "size", "places"])

    source = blocks.select("file", F.col("block").cast("bigint").alias("block"), "tokens")
    found = source.mapInArrow(scan, f"file {kind}, block bigint, size bigint, places array<bigint>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    order = Window.partitionBy("file").orderBy("block", "row")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    small = found.select(
        "file", "block", "row", "size", F.size("places").alias("ends"), F.try_element_at("places", F.lit(-1)).alias("last")
    )
    small = small.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    small = small.withColumn("last", F.col("base") + F.col("last"))
    small = small.select(
        "row",
        "base",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("documents"),
        (F.col("base") + F.col("size")).alias("end"),
        F.coalesce("last", F.max("last").over(before), F.lit(-1)).alias("latest"),
        F.lead("row").over(order).isNull().alias("final"),
    )
    ends = F.transform("places", lambda p: F.col("base") + p)
    open_end = F.col("final") & (F.col("end") - F.col("latest") > 1)
    ends = F.when(open_end, F.concat(ends, F.array("end"))).otherwise(ends)
    placed = found.select("file", "row", "places").join(small, "row")
    placed = placed.select("file", "documents", F.concat(F.array("previous"), ends).alias("ends"))
    lengths = F.transform(F.slice("ends", 2, F.size("ends")), lambda e, i: e - F.get("ends", i) - 1)
    return placed.select("file", "documents", F.posexplode(lengths).alias("at", "n_tokens")).select(
        "file", (F.col("documents") + F.col("at")).alias("document"), "n_tokens"
    )
