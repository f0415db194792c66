"""Typed readers for landing files. Schemas are always declared, never inferred.

Spark's permissive parsing is part of the semantics: a value that does not fit its
declared type becomes NULL and the row stays; CSV binds columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_landing(spark: SparkSession, path: str, schema: str, fmt: str, options: dict) -> DataFrame:
    """Read a landing file or folder in the given format with the feed's options.

    A multi-line JSON file cannot be split, so parallelism comes from the number of files.
    """
    return spark.read.schema(schema).options(**options).format(fmt).load(path)
