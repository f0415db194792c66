"""Conforming operators: audit columns and deterministic dedupe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.expressions import load_time_literal


def add_audit_columns(
    df: DataFrame,
    data_source: str = "",
    load_time: datetime | None = None,
    stamp_column: str = "ingestion_date",
) -> DataFrame:
    """Add ``data_source`` (a constant) and the load time; ``file_date`` is already on the rows."""
    return df.withColumns({"data_source": F.lit(data_source), stamp_column: load_time_literal(load_time)})


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key (NULLs group together): the lowest non-NULL ``order`` value wins.

    Among rows tied on ``order`` the smallest full row wins, so the survivor is a
    pure function of the input: a stage recomputed after an executor loss picks
    the same row. Written as ``min(struct)``, an aggregate with a partial
    (map-side) step, so a key holding a large share of the rows is reduced in
    every map task before the shuffle instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    ordering = F.struct(
        F.col(order).isNull().alias("_null_order"),
        F.col(order).alias("_order"),
        *[F.col(c) for c in rest],
    )
    picked = df.groupBy(*keys).agg(F.min(ordering).alias("_first"))
    return picked.select(
        *[F.col(k) for k in keys],
        F.col("_first._order").alias(order),
        *[F.col(f"_first.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def all_not_null(columns: Sequence[str]) -> Column:
    """True when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: Sequence[str]) -> Column:
    return ~all_not_null(columns)
