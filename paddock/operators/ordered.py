"""Ranks and running sums that scale past one task per group.

A window partitioned by a group key sends each group to one task. Seasons and
driver-seasons grow with the data, and one of them may hold a large share of the
rows, so the operators here range-partition on (group, order) instead: every
task gets an equal slice of the ordered data, equal order values always fall in
the same slice (range partitioning is by value), and each row's global result is
its result inside its slice plus an offset from the slices before it. The offsets
come from a tiny per-(slice, group) aggregate, at most slices + groups rows.

The sliced rows are checkpointed (reliably, into the shared checkpoint folder) before
both passes read them: range bounds come from sampling, so two evaluations of the same
plan could cut the slices differently, and a recomputation after a lost executor must
not move a row to another slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import shared_folder

_PART = "_slice"


def _slices(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], slices: int | None):
    spark = df.sparkSession
    shared_folder(spark)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    # Without a fixed number, neighbouring slices of few rows are joined, as a task for each would take longer than its rows.
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    return ranged.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _join_offsets(local: DataFrame, offsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    a, b = local.alias("_l"), offsets.alias("_o")
    cond = F.col(f"_l.{_PART}") == F.col(f"_o.{_PART}")
    for c in group_cols:
        cond = cond & F.col(f"_l.{c}").eqNullSafe(F.col(f"_o.{c}"))
    return a.join(b, cond, "inner").select("_l.*", "_o._offset")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str,
    slices: int | None = None,
) -> DataFrame:
    """SQL ``rank()`` within each group (ties share a rank and leave a gap), no group in one task.

    ``group_cols`` may be empty for a global rank. NULL group values form a group.
    """
    ranged = _slices(df, group_cols, order_cols, slices)
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy(_PART, *group_cols).orderBy(*order_cols))
    )
    counts = ranged.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = _join_offsets(local, offsets, group_cols)
    return out.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        _PART, "_local", "_offset"
    )


def _running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value: Column,
    out_col: str,
    total: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    last: int = Window.currentRow,
    slices: int | None = None,
) -> DataFrame:
    """Running ``total`` of ``value`` up to the row ``last`` places from the current one."""
    ranged = _slices(df.withColumn("_v", value), group_cols, order_cols, slices)
    frame = Window.partitionBy(_PART, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, last)
    local = ranged.withColumn("_local", total("_v").over(frame))
    totals = ranged.groupBy(_PART, *group_cols).agg(total("_v").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *group_cols, total("_n").over(before).alias("_offset"))
    out = _join_offsets(local, offsets, group_cols)
    return out.withColumn(out_col, combine(F.col("_local"), F.col("_offset"))).drop(_PART, "_local", "_offset", "_v")


def running_sum_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value: Column,
    out_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` within each group in the given order (rows up to the current one).

    The order must be unique within a group, as with a ROWS frame.
    """

    def add(a: Column, b: Column) -> Column:
        return (a + F.coalesce(b, F.lit(0))).cast("bigint")

    return _running(df, group_cols, order_cols, value, out_col, F.sum, add, slices=slices)


def running_max_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value: Column,
    out_col: str,
    before_row: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Greatest ``value`` so far within each group, NULL if there is none; order as in ``running_sum_within``.

    With ``before_row`` the current row is left out.
    """
    last = -1 if before_row else Window.currentRow
    return _running(df, group_cols, order_cols, value, out_col, F.max, F.greatest, last, slices)
