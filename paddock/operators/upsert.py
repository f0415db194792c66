"""Keyed upserts (MERGE semantics) over partitioned Parquet tables.

Parquet has no MERGE, so an upsert is expressed with DataFrame operators and a
partition overwrite:

0. Stage the source once as Parquet in a scratch folder of this run: every later step
   reads the staged rows instead of recomputing the source's joins and dedupe, lineage
   is cut (a lost executor never recomputes the source), and the planner sees the real
   size of the drop when it decides to broadcast it.
1. Reject a source holding two different rows for one non-NULL key (before anything is
   written) and list the partitions it touches (bounded by the partition count, never by
   rows). One sort while staging drops equal rows and finds clashing ones; a source that
   comes dealt out by key columns need not be shuffled for it.
2. Read only those partitions of the target. Where a table keeps groups of rows together (the
   rows of a race), partitions that hold none of the source's groups only gain rows: these are
   added as new files, and nothing that is stored there is read whole or written again.
3. Combine: target rows whose key the source matches are replaced (all columns, or a
   chosen few), other target rows stay, unmatched source rows are inserted. Keys match
   with ``=``, so a NULL key part never matches and such rows are always inserted.
4. Write the combined rows back with a dynamic partition overwrite: only the touched
   partitions are replaced, untouched ones are never rewritten. Spark's commit protocol
   stages the new files and swaps the partitions in only after every task has finished,
   so reading and replacing the same partitions in one job is safe, and a task or
   executor lost mid-job is simply retried against the unchanged table.

Target rows with a NULL key part skip the join altogether: NULL keys all hash to one
shuffle partition, so passing them through keeps a large NULL-key share from landing
in one task. Joins are left to the planner (broadcast when the source is small, sort-
merge otherwise) and AQE handles skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import load_time_literal
from paddock.operators.conform import all_not_null, any_null
from paddock.operators.tables import (
    add_to_partitions,
    empty_partition,
    move_scratch_path,
    new_scratch_path,
    overwrite_partitions,
    path_exists,
    read_table,
    remove_scratch_path,
    table_exists,
    write_snapshot,
)


class DuplicateKeyError(ValueError):
    """A source holds two different rows for one key; the target was left unchanged."""


@dataclass(frozen=True)
class TableLayout:
    """Where a table lives and how it is partitioned.

    ``partition_col`` is the physical partition column. When ``hidden`` it is derived by
    ``partition_expr`` from a key column and readers never see it; otherwise it is a
    visible data column (e.g. race_year) that a key's row may move between.

    ``gathered_by`` names the key column that a hidden partition is derived from, when sources
    come in its order: rows of its other values are then rewritten without being shuffled.
    """

    path: str
    schema: str  # visible columns, declared order
    partition_col: str
    hidden: bool = False
    partition_expr: object = None  # Column builder: DataFrame -> Column, for hidden partitions
    partition_follows_key: bool = True
    gathered_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.schema, self._hidden_ddl())

    def read_with_partition(self, spark: SparkSession) -> DataFrame:
        ddl = self.schema + "".join(f", {c} {t}" for c, t in self._hidden_ddl().items())
        return spark.read.schema(ddl).parquet(self.path)

    def _hidden_ddl(self) -> dict:
        return {self.partition_col: "BIGINT"} if self.hidden else {}

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.hidden:
            return df.withColumn(self.partition_col, self.partition_expr(df))
        return df

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self.path)


def check_unique_keys(src: DataFrame, keys: Sequence[str], partition_col: str | None = None) -> list:
    """Raise DuplicateKeyError when two rows share a non-NULL key (``src`` has no exact repeats).

    Returns the distinct values of ``partition_col`` in ``src``; one aggregate job answers
    both. The per-key set of partition values is bounded by the table's partition count.
    """
    part = F.collect_set(partition_col) if partition_col else F.array()
    per_key = src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), all_not_null(keys).alias("_full"), part.alias("_parts")
    )
    per_part = (
        per_key.select(F.explode_outer("_parts").alias("_part"), "_n", "_full")
        .groupBy("_part")
        .agg(F.max(F.when(F.col("_full"), F.col("_n")).otherwise(F.lit(1))).alias("_most"))
    )
    rows = per_part.collect()
    if any(r["_most"] > 1 for r in rows):
        dup = per_key.where(F.col("_full") & (F.col("_n") > 1)).limit(1).collect()[0]
        shown = {k: dup[k] for k in keys}
        raise DuplicateKeyError(f"source holds different rows for key {shown}; target left unchanged")
    return [r["_part"] for r in rows] if partition_col else []


def _packed(src: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Whole-number keys as one number, to sort by first: it tells nearly all rows apart in a single comparison.

    Keys too large for their share of the bits may give equal numbers, so the keys themselves have to follow.
    """
    if not {t for c, t in src.dtypes if c in keys} <= {"int", "bigint"}:
        return []
    return [reduce(lambda a, b: F.shiftleft(a, 20).bitwiseXOR(b), (F.col(k).cast("bigint") for k in keys))]


def _staged_once(spark: SparkSession, src: DataFrame, layout: TableLayout, keys: Sequence[str], path: str, laid_out: bool):
    """The source staged under ``path`` with equal rows once; DuplicateKeyError if two different rows share a non-NULL key.

    One sort by all columns brings both kinds of rows together. It needs far less time than
    hashing whole rows. The clash is observed during the write, so the staged files hold the table's columns only.
    """
    apart = F.when(any_null(keys), F.xxhash64(*src.columns))  # rows with a NULL key part need not meet
    rest = [c for c in src.columns if c not in keys]
    order, row = Window.partitionBy(*_packed(src, keys), *keys, apart).orderBy(*rest), F.struct(*rest)
    seen = src.withColumn("_before", F.lag(row).over(order))
    clash = F.when(F.col("_before").isNotNull() & all_not_null(keys), F.struct(*keys))
    clashes = Observation()
    once = seen.where(~F.col("_before").eqNullSafe(row)).observe(clashes, F.max(clash).alias("key")).select(*src.columns)
    writer = once.write.partitionBy(layout.partition_col) if laid_out else once.write
    writer.parquet(path)
    key = clashes.get["key"]
    if key is not None:
        raise DuplicateKeyError(f"source holds different rows for key {key.asDict()}; target left unchanged")
    return spark.read.schema(src.schema).parquet(path)


def _distinct_values(df: DataFrame, column: str) -> list:
    # Bounded by the partition count of the table (buckets or seasons), never by rows.
    return [r[0] for r in df.select(column).distinct().collect()]


def _moved_from(spark: SparkSession, layout: TableLayout, src: DataFrame, keys: Sequence[str]) -> set:
    """Partitions holding target rows of the source's keys (for partitions a key can leave)."""
    if layout.partition_follows_key:
        return set()
    # The range of the leading key reaches the scan, which then skips the files outside it.
    low, high = src.agg(F.min(keys[0]), F.max(keys[0])).first()
    tgt_keys = layout.read_with_partition(spark).select(*keys, layout.partition_col)
    tgt_keys = tgt_keys.where(F.col(keys[0]).between(low, high))
    moved = tgt_keys.join(src.select(*keys).where(all_not_null(keys)), list(keys), "left_semi")
    return set(_distinct_values(moved, layout.partition_col))


def _sorted(values) -> list:
    return sorted(values, key=lambda v: (v is None, v))


def partition_filter(column: str, values: list):
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def _write_back(
    spark: SparkSession, layout: TableLayout, combined: DataFrame, src_parts: list, touched: list, staging_root: str
) -> None:
    """Replace exactly the touched partitions with ``combined``; no other partition is read or written.

    A dynamic overwrite replaces the partitions it has rows for. One that only loses rows and
    ends up without any is emptied afterwards, so a failure at any point leaves rows twice at
    worst, which the rerun of the load puts right, and never loses one.
    """
    emptied_possible = [v for v in touched if v not in set(src_parts)]
    if emptied_possible:
        replace_partitions(spark, layout, combined, emptied_possible, staging_root)
    else:
        overwrite_partitions(combined, layout.path, layout.partition_col, gathered=bool(layout.gathered_by))


def replace_partitions(
    spark: SparkSession, layout: TableLayout, rows: DataFrame, replaced: Iterable, staging_root: str
) -> None:
    """Write ``rows`` over the partitions they fall into, and empty those of ``replaced`` that get none.

    ``rows`` may be read from the table itself.
    """
    staged, stage = _staged(spark, rows, staging_root)
    try:
        written = set(_distinct_values(staged, layout.partition_col))
        overwrite_partitions(staged, layout.path, layout.partition_col)
        for value in set(replaced) - written:
            empty_partition(staged, layout.path, layout.partition_col, value)
    finally:
        remove_scratch_path(spark, stage)


def overwrite_groups(spark: SparkSession, rows: DataFrame, layout: TableLayout, group: str) -> None:
    """Replace all stored rows of every ``group`` value that ``rows`` hold, NULL included; other values keep theirs.

    The hidden partition follows from ``group``. Only the partitions that ``rows`` fall into are read and written.
    """
    rows = layout.with_partition(rows)
    if layout.exists(spark):
        touched = _distinct_values(rows, layout.partition_col)
        stored = layout.read_with_partition(spark).where(partition_filter(layout.partition_col, touched))
        rows = rows.unionByName(_without_resent(stored, rows.select(group).distinct(), [group]))
    overwrite_partitions(rows, layout.path, layout.partition_col)


def _staged(spark: SparkSession, src: DataFrame, staging_root: str):
    path = new_scratch_path(spark, staging_root)
    src.write.mode("overwrite").parquet(path)
    return spark.read.schema(src.schema).parquet(path), path


def _partitions_to_merge(
    spark: SparkSession, layout: TableLayout, src: DataFrame, parts: list, keys: Sequence[str], resent_by: Sequence[str] | None
) -> list:
    """Those of the source's partitions whose stored rows the source may replace; the others only gain rows.

    Reads one column of the stored rows. A group that is stored already counts, whether or not its keys match.
    """
    column, group = layout.partition_col, layout.gathered_by
    stored = layout.read_with_partition(spark).where(partition_filter(column, parts)).select(group, column)
    merged = stored.join(F.broadcast(src.select(group).distinct()), group, "left_semi").select(column)
    if resent_by:
        merged = merged.union(src.where(any_null(keys)).select(column))
    return _distinct_values(merged, column)


def _without_resent(rows: DataFrame, src: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` that equal no source row in ``columns``, NULLs being equal."""
    same = reduce(lambda a, b: a & b, (F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in columns))
    return rows.alias("t").join(src.select(*columns).alias("s"), same, "left_anti")


def merge_all_columns(
    spark: SparkSession,
    src: DataFrame,
    layout: TableLayout,
    keys: Sequence[str],
    staging_root: str,
    resent_by: Sequence[str] | None = None,
    before_write: Callable[[list, list], None] | None = None,
) -> list:
    """Upsert ``src`` into the table: matched rows take every source column, others are inserted.

    Equal source rows count once. The first load writes the source as the table; one that comes gathered
    is staged in the table's own layout and moved into place. Returns the partitions rewritten (empty
    for an empty source, which writes nothing).

    Rows with a NULL key part match nothing and are inserted. With ``resent_by``, stored rows
    of that kind that equal a source row in these columns are replaced, so a load that
    stopped after its write can run again without inserting them twice. ``before_write`` is
    called with the source's partitions and with all partitions about to be rewritten.
    """
    src = layout.with_partition(src.select(*[c.split(" ")[0] for c in _cols(layout.schema)]))
    exists = layout.exists(spark)
    in_place = bool(layout.gathered_by) and not path_exists(spark, layout.path)
    staged_path = new_scratch_path(spark, staging_root)
    try:
        src = _staged_once(spark, src, layout, keys, staged_path, in_place)
        src_parts = _distinct_values(src, layout.partition_col)
        if not src_parts:
            return []
        touched = _sorted(set(src_parts) | (_moved_from(spark, layout, src, keys) if exists else set()))
        if before_write:
            before_write(_sorted(src_parts), touched)
        if in_place:
            move_scratch_path(spark, staged_path, layout.path)
            return touched
        if not exists:
            write_snapshot(src, layout.path, layout.partition_col, gathered=bool(layout.gathered_by))
            return touched
        added, merged = None, touched
        if layout.gathered_by:
            merged = _partitions_to_merge(spark, layout, src, src_parts, keys, resent_by)
            gaining = [p for p in src_parts if p not in merged]
            added = src.where(partition_filter(layout.partition_col, gaining)) if gaining else None
            src = src.where(partition_filter(layout.partition_col, merged))
        if merged:
            combined = _merged(spark, src, layout, keys, merged, resent_by)
            _write_back(spark, layout, combined, [p for p in src_parts if p in merged], merged, staging_root)
        if added is not None:
            add_to_partitions(added, layout.path, layout.partition_col)
        return touched
    finally:
        remove_scratch_path(spark, staged_path)


def _merged(
    spark: SparkSession, src: DataFrame, layout: TableLayout, keys: Sequence[str], parts: list, resent_by: Sequence[str] | None
) -> DataFrame:
    """The source's rows and the stored rows of the partitions that none of them replaces."""
    tgt = layout.read_with_partition(spark).where(partition_filter(layout.partition_col, parts))
    untouched = tgt.where(any_null(keys))
    if resent_by:
        untouched = _without_resent(untouched, src.where(any_null(keys)), resent_by)
    src_keys = src.select(*keys).where(all_not_null(keys))
    kept = tgt.where(all_not_null(keys))
    if layout.gathered_by:
        held = F.broadcast(src_keys.select(layout.gathered_by).distinct())
        untouched = untouched.unionByName(kept.join(held, layout.gathered_by, "left_anti").select(*kept.columns))
        kept = kept.join(held, layout.gathered_by, "left_semi").select(*kept.columns)
        src_keys = src_keys.hint("merge")  # few stored rows are left to match, but a large drop has many keys
    kept = kept.join(src_keys, list(keys), "left_anti")
    return untouched.unionByName(kept).unionByName(src)


def merge_selected_columns(
    spark: SparkSession,
    src: DataFrame,
    layout: TableLayout,
    keys: Sequence[str],
    update_columns: Sequence[str],
    staging_root: str,
    load_time: datetime | None = None,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> list:
    """Upsert where a match updates only ``update_columns`` and stamps ``updated_col``.

    Inserted rows get ``created_col`` = load time and a NULL ``updated_col``; a match sets
    ``updated_col`` even when nothing changed. Nothing is ever deleted. The target must
    exist (see ``create_typed_table``). Returns the partitions rewritten.
    """
    stamp = load_time_literal(load_time)
    columns = [c.split(" ")[0] for c in _cols(layout.schema)]
    src = layout.with_partition(
        src.withColumn(created_col, stamp).withColumn(updated_col, F.lit(None).cast("timestamp")).select(*columns)
    )
    src, staged_path = _staged(spark, src, staging_root)
    try:
        src_parts = check_unique_keys(src, keys, layout.partition_col)
        if not src_parts:
            return []
        touched = _sorted(set(src_parts) | _moved_from(spark, layout, src, keys))
        tgt = layout.read_with_partition(spark).where(partition_filter(layout.partition_col, touched))
        s = src.withColumn("_in_s", F.lit(True)).alias("s")
        t = tgt.withColumn("_in_t", F.lit(True)).alias("t")
        cond = None
        for k in keys:
            c = F.col(f"s.{k}") == F.col(f"t.{k}")
            cond = c if cond is None else cond & c
        joined = t.join(s, cond, "full_outer")
        in_t = F.col("t._in_t").isNotNull()
        matched = in_t & F.col("s._in_s").isNotNull()
        out = []
        for c in columns + ([layout.partition_col] if layout.hidden else []):
            if c == updated_col:
                expr = F.when(matched, stamp).when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
            elif c in update_columns:
                expr = F.when(matched | ~in_t, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
            else:
                expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
            out.append(expr.alias(c))
        combined = joined.select(*out)
        _write_back(spark, layout, combined, src_parts, touched, staging_root)
        return touched
    finally:
        remove_scratch_path(spark, staged_path)


def _cols(ddl: str) -> list[str]:
    from paddock.feeds import split_ddl

    return split_ddl(ddl)
