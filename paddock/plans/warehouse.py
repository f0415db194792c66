"""The warehouse: where every layer's tables live, and how they are laid out.

    <root>/processed/<table>      the eight loaded feeds
    <root>/presentation/<table>   race results, standings, scored results, standings history
    <root>/_staging/...           one-run scratch folders of the upserts
    <root>/_ledger/applied        which (drop, step) pairs are fully applied
    <root>/_ledger/partitions     which partitions each drop's upserts wrote and rewrote
    <root>/_ledger/withdrawn      which drops were taken out again; the newest file counts

Fact tables (and the scored results) are partitioned by a hidden bucket of race_id,
``race_id DIV races_per_bucket``: race ids follow the calendar, so a weekly drop's new
races fall into the newest bucket or two, a correction rewrites the bucket of the race
it corrects, and rows of a race never move between buckets. Choose
``races_per_bucket`` so a lap-times bucket is a few hundred MB; a warehouse of feed tables
chooses it by their size when it begins. Presentation tables are partitioned by race_year so a
season can be recomputed and replaced on its own.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import __version__
from paddock.feeds import ALL_FEEDS, BY_TABLE, LAP_TIMES, PRESENTATION_DDL, PROCESSED_DDL, RACES, UPSERT
from paddock.functions.expressions import race_bucket
from paddock.operators.tables import (
    list_dirs,
    list_files,
    new_scratch_path,
    path_exists,
    path_summary,
    read_lines,
    read_table,
    shared_root,
    table_exists,
    touch,
    write_lines,
)
from paddock.operators.upsert import TableLayout, partition_filter

_FOUND: dict[tuple, tuple] = {}  # lasting warehouses of this process, each with a glance at its feed files

BUCKET_COL = "_bucket"
DEFAULT_RACES_PER_BUCKET = 128
BUCKETS = 24  # few enough that Spark lists a table's folders without a job
BUCKET_BYTES = 128 << 20  # of the largest feed, in larger archives
RACE_PARTITIONS = 256  # of the results feed by race


@dataclass(frozen=True)
class Warehouse:
    """Paths and layouts of one warehouse. ``races_per_bucket`` sets fact-table bucketing.

    ``inputs`` tells apart the states of a growing set of feed files that the warehouse was opened for.
    """

    root: str
    races_per_bucket: int = DEFAULT_RACES_PER_BUCKET
    data_source: str = ""
    inputs: str = ""

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"

    @property
    def ledger(self) -> str:
        return f"{self.root.rstrip('/')}/_ledger/applied"

    def _bucketed(self, layer: str, table: str, schema: str) -> TableLayout:
        n = self.races_per_bucket
        return TableLayout(
            path=self.path(layer, table),
            schema=schema,
            partition_col=BUCKET_COL,
            hidden=True,
            partition_expr=lambda df: race_bucket("race_id", n),
            gathered_by="race_id" if layer == "processed" else None,
        )

    def layout(self, table: str) -> TableLayout:
        """Layout of an upserted table."""
        if table in BY_TABLE and BY_TABLE[table].load == UPSERT:
            return self._bucketed("processed", table, PROCESSED_DDL[table])
        if table == "calculated_race_results":
            return self._bucketed("presentation", table, PRESENTATION_DDL[table])
        if table == "race_results":
            return TableLayout(
                path=self.path("presentation", table),
                schema=PRESENTATION_DDL[table],
                partition_col="race_year",
                partition_follows_key=False,
            )
        raise KeyError(table)

    def partition_column(self, table: str) -> str | None:
        """Physical partition column of a stored table (None when unpartitioned)."""
        if table in BY_TABLE:
            return BUCKET_COL if BY_TABLE[table].load == UPSERT else BY_TABLE[table].partition_by
        return {
            "calculated_race_results": BUCKET_COL,
            "standings_history": "file_date",
        }.get(table, "race_year")

    def copy_table(self, spark: SparkSession, layer: str, table: str, to: "Warehouse") -> None:
        """Copy one stored table, files and partition layout, into another warehouse."""
        part = self.partition_column(table)
        rows = spark.read.parquet(self.path(layer, table))
        writer = rows.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(to.path(layer, table))

    def _partition_notes(self, file_date: str, table: str, kind: str) -> str:
        return f"{self.root.rstrip('/')}/_ledger/partitions/{file_date}/{table}/{kind}"

    def note_partitions(self, spark: SparkSession, file_date: str, table: str):
        """A ``before_write`` callback that records a drop's partitions.

        It runs before the rows change and every attempt adds a note of its own, so what a
        stopped attempt moved out of a partition is still known when the load runs again.
        """

        def note(written: list, rewritten: list) -> None:
            for kind, values in (("written", written), ("rewritten", rewritten)):
                path = new_scratch_path(spark, self._partition_notes(file_date, table, kind))
                write_lines(spark, path, ["" if v is None else str(v) for v in values])

        return note

    def noted_partitions(self, spark: SparkSession, file_date: str, table: str, kind: str = "rewritten") -> list:
        """Partitions (whole numbers or None) that a drop's upserts gave rows to, or rewrote."""
        folder = self._partition_notes(file_date, table, kind)
        values = {v for name in list_files(spark, folder) for v in self._noted(spark, f"{folder}/{name}")}
        return sorted(values, key=lambda v: (v is None, v))

    def _noted(self, spark: SparkSession, path: str) -> list:
        return [int(v) if v else None for v in read_lines(spark, path)]

    def rewrites(self, spark: SparkSession, table: str) -> list[str]:
        """Every change of an upserted table so far, each by the name of its note: ``drop/file``."""
        drops = list_dirs(spark, f"{self.root.rstrip('/')}/_ledger/partitions")
        return [f"{d}/{name}" for d in drops for name in list_files(spark, self._partition_notes(d, table, "rewritten"))]

    def read_note(self, spark: SparkSession, table: str, note: str) -> list:
        """The partitions that one of the ``rewrites`` replaced."""
        file_date, name = note.split("/")
        return self._noted(spark, f"{self._partition_notes(file_date, table, 'rewritten')}/{name}")

    def withdrawn_drops(self, spark: SparkSession) -> set[str]:
        """Drops that were loaded and taken out again."""
        folder = f"{self.root.rstrip('/')}/_ledger/withdrawn"
        notes = list_files(spark, folder)
        return {d for d in read_lines(spark, f"{folder}/{notes[-1]}") if d} if notes else set()

    def note_withdrawn(self, spark: SparkSession, drops: set[str]) -> None:
        folder = f"{self.root.rstrip('/')}/_ledger/withdrawn"
        write_lines(spark, f"{folder}/{len(list_files(spark, folder)):09d}", sorted(drops))

    def copy_ledger(self, spark: SparkSession, to: "Warehouse") -> None:
        """Tell a copy of the tables which drops it holds and which partitions they wrote."""
        for file_date in list_dirs(spark, self.ledger):
            for step in list_files(spark, f"{self.ledger}/{file_date}"):
                touch(spark, f"{to.ledger}/{file_date}/{step}")
            for table in list_dirs(spark, f"{self.root.rstrip('/')}/_ledger/partitions/{file_date}"):
                noted = [self.noted_partitions(spark, file_date, table, kind) for kind in ("written", "rewritten")]
                to.note_partitions(spark, file_date, table)(*noted)
        to.note_withdrawn(spark, self.withdrawn_drops(spark))

    def written_by(self, spark: SparkSession, table: str, file_date: str) -> DataFrame:
        """Rows of an upserted processed table that a drop wrote, read from the partitions it wrote."""
        layout = self.layout(table)
        parts = self.noted_partitions(spark, file_date, table, "written")
        if not parts:
            return spark.createDataFrame([], layout.schema)
        rows = layout.read_with_partition(spark).where(partition_filter(layout.partition_col, parts))
        return rows.where(F.col("file_date") == F.lit(file_date)).drop(layout.partition_col)

    def processed(self, spark: SparkSession, table: str) -> DataFrame:
        """A processed table as readers see it (declared columns, no storage columns).

        A table that no drop has written yet is empty.
        """
        spec = BY_TABLE[table]
        if not table_exists(spark, self.path("processed", table)):
            return spark.createDataFrame([], PROCESSED_DDL[table])
        if spec.load == UPSERT:
            return self.layout(table).read(spark)
        return read_table(spark, self.path("processed", table), PROCESSED_DDL[table])

    def presentation(self, spark: SparkSession, table: str) -> DataFrame:
        """A presentation table as readers see it; empty until a drop has written it."""
        if not table_exists(spark, self.path("presentation", table)):
            return spark.createDataFrame([], PRESENTATION_DDL[table])
        if table in ("race_results", "calculated_race_results"):
            return self.layout(table).read(spark)
        return read_table(spark, self.path("presentation", table), PRESENTATION_DDL[table])


def _race_span(races: DataFrame) -> int:
    """How far the race ids reach; a few stray ids far from all others do not count."""
    span = races.agg(F.percentile_approx("raceId", [0.01, 0.99])).first()[0]
    return span[1] - span[0] if span else 0


def races_per_bucket_for(spark: SparkSession, feeds_dir: str) -> int:
    """Bucket width that keeps the number of buckets small, however many races the feeds hold."""
    races, laps = (f"{feeds_dir.rstrip('/')}/{spec.feed}.parquet" for spec in (RACES, LAP_TIMES))
    if not path_exists(spark, races):
        return DEFAULT_RACES_PER_BUCKET
    size = path_summary(spark, laps)[1] if path_exists(spark, laps) else 0
    wanted = max(BUCKETS, size // BUCKET_BYTES)
    return max(DEFAULT_RACES_PER_BUCKET, _race_span(spark.read.schema("raceId BIGINT").parquet(races)) // wanted + 1)


def results_by_race(wh: Warehouse, schema: str) -> TableLayout:
    """Layout of the results feed by race: a partition for each race, or for each range of races in larger archives."""
    return TableLayout(
        path=wh.path("processed", "results_by_race"),
        schema=schema,
        partition_col=BUCKET_COL,
        hidden=True,
        partition_expr=lambda df: race_bucket("raceId", wh.races_per_bucket),
    )


def races_per_partition_for(results: DataFrame) -> int:
    """Races in a partition of ``results_by_race``: one, unless that made too many folders to write and list."""
    return _race_span(results) // RACE_PARTITIONS + 1


def warehouse_for(
    spark: SparkSession, feeds_dir: str, races_per_bucket: int | None = None, tag: str = ""
) -> Warehouse:
    """A warehouse for exactly the present feed files of ``feeds_dir``, under the shared folder.

    Later sessions find it again as long as no feed file changes.
    """
    _, state = _file_state(_feed_files(spark, feeds_dir))
    races_per_bucket = races_per_bucket or races_per_bucket_for(spark, feeds_dir)
    root = f"{shared_root(spark)}/paddock/{_key(feeds_dir, races_per_bucket, state)}{tag}"
    return Warehouse(root=root, races_per_bucket=races_per_bucket)


def lasting_warehouse(
    spark: SparkSession, feeds_dir: str, races_per_bucket: int | None = None, tag: str = ""
) -> Warehouse:
    """The warehouse that grows with the feed files of ``feeds_dir``, under the shared folder.

    When files were only added and hold only drops later than those applied, it is the same
    warehouse as before, and its ledger tells which drops are new. When an earlier file changed
    or went away, or a new one adds to an applied drop, a new warehouse begins. Its buckets keep their width as it grows.
    """
    notes = f"{shared_root(spark)}/paddock/{_key(feeds_dir, races_per_bucket or 0)}{tag}-inputs"
    glance = _glance(spark, feeds_dir)
    if _FOUND.get(notes, (None,))[0] != glance:
        _FOUND[notes] = glance, _find_lasting(spark, feeds_dir, races_per_bucket, tag, notes)
    return _FOUND[notes][1]


def _glance(spark: SparkSession, feeds_dir: str) -> list[tuple[int, int, int]]:
    """Each feed's number of files, bytes and time of change: enough to see that nothing happened since the last look."""
    return [path_summary(spark, path) for path in _feed_paths(spark, feeds_dir)]


def _find_lasting(spark: SparkSession, feeds_dir: str, races_per_bucket: int | None, tag: str, notes: str) -> Warehouse:
    files = _feed_files(spark, feeds_dir)
    latest, state = _file_state(files)
    earlier = list_files(spark, notes)
    root = None
    if earlier:
        noted_root, noted_latest, noted_state, width = read_lines(spark, f"{notes}/{earlier[-1]}")
        if noted_state == state:
            return Warehouse(noted_root, int(width), inputs=state)
        since = int(noted_latest)
        if _file_state(files.where(F.col("modified") <= since))[1] == noted_state:
            applied = list_dirs(spark, Warehouse(noted_root).ledger)
            first = _first_drop_since(spark, feeds_dir, since)
            if not applied or first is None or first > applied[-1]:
                root, races_per_bucket = noted_root, int(width)
    root = root or new_scratch_path(spark, f"{shared_root(spark)}/paddock") + tag
    races_per_bucket = races_per_bucket or races_per_bucket_for(spark, feeds_dir)
    write_lines(spark, f"{notes}/{len(earlier):09d}", [root, str(latest), state, str(races_per_bucket)])
    return Warehouse(root, races_per_bucket, inputs=state)


def _key(feeds_dir: str, races_per_bucket: int, state: str = "") -> str:
    folder = os.path.abspath(feeds_dir) if "://" not in feeds_dir else feeds_dir
    return hashlib.sha1("|".join([folder, __version__, str(races_per_bucket), state]).encode()).hexdigest()[:16]


def _feed_paths(spark: SparkSession, feeds_dir: str) -> list[str]:
    paths = [f"{feeds_dir.rstrip('/')}/{spec.feed}.parquet" for spec in ALL_FEEDS]
    return [p for p in paths if path_exists(spark, p)]


def _feed_files(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """(path, length, modified in milliseconds) of every feed file; Spark lists the files and opens none."""
    paths = _feed_paths(spark, feeds_dir)
    if not paths:
        return spark.createDataFrame([], "path STRING, length BIGINT, modified BIGINT")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", F.unix_millis("modificationTime").alias("modified"))


def _file_state(files: DataFrame) -> tuple[int, str]:
    """The latest modification time, and a fingerprint of all the files."""
    digest = F.sum(F.xxhash64("path", "length", "modified").cast("decimal(20,0)"))
    latest, count, total = files.agg(F.max("modified"), F.count("path"), digest).first()
    return latest or 0, f"{count}:{total}"


def _first_drop_since(spark: SparkSession, feeds_dir: str, since: int) -> str | None:
    """The earliest drop in the feed files modified after ``since``; older files are not read."""
    dates = [
        spark.read.schema("file_date STRING")
        .parquet(path)
        .where(F.unix_millis("_metadata.file_modification_time") > since)
        .select("file_date")
        for path in _feed_paths(spark, feeds_dir)
    ]
    return reduce(DataFrame.union, dates).agg(F.min("file_date")).first()[0]


def row_count(spark: SparkSession, name: str, df: DataFrame | None) -> DataFrame:
    """One (table_name, row_count) row; a table never written counts 0."""
    if df is None:
        return spark.createDataFrame([(name, 0)], "table_name STRING, row_count BIGINT")
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )
