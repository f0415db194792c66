"""Ingestion: one drop of one feed into the processed layer.

Snapshot feeds (circuits, races, constructors, drivers) replace their table whole with
the drop's rows, repeats included. Fact feeds (results, pit stops, lap times,
qualifying) are deduplicated inside the drop and upserted by their natural key,
rewriting only the race buckets the drop touches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import ALL_FEEDS, DRIVERS, PROCESSED_DDL, RACES, RESULTS, SNAPSHOT, FeedSpec
from paddock.functions.expressions import full_name, start_timestamp, whole_number
from paddock.operators.conform import add_audit_columns, first_per_key
from paddock.operators.tables import empty_partition, overwrite_partitions, path_exists, write_snapshot
from paddock.operators.upsert import merge_all_columns
from paddock.plans.warehouse import Warehouse
from paddock.plans.warehouse import row_count as _row_count

ROWS_IN_TASK = 1_000_000  # of a large drop: few enough to be sorted without spilling to disk


def dedupe_results(results: DataFrame, within: tuple[str, ...] = ("file_date",)) -> DataFrame:
    """One results row per (race, driver) within each drop: the lowest non-NULL resultId wins.

    NULL raceId or driverId values group together; a NULL resultId loses to any other.
    """
    return first_per_key(results, [*within, "raceId", "driverId"], "resultId")


def conform_drop(
    spec: FeedSpec, drop: DataFrame, data_source: str = "", load_time: datetime | None = None, keep_repeats: bool = False
) -> DataFrame:
    """Feed rows of one drop -> processed rows: dedupe, derive, rename, stamp, in table column order.

    With ``keep_repeats``, equal rows of a fact feed are left for the upsert to drop.
    """
    df = drop
    if spec is RESULTS:
        df = dedupe_results(df).withColumn("points", whole_number("points"))
    elif spec.load != SNAPSHOT and not keep_repeats:
        df = df.dropDuplicates()  # rows identical in every feed column count once
    if spec is DRIVERS:
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
    if spec is RACES:
        df = df.withColumn("race_timestamp", start_timestamp("date", "time"))
    renames = {c: spec.processed_name(c) for c in spec.columns if c not in spec.dropped}
    df = df.select(*[F.col(c).alias(n) for c, n in renames.items()], "file_date", *(
        ["race_timestamp"] if spec is RACES else []
    ))
    df = add_audit_columns(df, data_source, load_time)
    columns = [c.split(" ")[0] for c in PROCESSED_DDL[spec.table].split(", ")]
    return df.select(*columns)


def ingest_feed(
    spark: SparkSession,
    wh: Warehouse,
    spec: FeedSpec,
    drop: DataFrame | None,
    load_time: datetime | None = None,
    again: bool = False,
    file_date: str | None = None,
    row_count: int | None = None,
) -> list:
    """Apply one drop of one feed. A missing (None) drop rewrites nothing; sources return None
    for a drop that does not carry the feed or carries it empty.

    Fact rows with a NULL key part that this drop already left in the table, as a load that
    stopped half way does, are replaced; a load done ``again`` on purpose inserts them once
    more. With ``file_date``, the partitions written are noted for the steps that follow. With
    ``row_count``, a large drop is dealt out in parts that a task can sort in memory.

    Returns what was rewritten: ["*"] for a snapshot replace, else the touched buckets.
    """
    if drop is None:
        return []
    load_time = load_time or datetime.now(timezone.utc)
    if spec.load != SNAPSHOT:
        # The one shuffle of the load: dedupe, key check and write all find a race's rows together. The columns
        # after raceId spread the rows without a race; results are deduplicated by another key than they are stored by.
        rest = [] if spec is RESULTS else [c for c in spec.key if c != "raceId"]
        tasks = (row_count or 0) // ROWS_IN_TASK
        fixed = [tasks] if tasks > spark.sparkContext.defaultParallelism else []
        drop = drop.repartitionByRange(*fixed, "raceId", *rest)
    rows = conform_drop(spec, drop, wh.data_source, load_time, keep_repeats=True)
    if spec.load == SNAPSHOT:
        write_snapshot(rows, wh.path("processed", spec.table), spec.partition_by)
        return ["*"]
    return merge_all_columns(
        spark,
        rows,
        wh.layout(spec.table),
        spec.processed_key,
        wh.staging,
        resent_by=None if again else [c for c in rows.columns if c not in ("data_source", "ingestion_date")],
        before_write=wh.note_partitions(spark, file_date, spec.table) if file_date else None,
    )


def quarantine_drop(spark: SparkSession, wh: Warehouse, source, file_date: str) -> None:
    """Side output of loading results: the drop's rows that fail a check, with the first reason.

    Written beside the processed results, one partition per drop, so a replayed drop
    replaces its own partition. References are looked up in the same drop's feeds.
    """
    from paddock.feeds import CIRCUITS, CONSTRUCTORS
    from paddock.plans.quality import quarantine_results

    def rows(spec):
        df = source.read(spec, file_date)
        return df if df is not None else source.spark.createDataFrame([], spec.schema + ", file_date STRING")

    bad = quarantine_results(rows(RESULTS), rows(RACES), rows(CIRCUITS), rows(DRIVERS), rows(CONSTRUCTORS))
    path = wh.path("processed", "results_quarantine")
    if path_exists(spark, f"{path}/file_date={file_date}") and bad.isEmpty():
        empty_partition(bad, path, "file_date", file_date)  # the drop was corrected
    else:
        overwrite_partitions(bad, path, "file_date")


def ingest_batch(spark: SparkSession, wh: Warehouse, source, file_date: str, load_time: datetime | None = None) -> DataFrame:
    """Load all eight feeds of one drop in one session; any failing load fails the run.

    Returns one row per processed table with its row count after the load.
    """
    if not file_date:
        raise ValueError("file_date is required")
    for spec in ALL_FEEDS:
        ingest_feed(spark, wh, spec, source.read(spec, file_date), load_time, file_date=file_date, row_count=source.row_count(spec, file_date))
    return processed_counts(spark, wh)


def processed_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    parts = []
    for spec in ALL_FEEDS:
        exists = path_exists(spark, wh.path("processed", spec.table) + "/_SUCCESS")
        parts.append(_row_count(spark, spec.table, wh.processed(spark, spec.table) if exists else None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, over views named after the feed tables) of the processed fact
# tables after every drop: within a drop exact repeats count once; across drops the
# latest drop's row wins per non-NULL key, and rows with a NULL key part are all kept.
def _final_facts_sql(feed: str, table: str, renames: str, key: list[str]) -> str:
    full = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return f"""
{table}_drop AS (SELECT DISTINCT {renames}, file_date FROM {feed}),
{table} AS (
  SELECT * FROM {table}_drop WHERE {full}
  QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY file_date DESC) = 1
  UNION ALL SELECT * FROM {table}_drop WHERE NOT ({full})
)"""


PROCESSED_FACTS_CTE = ",".join(
    [
        _final_facts_sql(
            "pit_stop_feed", "pit_stops",
            "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds",
            ["race_id", "driver_id", "stop"],
        ),
        _final_facts_sql(
            "lap_time_feed", "lap_times",
            "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds",
            ["race_id", "driver_id", "lap"],
        ),
        _final_facts_sql(
            "qualifying_feed", "qualifying",
            "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, "
            "number, position, q1, q2, q3",
            ["qualify_id", "race_id"],
        ),
        """
races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time
  FROM race_feed WHERE file_date = (SELECT max(file_date) FROM race_feed)
),
drivers AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name
  FROM driver_feed WHERE file_date = (SELECT max(file_date) FROM driver_feed)
),
constructors AS (
  SELECT constructorId AS constructor_id, name
  FROM constructor_feed WHERE file_date = (SELECT max(file_date) FROM constructor_feed)
)""",
    ]
)

DEDUPE_RESULTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY file_date, raceId, driverId
    ORDER BY resultId IS NULL, resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
             position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
             laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
             rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST, statusId NULLS FIRST) AS _rn
  FROM result_feed) WHERE _rn = 1
"""

RESULTS_BY_RACE_SQL = """
SELECT * FROM result_feed r
WHERE file_date = (SELECT max(file_date) FROM result_feed x WHERE x.raceId IS NOT DISTINCT FROM r.raceId)
"""
