"""Versions of the snapshot tables, and the values that were valid on a given day.

Each drop replaces circuits, races, constructors and drivers whole, so their stored tables only show the
latest state. Here every change opens a new version of its id, valid from the drop that brought it up to the next change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.feeds import BY_TABLE, split_ddl, PROCESSED_DDL
from paddock.operators.tables import read_table, write_snapshot
from paddock.plans.analytics import _with
from paddock.plans.ingest import conform_drop
from paddock.plans.warehouse import Warehouse

SNAPSHOTS = {"circuits": "circuit_id", "races": "race_id", "constructors": "constructor_id", "drivers": "driver_id"}
DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def versions(rows: DataFrame, key: str) -> DataFrame:
    """(key, values, valid_from, valid_to) from all drops' rows, which carry ``file_date``.

    A drop that leaves an id out changes nothing. If one lists an id in several rows, each column
    takes its least value. ``valid_to`` is the first day on which the version is no longer valid, NULL for the
    latest one. Rows without an id have no history.
    """
    values = [c for c in rows.columns if c not in (key, "file_date")]
    listed = rows.dropna(subset=[key]).groupBy(key, "file_date").agg(*(F.min(c).alias(c) for c in values))
    order = Window.partitionBy(key).orderBy("file_date")  # at most one row for each drop
    state = F.struct(*values)
    changed = F.lag(F.struct(state)).over(order).isNull() | ~F.lag(state).over(order).eqNullSafe(state)
    kept = listed.withColumn("_changed", changed).where("_changed")
    return kept.select(key, *values, F.col("file_date").alias("valid_from"), F.lead("file_date").over(order).alias("valid_to"))


def store_versions(spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the history of every snapshot table beside the warehouse's other layers; ``feeds`` hold all drops by table."""
    stored = {}
    for table, key in SNAPSHOTS.items():
        columns = [c for c in split_ddl(PROCESSED_DDL[table]) if c.split(" ")[0] not in ("data_source", "ingestion_date")]
        rows = conform_drop(BY_TABLE[table], feeds[table]).select(*(c.split(" ")[0] for c in columns))
        path = wh.path("history", table)
        write_snapshot(versions(rows, key), path)
        schema = ", ".join(c for c in columns if not c.startswith("file_date ")) + ", valid_from STRING, valid_to STRING"
        stored[table] = read_table(spark, path, schema)
    return stored


def as_of(facts: DataFrame, history: DataFrame, key: str, date: Column, values: Sequence[Column]) -> DataFrame:
    """Add the values of the version of ``key`` that was valid on ``date``.

    Days before the first version get the first one; NULL and unknown ids get NULLs. An id's versions
    travel as one short array, so every fact row meets one row and none is multiplied.
    """
    version = F.struct("valid_from", *values)
    timeline = history.groupBy(key).agg(F.sort_array(F.collect_list(version)).alias("_timeline"))
    begun = F.filter("_timeline", lambda v: v["valid_from"] <= date)
    valid = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("_timeline", F.lit(0)))
    joined = facts.join(timeline, key, "left").withColumn("_valid", valid)
    return joined.select(*facts.columns, "_valid.*").drop("valid_from")


def results_as_of_race_day(results: DataFrame, history: dict[str, DataFrame], races: DataFrame) -> DataFrame:
    """Every result with the driver's and the team's values as they were on the race date; races without a valid date drop out."""
    dated = races.where(F.col("date").rlike(DATE) & F.try_to_timestamp("date", F.lit("yyyy-MM-dd")).isNotNull())
    dates = dated.groupBy("race_id").agg(F.min("date").alias("race_date"))
    rows = results.select("result_id", "race_id", "driver_id", "constructor_id").join(dates, "race_id")
    day = F.col("race_date")
    person = [F.col("name").alias("driver_name"), F.col("code").alias("driver_code"), F.col("nationality").alias("driver_nationality")]
    rows = as_of(rows, history["drivers"], "driver_id", day, person)
    rows = as_of(rows, history["constructors"], "constructor_id", day, [F.col("name").alias("team")])
    columns = ["result_id", "race_id", "driver_id", "constructor_id", "race_date"]
    return rows.select(*columns, "driver_name", "driver_code", "driver_nationality", "team")


# Reference SQL, in DuckDB over the feed tables: the drop that counts is looked up for each result.
DIMENSION_HISTORY_SQL = _with("""
, rd AS (SELECT race_id, min(date) AS race_date FROM races
         WHERE regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY race_id),
d AS (SELECT driverId AS id, file_date AS f, min(name.forename || ' ' || name.surname) AS driver_name,
             min(code) AS driver_code, min(nationality) AS driver_nationality FROM driver_feed GROUP BY ALL),
t AS (SELECT constructorId AS id, file_date AS f, min(name) AS team FROM constructor_feed GROUP BY ALL),
r AS (SELECT result_id, race_id, driver_id, constructor_id, race_date,
        coalesce((SELECT max(f) FROM d WHERE id = driver_id AND f <= race_date), (SELECT min(f) FROM d WHERE id = driver_id)) AS df,
        coalesce((SELECT max(f) FROM t WHERE id = constructor_id AND f <= race_date), (SELECT min(f) FROM t WHERE id = constructor_id)) AS tf
      FROM results JOIN rd USING (race_id))
SELECT result_id, race_id, driver_id, constructor_id, race_date, driver_name, driver_code, driver_nationality, team
FROM r LEFT JOIN d ON d.id = driver_id AND d.f = df LEFT JOIN t ON t.id = constructor_id AND t.f = tf""")
