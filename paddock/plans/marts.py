"""Presentation marts: race results, season standings and scored results.

Each ``refresh_*`` job handles one drop: it reads only the rows that drop wrote, from the
partitions its loads noted, recomputes what they affect and replaces only the touched
partitions. The pure ``widen_results`` / ``score_top_ten`` /
``*_standings`` functions hold the query logic and are shared with full rebuilds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import PRESENTATION_DDL
from paddock.functions.expressions import load_time_literal, position_score
from paddock.operators.ordered import rank_within
from paddock.operators.tables import create_typed_table, empty_partition, overwrite_partitions
from paddock.operators.upsert import partition_filter, merge_all_columns, merge_selected_columns
from paddock.plans.warehouse import Warehouse


MART_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


def standings_order():
    """Season order: points descending (NULL last), then wins descending."""
    return (F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last())


def _dims(races: DataFrame, drivers: DataFrame, constructors: DataFrame, circuits: DataFrame | None = None):
    """Projected, exact-distinct dimension sides (snapshot tables keep repeated rows).

    Races and drivers grow with the archive. They are merged, never broadcast: that would send
    both tables whole through the driver program for every drop, however few results it has.
    """
    r = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("date").alias("race_date"), "circuit_id"
    ).distinct()
    d = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    ).distinct()
    c = constructors.select("constructor_id", F.col("name").alias("team")).distinct()
    ci = None
    if circuits is not None:
        ci = circuits.select("circuit_id", F.col("location").alias("circuit_location")).distinct()
    return r.hint("merge"), d.hint("merge"), c, ci


def widen_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Results with race, circuit, driver and team; a row lacking any of the four vanishes."""
    r, d, c, ci = _dims(races, drivers, constructors, circuits)
    wide = (
        results.join(r, "race_id")
        .join(ci, "circuit_id")
        .join(d, "driver_id")
        .join(c, "constructor_id")
    )
    return wide.select(
        "race_id",
        "driver_id",
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
        load_time_literal(load_time).alias("created_date"),
    )


def score_top_ten(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame
) -> DataFrame:
    """Top-ten finishes scored as eleven minus position (circuits are not needed)."""
    r, d, c, _ = _dims(races, drivers, constructors)
    top = results.where(F.col("position") <= 10)
    return (
        top.join(d, "driver_id")
        .join(c, "constructor_id")
        .join(r, "race_id")
        .select(
            "driver_id",
            "race_id",
            "race_year",
            F.col("team").alias("team_name"),
            "driver_name",
            "position",
            "points",
            position_score("position").cast("int").alias("calculated_points"),
        )
    )


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and season rank per (season, driver name, nationality, team)."""
    keys = ["race_year", "driver_name", "driver_nationality", "team"]
    totals = race_results.groupBy(*keys).agg(
        F.sum("points").cast("bigint").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(totals, ["race_year"], standings_order(), "rank").select(
        *keys, "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and season rank per (season, team name); teams sharing a name form one group."""
    totals = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("bigint").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(totals, ["race_year"], standings_order(), "rank").select(
        "race_year", "team", "total_points", "wins", "rank"
    )


# ------------------------------------------------------------------ per-drop jobs


def refresh_race_results(spark: SparkSession, wh: Warehouse, file_date: str, load_time: datetime | None = None) -> list:
    """Widen the results rows drop ``file_date`` wrote and upsert them by (race_id, driver_id)."""
    load_time = load_time or datetime.now(timezone.utc)
    results = wh.written_by(spark, "results", file_date)
    wide = widen_results(
        results,
        wh.processed(spark, "races"),
        wh.processed(spark, "circuits"),
        wh.processed(spark, "drivers"),
        wh.processed(spark, "constructors"),
        load_time,
    )
    # A result without an id may be stored more than once; its copies widen to equal rows.
    return merge_all_columns(
        spark,
        wide,
        wh.layout("race_results"),
        ["race_id", "driver_id"],
        wh.staging,
        before_write=wh.note_partitions(spark, file_date, "race_results"),
    )


def refresh_standings(spark: SparkSession, wh: Warehouse, file_date: str, table: str) -> list:
    """Recompute whole the seasons whose race results drop ``file_date`` changed, and replace only those.

    Driver standings also record the seasons the drop wrote in ``standings_history`` under
    its date, the audit trail of what each weekly load produced. A season that only lost
    rows (a race whose year was corrected) is recomputed too, and emptied if none are left.
    """
    seasons = wh.noted_partitions(spark, file_date, "race_results", "written")
    if not seasons:
        return []
    results = wh.presentation(spark, "race_results")
    build = driver_standings if table == "driver_standings" else constructor_standings
    path = wh.path("presentation", table)
    lost = [s for s in wh.noted_partitions(spark, file_date, "race_results") if s not in seasons]
    if lost:
        rest = results.where(partition_filter("race_year", lost))
        standings = build(rest).select(*_columns(table))
        overwrite_partitions(standings, path, "race_year")
        left = {r[0] for r in rest.select("race_year").distinct().collect()}
        for season in lost:
            if season not in left:
                empty_partition(standings, path, "race_year", season)
    standings = build(results.where(partition_filter("race_year", seasons))).select(*_columns(table))
    if table != "driver_standings":
        overwrite_partitions(standings, path, "race_year")
        return seasons
    # Computed once: written under the drop's date to the history, then copied to the table.
    history_path = wh.path("presentation", "standings_history")
    overwrite_partitions(standings.select(F.lit(file_date).alias("file_date"), *standings.columns), history_path, "file_date")
    history = wh.presentation(spark, "standings_history").where(F.col("file_date") == F.lit(file_date))
    overwrite_partitions(history.select(*_columns(table)), path, "race_year")
    return seasons


def refresh_calculated(spark: SparkSession, wh: Warehouse, file_date: str, load_time: datetime | None = None) -> list:
    """Score drop ``file_date``'s top-ten finishes and merge them by (driver_id, race_id).

    A match updates position, points and score and stamps updated_date; nothing is deleted,
    so a result corrected out of the top ten keeps its earlier scored row.
    """
    load_time = load_time or datetime.now(timezone.utc)
    layout = wh.layout("calculated_race_results")
    create_typed_table(spark, layout.path, PRESENTATION_DDL["calculated_race_results"] + ", _bucket BIGINT", "_bucket")
    results = wh.written_by(spark, "results", file_date)
    scored = score_top_ten(
        results, wh.processed(spark, "drivers"), wh.processed(spark, "constructors"), wh.processed(spark, "races")
    )
    return merge_selected_columns(
        spark,
        scored.distinct(),
        layout,
        ["driver_id", "race_id"],
        ["position", "points", "calculated_points"],
        wh.staging,
        load_time,
    )


def _columns(table: str) -> list[str]:
    return [c.split(" ")[0] for c in PRESENTATION_DDL[table].split(", ")]


# ------------------------------------------------------------------ reference SQL
#
# The final state of the warehouse stated in one pass over all drops, as DuckDB SQL over
# the feed tables (views named after the feeds). Applying drops in date order means: for
# a processed fact key, the latest drop's row wins (rows with a NULL key part are all
# kept); every drop widens and scores the rows it wrote against its own dimension
# snapshot; a presentation key keeps the latest drop's row, except that the scored
# results keep the first drop's descriptive values and take the latest drop's scores.
# Tests compare the incremental jobs with it; it assumes every drop carries all four
# dimension feeds, as the snapshot feeds do.
FINAL_WAREHOUSE_CTE = """
res_dd AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId IS NULL, resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
               position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
               laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
               rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST, statusId NULLS FIRST) AS _rn
    FROM result_feed) WHERE _rn = 1
),
res_drop AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, grid, position, positionText AS position_text, positionOrder AS position_order,
         CASE WHEN points = floor(points) THEN TRY_CAST(points AS INTEGER) END AS points, laps, time,
         milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM res_dd
),
results AS (
  SELECT * FROM res_drop WHERE result_id IS NOT NULL AND race_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
  UNION ALL
  SELECT * FROM res_drop WHERE result_id IS NULL OR race_id IS NULL
),
races_d AS (SELECT DISTINCT file_date, raceId AS race_id, year AS race_year, name AS race_name, date AS race_date,
                   circuitId AS circuit_id FROM race_feed),
circuits_d AS (SELECT DISTINCT file_date, circuitId AS circuit_id, location AS circuit_location FROM circuit_feed),
drivers_d AS (SELECT DISTINCT file_date, driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
                     number AS driver_number, nationality AS driver_nationality FROM driver_feed),
teams_d AS (SELECT DISTINCT file_date, constructorId AS constructor_id, name AS team FROM constructor_feed),
widened AS (
  SELECT r.race_id, r.driver_id, ra.race_year, ra.race_name, ra.race_date, ci.circuit_location, d.driver_name,
         d.driver_number, d.driver_nationality, t.team, r.grid, r.fastest_lap, r.time AS race_time, r.points,
         r.position, r.file_date
  FROM res_drop r
  JOIN races_d ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id
  JOIN circuits_d ci ON ci.file_date = r.file_date AND ci.circuit_id = ra.circuit_id
  JOIN drivers_d d ON d.file_date = r.file_date AND d.driver_id = r.driver_id
  JOIN teams_d t ON t.file_date = r.file_date AND t.constructor_id = r.constructor_id
),
race_results AS (
  SELECT * FROM widened QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
),
driver_totals AS (
  SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS BIGINT) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL
),
driver_standings AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM driver_totals
),
team_totals AS (
  SELECT race_year, team, CAST(sum(points) AS BIGINT) AS total_points, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL
),
constructor_standings AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM team_totals
),
scored AS (
  SELECT r.driver_id, r.race_id, ra.race_year, t.team AS team_name, d.driver_name, r.position, r.points,
         CAST(11 - r.position AS INTEGER) AS calculated_points, r.file_date
  FROM res_drop r
  JOIN drivers_d d ON d.file_date = r.file_date AND d.driver_id = r.driver_id
  JOIN teams_d t ON t.file_date = r.file_date AND t.constructor_id = r.constructor_id
  JOIN races_d ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id
  WHERE r.position <= 10
),
scored_first AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1),
scored_last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
calculated_race_results AS (
  SELECT f.driver_id, f.race_id, f.race_year, f.team_name, f.driver_name, l.position, l.points, l.calculated_points,
         f.file_date <> l.file_date AS updated
  FROM scored_first f JOIN scored_last l USING (driver_id, race_id)
)
"""

RACE_RESULTS_SQL = "WITH " + FINAL_WAREHOUSE_CTE + " SELECT * EXCLUDE (file_date), file_date FROM race_results"
DRIVER_STANDINGS_SQL = "WITH " + FINAL_WAREHOUSE_CTE + " SELECT * FROM driver_standings"
CONSTRUCTOR_STANDINGS_SQL = "WITH " + FINAL_WAREHOUSE_CTE + " SELECT * FROM constructor_standings"
CALCULATED_RACE_RESULTS_SQL = "WITH " + FINAL_WAREHOUSE_CTE + " SELECT * FROM calculated_race_results"
AFFECTED_SEASONS_SQL = "WITH " + FINAL_WAREHOUSE_CTE + " SELECT DISTINCT file_date, race_year FROM widened"
STANDINGS_HISTORY_SQL = (
    "WITH "
    + FINAL_WAREHOUSE_CTE
    + """,
drop_dates AS (SELECT DISTINCT file_date FROM widened),
as_of AS (
  SELECT d.file_date AS as_of_drop, w.* EXCLUDE (file_date)
  FROM widened w JOIN drop_dates d ON w.file_date <= d.file_date
  QUALIFY row_number() OVER (PARTITION BY d.file_date, w.race_id, w.driver_id ORDER BY w.file_date DESC) = 1
),
refreshed AS (
  SELECT a.* FROM as_of a
  JOIN (SELECT DISTINCT file_date, race_year FROM widened) s
    ON s.file_date = a.as_of_drop AND s.race_year IS NOT DISTINCT FROM a.race_year
),
totals AS (
  SELECT as_of_drop AS file_date, race_year, driver_name, driver_nationality, team,
         CAST(sum(points) AS BIGINT) AS total_points, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM refreshed GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY file_date, race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals"""
)
