"""Race analytics over the final processed and presentation tables.

All are declarative DataFrame plans: aggregates with map-side partial aggregation,
equi-joins left to the planner, and windows only over groups the domain bounds
(the laps of one driver in one race, the starters of one lap). Where a group grows
with the data (a driver's season), the ordered operators of
``paddock.operators.ordered`` spread it over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import session_time_ms
from paddock.operators.ordered import running_max_within, running_sum_within
from paddock.plans.audits import DROP_CHANGE_LOG_BODY, RECONCILE_RACE_FACTS_BODY
from paddock.plans.ingest import dedupe_results

# Relative accuracy setting of the approximate lap-time quantiles (error ~ 1/accuracy).
PERCENTILE_ACCURACY = 10000


def race_winners(race_results: DataFrame) -> DataFrame:
    """Every race_results row with position 1 (a race without a classified winner has none)."""
    return race_results.where(F.col("position") == 1).select(
        "race_id", "driver_id", "race_year", "race_name", "race_date", "driver_name", "team"
    )


def season_champions(driver_standings: DataFrame) -> DataFrame:
    """The rank-1 rows of each season's driver standings, ties included."""
    return driver_standings.where(F.col("rank") == 1).select(
        "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins"
    )


def constructor_champions(constructor_standings: DataFrame) -> DataFrame:
    """The rank-1 rows of each season's team standings, ties included."""
    return constructor_standings.where(F.col("rank") == 1).select("race_year", "team", "total_points", "wins")


def drop_load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each processed table by the drop that last wrote them.

    Snapshot tables hold only the latest drop; fact tables show how many rows each drop
    still owns after later drops corrected some of its keys.
    """
    parts = [
        df.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "file_date", "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def driver_career_summary(race_results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and first/last season per driver id, named from the drivers table."""
    career = race_results.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    names = drivers.groupBy("driver_id").agg(F.min("name").alias("driver_name"))
    return career.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "total_points", "first_season", "last_season"
    )


def points_progression(race_results: DataFrame) -> DataFrame:
    """Running season points of each driver race by race (NULL points count 0)."""
    rows = race_results.select("driver_id", "race_id", "race_year", "race_date", "points")
    return running_sum_within(
        rows,
        ["driver_id", "race_year"],
        [F.col("race_date").asc_nulls_first(), F.col("race_id").asc_nulls_first()],
        F.coalesce(F.col("points").cast("bigint"), F.lit(0)),
        "cumulative_points",
    ).select("driver_id", "race_id", "race_year", "race_date", "points", "cumulative_points")


def season_points_gap(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """The leader's points margin over second place after every round of every season.

    A driver keeps their points through rounds they miss, and races of one round count
    together. Points are never negative, so totals never fall: the leader is the best total
    seen so far, and second place is the best of the totals that were not the leader's and of
    those that leaders had when they were overtaken.
    """
    rounds = races.groupBy("race_id").agg(F.min("round").alias("round")).where("round IS NOT NULL")
    scored = (
        race_results.where("race_year IS NOT NULL")
        .join(rounds, "race_id")
        .groupBy("race_year", "round", "driver_id")
        .agg(F.sum(F.coalesce(F.col("points").cast("bigint"), F.lit(0))).alias("points"))
    )
    season, order = ["race_year"], [F.col("round").asc()]
    totals = running_sum_within(scored, ["race_year", "driver_id"], order, F.col("points"), "total")
    totals = totals.select("race_year", "round", F.struct("total", (-F.col("driver_id")).alias("minus_id")).alias("entry"))
    place = F.row_number().over(Window.partitionBy("race_year", "round").orderBy(F.desc("entry")))
    best_two = (
        totals.withColumn("place", place)
        .where("place <= 2")
        .groupBy("race_year", "round")
        .agg(F.max("entry").alias("best"), F.max(F.when(F.col("place") == 2, F.col("entry"))).alias("next"))
    )
    led = running_max_within(best_two, season, order, F.col("best"), "before", before_row=True)
    led = led.withColumn("leader", F.greatest("before", "best"))

    def unless_leader(entry: str) -> Column:
        return F.when(F.col(entry)["minus_id"] != F.col("leader")["minus_id"], F.col(entry)["total"])

    others = F.greatest(unless_leader("best"), unless_leader("next"), unless_leader("before"))
    return running_max_within(led, season, order, others, "second_points").select(
        "race_year",
        "round",
        (-F.col("leader.minus_id")).alias("leader_driver_id"),
        F.col("leader.total").alias("leader_points"),
        "second_points",
        (F.col("leader.total") - F.col("second_points")).alias("margin"),
    )


def retirement_causes(result_feed: DataFrame, races: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Retirements by cause for every team and season, beside the team's entries.

    The results table keeps no status, so the rows it ends up with are taken from the feed: the
    latest drop of each key, after each drop's own removal of repeats.
    """
    rows = dedupe_results(result_feed).select(
        "resultId", "raceId", "file_date", F.struct("constructorId", "positionText", "statusId").alias("row")
    )
    has_key = F.col("resultId").isNotNull() & F.col("raceId").isNotNull()
    latest = rows.where(has_key).groupBy("resultId", "raceId").agg(F.max_by("row", "file_date").alias("row"))
    final = latest.select("raceId", "row.*").union(rows.where(~has_key).select("raceId", "row.*"))
    years = races.groupBy("race_id").agg(F.min("race_year").alias("race_year")).where("race_year IS NOT NULL")
    listed = status_feed.join(status_feed.agg(F.max("file_date").alias("file_date")), "file_date")
    text = F.lower(F.trim("status"))
    causes = listed.groupBy("statusId").agg(F.min(F.when(text != "", text)).alias("cause"))
    retired = F.count_if(F.col("positionText") == "R")
    counts = (
        final.join(years, final["raceId"] == years["race_id"])
        .groupBy("race_year", F.col("constructorId").alias("constructor_id"), "statusId")
        .agg(retired.alias("retirements"), F.count(F.lit(1)).alias("entries"))
        .join(causes, "statusId", "left")
        .groupBy("race_year", "constructor_id", "cause")
        .agg(F.sum("retirements").alias("retirements"), F.sum("entries").alias("entries"))
    )
    team = Window.partitionBy("race_year", "constructor_id")  # one row for each cause
    return counts.withColumn("entries", F.sum("entries").over(team)).where("retirements > 0").select(
        "race_year", "constructor_id", "cause", "retirements", "entries"
    )


def grid_vs_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    """Mean places gained from grid to finish per driver and season (classified, grid > 0)."""
    rows = results.where((F.col("grid") > 0) & F.col("position").isNotNull())
    seasons = races.select("race_id", "race_year").distinct()
    return (
        rows.join(seasons, "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("classified"),
            F.avg(F.col("grid") - F.col("position")).alias("avg_gain"),
        )
    )


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """(name, driver_id) pairs of names shared by two or more driver ids (exact text)."""
    pairs = drivers.where(F.col("name").isNotNull()).select(F.col("name").alias("driver_name"), "driver_id").distinct()
    shared = pairs.groupBy("driver_name").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") >= 2)
    return pairs.join(shared.select("driver_name"), "driver_name", "left_semi")


def mid_season_transfers(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers who raced for two or more teams in one season."""
    seasons = races.select("race_id", "race_year").distinct()
    rows = results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()).join(seasons, "race_id")
    return (
        rows.groupBy("race_year", "driver_id")
        .agg(F.count_distinct("constructor_id").alias("teams"), F.count(F.lit(1)).alias("races"))
        .where(F.col("teams") >= 2)
    )


def result_corrections(result_feed: DataFrame) -> DataFrame:
    """Result keys delivered in two or more drops, with first/last drop and position before/after."""
    keyed = result_feed.where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull())
    return (
        keyed.groupBy("resultId", "raceId")
        .agg(
            F.min("file_date").alias("first_drop"),
            F.max("file_date").alias("last_drop"),
            F.count_distinct("file_date").alias("drops"),
            # Within the first (last) drop, the smallest non-NULL position, so repeats agree.
            F.min_by("position", F.struct("file_date", F.col("position").isNull(), "position")).alias(
                "position_before"
            ),
            F.max_by("position", F.struct("file_date", F.col("position").isNotNull(), -F.col("position"))).alias(
                "position_after"
            ),
        )
        .where(F.col("drops") >= 2)
    )


def _fastest_rows(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals their group's least value (ties kept; NULL groups included).

    ``rank() <= 1`` is planned with a limit for each group before the shuffle, so a task sends on
    only its own best rows of a group, however large the group is.
    """
    place = F.rank().over(Window.partitionBy(group).orderBy(value))
    return rows.where(F.col(value).isNotNull()).withColumn("_place", place).where("_place <= 1").drop("_place")


def circuit_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever recorded at each circuit, ties included."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "race_year", "circuit_id").distinct(), "race_id"
    )
    return _fastest_rows(laps, "circuit_id", "milliseconds").select(
        "circuit_id", "race_id", "driver_id", "lap", "race_year", "milliseconds"
    )


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of every race, ties included."""
    laps = lap_times.where(F.col("race_id").isNotNull() & F.col("milliseconds").isNotNull())
    return _fastest_rows(laps, "race_id", "milliseconds").select("race_id", "driver_id", "lap", "milliseconds", "time")


def fastest_pit_stops_by_season(pit_stops: DataFrame, races: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` fastest stops of each season; ties at the cut included.

    ``rank() <= top`` is planned with a per-partition group limit before the shuffle,
    so a large season sends only its ~``top`` best stops per map task onward.
    """
    stops = pit_stops.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "race_year").distinct(), "race_id"
    )
    ranked = stops.withColumn(
        "stop_rank", F.rank().over(Window.partitionBy("race_year").orderBy(F.col("milliseconds").asc()))
    )
    return ranked.where(F.col("stop_rank") <= top).select(
        "race_year", "race_id", "driver_id", "stop", "milliseconds", "stop_rank"
    )


def pole_conversion(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Poles (qualifying position 1) per season and how many became wins."""
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    wins = results.where(F.col("position") == 1).select("race_id", "driver_id").distinct().withColumn("_won", F.lit(1))
    seasons = races.select("race_id", "race_year").distinct()
    return (
        poles.join(seasons, "race_id")
        .join(wins, ["race_id", "driver_id"], "left")
        .groupBy("race_year")
        .agg(F.count(F.lit(1)).alias("poles"), F.count("_won").alias("converted"))
    )


def lap_consistency(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean and sample deviation of racing laps (no lap 1, no pit-stop laps), two laps at least."""
    laps = lap_times.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
    pit_laps = pit_stops.select("race_id", "driver_id", "lap").where(F.col("lap").isNotNull()).distinct()
    racing = laps.join(pit_laps, ["race_id", "driver_id", "lap"], "left_anti")
    return (
        racing.groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("milliseconds").alias("mean_ms"),
            F.stddev_samp("milliseconds").alias("stddev_ms"),
        )
        .where(F.col("laps") >= 2)
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed time after each lap and the gap to the fastest driver to reach that lap."""
    laps = lap_times.where(
        F.col("race_id").isNotNull()
        & F.col("driver_id").isNotNull()
        & F.col("lap").isNotNull()
        & F.col("milliseconds").isNotNull()
    ).select("race_id", "driver_id", "lap", "milliseconds")
    upto = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, 0)
    elapsed = laps.withColumn("elapsed_ms", F.sum("milliseconds").over(upto))
    leader = elapsed.groupBy("race_id", "lap").agg(F.min("elapsed_ms").alias("_lead"))
    return (
        elapsed.join(leader, ["race_id", "lap"])
        .select("race_id", "driver_id", "lap", "elapsed_ms", (F.col("elapsed_ms") - F.col("_lead")).alias("gap_ms"))
    )


def lap_position_gains(lap_times: DataFrame) -> DataFrame:
    """Places gained lap over lap, summed per race (0 for a race without gains).

    The previous lap comes from ``lag`` within the driver's race (a window the race
    length bounds); it counts only when it is exactly lap - 1.
    """
    laps = lap_times.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("lap").isNotNull() & F.col("position").isNotNull()
    ).select("race_id", "driver_id", "lap", "position")
    by_lap = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    gains = (
        laps.withColumn("_prev_lap", F.lag("lap").over(by_lap))
        .withColumn("_prev", F.lag("position").over(by_lap))
        .where(F.col("_prev_lap") == F.col("lap") - 1)
        .select("race_id", F.greatest(F.col("_prev") - F.col("position"), F.lit(0)).alias("_gain"))
    )
    races = lap_times.where(F.col("race_id").isNotNull()).select("race_id").distinct()
    per_race = gains.groupBy("race_id").agg(F.sum("_gain").alias("_g"))
    return races.join(per_race, "race_id", "left").select(
        "race_id", F.coalesce(F.col("_g"), F.lit(0)).cast("bigint").alias("places_gained")
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops and stop-time figures per driver per race (NULL durations skipped)."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("slowest_ms"),
        F.avg("milliseconds").alias("avg_ms"),
    )


def qualifying_best_lap(qualifying: DataFrame) -> DataFrame:
    """Each qualifying entry's best session time in ms; unparseable sessions are skipped."""
    return qualifying.select(
        "qualify_id",
        "race_id",
        "driver_id",
        "position",
        F.least(session_time_ms("q1"), session_time_ms("q2"), session_time_ms("q3")).alias("best_ms"),
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Position on each driver's first and last recorded lap of a race, and places gained."""
    laps = lap_times.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("lap").isNotNull())
    span = laps.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("end_position"),
    )
    return span.withColumn("gained", (F.col("start_position") - F.col("end_position")).cast("int"))


def lap_time_percentiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit and season, exact lap count."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "race_year", "circuit_id").distinct(), "race_id"
    )
    q = F.percentile_approx("milliseconds", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        laps.groupBy("circuit_id", "race_year")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
        .select(
            "circuit_id",
            "race_year",
            "laps",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p90_ms"),
        )
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB over views named after the feed tables; the final tables come from the one-pass
# statements of the warehouse (FINAL_WAREHOUSE_CTE, PROCESSED_FACTS_CTE).
def _with(body: str) -> str:
    from paddock.plans.ingest import PROCESSED_FACTS_CTE
    from paddock.plans.marts import FINAL_WAREHOUSE_CTE

    return "WITH " + FINAL_WAREHOUSE_CTE + "," + PROCESSED_FACTS_CTE + ",\nseasons AS (SELECT DISTINCT race_id, race_year, circuit_id FROM races)\n" + body


DROP_CHANGE_LOG_SQL = _with(DROP_CHANGE_LOG_BODY)
RECONCILE_RACE_FACTS_SQL = _with(RECONCILE_RACE_FACTS_BODY)
SEASON_POINTS_GAP_SQL = _with(""", rr AS (
  SELECT race_year, round, driver_id, coalesce(points, 0) AS points
  FROM race_results JOIN (SELECT race_id, min(round) AS round FROM races GROUP BY race_id) USING (race_id)
  WHERE race_year IS NOT NULL AND round IS NOT NULL),
totals AS (
  SELECT c.race_year, c.round, rr.driver_id, CAST(sum(points) AS BIGINT) AS total
  FROM (SELECT DISTINCT race_year, round FROM rr) c JOIN rr ON rr.race_year = c.race_year AND rr.round <= c.round
  GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY race_year, round ORDER BY total DESC, driver_id) AS k FROM totals)
SELECT a.race_year, a.round, a.driver_id AS leader_driver_id, a.total AS leader_points, b.total AS second_points,
       a.total - b.total AS margin
FROM (FROM placed WHERE k = 1) a LEFT JOIN (FROM placed WHERE k = 2) b USING (race_year, round)""")
RETIREMENT_CAUSES_SQL = _with(""", final AS (
  SELECT * FROM res_dd WHERE resultId IS NOT NULL AND raceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
  UNION ALL SELECT * FROM res_dd WHERE resultId IS NULL OR raceId IS NULL),
causes AS (
  SELECT statusId, min(nullif(lower(trim(status)), '')) AS cause FROM status_feed
  WHERE file_date = (SELECT max(file_date) FROM status_feed) GROUP BY statusId),
entered AS (
  SELECT y.race_year, f.constructorId AS constructor_id, c.cause, f.positionText = 'R' AS retired
  FROM final f JOIN (SELECT race_id, min(race_year) AS race_year FROM races GROUP BY race_id) y ON y.race_id = f.raceId
  LEFT JOIN causes c USING (statusId) WHERE y.race_year IS NOT NULL)
SELECT race_year, constructor_id, cause, CAST(count(*) AS BIGINT) AS retirements,
       (SELECT CAST(count(*) AS BIGINT) FROM entered e
        WHERE e.race_year = r.race_year AND e.constructor_id IS NOT DISTINCT FROM r.constructor_id) AS entries
FROM entered r WHERE retired GROUP BY race_year, constructor_id, cause""")
CONSTRUCTOR_CHAMPIONS_SQL = _with(
    "SELECT race_year, team, total_points, wins FROM constructor_standings WHERE rank = 1"
)
DROP_LOAD_SUMMARY_SQL = _with("""
SELECT 'circuits' AS table_name, file_date, CAST(count(*) AS BIGINT) AS row_count FROM circuit_feed
  WHERE file_date = (SELECT max(file_date) FROM circuit_feed) GROUP BY file_date
UNION ALL SELECT 'races', file_date, count(*) FROM race_feed WHERE file_date = (SELECT max(file_date) FROM race_feed)
  GROUP BY file_date
UNION ALL SELECT 'constructors', file_date, count(*) FROM constructor_feed
  WHERE file_date = (SELECT max(file_date) FROM constructor_feed) GROUP BY file_date
UNION ALL SELECT 'drivers', file_date, count(*) FROM driver_feed WHERE file_date = (SELECT max(file_date) FROM driver_feed)
  GROUP BY file_date
UNION ALL SELECT 'results', file_date, count(*) FROM results GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY file_date""")
_TABLE_COUNTS = """
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuit_feed
  WHERE file_date = (SELECT max(file_date) FROM circuit_feed)
UNION ALL SELECT 'races', count(*) FROM race_feed WHERE file_date = (SELECT max(file_date) FROM race_feed)
UNION ALL SELECT 'constructors', count(*) FROM constructor_feed
  WHERE file_date = (SELECT max(file_date) FROM constructor_feed)
UNION ALL SELECT 'drivers', count(*) FROM driver_feed WHERE file_date = (SELECT max(file_date) FROM driver_feed)
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'qualifying', count(*) FROM qualifying"""
INGEST_BATCH_SQL = _with(_TABLE_COUNTS)
REFRESH_WAREHOUSE_SQL = _with(
    _TABLE_COUNTS
    + """
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_race_results"""
)
REPLAY_LATEST_DROP_SQL = _with(
    """, latest AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuit_feed UNION ALL SELECT file_date FROM race_feed
    UNION ALL SELECT file_date FROM constructor_feed UNION ALL SELECT file_date FROM driver_feed
    UNION ALL SELECT file_date FROM result_feed UNION ALL SELECT file_date FROM pit_stop_feed
    UNION ALL SELECT file_date FROM lap_time_feed UNION ALL SELECT file_date FROM qualifying_feed)),
counts AS ("""
    + _TABLE_COUNTS
    + """
  UNION ALL SELECT 'race_results', count(*) FROM race_results
  UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
  UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
  UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_race_results),
again AS (
  SELECT 'results' AS t, count(*) AS n FROM res_drop
    WHERE (result_id IS NULL OR race_id IS NULL) AND file_date = (SELECT d FROM latest)
  UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops_drop
    WHERE (race_id IS NULL OR driver_id IS NULL OR stop IS NULL) AND file_date = (SELECT d FROM latest)
  UNION ALL SELECT 'lap_times', count(*) FROM lap_times_drop
    WHERE (race_id IS NULL OR driver_id IS NULL OR lap IS NULL) AND file_date = (SELECT d FROM latest)
  UNION ALL SELECT 'qualifying', count(*) FROM qualifying_drop
    WHERE (qualify_id IS NULL OR race_id IS NULL) AND file_date = (SELECT d FROM latest))
SELECT c.table_name, CAST(c.row_count + coalesce(a.n, 0) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS changed_rows
FROM counts c LEFT JOIN again a ON a.t = c.table_name"""
)
RACE_WINNERS_SQL = _with(
    "SELECT race_id, driver_id, race_year, race_name, race_date, driver_name, team FROM race_results WHERE position = 1"
)
SEASON_CHAMPIONS_SQL = _with(
    "SELECT race_year, driver_name, driver_nationality, team, total_points, wins FROM driver_standings WHERE rank = 1"
)
DRIVER_CAREER_SUMMARY_SQL = _with("""
SELECT rr.driver_id, n.driver_name, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins, CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
       CAST(sum(points) AS BIGINT) AS total_points, min(race_year) AS first_season, max(race_year) AS last_season
FROM race_results rr LEFT JOIN (SELECT driver_id, min(name) AS driver_name FROM drivers GROUP BY driver_id) n
  USING (driver_id)
GROUP BY rr.driver_id, n.driver_name""")
POINTS_PROGRESSION_SQL = _with("""
SELECT driver_id, race_id, race_year, race_date, points,
       CAST(sum(coalesce(points, 0)) OVER (PARTITION BY driver_id, race_year ORDER BY race_date NULLS FIRST,
            race_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_points
FROM race_results""")
GRID_VS_FINISH_SQL = _with("""
SELECT s.race_year, r.driver_id, CAST(count(*) AS BIGINT) AS classified, avg(r.grid - r.position) AS avg_gain
FROM results r JOIN (SELECT DISTINCT race_id, race_year FROM races) s USING (race_id)
WHERE r.grid > 0 AND r.position IS NOT NULL
GROUP BY s.race_year, r.driver_id""")
NAMESAKE_DRIVERS_SQL = _with("""
, pairs AS (SELECT DISTINCT name AS driver_name, driver_id FROM drivers WHERE name IS NOT NULL)
SELECT * FROM pairs WHERE driver_name IN (SELECT driver_name FROM pairs GROUP BY driver_name HAVING count(*) >= 2)""")
STANDINGS_REBUILD_DIFF_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS side, "
    "CAST(NULL AS INTEGER) AS race_year WHERE false"
)
STALE_SCORED_ROWS_SQL = _with("""
, rebuilt AS (
  SELECT r.driver_id, r.race_id, s.race_year, c.name AS team_name, d.name AS driver_name, r.position, r.points,
         CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM results r
  JOIN (SELECT DISTINCT driver_id, name FROM drivers) d USING (driver_id)
  JOIN (SELECT DISTINCT constructor_id, name FROM constructors) c USING (constructor_id)
  JOIN (SELECT DISTINCT race_id, race_year FROM races) s USING (race_id)
  WHERE r.position <= 10
),
differing AS (
  SELECT k.driver_id, k.race_id, k.position AS stored_position FROM calculated_race_results k
  WHERE NOT EXISTS (
    SELECT 1 FROM rebuilt b WHERE b.driver_id = k.driver_id AND b.race_id = k.race_id
      AND b.race_year IS NOT DISTINCT FROM k.race_year AND b.team_name IS NOT DISTINCT FROM k.team_name
      AND b.driver_name IS NOT DISTINCT FROM k.driver_name AND b.position IS NOT DISTINCT FROM k.position
      AND b.points IS NOT DISTINCT FROM k.points AND b.calculated_points IS NOT DISTINCT FROM k.calculated_points)
)
SELECT f.driver_id, f.race_id, f.stored_position, cur.current_position
FROM differing f LEFT JOIN (
  SELECT driver_id, race_id, min(position) AS current_position FROM results
  WHERE driver_id IS NOT NULL AND race_id IS NOT NULL GROUP BY ALL) cur USING (driver_id, race_id)""")
MID_SEASON_TRANSFERS_SQL = _with("""
SELECT s.race_year, r.driver_id, CAST(count(DISTINCT r.constructor_id) AS BIGINT) AS teams,
       CAST(count(*) AS BIGINT) AS races
FROM results r JOIN (SELECT DISTINCT race_id, race_year FROM races) s USING (race_id)
WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
GROUP BY s.race_year, r.driver_id HAVING count(DISTINCT r.constructor_id) >= 2""")
RESULT_CORRECTIONS_SQL = """
WITH keyed AS (SELECT * FROM result_feed WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
spans AS (
  SELECT resultId, raceId, min(file_date) AS first_drop, max(file_date) AS last_drop,
         CAST(count(DISTINCT file_date) AS BIGINT) AS drops
  FROM keyed GROUP BY resultId, raceId HAVING count(DISTINCT file_date) >= 2)
SELECT s.*,
  (SELECT min(k.position) FROM keyed k WHERE k.resultId = s.resultId AND k.raceId = s.raceId
     AND k.file_date = s.first_drop) AS position_before,
  (SELECT min(k.position) FROM keyed k WHERE k.resultId = s.resultId AND k.raceId = s.raceId
     AND k.file_date = s.last_drop) AS position_after
FROM spans s"""
CIRCUIT_RECORDS_SQL = _with("""
, laps AS (SELECT l.*, s.race_year, s.circuit_id FROM lap_times l JOIN seasons s USING (race_id)
           WHERE l.milliseconds IS NOT NULL)
SELECT circuit_id, race_id, driver_id, lap, race_year, milliseconds FROM laps
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY circuit_id)""")
FASTEST_PIT_STOPS_BY_SEASON_SQL = _with("""
, stops AS (SELECT p.*, s.race_year FROM pit_stops p JOIN (SELECT DISTINCT race_id, race_year FROM races) s
            USING (race_id) WHERE p.milliseconds IS NOT NULL)
SELECT race_year, race_id, driver_id, stop, milliseconds,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY milliseconds) AS INTEGER) AS stop_rank
FROM stops QUALIFY stop_rank <= 10""")
POLE_CONVERSION_SQL = _with("""
, poles AS (SELECT DISTINCT race_id, driver_id FROM qualifying WHERE position = 1),
wins AS (SELECT DISTINCT race_id, driver_id FROM results WHERE position = 1)
SELECT s.race_year, CAST(count(*) AS BIGINT) AS poles, CAST(count(w.race_id) AS BIGINT) AS converted
FROM poles p JOIN (SELECT DISTINCT race_id, race_year FROM races) s USING (race_id)
LEFT JOIN wins w ON w.race_id = p.race_id AND w.driver_id = p.driver_id
GROUP BY s.race_year""")
LAP_CONSISTENCY_SQL = _with("""
SELECT l.race_id, l.driver_id, CAST(count(*) AS BIGINT) AS laps, avg(l.milliseconds) AS mean_ms,
       stddev_samp(l.milliseconds) AS stddev_ms
FROM lap_times l
WHERE l.milliseconds IS NOT NULL AND l.lap <> 1 AND NOT EXISTS (
  SELECT 1 FROM pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap)
GROUP BY l.race_id, l.driver_id HAVING count(*) >= 2""")
GAP_TO_LEADER_SQL = _with("""
, elapsed AS (
  SELECT race_id, driver_id, lap, CAST(sum(milliseconds) OVER (PARTITION BY race_id, driver_id ORDER BY lap
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
  FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL)
SELECT race_id, driver_id, lap, elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM elapsed""")
LAP_POSITION_GAINS_SQL = _with("""
, laps AS (SELECT race_id, driver_id, lap, position FROM lap_times
           WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL),
gains AS (SELECT a.race_id, sum(greatest(b.position - a.position, 0)) AS g FROM laps a
          JOIN laps b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap = a.lap - 1 GROUP BY a.race_id)
SELECT r.race_id, CAST(coalesce(g.g, 0) AS BIGINT) AS places_gained
FROM (SELECT DISTINCT race_id FROM lap_times WHERE race_id IS NOT NULL) r LEFT JOIN gains g USING (race_id)""")
FASTEST_LAPS_SQL = _with("""
SELECT race_id, driver_id, lap, milliseconds, time FROM lap_times
WHERE race_id IS NOT NULL AND milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)""")
PIT_STOP_SUMMARY_SQL = _with("""
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms, avg(milliseconds) AS avg_ms
FROM pit_stops GROUP BY race_id, driver_id""")


def _session_ms_sql(col: str) -> str:
    pat = "'^([0-9]+):([0-5][0-9])\\.([0-9]{3})$'"
    return (
        f"CASE WHEN regexp_matches({col}, {pat}) THEN "
        f"TRY_CAST(regexp_extract({col}, {pat}, 1) AS BIGINT) * 60000 + "
        f"CAST(regexp_extract({col}, {pat}, 2) AS BIGINT) * 1000 + CAST(regexp_extract({col}, {pat}, 3) AS BIGINT) END"
    )


QUALIFYING_BEST_LAP_SQL = _with(f"""
SELECT qualify_id, race_id, driver_id, position,
       least({_session_ms_sql("q1")}, {_session_ms_sql("q2")}, {_session_ms_sql("q3")}) AS best_ms
FROM qualifying""")
LAP_POSITION_CHANGES_SQL = _with("""
, laps AS (SELECT * FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL),
span AS (SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap FROM laps GROUP BY ALL)
SELECT s.race_id, s.driver_id, s.first_lap, s.last_lap, a.position AS start_position, b.position AS end_position,
       CAST(a.position - b.position AS INTEGER) AS gained
FROM span s
JOIN laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.first_lap
JOIN laps b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.last_lap""")
