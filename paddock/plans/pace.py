"""Race pace and form: stints between pit stops, laps on which the whole field was slow, scoring streaks.

The laps of a driver or of the field in one race are few, so windows and arrays over them stay
small. A driver's career grows with the data and is cut into slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import running_sum_within
from paddock.plans.analytics import _with


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How a driver's lap times change within each stint: laps, mean and the time lost per lap.

    A stint begins after each lap with a stop, several stops on one lap counting once. The first lap,
    laps with a stop and untimed laps say nothing about the pace and are left out, and so are stints of
    fewer than two other laps. Races without any recorded stop are from seasons that recorded none.
    """
    key = ["race_id", "driver_id"]
    laps = lap_times.dropna(subset=[*key, "lap"]).select(*key, "lap", "milliseconds")
    stops = pit_stops.dropna(subset=[*key, "lap"]).groupBy(*key).agg(F.collect_set("lap").alias("stops"))
    known = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi").join(stops, key, "left")
    before = F.size(F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda stop: stop < F.col("lap")))
    timed = known.where("lap <> 1 AND milliseconds IS NOT NULL AND NOT coalesce(array_contains(stops, lap), false)")
    return (
        timed.groupBy(*key, (before + 1).alias("stint"))
        .agg(
            F.count("*").alias("laps"),
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.avg("milliseconds").alias("mean_ms"),
            F.regr_slope("milliseconds", "lap").alias("slope_ms"),
        )
        .where("laps > 1")
    )


def neutralised_laps(lap_times: DataFrame, slowdown: float = 1.2) -> DataFrame:
    """Every lap of every race with the field's median time, marked when the whole field was slow.

    A lap is neutralised if its median is at least ``slowdown`` times the median lap of the race and three
    drivers or more have a time. One slow driver does not move a median. Unbroken runs of such
    laps are the race's phases, numbered from 1.
    """
    columns = ["race_id", "driver_id", "lap", "milliseconds"]
    timed = lap_times.select(*columns).dropna().repartition("race_id")  # the only shuffle: all that follows stays within a race
    laps = timed.groupBy("race_id", "lap").agg(
        F.size(F.collect_set("driver_id")).cast("bigint").alias("drivers"), F.median("milliseconds").alias("median_ms")
    )
    usual = F.median("median_ms").over(Window.partitionBy("race_id"))
    laps = laps.withColumn("pace_ratio", F.try_divide("median_ms", usual))
    slow = F.coalesce((F.col("pace_ratio") >= slowdown) & (F.col("drivers") >= 3), F.lit(False))
    laps = laps.withColumn("neutralised", slow)
    order = Window.partitionBy("race_id", "neutralised").orderBy("lap")
    begins = F.when(F.coalesce(F.lag("lap").over(order) == F.col("lap") - 1, F.lit(False)), 0).otherwise(1)
    laps = laps.withColumn("begins", begins)
    phase = F.when(F.col("neutralised"), F.sum("begins").over(order)).cast("int")
    return laps.select("race_id", "lap", "drivers", "median_ms", "pace_ratio", "neutralised", phase.alias("phase"))


def scoring_streaks(results: DataFrame, races: DataFrame, slices: int | None = None) -> DataFrame:
    """Each driver's longest run of consecutive top-ten finishes over the whole career, the earliest of equal ones.

    A retirement breaks a run; a missed race, a new season or a new team does not. Runs are found by the number of
    entries without a score before them, a running sum over the sliced careers.
    """
    calendar = races.groupBy("race_id").agg(F.min("race_year").alias("race_year"), F.min("round").alias("round"))
    scores = F.max(F.coalesce(F.col("position").between(1, 10), F.lit(False)))
    entries = (
        results.dropna(subset=["driver_id"])
        .join(calendar.dropna(subset=["race_year", "round"]), "race_id")
        .groupBy("driver_id", "race_year", "round", "race_id")
        .agg(scores.alias("scores"))
    )
    order = ["race_year", "round", "race_id"]
    misses = F.when(F.col("scores"), 0).otherwise(1)
    entries = running_sum_within(entries, ["driver_id"], [F.col(c).asc() for c in order], misses, "misses", slices)
    scored = F.when(F.col("scores"), F.struct(*order))
    runs = entries.groupBy("driver_id", "misses").agg(
        F.count("*").alias("entries"), F.count(scored).alias("streak"), F.min(scored).alias("first"), F.max(scored).alias("last")
    )
    best = F.min(F.when(F.col("streak") > 0, F.struct((-F.col("streak")).alias("minus"), "first", "last"))).alias("best")
    return (
        runs.groupBy("driver_id")
        .agg(F.sum("entries").alias("entries"), best)
        .where("best IS NOT NULL")
        .select(
            "driver_id",
            "entries",
            (-F.col("best.minus")).alias("streak"),
            F.col("best.first.race_id").alias("first_race_id"),
            F.col("best.last.race_id").alias("last_race_id"),
        )
    )


# Reference SQL, in DuckDB over the feed tables.
STINT_PACE_SQL = _with("""
, l AS (SELECT * FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL),
p AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops
      WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL),
placed AS (
  SELECT race_id, driver_id, lap, milliseconds,
         1 + (SELECT count(*) FROM p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS stint
  FROM l WHERE race_id IN (SELECT race_id FROM p) AND lap <> 1 AND milliseconds IS NOT NULL
    AND NOT EXISTS (FROM p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap))
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, count(*) AS laps, min(lap) AS first_lap, max(lap) AS last_lap,
       avg(milliseconds) AS mean_ms, regr_slope(milliseconds, lap) AS slope_ms
FROM placed GROUP BY ALL HAVING count(*) > 1""")

NEUTRALISED_LAPS_SQL = _with("""
, m AS (SELECT race_id, lap, count(DISTINCT driver_id) AS drivers, median(milliseconds) AS median_ms FROM lap_times
        WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL GROUP BY ALL),
r AS (SELECT *, median_ms / median(median_ms) OVER (PARTITION BY race_id) AS pace_ratio FROM m),
n AS (SELECT *, pace_ratio >= 1.2 AND drivers >= 3 AS neutralised FROM r),
b AS (SELECT race_id, lap, CAST(row_number() OVER (PARTITION BY race_id ORDER BY lap) AS INTEGER) AS phase FROM n a
      WHERE neutralised AND NOT EXISTS (FROM n z WHERE z.race_id = a.race_id AND z.lap = a.lap - 1 AND z.neutralised))
SELECT n.*, CASE WHEN neutralised THEN
         (SELECT max(phase) FROM b WHERE b.race_id = n.race_id AND b.lap <= n.lap) END AS phase
FROM n""")

SCORING_STREAKS_SQL = _with("""
, cal AS (SELECT race_id, min(race_year) AS y, min(round) AS round FROM races GROUP BY race_id),
e AS (SELECT driver_id, y, round, race_id, bool_or(coalesce(position BETWEEN 1 AND 10, false)) AS scores
      FROM results JOIN cal USING (race_id) WHERE driver_id IS NOT NULL AND y IS NOT NULL AND round IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS n, row_number() OVER (PARTITION BY driver_id, scores ORDER BY y, round, race_id) AS k,
             count(*) OVER (PARTITION BY driver_id) AS entries
      FROM e WINDOW w AS (PARTITION BY driver_id ORDER BY y, round, race_id)),
s AS (SELECT driver_id, entries, count(*) AS streak, min(n) AS start, arg_min(race_id, n) AS first_race_id,
             arg_max(race_id, n) AS last_race_id
      FROM o WHERE scores GROUP BY driver_id, entries, n - k)
SELECT driver_id, entries, streak, first_race_id, last_race_id FROM s
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY streak DESC, start) = 1""")
