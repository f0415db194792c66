"""Checks of the feeds before loading: a per-drop quality report and a results quarantine.

Both run over all drops in one pass. References are looked up in the snapshot feeds of
the row's own drop by joining on (file_date, id) against distinct id lists, which are
small (one row per id per drop) and left for the planner to broadcast or shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.feeds import ALL_FEEDS, CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from paddock.operators.conform import all_not_null, any_null

# Which feed each reference column is checked against; a feed never checks its own kind.
REFERENCES = {
    "raceId": RACES,
    "driverId": DRIVERS,
    "constructorId": CONSTRUCTORS,
    "circuitId": CIRCUITS,
}


def _ids(feed: DataFrame, column: str, flag: str) -> DataFrame:
    return feed.where(F.col(column).isNotNull()).select("file_date", column).distinct().withColumn(flag, F.lit(True))


def _fractional(points: Column) -> Column:
    return points.isNotNull() & (points != F.floor(points))


def feed_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, drop): rows, exact repeats, NULL keys, repeated keys, unknown refs, half points.

    ``feeds`` maps feed names (e.g. "result_feed") to their rows with ``file_date``. Each
    feed is read once: its distinct rows are counted with their multiplicity (a partially
    aggregated groupBy, so heavy repeats collapse map-side), and every figure is derived
    from that smaller table.
    """
    reports = []
    for spec in ALL_FEEDS:
        df = feeds[spec.feed]
        keys = list(spec.key)
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        checked = distinct
        unknown = F.lit(False)
        for col, target in REFERENCES.items():
            if col in df.columns and target is not spec:
                flag = f"_known_{col}"
                checked = checked.join(_ids(feeds[target.feed], col, flag), ["file_date", col], "left")
                unknown = unknown | (F.col(col).isNotNull() & F.col(flag).isNull())
        full_key = all_not_null(keys)
        fractional = _fractional(F.col("points")) if spec is RESULTS else F.lit(False)

        def rows_where(cond):
            return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

        stats = checked.groupBy("file_date").agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            rows_where(any_null(keys)).alias("null_keys"),
            rows_where(full_key).alias("_full_key_rows"),
            rows_where(unknown).alias("unknown_refs"),
            rows_where(fractional).alias("fractional_points"),
        )
        distinct_keys = (
            distinct.where(full_key).select("file_date", *keys).distinct().groupBy("file_date").agg(
                F.count(F.lit(1)).alias("_distinct_keys")
            )
        )
        report = stats.join(distinct_keys, "file_date", "left").select(
            F.lit(spec.feed).alias("feed"),
            "file_date",
            "row_count",
            (F.col("row_count") - F.col("_distinct_rows")).alias("exact_repeats"),
            "null_keys",
            (F.col("_full_key_rows") - F.coalesce(F.col("_distinct_keys"), F.lit(0))).alias("repeated_keys"),
            "unknown_refs",
            "fractional_points",
        )
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def quarantine_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Results rows failing a check, repeats included, with the first failing check as ``reason``.

    Checks in order: NULL key (resultId, raceId or driverId), unknown race, the race's
    circuit unknown, unknown driver, unknown constructor, fractional points.
    """
    circuit_ids = _ids(circuits, "circuitId", "_circuit_ok")
    race_ok = (
        races.where(F.col("raceId").isNotNull())
        .join(circuit_ids, ["file_date", "circuitId"], "left")
        .groupBy("file_date", "raceId")
        .agg(F.max(F.coalesce(F.col("_circuit_ok"), F.lit(False))).alias("_circuit_ok"))
        .withColumn("_race_ok", F.lit(True))
    )
    checked = (
        results.join(race_ok, ["file_date", "raceId"], "left")
        .join(_ids(drivers, "driverId", "_driver_ok"), ["file_date", "driverId"], "left")
        .join(_ids(constructors, "constructorId", "_constructor_ok"), ["file_date", "constructorId"], "left")
    )
    reason = (
        F.when(any_null(["resultId", "raceId", "driverId"]), "null_key")
        .when(F.col("_race_ok").isNull(), "unknown_race")
        .when(~F.col("_circuit_ok"), "unknown_circuit")
        .when(F.col("_driver_ok").isNull(), "unknown_driver")
        .when(F.col("_constructor_ok").isNull(), "unknown_constructor")
        .when(_fractional(F.col("points")), "fractional_points")
    )
    columns = RESULTS.columns + ["file_date"]
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns, "reason")


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _quality_sql_for(spec) -> str:
    keys = list(spec.key)
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    refs = [
        f"({col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target.feed} x "
        f"WHERE x.file_date = t.file_date AND x.{col} = t.{col}))"
        for col, target in REFERENCES.items()
        if col in spec.columns and target is not spec
    ]
    unknown = " OR ".join(refs) if refs else "false"
    frac = "points IS NOT NULL AND points <> floor(points)" if spec is RESULTS else "false"
    return f"""
SELECT '{spec.feed}' AS feed, b.file_date, b.row_count, b.row_count - dr.n AS exact_repeats, b.null_keys,
       b.full_rows - coalesce(dk.n, 0) AS repeated_keys, b.unknown_refs, b.fractional_points
FROM (
  SELECT file_date, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_keys,
         CAST(count(*) FILTER (WHERE NOT ({null_key})) AS BIGINT) AS full_rows, CAST(count(*) FILTER (WHERE _unknown) AS BIGINT) AS unknown_refs,
         CAST(count(*) FILTER (WHERE {frac}) AS BIGINT) AS fractional_points
  FROM (SELECT t.*, {unknown} AS _unknown FROM {spec.feed} t) GROUP BY file_date) b
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {spec.feed}) GROUP BY file_date) dr USING (file_date)
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT file_date, {", ".join(keys)} FROM {spec.feed}
           WHERE NOT ({null_key})) GROUP BY file_date) dk USING (file_date)"""


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql_for(s) for s in ALL_FEEDS)

QUARANTINE_UNMATCHED_RESULTS_SQL = """
SELECT * FROM (
  SELECT r.*, CASE
    WHEN r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL THEN 'null_key'
    WHEN NOT EXISTS (SELECT 1 FROM race_feed x WHERE x.file_date = r.file_date AND x.raceId = r.raceId)
      THEN 'unknown_race'
    WHEN NOT EXISTS (SELECT 1 FROM race_feed x JOIN circuit_feed c ON c.file_date = x.file_date
                     AND c.circuitId = x.circuitId WHERE x.file_date = r.file_date AND x.raceId = r.raceId)
      THEN 'unknown_circuit'
    WHEN NOT EXISTS (SELECT 1 FROM driver_feed x WHERE x.file_date = r.file_date AND x.driverId = r.driverId)
      THEN 'unknown_driver'
    WHEN NOT EXISTS (SELECT 1 FROM constructor_feed x WHERE x.file_date = r.file_date
                     AND x.constructorId = r.constructorId)
      THEN 'unknown_constructor'
    WHEN r.points <> floor(r.points) THEN 'fractional_points'
  END AS reason
  FROM result_feed r
) WHERE reason IS NOT NULL"""
