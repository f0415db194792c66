"""Season totals that stay current while results files arrive, in whatever order.

The newest row of every race and driver is stored, and the totals of the seasons that a batch
touches are counted again from these rows. Of two rows the newer one wins whichever came first,
so files may be late, split over batches in any way, or delivered twice, and a batch that is
repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import RESULTS
from paddock.functions.expressions import race_bucket, whole_number
from paddock.operators.tables import new_scratch_path, overwrite_partitions, remove_scratch_path, table_exists
from paddock.operators.upsert import partition_filter
from paddock.streaming.incremental import landing_stream

ROWS_DDL = "race_id BIGINT, driver_id BIGINT, version STRUCT<age: INT, unknown: BOOLEAN, result_id: BIGINT, "
ROWS_DDL += "unplaced: BOOLEAN, position: INT, unscored: BOOLEAN, minus_points: INT>"
TOTALS_DDL = "race_year INT, driver_id BIGINT, races BIGINT, wins BIGINT, total_points BIGINT"


def newest_rows(rows: DataFrame) -> DataFrame:
    """(race_id, driver_id, version): one row of each race and driver.

    The latest drop's counts; of several there the one with the lowest result id, then the best position, then
    the most points, unknown values last.
    """
    points = whole_number("points")
    version = F.struct(
        (-F.regexp_replace("file_date", "-", "").cast("int")).alias("age"),
        F.col("resultId").isNull().alias("unknown"),
        F.col("resultId").alias("result_id"),
        F.col("position").isNull().alias("unplaced"),
        "position",
        points.isNull().alias("unscored"),
        (-points).alias("minus_points"),
    )
    known = rows.dropna(subset=["raceId", "driverId"])
    return _newest(known.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), version.alias("version")))


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("race_id", "driver_id").agg(F.min("version").alias("version"))


class LiveTotals:
    """The stored totals under one folder, and how a batch of results rows changes them.

    ``races`` is the processed calendar; results of races without a season wait in store until it has one.
    """

    def __init__(self, folder: str, races: DataFrame, races_per_bucket: int = 128):
        self.rows, self.totals, self.scratch = (f"{folder.rstrip('/')}/{n}" for n in ("newest_results", "season_totals", "_staging"))
        self.races, self.races_per_bucket = races, races_per_bucket

    def read(self, spark: SparkSession) -> DataFrame:
        if not table_exists(spark, self.totals):
            return spark.createDataFrame([], TOTALS_DDL)
        return spark.read.schema(TOTALS_DDL).parquet(self.totals).select("race_year", "driver_id", "races", "wins", "total_points")

    def _stored_rows(self, spark: SparkSession) -> DataFrame:
        schema = f"{ROWS_DDL}, _bucket BIGINT"
        return spark.read.schema(schema).parquet(self.rows) if table_exists(spark, self.rows) else spark.createDataFrame([], schema)

    def apply(self, batch: DataFrame, batch_id: int = 0) -> None:
        """Take in a batch (the results feed's columns and file_date): its race buckets, then its seasons."""
        spark = batch.sparkSession
        staged = [new_scratch_path(spark, self.scratch) for _ in range(3)]
        try:
            newest_rows(batch).withColumn("_bucket", race_bucket("race_id", self.races_per_bucket)).write.parquet(staged[0])
            arrived = spark.read.parquet(staged[0])
            buckets = [r[0] for r in arrived.select("_bucket").distinct().collect()]  # a bucket holds many races
            if not buckets:
                return
            stored = self._stored_rows(spark).where(partition_filter("_bucket", buckets))
            merged = _newest(stored.drop("_bucket").union(arrived.drop("_bucket")))
            merged.withColumn("_bucket", race_bucket("race_id", self.races_per_bucket)).write.parquet(staged[1])
            overwrite_partitions(spark.read.parquet(staged[1]), self.rows, "_bucket")

            seasons = self.races.groupBy("race_id").agg(F.min("race_year").alias("race_year")).where("race_year IS NOT NULL")
            touched = seasons.join(arrived.select("race_id").distinct(), "race_id", "left_semi").select("race_year").distinct()
            calendar = seasons.join(touched, "race_year", "left_semi")
            low, high = calendar.agg(F.min("race_id"), F.max("race_id")).first()
            if low is None:
                return
            rows = self._stored_rows(spark).where(F.col("_bucket").between(low // self.races_per_bucket, high // self.races_per_bucket))
            totals = rows.join(calendar, "race_id").groupBy("race_year", "driver_id").agg(
                F.count("*").alias("races"),
                F.count_if(F.col("version.position") == 1).alias("wins"),
                F.coalesce(-F.sum("version.minus_points"), F.lit(0)).alias("total_points"),
            )
            totals.write.parquet(staged[2])
            overwrite_partitions(spark.read.parquet(staged[2]), self.totals, "race_year")
        finally:
            for path in staged:
                remove_scratch_path(spark, path)


def update_live_totals(spark: SparkSession, landing_root: str, totals: LiveTotals, checkpoint: str) -> None:
    """Bring the totals up to date with every results file that arrived since the last run, then stop."""
    query = (
        landing_stream(spark, RESULTS, landing_root)
        .writeStream.foreachBatch(totals.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Reference SQL, in DuckDB over the feed tables.
LIVE_SEASON_TOTALS_SQL = """
WITH y AS (SELECT raceId, min(year) AS race_year FROM race_feed
           WHERE file_date = (SELECT max(file_date) FROM race_feed) GROUP BY raceId),
r AS (SELECT *, CASE WHEN points = floor(points) THEN TRY_CAST(points AS INTEGER) END AS whole FROM result_feed),
n AS (SELECT * FROM r WHERE raceId IS NOT NULL AND driverId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY raceId, driverId
        ORDER BY file_date DESC, resultId NULLS LAST, position NULLS LAST, whole DESC NULLS LAST) = 1)
SELECT race_year, driverId AS driver_id, count(*) AS races, count(*) FILTER (position = 1) AS wins,
       CAST(coalesce(sum(whole), 0) AS BIGINT) AS total_points
FROM n JOIN y USING (raceId) WHERE race_year IS NOT NULL GROUP BY ALL"""
