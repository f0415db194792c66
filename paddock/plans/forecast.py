"""Title chances of an unfinished season.

Each race left is taken to go like one of the races so far. Many such endings are played out, each
a number of its own, and counted. The draws are hashes, so a forecast repeated over the same results is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import RoundCopy

ENDINGS = 16_000  # a chance is off by 0.004 at most in two of three forecasts
TASKS = 400  # among which the endings are dealt: few enough endings in each for their totals to fit into memory


def title_forecast(results: DataFrame, races: DataFrame, season: int = 2021, endings: int = ENDINGS) -> DataFrame:
    """Every driver's points and chances of the title and of a top-three place.

    A title shared by drivers with equal points counts in equal parts. A driver who was not in
    the repeated race scores nothing there.
    """
    spark = results.sparkSession
    years = races.dropna(subset=["race_id"]).groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    calendar = years.where(F.col("race_year") == season).select("race_id")
    entries = results.join(calendar, "race_id").groupBy("race_id", "driver_id")
    scores = RoundCopy().write(entries.agg(F.coalesce(F.max("points"), F.lit(0)).cast("bigint").alias("points")))
    order = Window.orderBy("race_id")  # the races of one season
    played = scores.select("race_id").distinct().withColumn("number", F.row_number().over(order) - 1)
    n = played.count()
    left = calendar.count() - n
    now = scores.dropna(subset=["driver_id"]).groupBy("driver_id").agg(F.sum("points").alias("points_now"))

    # Whoever ends below the worst ending of today's third driver has three drivers ahead.
    worst = left * min(0, scores.agg(F.min("points")).first()[0] or 0)
    leaders = now.orderBy(F.desc("points_now")).limit(3).collect()
    in_reach = F.col("total") >= leaders[2]["points_now"] + worst if len(leaders) == 3 else F.lit(True)

    # All rows of an ending are made and counted in one task, so only the numbers of the endings are shuffled. The
    # points so far count as one more race, number -1, that every ending holds once.
    scored = scores.where("points <> 0 AND driver_id IS NOT NULL").join(played, "race_id").select("number", "driver_id", "points")
    scored = scored.union(now.select(F.lit(-1).alias("number"), "driver_id", F.col("points_now").alias("points")))
    slots = F.explode(F.sequence(F.lit(0), F.lit(left))).alias("slot")
    repeats = spark.range(endings).withColumnRenamed("id", "ending").repartition(TASKS, "ending").select("ending", slots)
    drawn = F.when(F.col("slot") == 0, -1).otherwise(F.pmod(F.xxhash64("ending", F.col("slot")), F.lit(max(n, 1))))
    repeats = repeats.select("ending", drawn.alias("number"))
    won = repeats.join(F.broadcast(scored), "number")
    totals = won.groupBy("ending", "driver_id").agg(F.sum("points").alias("total")).where(in_reach)

    table = Window.partitionBy("ending")
    placed = totals.withColumn("place", F.rank().over(table.orderBy(F.desc("total")))).where("place <= 3")
    placed = placed.withColumn("first", F.count_if(F.col("place") == 1).over(table))
    chances = placed.groupBy("driver_id").agg(
        (F.sum(F.when(F.col("place") == 1, 1 / F.col("first")).otherwise(0.0)) / endings).alias("title_chance"),
        (F.count("*") / endings).alias("top_three_chance"),
    )
    return now.join(chances, "driver_id", "left").select(
        "driver_id",
        "points_now",
        F.lit(left).cast("bigint").alias("races_left"),
        F.coalesce("title_chance", F.lit(0.0)).alias("title_chance"),
        F.coalesce("top_three_chance", F.lit(0.0)).alias("top_three_chance"),
    )
