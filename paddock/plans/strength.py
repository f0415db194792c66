"""Drivers' own strength, told apart from that of their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.expressions import position_score
from paddock.operators.effects import two_way_effects


def driver_strength(results: DataFrame, races: DataFrame) -> DataFrame:
    """The score that each driver, and each team in each season, would expect with an average partner.

    A result scores 11 - position in the top ten, else 0. Its score is explained by the driver and by the
    team's car of that season (see ``two_way_effects``). Drivers who shared teams are compared through
    their teammates, so winning in the best car counts for less than winning in a poor one.
    """
    seasons = races.groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    score = F.when(F.col("position").between(1, 10), position_score("position")).otherwise(0)
    rows = (
        results.join(seasons, "race_id")
        .select("driver_id", "constructor_id", "race_year", score.alias("score"))
        .dropna(subset=["driver_id", "constructor_id", "race_year"])
    )
    mean = rows.agg(F.avg("score")).first()[0] or 0.0
    centred = rows.withColumn("above", F.col("score") - F.lit(mean))
    drivers, teams = two_way_effects(centred, ["driver_id"], ["constructor_id", "race_year"], "above")
    expected = (F.col("effect") + F.lit(mean)).alias("expected_score")
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("race_year"), "results", expected
    ).union(teams.select(F.lit("team"), "constructor_id", "race_year", "results", expected))
