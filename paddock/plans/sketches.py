"""Stored quantile sketches of lap times, which merge into percentiles of any range of seasons.

One sketch of each circuit and season is kept in the presentation layer. A question about many seasons
merges these few small rows and never reads the laps, the largest table, again. Sketches cannot
forget a corrected lap, so a refresh builds whole seasons again: those whose laps a load
rewrote since the last refresh, and those whose calendar changed. The loads' notes of rewritten
buckets tell which, and only the buckets of these seasons are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import race_bucket
from paddock.operators.tables import list_files, read_lines, read_table, table_exists, write_lines
from paddock.operators.upsert import TableLayout, partition_filter, replace_partitions
from paddock.plans.warehouse import Warehouse

SKETCH_SIZE = 800  # ranks are off by about half a percent of the laps
SKETCHES_DDL = "race_year INT, circuit_id BIGINT, laps BIGINT, sketch BINARY"


def sketch_laps(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """One sketch of lap times for each season and circuit; laps without a time or a known race do not count."""
    places = races.select("race_id", "race_year", "circuit_id").distinct()
    timed = lap_times.select("race_id", "milliseconds").where("milliseconds IS NOT NULL").join(places, "race_id")
    return timed.groupBy("race_year", "circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), F.kll_sketch_agg_bigint("milliseconds", SKETCH_SIZE).alias("sketch")
    )


def refresh_lap_sketches(spark: SparkSession, wh: Warehouse) -> list:
    """Bring the stored sketches up to date with the warehouse; the seasons that were built again."""
    ledger = f"{wh.root.rstrip('/')}/_ledger/lap_sketches"
    states = list_files(spark, ledger)
    known = set(read_lines(spark, f"{ledger}/{states[-1]}")) if states else set()
    changes = wh.rewrites(spark, "lap_times")
    changed = {bucket for note in changes if note not in known for bucket in wh.read_note(spark, "lap_times", note)}
    races = wh.processed(spark, "races").select("race_id", "race_year", "circuit_id").distinct()
    seasons = races.groupBy("race_year").agg(
        F.sum(F.xxhash64("race_id", "circuit_id").cast("decimal(20,0)")).alias("digest"),
        F.collect_set(race_bucket("race_id", wh.races_per_bucket)).alias("buckets"),
    )
    calendar = {f"{r.race_year} {r.digest}": r for r in seasons.collect()}  # one row for each year of racing
    stale = [r for state, r in calendar.items() if state not in known or changed.intersection(r.buckets)]
    gone = {line.split(" ")[0] for line in known if " " in line} - {line.split(" ")[0] for line in calendar}
    years = [r.race_year for r in stale] + [None if y == "None" else int(y) for y in gone]
    if years and table_exists(spark, wh.path("processed", "lap_times")):
        layout = wh.layout("lap_times")
        read = partition_filter(layout.partition_col, list({b for r in stale for b in r.buckets}))
        laps = layout.read_with_partition(spark).where(read)
        sketches = sketch_laps(laps, races.where(partition_filter("race_year", years)))
        replace_partitions(spark, _layout(wh), sketches, years, wh.staging)
    write_lines(spark, f"{ledger}/{len(states):09d}", [*changes, *calendar])
    return years


def _layout(wh: Warehouse) -> TableLayout:
    return TableLayout(wh.path("presentation", "lap_time_sketches"), SKETCHES_DDL, "race_year")


def stored_sketches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(race_year, circuit_id, laps, sketch); empty until the first refresh that found laps."""
    layout = _layout(wh)
    return read_table(spark, layout.path, layout.schema) if layout.exists(spark) else spark.createDataFrame([], layout.schema)


def circuit_percentiles(sketches: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Approximate median and 90th percentile lap time of each circuit over a range of seasons, and the exact lap count."""
    if first is not None:
        sketches = sketches.where(F.col("race_year") >= first)
    if last is not None:
        sketches = sketches.where(F.col("race_year") <= last)
    merged = sketches.groupBy("circuit_id").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.sum("laps").alias("laps"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.select(
        "circuit_id", "first_season", "last_season", "laps", quantile(0.5).alias("p50_ms"), quantile(0.9).alias("p90_ms")
    )
