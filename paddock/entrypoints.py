"""One function per named job or report, each taking (spark, feeds_dir) and returning a DataFrame.

``feeds_dir`` is a folder holding the eight feed tables (``<feed>.parquet``, each row
tagged with the ``file_date`` of the drop that delivered it). Jobs that read the final
warehouse share one warehouse per session and input folder, kept under the session's
shared folder (``spark.checkpoint.dir``): the first such call applies every drop in date
order, later calls find every (drop, step) in the ledger and only read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import ALL_FEEDS, BY_TABLE, PRESENTATION_DDL, RESULTS
from paddock.functions.expressions import load_time_literal
from paddock.operators.tables import overwrite_partitions, read_table, reset_layer, table_exists
from paddock.operators.upsert import overwrite_groups
from paddock.plans import analytics, audits, forecast, history, names, pace, published, quality, reports, sketches, strength, withdrawal
from paddock.plans.ingest import dedupe_results as _dedupe_results
from paddock.plans.marts import constructor_standings as _constructor_standings
from paddock.plans.marts import driver_standings as _driver_standings
from paddock.plans.marts import MART_TABLES, score_top_ten
from paddock.plans.refresh import applied_drops, changed_rows, latest_drop, warehouse_counts
from paddock.plans.refresh import refresh_warehouse as _refresh_warehouse
from paddock.plans.refresh import reload_drop as _reload_drop
from paddock.plans.warehouse import Warehouse, lasting_warehouse, races_per_partition_for, results_by_race, warehouse_for
from paddock.sources.drops import FeedTables

_READY: set[Warehouse | tuple[Warehouse, str]] = set()  # brought up to date in this process

AUDIT_COLUMNS = ("data_source", "file_date", "ingestion_date", "created_date", "updated_date")


def warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The session's warehouse for ``feeds_dir``, with every drop applied."""
    wh = lasting_warehouse(spark, feeds_dir)
    if wh not in _READY:
        _refresh_warehouse(spark, wh, FeedTables(spark, feeds_dir))
        _READY.add(wh)
    return wh


def _feed(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    spec = next(s for s in ALL_FEEDS if s.feed == feed)
    return FeedTables(spark, feeds_dir).feed(spec)


def _scored(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse(spark, feeds_dir).presentation(spark, "calculated_race_results")


def _processed(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    """A processed table after every drop. Unless the whole warehouse is there already, only its own feed is loaded."""
    wh, source = lasting_warehouse(spark, feeds_dir), FeedTables(spark, feeds_dir)
    if wh not in _READY and not set(source.drops()) <= set(applied_drops(spark, wh)):
        wh = lasting_warehouse(spark, feeds_dir, tag="-loads")
        if (wh, table) not in _READY:
            _refresh_warehouse(spark, wh, source, steps=(f"ingest_{table}",))
            _READY.add((wh, table))
    return wh.processed(spark, table)


def _presentation(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    return warehouse(spark, feeds_dir).presentation(spark, table)


# ---------------------------------------------------------------- loads


def ingest_circuits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed circuits after every drop: the latest drop's rows, renamed and stamped."""
    return _processed(spark, feeds_dir, "circuits")


def ingest_races(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed races (laid out by season) with the UTC start timestamp."""
    return _processed(spark, feeds_dir, "races")


def ingest_constructors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed constructors: the latest drop's teams."""
    return _processed(spark, feeds_dir, "constructors")


def ingest_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed drivers with the nested name flattened to 'forename surname'."""
    return _processed(spark, feeds_dir, "drivers")


def ingest_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed results after upserting every deduplicated drop by (result_id, race_id)."""
    return _processed(spark, feeds_dir, "results")


def ingest_pit_stops(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed pit stops after upserting every drop by (race_id, driver_id, stop)."""
    return _processed(spark, feeds_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed lap times after upserting every drop by (race_id, driver_id, lap)."""
    return _processed(spark, feeds_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed qualifying after upserting every drop by (qualify_id, race_id)."""
    return _processed(spark, feeds_dir, "qualifying")


def ingest_batch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row count of each processed table once every drop's eight feeds are loaded."""
    wh = warehouse(spark, feeds_dir)
    return warehouse_counts(spark, wh).where(F.col("table_name").isin([s.table for s in ALL_FEEDS]))


def dedupe_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One results row per (drop, race, driver), the lowest result id winning."""
    return _dedupe_results(_feed(spark, feeds_dir, "result_feed"))


def overwrite_partitions_by_race(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each drop's results written into a table partitioned by race, replacing only its races.

    Drops are written in date order with a dynamic partition overwrite, so each race keeps
    the rows of the latest drop that held it. In large archives neighbouring races share a
    partition, as a folder for each would take longer to write than the rows in it.
    """
    source = FeedTables(spark, feeds_dir)
    feed = source.feed(RESULTS)
    wh = warehouse_for(spark, feeds_dir, races_per_partition_for(feed), "-by-race")
    layout = results_by_race(wh, RESULTS.schema + ", file_date STRING")
    for file_date in source.drops():
        if source.has(RESULTS, file_date):
            overwrite_groups(spark, feed.where(F.col("file_date") == F.lit(file_date)), layout, "raceId")
    return layout.read(spark)


# ---------------------------------------------------------------- marts


def race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Presentation race results, one row per (race_id, driver_id)."""
    return _presentation(spark, feeds_dir, "race_results")


def driver_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season standings per driver and team, as incrementally refreshed."""
    return _presentation(spark, feeds_dir, "driver_standings")


def constructor_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season standings per team name, as incrementally refreshed."""
    return _presentation(spark, feeds_dir, "constructor_standings")


def calculated_race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scored top-ten finishes as merged drop by drop (stale rows of corrections kept)."""
    return _scored(spark, feeds_dir)


def affected_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """(drop, season) pairs: the seasons whose race results each drop wrote.

    Read from the standings history, which each drop's standings refresh writes for
    exactly the seasons that drop wrote race results in.
    """
    hist = _presentation(spark, feeds_dir, "standings_history")
    return hist.select("file_date", "race_year").distinct()


def standings_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Driver standings of each season refreshed by each drop, as they stood after it."""
    return _presentation(spark, feeds_dir, "standings_history")


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Apply every drop in date order through all jobs; final row count of each stored table."""
    return warehouse_counts(spark, warehouse(spark, feeds_dir))


def rebuild_calculated_race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scored results recomputed in one pass from the final processed tables, no stale rows.

    The presentation layer of the rebuild is dropped and created again first, and the
    table is written whole into it.
    """
    wh = warehouse(spark, feeds_dir)
    rebuild = warehouse_for(spark, feeds_dir, tag="-rebuild")
    reset_layer(spark, "presentation_rebuild", rebuild.path("presentation", "").rstrip("/"))
    scored = score_top_ten(
        wh.processed(spark, "results"),
        wh.processed(spark, "drivers"),
        wh.processed(spark, "constructors"),
        wh.processed(spark, "races"),
    )
    rows = scored.select(
        *scored.columns,
        load_time_literal().alias("created_date"),
        F.lit(None).cast("timestamp").alias("updated_date"),
    )
    path = rebuild.path("presentation", "calculated_race_results")
    rows.write.mode("overwrite").parquet(path)
    return read_table(spark, path, PRESENTATION_DDL["calculated_race_results"])


def replay_latest_drop(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Apply the latest drop a second time through every job; only audit values may change.

    The replay runs in a fresh session on a copy of the finished warehouse, so the shared
    warehouse stays as it is, and compares every stored table before and after.
    """
    wh = warehouse(spark, feeds_dir)
    copy = _reloaded_copy(spark, feeds_dir, latest_drop(FeedTables(spark, feeds_dir)), "-replay")
    out = None
    for t in [*BY_TABLE, *MART_TABLES]:
        after = _read_stored(spark, copy, t)
        diff = changed_rows(_read_stored(spark, wh, t), after, AUDIT_COLUMNS)
        tallies = after.select(F.lit(1).alias("_r"), F.lit(0).alias("_c")).unionByName(
            diff.select(F.lit(0).alias("_r"), F.lit(1).alias("_c"))
        )
        part = tallies.groupBy().agg(
            F.lit(t).alias("table_name"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("changed_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _copy(spark: SparkSession, feeds_dir: str, tag: str, data_source: str = "") -> Warehouse:
    """A copy of the finished warehouse's tables."""
    wh = warehouse(spark, feeds_dir)
    copy = replace(warehouse_for(spark, feeds_dir, wh.races_per_bucket, tag), data_source=data_source)
    layers = {t: "processed" if t in BY_TABLE else "presentation" for t in [*BY_TABLE, *MART_TABLES, "standings_history"]}
    stored = [(layer, t) for t, layer in layers.items() if table_exists(spark, wh.path(layer, t))]
    with ThreadPoolExecutor(len(layers)) as pool:  # small tables are copied beside the lap times
        list(pool.map(lambda table: wh.copy_table(spark, *table, copy), stored))
    return copy


def _reloaded_copy(spark: SparkSession, feeds_dir: str, file_date: str, tag: str, data_source: str = "") -> Warehouse:
    """A copy of the finished warehouse in which a new session has applied one drop again."""
    copy = _copy(spark, feeds_dir, tag, data_source)
    session = spark.newSession()
    _reload_drop(session, copy, FeedTables(session, feeds_dir), file_date)
    return copy


def reload_drop(
    spark: SparkSession, feeds_dir: str, file_date: str = "2021-03-21", data_source: str = ""
) -> DataFrame:
    """Race results whose position or points change when one chosen drop is loaded again.

    Shows what a corrected delivery under an old date would do before it is applied: the
    reload runs on a copy, where the chosen drop's rows replace newer ones.
    """
    copy = _reloaded_copy(spark, feeds_dir, file_date, "-reload", data_source)
    key = ["race_id", "driver_id"]
    before = _presentation(spark, feeds_dir, "race_results").select(
        *key, F.col("position").alias("position_before"), F.col("points").alias("points_before")
    )
    after = copy.presentation(spark, "race_results").select(
        *key, "race_year", F.col("position").alias("position_after"), F.col("points").alias("points_after")
    )
    same = F.col("position_before").eqNullSafe(F.col("position_after")) & F.col("points_before").eqNullSafe(
        F.col("points_after")
    )
    return after.join(before, key).where(~same).select(
        *key, "race_year", "position_before", "position_after", "points_before", "points_after"
    )


def withdraw_drop(spark: SparkSession, feeds_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """Race results that change when one chosen drop is taken out of the warehouse.

    The withdrawal runs on a copy, so the shared warehouse keeps the drop.
    """
    wh, copy = warehouse(spark, feeds_dir), _copy(spark, feeds_dir, "-withdrawal")
    wh.copy_ledger(spark, copy)
    withdrawal.withdraw_drop(spark, copy, FeedTables(spark, feeds_dir), file_date)
    return withdrawal.withdrawn_results(*(w.presentation(spark, "race_results") for w in (wh, copy)))


def publish_sql_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every stored table and both ranked boards by name in SQL; one row for each of their columns."""
    return published.describe_tables(spark, published.publish_tables(spark, warehouse(spark, feeds_dir)))


def _read_stored(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    return wh.processed(spark, table) if table in BY_TABLE else wh.presentation(spark, table)


# ---------------------------------------------------------------- reports


def dominant_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Drivers with more than fifty top-ten finishes over all seasons, best mean score first."""
    return reports.leaderboard(_scored(spark, feeds_dir), reports.DRIVER, reports.DRIVER_MIN_RACES)


def dominant_drivers_2011_2020(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The driver board for the 2011 to 2020 seasons."""
    return reports.leaderboard(_scored(spark, feeds_dir), reports.DRIVER, reports.DRIVER_MIN_RACES, 2011, 2020)


def dominant_drivers_2001_2010(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The driver board for the 2001 to 2010 seasons."""
    return reports.leaderboard(_scored(spark, feeds_dir), reports.DRIVER, reports.DRIVER_MIN_RACES, 2001, 2010)


def dominant_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Teams with at least one hundred top-ten finishes over all seasons."""
    return reports.leaderboard(_scored(spark, feeds_dir), reports.TEAM, reports.TEAM_MIN_RACES)


def dominant_teams_2011_2020(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The team board for the 2011 to 2020 seasons (at least one hundred finishes)."""
    return reports.leaderboard(_scored(spark, feeds_dir), reports.TEAM, reports.TEAM_MIN_RACES, 2011, 2020)


def dominant_teams_2001_2010(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The team board for the 2001 to 2010 seasons (more than one hundred finishes)."""
    return reports.leaderboard(
        _scored(spark, feeds_dir), reports.TEAM, reports.TEAM_MIN_RACES_2001_2010, 2001, 2010
    )


def ranked_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The all-season driver board with a global rank by mean score."""
    return reports.ranked_board(_scored(spark, feeds_dir), reports.DRIVER, reports.DRIVER_MIN_RACES, "driver_rank")


def ranked_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The all-season team board with a global rank by mean score."""
    return reports.ranked_board(_scored(spark, feeds_dir), reports.TEAM, reports.TEAM_MIN_RACES, "team_rank")


def top_drivers_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season-by-season figures of the ten best-ranked drivers."""
    return reports.yearly_trend(_scored(spark, feeds_dir), reports.DRIVER, reports.DRIVER_MIN_RACES, 10)


def top_teams_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season-by-season figures of the five best-ranked teams."""
    return reports.yearly_trend(_scored(spark, feeds_dir), reports.TEAM, reports.TEAM_MIN_RACES, 5)


# ---------------------------------------------------------------- analytics


def race_winners(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The winner of every race."""
    return analytics.race_winners(_presentation(spark, feeds_dir, "race_results"))


def season_champions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The leading rows of each season's final driver standings, ties included."""
    return analytics.season_champions(_presentation(spark, feeds_dir, "driver_standings"))


def constructor_champions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The leading rows of each season's final team standings, ties included."""
    return analytics.constructor_champions(_presentation(spark, feeds_dir, "constructor_standings"))


def drop_load_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of each processed table by the drop that last wrote them, after every drop."""
    wh = warehouse(spark, feeds_dir)
    return analytics.drop_load_summary({s.table: wh.processed(spark, s.table) for s in ALL_FEEDS})


def drop_change_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows each drop inserted, updated and left unchanged in the upserted tables."""
    return audits.drop_change_log({t: _feed(spark, feeds_dir, BY_TABLE[t].feed) for t in audits.UPSERTED})


def snapshot_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each drop changed in circuits, races, constructors and drivers."""
    return audits.snapshot_changes({t: _feed(spark, feeds_dir, BY_TABLE[t].feed) for t in audits.SNAPSHOTS})


def reconcile_race_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Drivers whose stored results, lap times and pit stops of a race contradict each other."""
    return audits.reconcile_race_facts(*(_processed(spark, feeds_dir, t) for t in ("results", "lap_times", "pit_stops")))


def season_points_gap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The leader's points margin over second place after every round."""
    return analytics.season_points_gap(_presentation(spark, feeds_dir, "race_results"), _processed(spark, feeds_dir, "races"))


def retirement_causes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Retirements by cause for every team and season."""
    statuses = spark.read.parquet(f"{feeds_dir}/status_feed.parquet")
    return analytics.retirement_causes(
        _feed(spark, feeds_dir, "result_feed"), _processed(spark, feeds_dir, "races"), statuses
    )


def driver_career_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Career figures of every driver with race results."""
    return analytics.driver_career_summary(
        _presentation(spark, feeds_dir, "race_results"), _processed(spark, feeds_dir, "drivers")
    )


def points_progression(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running season points of each driver, race by race."""
    return analytics.points_progression(_presentation(spark, feeds_dir, "race_results"))


def grid_vs_finish(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean places gained from grid to finish per driver and season."""
    return analytics.grid_vs_finish(_processed(spark, feeds_dir, "results"), _processed(spark, feeds_dir, "races"))


def namesake_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Driver names shared by several driver ids."""
    return analytics.namesake_drivers(_processed(spark, feeds_dir, "drivers"))


def standings_rebuild_diff(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows in only one of incremental and fully recomputed standings (the law: none)."""
    rr = _presentation(spark, feeds_dir, "race_results")
    out = None
    for table, full in (
        ("driver_standings", _driver_standings(rr)),
        ("constructor_standings", _constructor_standings(rr)),
    ):
        inc = _presentation(spark, feeds_dir, table).select(*full.columns)
        for side, a, b in (("incremental", inc, full), ("full", full, inc)):
            part = a.exceptAll(b).select(F.lit(table).alias("table_name"), F.lit(side).alias("side"), "race_year")
            out = part if out is None else out.unionByName(part)
    return out


def stale_scored_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scored rows the incremental merge kept that a one-pass rebuild lacks or scores otherwise."""
    wh = warehouse(spark, feeds_dir)
    stored = wh.presentation(spark, "calculated_race_results")
    rebuilt = score_top_ten(
        wh.processed(spark, "results"),
        wh.processed(spark, "drivers"),
        wh.processed(spark, "constructors"),
        wh.processed(spark, "races"),
    )
    compared = ["race_year", "team_name", "driver_name", "position", "points", "calculated_points"]
    s, r = stored.alias("s"), rebuilt.alias("r")
    cond = (F.col("s.driver_id") == F.col("r.driver_id")) & (F.col("s.race_id") == F.col("r.race_id"))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
    differing = s.join(r, cond, "left").where(F.col("r.driver_id").isNull() | ~same).select(
        "s.driver_id", "s.race_id", F.col("s.position").alias("stored_position")
    )
    current = (
        wh.processed(spark, "results")
        .where(F.col("driver_id").isNotNull() & F.col("race_id").isNotNull())
        .groupBy("driver_id", "race_id")
        .agg(F.min("position").alias("current_position"))
    )
    return differing.join(current, ["driver_id", "race_id"], "left")


def mid_season_transfers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Drivers who raced for more than one team in a season."""
    return analytics.mid_season_transfers(_processed(spark, feeds_dir, "results"), _processed(spark, feeds_dir, "races"))


def result_corrections(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Result keys resent in later drops, with the position before and after."""
    return analytics.result_corrections(_feed(spark, feeds_dir, "result_feed"))


def circuit_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fastest lap ever recorded at each circuit."""
    return analytics.circuit_records(_processed(spark, feeds_dir, "lap_times"), _processed(spark, feeds_dir, "races"))


def fastest_pit_stops_by_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten fastest pit stops of each season."""
    return analytics.fastest_pit_stops_by_season(
        _processed(spark, feeds_dir, "pit_stops"), _processed(spark, feeds_dir, "races")
    )


def pole_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Poles per season and how many were converted into wins."""
    return analytics.pole_conversion(
        _processed(spark, feeds_dir, "qualifying"),
        _processed(spark, feeds_dir, "results"),
        _processed(spark, feeds_dir, "races"),
    )


def lap_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Spread of racing lap times per driver per race."""
    return analytics.lap_consistency(_processed(spark, feeds_dir, "lap_times"), _processed(spark, feeds_dir, "pit_stops"))


def gap_to_leader(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Elapsed time and gap to the leader after every lap."""
    return analytics.gap_to_leader(_processed(spark, feeds_dir, "lap_times"))


def lap_position_gains(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Places gained lap over lap, per race."""
    return analytics.lap_position_gains(_processed(spark, feeds_dir, "lap_times"))


def fastest_laps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fastest lap of every race."""
    return analytics.fastest_laps(_processed(spark, feeds_dir, "lap_times"))


def pit_stop_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stops and stop times per driver per race."""
    return analytics.pit_stop_summary(_processed(spark, feeds_dir, "pit_stops"))


def qualifying_best_lap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best qualifying session time of each entry, in milliseconds."""
    return analytics.qualifying_best_lap(_processed(spark, feeds_dir, "qualifying"))


def lap_position_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Places gained or lost between each driver's first and last lap of a race."""
    return analytics.lap_position_changes(_processed(spark, feeds_dir, "lap_times"))


def lap_time_percentiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit and season."""
    return analytics.lap_time_percentiles(_processed(spark, feeds_dir, "lap_times"), _processed(spark, feeds_dir, "races"))


def lap_time_sketches(
    spark: SparkSession, feeds_dir: str, first_season: int | None = None, last_season: int | None = None
) -> DataFrame:
    """Approximate percentiles of each circuit's lap times over any range of seasons, from stored sketches."""
    wh = warehouse(spark, feeds_dir)
    sketches.refresh_lap_sketches(spark, wh)
    return sketches.circuit_percentiles(sketches.stored_sketches(spark, wh), first_season, last_season)


# ---------------------------------------------------------------- drivers, form and pace


def driver_strength(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each driver's own strength, told apart from that of their teams."""
    return strength.driver_strength(_processed(spark, feeds_dir, "results"), _processed(spark, feeds_dir, "races"))


def title_forecast(spark: SparkSession, feeds_dir: str, season: int = 2021) -> DataFrame:
    """Every driver's chance of winning the unfinished season, and of a top-three place."""
    return forecast.title_forecast(_processed(spark, feeds_dir, "results"), _processed(spark, feeds_dir, "races"), season)


def driver_name_variants(spark: SparkSession, feeds_dir: str, max_edits: int = 2) -> DataFrame:
    """Drivers whose name may be another driver's name spelt differently, with the closest one."""
    return names.driver_name_variants(_processed(spark, feeds_dir, "drivers"), max_edits)


def dimension_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store every version of the snapshot tables; each result with the driver and team values of its race date."""
    wh = warehouse_for(spark, feeds_dir, tag="-history")
    versions = history.store_versions(spark, wh, {t: _feed(spark, feeds_dir, BY_TABLE[t].feed) for t in history.SNAPSHOTS})
    races = _processed(spark, feeds_dir, "races")
    return history.results_as_of_race_day(_processed(spark, feeds_dir, "results"), versions, races)


def scoring_streaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each driver's longest run of consecutive top-ten finishes."""
    return pace.scoring_streaks(_processed(spark, feeds_dir, "results"), _processed(spark, feeds_dir, "races"))


def stint_pace(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each driver's lap times change within every stint between pit stops."""
    return pace.stint_pace(_processed(spark, feeds_dir, "lap_times"), _processed(spark, feeds_dir, "pit_stops"))


def neutralised_laps(spark: SparkSession, feeds_dir: str, slowdown: float = 1.2) -> DataFrame:
    """The field's median time on every lap, and the laps on which the whole field was slow."""
    return pace.neutralised_laps(_processed(spark, feeds_dir, "lap_times"), slowdown)


# ---------------------------------------------------------------- quality


def feed_quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per feed and drop: rows, repeats, NULL and repeated keys, unknown references, half points."""
    source = FeedTables(spark, feeds_dir)
    return quality.feed_quality({s.feed: source.feed(s) for s in ALL_FEEDS})


def quarantine_unmatched_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Results rows that fail a check, with the first reason, beside the processed results.

    Each results load writes its drop's partition of this table; here every drop is
    checked in one pass over the feeds and written the same way, so the table is whole
    even when a drop was rejected and stopped the loads.
    """
    source = FeedTables(spark, feeds_dir)
    by = {s.feed: source.feed(s) for s in ALL_FEEDS}
    rows = quality.quarantine_results(
        by["result_feed"], by["race_feed"], by["circuit_feed"], by["driver_feed"], by["constructor_feed"]
    )
    path = lasting_warehouse(spark, feeds_dir).path("processed", "results_quarantine")
    overwrite_partitions(rows, path, "file_date")
    ddl = RESULTS.schema + ", file_date STRING, reason STRING"
    return read_table(spark, path, ddl)
