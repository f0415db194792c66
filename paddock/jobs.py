"""The jobs and reports that can be run by name, each a function of (spark, feeds_dir)."""

from __future__ import annotations

from paddock import entrypoints as q

JOBS = {
    "ingest_circuits": q.ingest_circuits,
    "ingest_races": q.ingest_races,
    "ingest_constructors": q.ingest_constructors,
    "ingest_drivers": q.ingest_drivers,
    "ingest_results": q.ingest_results,
    "ingest_pit_stops": q.ingest_pit_stops,
    "ingest_lap_times": q.ingest_lap_times,
    "ingest_qualifying": q.ingest_qualifying,
    "ingest_batch": q.ingest_batch,
    "dedupe_results": q.dedupe_results,
    "overwrite_partitions": q.overwrite_partitions_by_race,
    "race_results": q.race_results,
    "driver_standings": q.driver_standings,
    "constructor_standings": q.constructor_standings,
    "calculated_race_results": q.calculated_race_results,
    "affected_seasons": q.affected_seasons,
    "refresh_warehouse": q.refresh_warehouse,
    "rebuild_calculated_race_results": q.rebuild_calculated_race_results,
    "replay_latest_drop": q.replay_latest_drop,
    "dominant_drivers": q.dominant_drivers,
    "dominant_drivers_2011_2020": q.dominant_drivers_2011_2020,
    "dominant_drivers_2001_2010": q.dominant_drivers_2001_2010,
    "dominant_teams": q.dominant_teams,
    "dominant_teams_2011_2020": q.dominant_teams_2011_2020,
    "dominant_teams_2001_2010": q.dominant_teams_2001_2010,
    "ranked_drivers": q.ranked_drivers,
    "ranked_teams": q.ranked_teams,
    "top_drivers_by_year": q.top_drivers_by_year,
    "top_teams_by_year": q.top_teams_by_year,
    "race_winners": q.race_winners,
    "season_champions": q.season_champions,
    "constructor_champions": q.constructor_champions,
    "drop_load_summary": q.drop_load_summary,
    "drop_change_log": q.drop_change_log,
    "snapshot_changes": q.snapshot_changes,
    "reconcile_race_facts": q.reconcile_race_facts,
    "season_points_gap": q.season_points_gap,
    "retirement_causes": q.retirement_causes,
    "reload_drop": q.reload_drop,
    "withdraw_drop": q.withdraw_drop,
    "publish_sql_tables": q.publish_sql_tables,
    "driver_strength": q.driver_strength,
    "title_forecast": q.title_forecast,
    "driver_name_variants": q.driver_name_variants,
    "dimension_history": q.dimension_history,
    "scoring_streaks": q.scoring_streaks,
    "stint_pace": q.stint_pace,
    "neutralised_laps": q.neutralised_laps,
    "driver_career_summary": q.driver_career_summary,
    "points_progression": q.points_progression,
    "grid_vs_finish": q.grid_vs_finish,
    "namesake_drivers": q.namesake_drivers,
    "standings_history": q.standings_history,
    "standings_rebuild_diff": q.standings_rebuild_diff,
    "stale_scored_rows": q.stale_scored_rows,
    "mid_season_transfers": q.mid_season_transfers,
    "result_corrections": q.result_corrections,
    "circuit_records": q.circuit_records,
    "fastest_pit_stops_by_season": q.fastest_pit_stops_by_season,
    "pole_conversion": q.pole_conversion,
    "lap_consistency": q.lap_consistency,
    "gap_to_leader": q.gap_to_leader,
    "lap_position_gains": q.lap_position_gains,
    "fastest_laps": q.fastest_laps,
    "pit_stop_summary": q.pit_stop_summary,
    "qualifying_best_lap": q.qualifying_best_lap,
    "lap_position_changes": q.lap_position_changes,
    "lap_time_percentiles": q.lap_time_percentiles,
    "lap_time_sketches": q.lap_time_sketches,
    "feed_quality_report": q.feed_quality_report,
    "quarantine_unmatched_results": q.quarantine_unmatched_results,
}
