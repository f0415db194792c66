"""Reference SQL of the named queries, for DuckDB over the feed tables.

Each statement reads views named after the feed tables (``result_feed`` and so on) and
states what the query returns without the incremental machinery, so it can check the
Spark jobs. Queries whose output carries load times, or approximate figures, have none.
"""

from paddock.plans import analytics, history, ingest, marts, pace, quality

ORACLE_SQL = {
    "dedupe_results": ingest.DEDUPE_RESULTS_SQL,
    "overwrite_partitions": ingest.RESULTS_BY_RACE_SQL,
    "ingest_batch": analytics.INGEST_BATCH_SQL,
    "refresh_warehouse": analytics.REFRESH_WAREHOUSE_SQL,
    "replay_latest_drop": analytics.REPLAY_LATEST_DROP_SQL,
    "driver_standings": marts.DRIVER_STANDINGS_SQL,
    "constructor_standings": marts.CONSTRUCTOR_STANDINGS_SQL,
    "affected_seasons": marts.AFFECTED_SEASONS_SQL,
    "standings_history": marts.STANDINGS_HISTORY_SQL,
    "race_winners": analytics.RACE_WINNERS_SQL,
    "season_champions": analytics.SEASON_CHAMPIONS_SQL,
    "constructor_champions": analytics.CONSTRUCTOR_CHAMPIONS_SQL,
    "drop_load_summary": analytics.DROP_LOAD_SUMMARY_SQL,
    "drop_change_log": analytics.DROP_CHANGE_LOG_SQL,
    "reconcile_race_facts": analytics.RECONCILE_RACE_FACTS_SQL,
    "season_points_gap": analytics.SEASON_POINTS_GAP_SQL,
    "retirement_causes": analytics.RETIREMENT_CAUSES_SQL,
    "driver_career_summary": analytics.DRIVER_CAREER_SUMMARY_SQL,
    "points_progression": analytics.POINTS_PROGRESSION_SQL,
    "grid_vs_finish": analytics.GRID_VS_FINISH_SQL,
    "namesake_drivers": analytics.NAMESAKE_DRIVERS_SQL,
    "standings_rebuild_diff": analytics.STANDINGS_REBUILD_DIFF_SQL,
    "stale_scored_rows": analytics.STALE_SCORED_ROWS_SQL,
    "mid_season_transfers": analytics.MID_SEASON_TRANSFERS_SQL,
    "result_corrections": analytics.RESULT_CORRECTIONS_SQL,
    "circuit_records": analytics.CIRCUIT_RECORDS_SQL,
    "fastest_pit_stops_by_season": analytics.FASTEST_PIT_STOPS_BY_SEASON_SQL,
    "pole_conversion": analytics.POLE_CONVERSION_SQL,
    "lap_consistency": analytics.LAP_CONSISTENCY_SQL,
    "gap_to_leader": analytics.GAP_TO_LEADER_SQL,
    "lap_position_gains": analytics.LAP_POSITION_GAINS_SQL,
    "fastest_laps": analytics.FASTEST_LAPS_SQL,
    "pit_stop_summary": analytics.PIT_STOP_SUMMARY_SQL,
    "qualifying_best_lap": analytics.QUALIFYING_BEST_LAP_SQL,
    "lap_position_changes": analytics.LAP_POSITION_CHANGES_SQL,
    "dimension_history": history.DIMENSION_HISTORY_SQL,
    "scoring_streaks": pace.SCORING_STREAKS_SQL,
    "stint_pace": pace.STINT_PACE_SQL,
    "neutralised_laps": pace.NEUTRALISED_LAPS_SQL,
    "feed_quality_report": quality.FEED_QUALITY_REPORT_SQL,
    "quarantine_unmatched_results": quality.QUARANTINE_UNMATCHED_RESULTS_SQL,
}
