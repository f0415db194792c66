"""Declarative specs of the eight racing feeds.

Every feed is described once: its declared schema (never inferred), where a drop
carries it in a landing folder and in which format, how its columns map to the
processed table, its natural key and how a drop is applied (snapshot replace or
keyed upsert). Jobs, readers, raw tables and quality checks are all driven by
these specs, so a new feed is a new entry here rather than new code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

SNAPSHOT = "snapshot"
UPSERT = "upsert"


def snake_case(name: str) -> str:
    """camelCase feed column name to the snake_case processed name."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


@dataclass(frozen=True)
class FeedSpec:
    """One landing feed and the processed table it loads."""

    feed: str  # feed table name, e.g. "result_feed"
    table: str  # processed (and raw) table name, e.g. "results"
    schema: str  # declared feed schema (DDL), without file_date
    landing_path: str  # file or folder inside a drop folder
    landing_format: str  # "csv" or "json"
    landing_options: dict = field(default_factory=dict)
    renames: dict = field(default_factory=dict)  # feed column -> processed column, beyond snake_case
    dropped: tuple = ()  # feed columns not carried into the processed table
    key: tuple = ()  # natural key, feed column names
    load: str = SNAPSHOT
    raw_schema: str | None = None  # raw-layer DDL when it differs from the feed schema
    partition_by: str | None = None  # visible partition column of the processed table

    @property
    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in split_ddl(self.schema)]

    def processed_name(self, column: str) -> str:
        return self.renames.get(column, snake_case(column))

    @property
    def processed_key(self) -> list[str]:
        return [self.processed_name(c) for c in self.key]

    @property
    def processed_columns(self) -> list[str]:
        return [self.processed_name(c) for c in self.columns if c not in self.dropped]


def split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (struct fields keep theirs)."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


CIRCUITS = FeedSpec(
    feed="circuit_feed",
    table="circuits",
    schema="circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    landing_path="circuits.csv",
    landing_format="csv",
    landing_options={"header": "true"},
    renames={"lat": "latitude", "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    key=("circuitId",),
)

RACES = FeedSpec(
    feed="race_feed",
    table="races",
    schema="raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
    "time STRING, url STRING",
    landing_path="races.csv",
    landing_format="csv",
    landing_options={"header": "true"},
    renames={"year": "race_year"},
    dropped=("url",),
    key=("raceId",),
    raw_schema="raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING",
    partition_by="race_year",
)

CONSTRUCTORS = FeedSpec(
    feed="constructor_feed",
    table="constructors",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    landing_path="constructors.json",
    landing_format="json",
    dropped=("url",),
    key=("constructorId",),
)

DRIVERS = FeedSpec(
    feed="driver_feed",
    table="drivers",
    schema="driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    landing_path="drivers.json",
    landing_format="json",
    dropped=("url",),
    key=("driverId",),
)

RESULTS = FeedSpec(
    feed="result_feed",
    table="results",
    schema="resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
    "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed STRING, statusId INT",
    landing_path="results.json",
    landing_format="json",
    dropped=("statusId",),
    key=("resultId", "raceId"),
    load=UPSERT,
    raw_schema="resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
    "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId STRING",
)

PIT_STOPS = FeedSpec(
    feed="pit_stop_feed",
    table="pit_stops",
    schema="raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds BIGINT",
    landing_path="pit_stops.json",
    landing_format="json",
    landing_options={"multiLine": "true"},
    key=("raceId", "driverId", "stop"),
    load=UPSERT,
    raw_schema="driverId BIGINT, duration STRING, lap INT, milliseconds BIGINT, raceId BIGINT, "
    "stop INT, time STRING",
)

LAP_TIMES = FeedSpec(
    feed="lap_time_feed",
    table="lap_times",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT",
    landing_path="lap_times",
    landing_format="csv",
    key=("raceId", "driverId", "lap"),
    load=UPSERT,
)

QUALIFYING = FeedSpec(
    feed="qualifying_feed",
    table="qualifying",
    schema="qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING",
    landing_path="qualifying",
    landing_format="json",
    landing_options={"multiLine": "true"},
    key=("qualifyId", "raceId"),
    load=UPSERT,
    raw_schema="constructorId BIGINT, driverId BIGINT, number INT, position INT, q1 STRING, "
    "q2 STRING, q3 STRING, qualifyId BIGINT, raceId BIGINT",
)

# Load order of one drop: the four snapshot dimensions, then the four fact feeds.
ALL_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_TABLE = {s.table: s for s in ALL_FEEDS}

# Processed-table schemas, in column order (audit columns last).
AUDIT_DDL = "data_source STRING, file_date STRING, ingestion_date TIMESTAMP"
PROCESSED_DDL = {
    "circuits": "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
    "latitude DOUBLE, longitude DOUBLE, altitude INT, " + AUDIT_DDL,
    "races": "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, date STRING, "
    "time STRING, race_timestamp TIMESTAMP, " + AUDIT_DDL,
    "constructors": "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
    + AUDIT_DDL,
    "drivers": "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
    "nationality STRING, " + AUDIT_DDL,
    "results": "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
    "grid INT, position INT, position_text STRING, position_order INT, points INT, laps INT, "
    "time STRING, milliseconds BIGINT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
    "fastest_lap_speed STRING, " + AUDIT_DDL,
    "pit_stops": "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds BIGINT, " + AUDIT_DDL,
    "lap_times": "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
    "milliseconds BIGINT, " + AUDIT_DDL,
    "qualifying": "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
    "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, " + AUDIT_DDL,
}

# Presentation-table schemas.
PRESENTATION_DDL = {
    "race_results": "race_id BIGINT, driver_id BIGINT, race_year INT, race_name STRING, "
    "race_date STRING, circuit_location STRING, driver_name STRING, driver_number INT, "
    "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
    "points INT, position INT, file_date STRING, created_date TIMESTAMP",
    "driver_standings": "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
    "total_points BIGINT, wins BIGINT, rank INT",
    "constructor_standings": "race_year INT, team STRING, total_points BIGINT, wins BIGINT, rank INT",
    "calculated_race_results": "driver_id BIGINT, race_id BIGINT, race_year INT, team_name STRING, "
    "driver_name STRING, position INT, points INT, calculated_points INT, "
    "created_date TIMESTAMP, updated_date TIMESTAMP",
    "standings_history": "file_date STRING, race_year INT, driver_name STRING, "
    "driver_nationality STRING, team STRING, total_points BIGINT, wins BIGINT, rank INT",
}
