"""Column expressions used by the jobs; all are built-in Spark functions (JVM-side)."""

from paddock.functions.expressions import (
    full_name,
    load_time_literal,
    position_score,
    race_bucket,
    session_time_ms,
    start_timestamp,
    whole_number,
)

__all__ = [
    "full_name",
    "load_time_literal",
    "position_score",
    "race_bucket",
    "session_time_ms",
    "start_timestamp",
    "whole_number",
]
