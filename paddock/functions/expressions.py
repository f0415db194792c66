"""Scalar column expressions.

Every function returns a Column built from ``pyspark.sql.functions`` so it stays
inside whole-stage codegen; none of them is a Python UDF. They are written to be
safe under ANSI mode: malformed input gives NULL, never an error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start timestamps are "<date> <time>" read in UTC.
START_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssX"

# A qualifying session time: minutes, ':', two second digits below 60, '.', three millisecond digits.
SESSION_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """'forename surname', untrimmed; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def start_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start as a UTC timestamp from date and time texts; NULL when not a valid timestamp.

    The zone is spelled into the text ('Z') so the result does not depend on the
    session time zone; ``try_to_timestamp`` keeps bad texts (\\N, 25:61:00) NULL.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(START_TIMESTAMP_FORMAT))


def whole_number(value: Column | str) -> Column:
    """A DOUBLE as INT when it is a whole number that fits, else NULL (half points become NULL)."""
    v = _col(value)
    return F.when(v == F.floor(v), v.try_cast("int"))


def position_score(position: Column | str) -> Column:
    """Score of a finishing place: 10 for a win down to 1 for tenth."""
    return F.lit(11) - _col(position)


def session_time_ms(text: Column | str) -> Column:
    """Milliseconds of an 'm:ss.SSS' session time; NULL for any other text (empty, \\N, spaces)."""
    t = _col(text)
    minutes = F.regexp_extract(t, SESSION_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, SESSION_TIME_PATTERN, 2).try_cast("bigint")
    millis = F.regexp_extract(t, SESSION_TIME_PATTERN, 3).try_cast("bigint")
    total = F.try_add(F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000), millis)
    return F.when(t.rlike(SESSION_TIME_PATTERN), total)


def race_bucket(race_id: str, races_per_bucket: int) -> Column:
    """Hidden storage bucket of a fact row: ``race_id DIV races_per_bucket`` (NULL stays NULL).

    Race ids are issued in calendar order, so a range of ids is a stretch of seasons: a
    weekly drop's new races share the newest bucket or two, and older buckets are
    rewritten only for the races a drop corrects. Each bucket holds at most
    ``races_per_bucket`` races, so partitions stay bounded as the archive grows.
    """
    return F.expr(f"`{race_id}` DIV {int(races_per_bucket)}")


def load_time_literal(load_time: datetime | None = None) -> Column:
    """The load time as a timestamp literal, fixed for the whole job so task retries agree."""
    ts = load_time or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
