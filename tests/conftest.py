"""Shared fixtures: a local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

FEEDS = (
    "circuit_feed",
    "constructor_feed",
    "race_feed",
    "driver_feed",
    "result_feed",
    "pit_stop_feed",
    "lap_time_feed",
    "qualifying_feed",
    "status_feed",
)


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001/sf0.01/sf0.1 table sets")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="paddock-test-ckpt-"))
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="paddock-test-")


def duck(folder: str):
    """A DuckDB connection with one view per feed table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, label=""):
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{label}: first differing rows {bad[:3]}"
