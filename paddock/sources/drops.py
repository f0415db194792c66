"""Where drops come from.

A *drop* is one weekly delivery of the feeds, named by its ``file_date``. Two sources
give the same interface (``drops()`` and ``read(spec, file_date)``):

- ``FeedTables``: one Parquet table per feed with a ``file_date`` column (an archive of
  all drops). Reading a drop is a filter pushed down to the Parquet scan.
- ``LandingFolders``: the landing layout ``<root>/<file_date>/<file>`` with the feeds in
  their delivery formats (CSV with header, JSON lines, multi-line JSON, folders of parts).

Both return the feed's declared columns plus ``file_date``, or None when the drop does
not carry the feed (or carries it empty), and answer ``has(spec, file_date)``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import ALL_FEEDS, FeedSpec
from paddock.operators.tables import list_dirs, path_exists
from paddock.sources.readers import scan_landing

DATE_FOLDER = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class FeedTables:
    """Drops read from per-feed Parquet tables that carry ``file_date``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._inventory: dict[tuple[str, str], int] | None = None

    def path(self, spec: FeedSpec) -> str:
        return f"{self.folder}/{spec.feed}.parquet"

    def feed(self, spec: FeedSpec) -> DataFrame:
        """All drops of one feed under its declared schema."""
        return self.spark.read.schema(spec.schema + ", file_date STRING").parquet(self.path(spec))

    def inventory(self) -> dict[tuple[str, str], int]:
        """Rows per (feed, drop), from one aggregate over the file_date columns (kept for reuse)."""
        if self._inventory is None:
            counts = reduce(
                DataFrame.unionByName,
                [
                    self.feed(s).groupBy("file_date").count().select(F.lit(s.feed).alias("feed"), "file_date", "count")
                    for s in ALL_FEEDS
                ],
            )
            self._inventory = {(r["feed"], r["file_date"]): r["count"] for r in counts.collect()}
        return self._inventory

    def drops(self) -> list[str]:
        """Distinct drop dates over all feeds, ascending (weekly dates, a short list)."""
        return sorted({d for (_, d) in self.inventory() if d is not None})

    def has(self, spec: FeedSpec, file_date: str) -> bool:
        return self.row_count(spec, file_date) > 0

    def row_count(self, spec: FeedSpec, file_date: str) -> int:
        """Rows of the feed in a drop, repeats included."""
        return self.inventory().get((spec.feed, file_date), 0)

    def read(self, spec: FeedSpec, file_date: str) -> DataFrame | None:
        if not self.has(spec, file_date):
            return None
        return self.feed(spec).where(F.col("file_date") == F.lit(file_date))


class LandingFolders:
    """Drops read from landing folders ``<root>/<file_date>/<landing_path>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._filled: dict[str, bool] = {}

    def drops(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if DATE_FOLDER.match(d)]

    def path(self, spec: FeedSpec, file_date: str) -> str:
        return f"{self.root}/{file_date}/{spec.landing_path}"

    def has(self, spec: FeedSpec, file_date: str) -> bool:
        """Whether the drop delivered rows of the feed; an empty file counts as not delivered."""
        path = self.path(spec, file_date)
        if path not in self._filled:
            self._filled[path] = path_exists(self.spark, path) and not self._scan(spec, file_date).isEmpty()
        return self._filled[path]

    def row_count(self, spec: FeedSpec, file_date: str) -> None:
        """Not known without parsing the files."""

    def read(self, spec: FeedSpec, file_date: str) -> DataFrame | None:
        return self._scan(spec, file_date) if self.has(spec, file_date) else None

    def _scan(self, spec: FeedSpec, file_date: str) -> DataFrame:
        df = scan_landing(self.spark, self.path(spec, file_date), spec.schema, spec.landing_format, spec.landing_options)
        return df.withColumn("file_date", F.lit(file_date))

    def glob(self, spec: FeedSpec) -> str:
        """Path pattern covering the feed in every drop folder."""
        return f"{self.root}/*/{spec.landing_path}"


class FeedFrames(FeedTables):
    """Drops from DataFrames already at hand (one per feed, each with ``file_date``).

    For feeds produced upstream in the same job, or built in memory for tests.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def feed(self, spec: FeedSpec) -> DataFrame:
        if spec.feed in self.frames:
            return self.frames[spec.feed].select(*spec.columns, "file_date")
        return self.spark.createDataFrame([], spec.schema + ", file_date STRING")
