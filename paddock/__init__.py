"""paddock: an incremental motor-racing warehouse built on Spark.

Weekly drops of eight racing feeds are loaded into a processed layer (snapshot
replaces for the dimension feeds, keyed upserts for the fact feeds), widened into
presentation tables (race results, standings, scored results) and reported on
(dominance boards, yearly trends, lap and pit-stop analytics).

Layout:

- ``paddock.feeds``       declarative spec of every feed: schema, landing file, renames, keys
- ``paddock.sources``     typed readers for feed tables, landing files and raw external tables
- ``paddock.functions``   column expressions (timestamps, names, scores, session times)
- ``paddock.operators``   reusable DataFrame operators: conform, dedupe, rank, partitioned writes, upserts
- ``paddock.plans``       the jobs: ingestion, marts, reports, analytics, quality, warehouse refresh
- ``paddock.streaming``   incremental file ingestion with Structured Streaming
- ``paddock.entrypoints`` one function per named query, taking (spark, feeds_dir)
"""

__version__ = "0.3.2"
