"""Command line for scheduled runs (``spark-submit -m paddock ...`` or ``python -m paddock ...``).

    refresh  --warehouse ROOT (--feeds DIR | --landing ROOT) [--races-per-bucket N]
             apply every drop not yet applied, in date order, register the tables for SQL, and print their counts
    reload   DATE --warehouse ROOT (--feeds DIR | --landing ROOT) [--races-per-bucket N]
             apply one drop again, as after a corrected delivery under an old date
    withdraw DATE --warehouse ROOT (--feeds DIR | --landing ROOT) [--races-per-bucket N]
             take one faulty drop out again, as if it had never arrived
    report   NAME --feeds DIR --output PATH
             run one named job or report over the feed tables and write it as Parquet
    stream   FEED --landing ROOT --warehouse ROOT --checkpoint DIR
             upsert the fact files that arrived since the last run (results, pit_stops, ...)

refresh, reload, withdraw and stream take --data-source TEXT, which is written to every row they load, and
--database-prefix TEXT for the databases <prefix>processed and <prefix>presentation.
The Spark session comes from the submitting environment; set spark.checkpoint.dir to a
shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from paddock.feeds import BY_TABLE, UPSERT
from paddock.jobs import JOBS
from paddock.plans.published import publish_processed, publish_tables
from paddock.plans.refresh import applied_drops, refresh_warehouse, reload_drop, warehouse_counts
from paddock.plans.warehouse import DEFAULT_RACES_PER_BUCKET, Warehouse
from paddock.plans.withdrawal import withdraw_drop
from paddock.sources.drops import FeedTables, LandingFolders
from paddock.streaming.incremental import ingest_new_files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="paddock", description="Incremental motor-racing warehouse on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="apply pending drops through every job")
    reload = sub.add_parser("reload", help="apply one drop again through every job")
    withdraw = sub.add_parser("withdraw", help="take one drop out of every stored table")
    reload.add_argument("file_date")
    withdraw.add_argument("file_date")
    for r in (refresh, reload, withdraw):
        r.add_argument("--warehouse", required=True)
        src = r.add_mutually_exclusive_group(required=True)
        src.add_argument("--feeds", help="folder of <feed>.parquet tables with file_date")
        src.add_argument("--landing", help="landing root with one folder per drop")
    q = sub.add_parser("report", help="run one named job or report")
    q.add_argument("name")
    q.add_argument("--feeds", required=True)
    q.add_argument("--output", required=True)
    s = sub.add_parser("stream", help="upsert newly arrived fact files")
    s.add_argument("feed", choices=sorted(t for t, spec in BY_TABLE.items() if spec.load == UPSERT))
    s.add_argument("--landing", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--checkpoint", required=True)
    for load in (refresh, reload, withdraw, s):
        load.add_argument("--races-per-bucket", type=int, default=DEFAULT_RACES_PER_BUCKET)
        load.add_argument("--data-source", default="")
        load.add_argument("--database-prefix", default="")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"paddock-{args.command}").getOrCreate()
    if args.command != "report":
        wh = Warehouse(root=args.warehouse, races_per_bucket=args.races_per_bucket, data_source=args.data_source)
    if args.command in ("refresh", "reload", "withdraw"):
        source = FeedTables(spark, args.feeds) if args.feeds else LandingFolders(spark, args.landing)
        if args.command != "refresh":
            if args.file_date not in applied_drops(spark, wh):
                print(f"not an applied drop: {args.file_date}", file=sys.stderr)
                return 2
            change = reload_drop if args.command == "reload" else withdraw_drop
            change(spark, wh, source, args.file_date)
            warehouse_counts(spark, wh).show(truncate=False)
        else:
            refresh_warehouse(spark, wh, source).show(truncate=False)
        publish_tables(spark, wh, args.database_prefix)
    elif args.command == "report":
        if args.name not in JOBS:
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        JOBS[args.name](spark, args.feeds).write.mode("overwrite").parquet(args.output)
    else:
        ingest_new_files(spark, BY_TABLE[args.feed], args.landing, wh, args.checkpoint)
        publish_processed(spark, wh, args.feed, args.database_prefix)
        wh.processed(spark, args.feed).groupBy().count().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
