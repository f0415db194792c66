"""The raw layer: catalog tables defined over the landing files of all drops.

Each raw table is dropped and registered again over ``<root>/*/<landing file>`` with
the raw-layer schema, so a query sees every drop's rows, repeats included, with no
renames and no audit columns. Where the raw type cannot be produced by the file
reader itself (a JSON string read as FLOAT gives NULL, not the number), the table
over the files keeps the feed type and the raw name is a view that converts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.feeds import ALL_FEEDS, FeedSpec, split_ddl
from paddock.operators.tables import create_layer


def _opts(spec: FeedSpec) -> str:
    opts = dict(spec.landing_options)
    if spec.feed == "race_feed":
        opts["dateFormat"] = "yyyy-MM-dd"
    return ", ".join(f"{k} '{v}'" for k, v in opts.items())


def _reader_schema(spec: FeedSpec) -> tuple[str, list[tuple[str, str]]]:
    """Schema the file reader uses, and (column, raw type) pairs needing a conversion."""
    if not spec.raw_schema:
        return spec.schema, []
    feed_types = {c.split(" ", 1)[0]: c.split(" ", 1)[1] for c in split_ddl(spec.schema)}
    cols, converted = [], []
    for col in split_ddl(spec.raw_schema):
        name, raw_type = col.split(" ", 1)
        # JSON binds by name, so text-typed reads convert cleanly in a view; CSV parses DATE itself.
        if spec.landing_format == "json" and raw_type != feed_types[name]:
            cols.append(f"{name} {feed_types[name]}")
            converted.append((name, raw_type))
        else:
            cols.append(col)
    return ", ".join(cols), converted


def _drop(spark: SparkSession, database: str, table: str) -> None:
    """Drop an earlier raw table or view of that name (the landing files are untouched)."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{database}`.`{table}`")


def register_raw_table(spark: SparkSession, database: str, spec: FeedSpec, landing_glob: str) -> str:
    """Drop and register the raw table of one feed over all drops; returns its qualified name."""
    schema, converted = _reader_schema(spec)
    name = f"`{database}`.`{spec.table}`"
    _drop(spark, database, spec.table)
    options = _opts(spec)
    options = f"path '{landing_glob}'" + (f", {options}" if options else "")
    if not converted:
        spark.sql(f"CREATE TABLE {name} ({schema}) USING {spec.landing_format} OPTIONS ({options})")
        return name
    files = f"`{database}`.`{spec.table}_files`"
    _drop(spark, database, f"{spec.table}_files")
    spark.sql(f"CREATE TABLE {files} ({schema}) USING {spec.landing_format} OPTIONS ({options})")
    select = []
    for col in split_ddl(spec.raw_schema):
        c, raw_type = col.split(" ", 1)
        if (c, raw_type) in converted:
            select.append(f"try_cast(`{c}` AS {raw_type}) AS `{c}`")
        else:
            select.append(f"`{c}`")
    spark.sql(f"CREATE VIEW {name} AS SELECT {', '.join(select)} FROM {files}")
    return name


def register_raw_layer(spark: SparkSession, database: str, landing_root: str) -> dict[str, str]:
    """Create the raw database if missing and register all eight raw tables."""
    create_layer(spark, database)
    root = landing_root.rstrip("/")
    return {s.table: register_raw_table(spark, database, s, f"{root}/*/{s.landing_path}") for s in ALL_FEEDS}


def raw_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per raw table with its row count (a single union of counts)."""
    parts = [
        spark.table(qualified).groupBy().count().selectExpr(f"'{table}' AS table_name", "count AS row_count")
        for table, qualified in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
