"""Stored tables: Parquet folders written by path, optionally registered in the catalog.

Tables are addressed by path so their existence does not depend on a session's
(possibly in-memory) catalog: a table exists when its folder holds a committed
write (``_SUCCESS``). Hidden storage columns start with an underscore and are
dropped by ``read_table``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

HIDDEN_PREFIX = "_"


# ---------------------------------------------------------------- file system


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def path_summary(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Files and bytes under a path, and when the path itself last changed (milliseconds)."""
    fs, p = _fs_path(spark, path)
    under = fs.getContentSummary(p)
    return under.getFileCount(), under.getLength(), fs.getFileStatus(p).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a short text file (parents included)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a short text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def new_scratch_path(spark: SparkSession, parent: str) -> str:
    """A fresh, not yet existing folder under ``parent`` for one run's intermediate data."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex}"


def remove_scratch_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created with ``new_scratch_path``."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_scratch_path(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder this run created its lasting place, where nothing may be yet."""
    fs, p = _fs_path(spark, path)
    _, target = _fs_path(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(p, target):
        raise OSError(f"cannot move {path} to {to}")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: the session's checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session; only a local session without one
    gets a fresh temporary folder of its own. A cluster session without one is an error,
    as a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate data")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder (``spark.checkpoint.dir`` itself, not the per-context
    folder Spark makes inside it), for data that later sessions should find again."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)).rstrip("/")


class RoundCopy:
    """The result of an iteration's round, written to the shared folder and read back; the round before is removed.

    Like a checkpoint this ends the lineage. Unlike one it also forgets the old plan's size
    estimate, which would multiply with every join of the iteration.
    """

    def __init__(self) -> None:
        self._path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._path
        self._path = new_scratch_path(spark, shared_folder(spark))
        df.write.parquet(self._path)
        if before:
            remove_scratch_path(spark, before)
        return spark.read.schema(df.schema).parquet(self._path)


# ---------------------------------------------------------------- reads


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a write to it has committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: str | StructType, hidden: dict | None = None) -> DataFrame:
    """Read a stored table with its declared schema, in declared column order, hidden columns dropped.

    ``hidden`` maps hidden partition columns to their DDL type (e.g. ``{"_bucket": "INT"}``);
    they are declared so partition discovery does not infer types, then dropped.
    """
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<") : -1].replace(":", " ")
    full = ddl + "".join(f", {c} {t}" for c, t in (hidden or {}).items())
    df = spark.read.schema(full).parquet(path)
    declared = [c.strip().split(" ")[0].strip("`") for c in _top_level(ddl)]
    return df.select(*[c for c in declared if not c.startswith(HIDDEN_PREFIX)])


def _top_level(ddl: str) -> list[str]:
    from paddock.feeds import split_ddl  # feeds imports nothing from here; deferred to keep layers apart

    return split_ddl(ddl)


# ---------------------------------------------------------------- writes


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Gather each partition value's rows into few write tasks (one file each, not one per task).

    The ``rebalance`` hint lets adaptive execution split a partition value holding a large
    share of the rows over several tasks and merge small ones, so files stay evenly sized.
    """
    return df.hint("rebalance", partition_by)


def write_snapshot(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> None:
    """Replace a whole table (static overwrite), optionally laid out by one column.

    Rows that are ``gathered`` already, each partition value in few tasks, are not shuffled again.
    """
    if partition_by:
        (df if gathered else clustered(df, partition_by)).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; create the table when missing.

    The overwrite mode is set on this write, not on the session, so other writes keep static semantics.
    A missing table is created with a plain write, which leaves the commit marker that
    ``table_exists`` looks for (a dynamic overwrite commits partition folders only).
    """
    if not table_exists(df.sparkSession, path):
        write_snapshot(df, path, partition_by, gathered)
        return
    (
        (df if gathered else clustered(df, partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def add_to_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Add rows to a table's partitions as new files; the files that are there stay as they are."""
    df.write.mode("append").partitionBy(partition_by).parquet(path)


def empty_partition(df: DataFrame, path: str, partition_by: str, value: object) -> None:
    """Leave one partition of a table without rows; ``df`` has the table's columns."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={folder}")


def create_typed_table(spark: SparkSession, path: str, schema: str, partition_by: str | None = None) -> bool:
    """Create an empty table with a declared schema unless it exists. Returns True when created."""
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    write_snapshot(empty, path, partition_by)
    return True


def create_layer(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (a warehouse layer) unless it exists."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def reset_layer(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a layer with all its table definitions and create it again empty."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    create_layer(spark, name, location)


def register_table(
    spark: SparkSession, database: str, name: str, path: str, schema: str, partition_by: str | None = None
) -> None:
    """Point a catalog table at a stored folder (re-created so its list of partitions is fresh)."""
    table = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    layout = f"PARTITIONED BY ({partition_by}) " if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet {layout}LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
