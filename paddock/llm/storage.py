"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.tables import new_scratch_path, shared_folder


def stored(df: DataFrame) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back.

    Like a checkpoint this ends the lineage, so that a lost executor cannot undo the work, and
    it takes a fraction of the space. The files stay for as long as the shared folder keeps them.
    """
    path = new_scratch_path(df.sparkSession, shared_folder(df.sparkSession))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
