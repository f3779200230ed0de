"""Cutting lineage: intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.session import fresh_folder


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the cluster's shared
    folder (``spark.checkpoint.dir``) and return the stored table.

    Later steps read the files instead of recomputing, so a lost executor
    costs only its own tasks, and joins can see the table's real size."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
