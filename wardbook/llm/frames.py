"""Shared DataFrame steps: reading tables, cutting lineage in the shared folder, joining results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import scratch_folder


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks that it held.
    """
    path = scratch_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def attach(frame: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left-join result columns by ``key``; columns of the same name (in any case) in ``frame`` are replaced."""
    new = {c.lower() for c in results.columns if c != key}
    kept = [c for c in frame.columns if c.lower() not in new]
    return frame.select(*[F.col(f"`{c}`") for c in kept]).join(results, key, "left")
