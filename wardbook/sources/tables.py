"""Parquet storage of the hospital tables with fixed schemas.

Each table lives in its own Parquet folder ``<root>/<table>``. Writes cast
every column to the declared type first, so a table on disk always has the
declared schema; reads pass that schema, so nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.schema import TABLE_SCHEMAS, Hospital


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields])


def table_path(root: str, table: str) -> str:
    return root.rstrip("/") + "/" + table


def write_table(df: DataFrame, root: str, table: str, mode: str = "append") -> None:
    conform(df, table).write.mode(mode).parquet(table_path(root, table))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(root, table))


def create_tables(spark: SparkSession, root: str) -> None:
    """Create every table folder that does not exist yet, empty, with its schema."""
    for table, schema in TABLE_SCHEMAS.items():
        if not path_exists(spark, table_path(root, table)):
            spark.createDataFrame([], schema).write.mode("append").parquet(table_path(root, table))


def read_store(spark: SparkSession, root: str) -> Hospital:
    """The eight tables of a store folder as a :class:`Hospital`."""
    return Hospital(spark, None, {t: read_table(spark, root, t) for t in TABLE_SCHEMAS})


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly below ``path``, by name; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f"{path}/{entry.getPath().getName()}" for entry in fs.listStatus(hadoop_path) if entry.isDirectory())


def export_parquet_tables(db: Hospital, root: str) -> DataFrame:
    """Write the eight tables under ``root`` and read them back with their declared schemas.

    Returns one row per table with rows_in (read from the source) and
    rows_out (read back). The counts are two small aggregate jobs per table.
    """
    spark = db.spark
    rows = []
    for table in TABLE_SCHEMAS:
        source = db.table(table)
        write_table(source, root, table, mode="overwrite")
        back = read_table(spark, root, table)
        rows.append((table, source.count(), back.count()))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables (empty when they are equal as multisets)."""
    ca = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_a"))
    cb = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("_b"))
    return ca.join(cb, [ca[c].eqNullSafe(cb[c]) for c in a.columns], "full").filter(
        F.coalesce(F.col("_a"), F.lit(0)) != F.coalesce(F.col("_b"), F.lit(0)))
