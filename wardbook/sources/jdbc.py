"""Exchanging the hospital tables with a relational database over JDBC.

Reads are split into parallel range queries on each table's numeric key, so
a large table is fetched by many tasks; writes use batched inserts from every
partition. Credentials and the URL come from the caller. Timestamps stay
zone-free (``preferTimestampNTZ``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.schema import TABLE_KEYS, TABLE_SCHEMAS, Hospital
from wardbook.sources.tables import conform


def write_jdbc(db: Hospital, url: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 10000) -> None:
    """Write the eight tables in dependency order (parents before children)."""
    order = ["rooms", "employees", "insurance", "emergency_contacts", "patients", "admissions",
             "assigned_doctors", "treatments"]
    props = {"batchsize": str(batch_size), **properties}
    for table in order:
        conform(db.table(table), table).write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partitions: int = 8) -> DataFrame:
    """Read one table in ``partitions`` parallel ranges of its first key column."""
    key = TABLE_KEYS[table][0]
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    reader = spark.read.option("preferTimestampNTZ", "true")
    if bounds is None or bounds[0] is None:
        df = reader.jdbc(url, table, properties=properties)
    else:
        df = reader.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                         numPartitions=partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table].fields])


def read_jdbc(spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 8) -> Hospital:
    """The eight tables read from the database as a :class:`Hospital`."""
    return Hospital(spark, None, {t: read_jdbc_table(spark, url, t, properties, partitions) for t in TABLE_SCHEMAS})
