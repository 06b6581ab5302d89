"""Comparing all members of a group with each other in blocks.

A group is cut into blocks of about ``size`` members, and each pair of blocks
becomes one unit of work with its own rows, so no task holds a whole group and
a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, key: list[str], member: str, size: int) -> DataFrame:
    """Repeat members (of groups of two or more) per pair of blocks: adds ``side`` (own block) and ``unit``."""
    counts = members.groupBy(*key).agg(F.count(member).alias("members")).where("members > 1").select(
        *key, F.ceil(F.col("members") / size).cast("int").alias("blocks"))
    sided = members.join(counts, key).withColumn("side", F.pmod(F.xxhash64(member, *key), F.col("blocks")).cast("int"))
    return sided.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "unit", F.xxhash64(*key, F.least("side", "other"), F.greatest("side", "other"))).drop("other", "blocks")


def by_unit(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit")


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit from batches sorted by ``unit``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch["unit"].to_numpy())) + 1
        for at, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(at, end - at)
            if held and held[0]["unit"][0] != part["unit"][0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
