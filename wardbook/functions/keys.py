"""Consecutive surrogate keys in feed order, without a single-partition window over the rows.

The order is a list of grouping columns (such as feed_file) followed by one
numeric position (such as line_no). Positions are cut into buckets of at most
``bucket_rows`` consecutive values per group, so even one huge feed file is
spread over many window partitions of bounded size. Each row is ranked inside
its bucket; a running sum over the table of bucket counts (one row per
bucket, far smaller than the data) gives each bucket's offset.

The result is a pure function of the input rows: it does not depend on
partitioning, file sizes or worker count, and a recomputed task after a lost
executor produces the same numbers, so no checkpoint is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1_000_000


def number_in_order(df: DataFrame, order: list[str], id_col: str, start: int = 1,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order`` (a total order; last column numeric)."""
    *groups, pos = order
    keys = [*groups, "_seq_bucket"]
    keyed = df.withColumn("_seq_bucket", F.floor(F.col(pos) / F.lit(bucket_rows)))
    in_bucket = Window.partitionBy(*keys).orderBy(pos)
    ranked = (keyed.withColumn("_seq_rank", F.row_number().over(in_bucket))
              .withColumn("_seq_size", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    sizes = ranked.filter(F.col("_seq_rank") == 1).select(*keys, "_seq_size")
    # One row per bucket: a single ordered window here is bounded by the bucket count.
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_seq_size").over(before), F.lit(0)).alias("_seq_off"))
    numbered = ranked.join(offsets, keys)
    new_id = (F.lit(start) + F.col("_seq_off") + F.col("_seq_rank") - 1).cast("long")
    return numbered.withColumn(id_col, new_id).drop("_seq_bucket", "_seq_rank", "_seq_size", "_seq_off")
