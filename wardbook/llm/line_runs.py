"""Line de-duplication with levelled sorted runs of line hashes.

Documents arrive in batches of rising doc_id. The hashes of all lines kept so
far lie in sorted runs: Spark tables bucketed and sorted by hash, so a new
batch meets them in merge joins without shuffling them again. A batch keeps a
line if no run holds its hash and no smaller doc_id of the batch has it; its
new hashes become a run of their own. When a level has ``FAN_IN`` runs they are
merged into one run of the next level, so a batch never meets more than a few
runs per level and each hash is rewritten once per level. Everything is
DataFrame code; the runs lie in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.frames import attach, stage
from wardbook.session import scratch_folder

EDGE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FAN_IN = 3
HASH = ["hash_a", "hash_b"]


class SortedRuns:
    """The hashes seen so far, as levels of sorted runs without common hashes."""

    def __init__(self, spark: SparkSession):
        # One bucket per shuffle partition: each task then writes one file, and joins take the runs as they lie.
        self.spark, self.buckets = spark, int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def write(self, hashes: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (hashes.repartition(self.buckets, *HASH).write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", scratch_folder(self.spark, name)).saveAsTable(name))
        return self.spark.table(name)

    def add(self, firsts: DataFrame) -> DataFrame:
        """Store those rows of (hash_a, hash_b, doc_id), unique by hash, whose hash is new; return them."""
        for run in (run for level in self.levels for run in level):
            firsts = firsts.join(run, HASH, "left_anti")
        new = self.write(firsts)
        self.levels[0].append(new)
        for depth, level in enumerate(self.levels):
            if len(level) < FAN_IN:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self.write(reduce(DataFrame.unionByName, level)))
            level.clear()
        return new


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line, hash_a, hash_b) of every line with a key of at least ``min_chars`` code points."""
    lines = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(F.split(F.translate("text", UPPER, LOWER), "\n", -1)).alias("line", "key"))
    keyed = lines.where(F.length("key") >= min_chars).withColumn("key", F.btrim("key", F.lit(EDGE_SPACE)))
    return keyed.where(F.length("key") >= min_chars).select(
        "doc_id", "line", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))


def kept_text(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions (sorted), joined again; linear in the number of lines."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    gaps = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.array_join(F.flatten(gaps), "\n")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and n_lines and n_dropped added.

    A line's key is the line without ASCII white space at its ends, A-Z as a-z.
    Of lines with equal keys of at least ``min_chars`` code points, only those in
    the document of the smallest doc_id stay, all of them. Keys are compared by
    two 64-bit hashes. A null or empty text is one empty line and comes back
    empty. A row without doc_id keeps its text; rows of one doc_id count as one
    document. Other columns stay, except earlier n_lines and n_dropped.
    """
    hashes = stage(line_hashes(documents.select("doc_id", "text"), min_chars), "line-hashes")
    steps = [i / batches for i in range(1, batches)]
    bounds = [None, *sorted(set(hashes.approxQuantile("doc_id", steps, 0.01))), None]
    runs, dropped = SortedRuns(documents.sparkSession), []
    for low, high in zip(bounds, bounds[1:]):
        batch = hashes
        if low is not None:
            batch = batch.where(F.col("doc_id") > int(low))
        if high is not None:
            batch = batch.where(F.col("doc_id") <= int(high))
        kept = runs.add(batch.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))).withColumnRenamed("doc_id", "first")
        dropped.append(batch.join(kept, HASH, "left").where("first IS NULL OR doc_id > first").select("doc_id", "line"))
    positions = reduce(DataFrame.unionByName, dropped).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("n_dropped"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    none = F.array().cast("array<int>")
    joined = attach(documents, positions, "doc_id").withColumn("n_dropped", F.coalesce("n_dropped", none))
    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("text", F.when(F.size("n_dropped") == 0, F.coalesce("text", F.lit("")))
                        .otherwise(kept_text(lines, F.col("n_dropped"))))
            .withColumn("n_dropped", F.size("n_dropped").cast("long")))


def line_digests(documents: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    return drop_repeated_lines(documents.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


LINE_DIGESTS_SQL = r"""WITH split AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM split
),
marked AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id"""
