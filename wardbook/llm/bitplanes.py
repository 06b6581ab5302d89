"""Token id files: bit planes of fixed-size id blocks, each compressed with zstandard, and an index of chunks.

A file row (chunk) holds whole documents in ascending doc_id order. Its ids
are cut into blocks of ``BLOCK`` ids; each block is transposed so that bit k of
all its ids lies together as plane k, with as many planes as the largest id
needs. High planes are nearly constant and shrink to a few bytes. Chunks are
rows of a Parquet table, so they go to any store that Spark can write; the
index table gives the number of ids before each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.encode import word_encoder
from wardbook.llm.words import slices

BLOCK = 65_536
CHUNK_COLUMNS = "part int, chunk int, n_ids long, doc_ids array<long>, sizes array<long>, blocks array<array<binary>>"


def pack_block(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The bit planes of a block, lowest bit first."""
    return [compressor.compress(np.packbits((ids >> k & 1).astype(np.uint8)).tobytes())
            for k in range(int(ids.max()).bit_length())]


def unpack_block(planes: list[bytes], size: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    ids = np.zeros(size, "<u4")
    for k, plane in enumerate(planes):
        bits = np.frombuffer(decompressor.decompress(plane), np.uint8)
        ids |= np.unpackbits(bits, count=size).astype(np.uint32) << np.uint32(k)
    return ids


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode all documents, end each with ``end_id`` and write chunks to ``path``/chunks, the index to ``path``/index.

    Ids stand in ascending doc_id order (null first; rows of one doc_id keep any
    order). A null or empty text is just the end id. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = word_encoder(tokenizer), zstandard.ZstdCompressor(level=3)
        part = TaskContext.get().partitionId()
        for chunk, batch in enumerate(slices(batches, limit=6 << 20)):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            blocks = [pack_block(ids[i:i + BLOCK], compressor) for i in range(0, len(ids), BLOCK)]
            row = {"part": part, "chunk": chunk, "n_ids": len(ids), "doc_ids": batch["doc_id"].to_pylist(),
                   "sizes": (np.diff(bounds) + 1).tolist(), "blocks": blocks}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], [*row])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    chunks = ordered.sortWithinPartitions("doc_id").mapInArrow(run, CHUNK_COLUMNS)
    chunks.write.parquet(f"{path}/chunks")
    stored = documents.sparkSession.read.schema(CHUNK_COLUMNS).parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    rows_before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per write task meets in the single window; chunks are summed within their task's part.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(rows_before(Window.orderBy("part"))), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n_ids").over(rows_before(Window.partitionBy("part").orderBy("chunk"))), F.lit(0))
    index = stored.withColumn("within", within).join(parts, "part").select(
        "part", "chunk", "n_ids", (F.col("before") + F.col("within")).alias("first_id"))
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                total, blocks = row["n_ids"], row["blocks"]
                ids = np.concatenate([unpack_block(planes, min(BLOCK, total - i * BLOCK), decompressor)
                                      for i, planes in enumerate(blocks)])
                ends = np.cumsum(row["sizes"])
                starts, count = ends - row["sizes"], len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()), pa.array([row["chunk"]] * count, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "chunk", "doc_id", "within", "ids"])

    chunks = spark.read.schema(CHUNK_COLUMNS).parquet(f"{path}/chunks")
    # A row holds megabytes of ids, so few go to Python at once.
    texts = chunks.mapInArrow(run, "part int, chunk int, doc_id long, within long, ids binary")
    index = spark.read.parquet(f"{path}/index").select("part", "chunk", "first_id")
    return texts.join(index, ["part", "chunk"]).select("doc_id", (F.col("first_id") + F.col("within")).alias("start"), "ids")


def token_file_digests(documents: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write all documents to new token files and describe each document as read back from them."""
    write_token_files(documents, path, tokenizer)
    back = read_token_files(documents.sparkSession, path)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
