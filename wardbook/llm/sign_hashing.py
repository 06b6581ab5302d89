"""Near-duplicate vectors: random-hyperplane sign hashing, exact cosines, connected components.

Each table cuts space with its own random hyperplanes; a vector's key is the
row of sides it lies on, so close vectors often share a key. Vectors of a
common key are compared exactly in blocks, one block pair per group of rows:
only sums and one neighbour per vector leave a task, never the pairs. A pair
that shares keys in several tables counts in the first of them. Equal vectors
are handled once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.blocks import block_pairs, by_unit, units
from wardbook.llm.components import connected_components
from wardbook.llm.frames import stage

#: At cosine 0.98 a pair shares one side of a plane with chance 0.936, a key of 16 planes with 0.35, and misses all 28 tables with 7e-6.
TABLES, PLANES = 28, 16
BLOCK = 512


@lru_cache(maxsize=8)
def hyperplanes(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, TABLES * PLANES))


def side_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per vector and table."""
    sides = (vectors @ hyperplanes(vectors.shape[1]) >= 0).reshape(len(vectors), TABLES, PLANES)
    return sides @ (1 << np.arange(PLANES))


def with_keys(classes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            keys = np.zeros((batch.num_rows, TABLES), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                flat = batch["vector"].take(pa.array(rows)).flatten().to_numpy()
                keys[rows] = side_keys(flat.reshape(len(rows), size))
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * TABLES, keys.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])
    return classes.mapInArrow(run, "id long, label string, size long, vector array<double>, keys array<int>")


def local_hubs(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links (a, b) connect each of ``count`` positions to."""
    hubs = np.arange(count)
    while True:
        least = np.minimum(hubs[a], hubs[b])
        after = hubs.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == hubs).all():
            return hubs
        hubs = after


def compare_blocks(rows: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Links within one group of rows: a block with itself, or two blocks with each other."""
    table = rows["table"][0].as_py()
    order = np.argsort(rows["id"].to_numpy())
    ids, sizes, side = (rows[c].to_numpy()[order] for c in ("id", "size", "side"))
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES)[order]
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    a, b = left[a], right[b]
    if side.min() == side.max():
        a, b = a[a < b], b[a < b]
    if not len(a):
        return None
    hubs = local_hubs(len(ids), a, b)
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    links = np.bincount(a[new], sizes[b[new]], len(ids)) + np.bincount(b[new], sizes[a[new]], len(ids))
    linked = np.unique(np.r_[a, b])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)), pa.array(ids[hubs[linked]])],
        ["id", "links", "hub"])


def find_links(classes: DataFrame, threshold: float) -> DataFrame:
    """(id, links, hub): links found in one comparison, and a vector that they connect ``id`` with."""
    keyed = classes.select("id", F.hash("label", F.size("vector")).alias("kind"), F.posexplode("keys").alias("table", "key"))
    members = block_pairs(keyed, ["kind", "table", "key"], "id", BLOCK).select("id", "table", "side", "unit")
    rows = members.join(classes.select("id", "size", "vector", "keys"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            if (found := compare_blocks(unit, threshold)) is not None:
                yield found

    return by_unit(rows).mapInArrow(run, "id long, links long, hub long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest linked vec_id) and kept (vec_id = component_id).

    ``embeddings`` has vec_id, embedding (an array of numbers) and label. Vectors
    are compared if their labels are equal and not null and their lengths agree;
    a link is a cosine of at least ``threshold``. Null or zero vectors and those
    with null or non-finite components link with nothing, like rows without
    vec_id. Repeated rows count as vectors of their own.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                                F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    digest = [F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit(1), "vector").alias("digest_b")]
    usable = (vectors.withColumn("norm", norm).select("*", *digest)
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND norm > 0 AND norm < double('infinity')"))
    same = ["label", "digest_a", "digest_b"]
    sizes = usable.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("size"))
    first = usable.join(sizes.select("id", "size", *same), same).where("vec_id = id").dropDuplicates(["id"])
    classes = stage(with_keys(first.select("id", "label", "size", F.transform(
        "vector", lambda x: x / F.col("norm")).alias("vector"))), "vector-classes")
    links = stage(find_links(classes, threshold), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    found = sizes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left")
    results = found.select(*same, (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id"))
    keyed = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("label")).alias("label"), *digest)
    return keyed.join(results, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))
