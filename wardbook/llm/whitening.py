"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are brought to bidiagonal form by turns: the product Xv
gives the next left direction, X'u the next right one, each made orthogonal
to all earlier ones. The small bidiagonal matrix has the singular values of X, so
its decomposition gives the components and their deviations.

Rows are stored once in blocks and kept in memory and on disk while they are used.
Each step is one pass over them, and each task adds up its own products. A left direction has one entry per row; as
it is a combination of the columns of X, the driver keeps its coefficients, one
per dimension, instead.

Entries are first put on a grid of whole numbers. Sums are then exact: they depend
neither on the order of rows nor on how far the entries lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.frames import stage

#: An entry c becomes floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 64, 1_000_000
#: Entries per stored block of rows.
BLOCK_ENTRIES = 1 << 18
#: Directions whose length is below this share of the largest count as zero.
TINY = 1e-12
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

Measure = Callable[[np.ndarray], np.ndarray]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Ids and vectors without null or non-finite entries."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return embeddings.select("vec_id", entries.alias("vector")).where(finite & (F.size("vector") > 0))


def grid_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Rows of ``width`` entries on the grid, as blocks of 64-bit whole numbers with their ids."""
    size = max(1, BLOCK_ENTRIES // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                entries = np.floor(GRID * batch["vector"].flatten().to_numpy()).astype("<i8") + ORIGIN
                yield pa.RecordBatch.from_pydict({"ids": pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                                                  "entries": [entries.tobytes()]})

    return (vectors.where(F.size("vector") == width).select(F.col("vec_id").cast("long"), "vector")
            .mapInArrow(run, "ids array<long>, entries binary"))


def matrix(entries: bytes, width: int) -> np.ndarray:
    return np.frombuffer(entries, "<i8").reshape(-1, width)


def total(rows: RDD, measure: Measure) -> np.ndarray:
    """Sum of ``measure`` (an array of the same shape for each) over all blocks of rows.

    Each task adds up its own blocks, so the driver adds one small array per task and nothing is shuffled.
    """
    return rows.map(measure).reduce(np.add)


def orthogonal(vector: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Without its parts along the columns of ``earlier``; the second time removes what rounding left."""
    for _ in range(2):
        vector = vector - earlier @ (earlier.T @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Right directions V and upper bidiagonal B with XV = UB for orthonormal U, V.

    ``product(c)`` returns X'(Xc) and the squared length of Xc. All ``width`` steps
    are taken, so that equal deviations are found as often as they occur. Where a
    direction is used up, the next one starts anew at random.
    """
    random = np.random.default_rng(0)
    right, coefficients, images, bidiagonal = (np.zeros((width, width)) for _ in range(4))
    v, largest = random.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    for k in range(width):
        right[:, k] = v
        c = v - (bidiagonal[k - 1, k] * coefficients[:, k - 1] if k else 0)
        image, square = product(c)
        for _ in range(2):
            along = coefficients[:, :k].T @ image  # lengths of Xc along the earlier left directions
            c, image = c - coefficients[:, :k] @ along, image - images[:, :k] @ along
            square -= along @ along
        alpha = np.sqrt(max(square, 0.0))
        largest = max(largest, alpha)
        if alpha > TINY * largest:
            bidiagonal[k, k] = alpha
            coefficients[:, k], images[:, k] = c / alpha, image / alpha
        if k + 1 < width:
            following = orthogonal(images[:, k] - alpha * v, right[:, :k + 1])
            beta = np.linalg.norm(following)
            if beta > TINY * largest:
                bidiagonal[k, k + 1] = beta
            else:
                following = orthogonal(random.standard_normal(width), right[:, :k + 1])
            v = following / np.linalg.norm(following)
    return right, bidiagonal


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Each vector along the strongest components, scaled to unit variance.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Vectors that
    are null or empty or hold null or non-finite entries are left out, and so are
    those of another length than most. Repeated rows count and come back one by
    one. No vectors give no rows, and a component along which nothing varies is
    left out.

    One row per vector and component: n (vectors), deviation (sum over dimensions of
    the squared n * x - sum of x, null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (largest difference
    between the covariance of all whitened values and the identity).
    """
    vectors = usable_vectors(embeddings)
    widths = vectors.groupBy(F.size("vector").alias("width")).count().collect()
    if not widths:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    width = max((r["count"], r["width"]) for r in widths)[1]
    blocks = stage(grid_blocks(vectors, width), "vector-blocks")
    rows = blocks.rdd.map(lambda r: matrix(r["entries"], width)).persist(StorageLevel.MEMORY_AND_DISK)
    *sums, n = map(int, total(rows, lambda x: np.append(x.sum(0), len(x))))
    whole, rest = np.divmod(np.array(sums), n)

    def deviations(x: np.ndarray) -> np.ndarray:
        """n * x - sum, exactly."""
        return n * (x - whole) - rest

    def product(c: np.ndarray) -> tuple[np.ndarray, float]:
        def measure(x: np.ndarray) -> np.ndarray:
            centred = deviations(x) / n
            along = centred @ c
            return np.append(along @ centred, along @ along)
        *image, square = total(rows, measure)
        return np.array(image), square

    variance = total(rows, lambda x: ((deviations(x) / n) ** 2).sum(0)).sum() / n
    right, bidiagonal = bidiagonalise(product, width)
    _, lengths, turned = np.linalg.svd(bidiagonal)
    kept = min(components, int((lengths > 1e-9 * lengths[0]).sum()))
    spread = lengths[:kept] ** 2 / n
    scaled = right @ turned[:kept].T / np.sqrt(spread)
    if not kept:
        rows.unpersist()
        return embeddings.sparkSession.createDataFrame([], RESULT)

    def moments(x: np.ndarray) -> np.ndarray:
        white = deviations(x) / n @ scaled
        return np.append(white.sum(0), white.T @ white)

    first, second = np.split(total(rows, moments) / n, [kept])
    rows.unpersist()
    error = float(np.abs(second.reshape(kept, kept) - np.outer(first, first) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, entries in zip(batch["ids"], batch["entries"]):
                x = matrix(entries.as_buffer(), width)
                exact = deviations(x)
                too_large = (exact.astype(float) ** 2).sum(1) >= 2.0 ** 63
                repeated = lambda values: np.repeat(values, kept)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values.take(pa.array(repeated(np.arange(len(x))))),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * kept, n), "deviation": pa.array(repeated((exact ** 2).sum(1)), mask=repeated(too_large)),
                    "whitened": (exact / n @ scaled).ravel(), "explained": np.tile(spread / variance, len(x)),
                    "identity_error": np.full(len(x) * kept, error)})

    return blocks.mapInArrow(run, RESULT)
