"""Best-fit packing of token pieces into sequences of a fixed capacity, planned on the counts per length.

How pieces combine depends on their lengths alone, so the plan is made from a
table with one count per length, at most ``capacity`` rows whatever the input.
For the longest length left, the plan looks for one, two or three lengths that
fill the gap exactly (exact complements) and repeats the find as often as the
counts allow. If there is none, the longest length that fits takes its place in
the gap (best fit) and the search goes on with what remains. Spark then numbers
the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.encode import word_encoder
from wardbook.llm.frames import stage
from wardbook.llm.words import slices

#: Pieces of one length are numbered in this many independent groups, so a frequent length is no single task.
GROUPS = 512
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``capacity`` into full pieces and a rest.

    Gives doc_id, piece (from 0), start (ids of the document before it), length
    and ids (little-endian unsigned 32-bit). A null text is just the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, limit=6 << 20):
            ids, bounds = encoder.encode(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                rows += [(doc_id, i // capacity, i, len(part := own[i:i + capacity]), part.tobytes())
                         for i in range(0, len(own), capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_COLUMNS)


def exact_complement(gap: int, counts: np.ndarray) -> list[int] | None:
    """One, two or three available lengths with the sum ``gap``, longest first; None if there are none."""
    if counts[gap]:
        return [gap]
    present = np.flatnonzero(counts[:gap])[::-1]
    for first in (None, *present):
        rest = gap - (first or 0)
        sums = np.flatnonzero(counts[:rest])[::-1]
        if first is not None:
            sums = sums[sums <= first]
        other = rest - sums
        fits = np.flatnonzero((other > 0) & (other <= sums) & (counts[other] > 0))
        for i in fits:
            found = [int(x) for x in (first, sums[i], other[i]) if x is not None]
            if all(counts[x] >= n for x, n in Counter(found).items()):
                return found
    return None


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths of one sequence, how often) that use every piece once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            left, pattern, gap = counts.copy(), [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = exact_complement(gap, left)
                if found is None:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                for length in found:
                    left[length] -= 1
                    gap -= length
                pattern += found
            need = Counter(pattern)
            repeats = int(min(counts[length] // n for length, n in need.items()))
            for length, n in need.items():
                counts[length] -= n * repeats
            plan.append((pattern, repeats))
    return plan


def plan_places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Runs of places sorted by (length, first): piece number ``first + i`` of a length goes to sequence + i at offset."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length (1 to ``capacity``).

    Sequences hold at most ``capacity`` tokens without gaps. Other columns stay,
    except earlier sequence_id and offset. Repeated rows are packed one by one;
    no rows give no sequences. The frame is read more than once, so pass a stored one.
    """
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = plan_places(plan_sequences(lengths, capacity))
    kept = [f"`{c}`" for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")
    grouped = pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long").alias("size"), group.alias("part"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("size", "part").count().select(
        "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("size", "part").orderBy("row.doc_id", "row.piece"))
    numbered = grouped.withColumn("own", own).join(starts, ["size", "part"]).select(
        "row", "size", (F.col("before") + F.col("own") - 1).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"] << 48 | places["first"]
        for batch in batches:
            number, size = (batch[c].to_numpy() for c in ("number", "size"))
            at = np.searchsorted(keys, size << 48 | number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(places["sequence"][at] + number - places["first"][at]),
                 pa.array(places["offset"][at])], ["row", "sequence_id", "offset"])

    row_type = grouped.schema["row"].dataType.simpleString()
    placed = numbered.mapInArrow(run, f"row {row_type}, sequence_id long, offset long")
    return placed.select("row.*", "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with the CRC-32 of its ids, its sequence and its offset there.

    With ``keep_ids``, the ids themselves follow as little-endian unsigned 32-bit numbers.
    """
    kept = ["ids"] if keep_ids else []
    pieces = cut_pieces(documents, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *kept)
    return pack(stage(pieces, "token-pieces"), capacity)
