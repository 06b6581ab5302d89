"""Packing documents into training windows of several lengths, without padding.

Documents are routed to the smallest window length that holds them, so short
ones need not share a long window with strangers. The longest windows are
packed first; the gap that a document leaves is filled from the shorter tiers,
by one or two lengths that fit exactly, else by the longest that fits, and at
last by the beginning of a longer document, whose rest stays in the pool.

How documents combine depends on their lengths alone. The plan is made from
one count per length, at most ``tiers[-1]`` numbers whatever the input, and
Spark looks up the places of each document in it. Windows are numbered from
long to short. As their lengths are powers of two, groups of ``step_tokens``
successive tokens (training steps) never cut a window, and all but the last hold
equally many tokens.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.encode import word_encoder
from wardbook.llm.frames import stage
from wardbook.llm.words import slices

TIERS = (256, 512, 1024, 2048)
#: Tokens of a training step: 32 windows of 2,048, or more shorter ones.
STEP_TOKENS = 65_536
#: Documents of one length are numbered in this many independent groups, so a frequent length is no single task.
GROUPS = 512
ITEMS = "doc_id long, start long, length long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Token ids of each document with ``end_id`` after them; more than ``longest`` are cut into full windows and a rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, limit=4 << 20):
            ids, bounds = encoder.encode(batch["text"])
            rows: list[tuple] = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                rows += [(doc_id, i, len(part := own[i:i + longest]), len(own), part.tobytes())
                         for i in range(0, len(own), longest)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ITEMS)


class Pool:
    """What is left to pack: per length, runs (length at first, first number, count, tokens already taken)."""

    def __init__(self, counts: dict[int, int], longest: int):
        self.left = np.zeros(longest + 1, np.int64)
        self.runs: dict[int, deque] = defaultdict(deque)
        for length, count in counts.items():
            self.add(length, (length, 0, count, 0))

    def add(self, length: int, run: tuple[int, int, int, int]) -> None:
        self.runs[length].append(run)
        self.left[length] += run[2]

    def take(self, length: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        self.left[length] -= count
        while count:
            origin, first, size, taken = self.runs[length].popleft()
            used = min(size, count)
            if used < size:
                self.runs[length].appendleft((origin, first + used, size - used, taken))
            count -= used
            yield origin, first, used, taken


def fill_gap(gap: int, left: np.ndarray, below: int) -> list[tuple[int, int]]:
    """(length, tokens used of it) for pieces that fill ``gap``, from lengths up to ``below`` where there are any.

    Changes ``left``. Fewer tokens come back only if nothing is left at all.
    """
    found: list[tuple[int, int]] = []
    while gap:
        lengths = np.flatnonzero(left[:min(gap, below) + 1])[::-1]
        if not len(lengths):
            lengths = np.flatnonzero(left[:gap + 1])[::-1]
        rest = gap - lengths
        pairs = np.flatnonzero((rest <= lengths) & (left[rest] > (rest == lengths)) & (rest > 0))
        if len(lengths) and lengths[0] == gap:
            chosen = [(gap, gap)]
        elif len(pairs):
            chosen = [(int(x), int(x)) for x in (lengths[pairs[0]], rest[pairs[0]])]
        elif len(lengths):
            chosen = [(int(lengths[0]), int(lengths[0]))]
        else:
            longer = np.flatnonzero(left)
            if not len(longer):
                break
            chosen = [(int(longer[0]), gap)]
        for length, used in chosen:
            left[length] -= 1
            gap -= used
        found += chosen
    return found


def plan_windows(counts: dict[int, int], tiers: tuple[int, ...]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Where documents go, and (window length, windows) from long to short.

    Rows: length, first, count, start, size, sequence, offset. Of the documents
    ``first`` to ``first + count - 1`` of a length, the tokens from ``start`` on, ``size``
    of them, go to ``offset`` in successive sequences from ``sequence`` on.
    """
    pool, rows, windows, sequence = Pool(counts, tiers[-1]), [], [], 0
    for below, size in reversed(list(zip((0, *tiers), tiers))):
        begin = sequence
        while len(own := np.flatnonzero(pool.left[below + 1:size + 1])):
            longest = below + 1 + int(own[-1])
            left = pool.left.copy()
            left[longest] -= 1
            pattern = [(longest, longest), *fill_gap(size - longest, left, below or size)]
            need = Counter(length for length, _ in pattern)
            repeats = int(min(pool.left[length] // n for length, n in need.items()))
            offset, rests = 0, []
            for length, used in pattern:
                at = sequence
                for origin, first, count, start in pool.take(length, repeats):
                    rows.append((origin, first, count, start, used, at, offset))
                    at += count
                    if used < length:
                        rests.append((length - used, (origin, first, count, start + used)))
                offset += used
            for rest in rests:
                pool.add(*rest)
            sequence += repeats
        windows.append((size, sequence - begin))
    return np.array(rows, np.int64).reshape(-1, 7), windows


class Places:
    """The plan, to look up by length and number: for each stretch of numbers, the pieces that share it."""

    def __init__(self, rows: np.ndarray):
        keys, sizes, found = [], [], []
        for length in np.unique(rows[:, 0]):
            own = rows[rows[:, 0] == length]
            first, end = own[:, 1], own[:, 1] + own[:, 2]
            for begin in np.unique(first):
                pieces = own[(first <= begin) & (begin < end)]
                keys.append(int(length) << 48 | int(begin))
                sizes.append(len(pieces))
                found.append(np.c_[pieces[:, 3:5], pieces[:, 5] - pieces[:, 1], pieces[:, 6]])
        self.keys = np.array(keys, np.int64)
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.found = np.concatenate(found) if found else np.zeros((0, 4), np.int64)

    def of(self, length: int, number: int) -> np.ndarray:
        """Rows (start, size, sequence less number, offset)."""
        at = int(np.searchsorted(self.keys, length << 48 | number, side="right")) - 1
        return self.found[self.ends[at - 1] if at else 0:self.ends[at]]


def pack_in_tiers(documents: DataFrame, tokenizer: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS,
                  step_tokens: int = STEP_TOKENS) -> DataFrame:
    """All token ids of all documents in windows of the lengths ``tiers`` (rising powers of two).

    ``documents`` has doc_id and text; other columns are ignored. A null text is
    just ``end_id``; repeated rows and null ids are packed one by one; no rows
    give no windows. Every window is full except the last one of all.

    One row per piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with ``end_id``), sequence_id, offset in
    the sequence, window (its length) and step (its training step).
    """
    items = stage(encode_documents(documents, tokenizer, end_id, tiers[-1]), "encoded-documents")
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(GROUPS)).cast("int")
    grouped = items.withColumn("part", group)
    sizes = stage(grouped.groupBy("length", "part").count(), "document-lengths")
    counts = {r["length"]: r["count"] for r in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    rows, windows = plan_windows(counts, tiers)
    places = Places(rows)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    numbered = grouped.withColumn("own", own).join(begins, ["length", "part"]).withColumn("number", F.col("before") + F.col("own") - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 8 << 20):
            pieces = []
            for doc_id, start, length, tokens, ids, number in zip(*[c.to_pylist() for c in batch.columns]):
                for at, size, sequence, offset in places.of(length, number).tolist():
                    pieces.append((doc_id, start + at, size, tokens, ids[4 * at:4 * (at + size)], sequence + number, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*pieces), (*[pa.int64()] * 4, pa.binary(), *[pa.int64()] * 2))],
                ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    packed = numbered.select("doc_id", "start", "length", "doc_tokens", "ids", "number").mapInArrow(run, PIECES)
    window, before, sequence, tokens = F.lit(None).cast("int"), F.lit(None).cast("long"), 0, 0
    for size, count in windows:
        inside = F.col("sequence_id") >= sequence
        window = F.when(inside, size).otherwise(window)
        before = F.when(inside, (F.col("sequence_id") - sequence) * size + tokens).otherwise(before)
        sequence, tokens = sequence + count, tokens + size * count
    return packed.select("*", window.alias("window"), F.floor(before / step_tokens).alias("step"))
