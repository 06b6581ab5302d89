"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over successive words: it hashes the words at its ones
and ignores those at its zeros, so a passage with replaced words still shares
hashes. The hashes of the benchmark form a table of bounded size per block
of items; documents are scanned once per block and joined with it inside the
tasks. Around each hit the document and the item are compared word by word
on the diagonal of the hit, and the stretch with most equal words decides.

Short items have few places for a mask, so they are also found by runs of three
words, and items shorter than a mask's ones by the hash of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.words import BASE, MIX_A, WHITE_SPACE, Words, mix, slices, words_of

MASKS = ("11111111", "1101100101011", "11100010010101", "1011010001101001")
#: Bytes of benchmark text per block; a block's table takes about 20 times as much in each worker.
BLOCK_BYTES = 4 << 20
#: Items of fewer words are found whole only; those up to the second length also by the short mask, which fits
#: between any replaced words that they may have.
WHOLE, SHORT, SHORT_MASK = 8, 20, "111"
#: Share of an item's words that is enough if the item is too short for the usual number of equal words.
ENOUGH = 0.8
#: A replaced word costs a stretch as much as this many equal words gain, so at least three of four words are equal.
REPLACED_COST = 3
PUNCTUATION = np.isin(np.arange(256), [b for b in range(128) if not chr(b).isalnum()])
FILTER_BITS = 22


def seed_hashes(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every place where the mask lies within one text."""
    count = len(words.hashes) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, int(mask, 2), np.uint64)
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        total = (total + words.hashes[i:i + count]) * np.uint64(BASE) ^ (total >> np.uint64(31))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[:count] == text[len(mask) - 1:])
    return mix(total[inside]), inside


class SeedTable:
    """Benchmark items by the hashes of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = words_of(pa.array([text for _, text in items], pa.string()), PUNCTUATION | WHITE_SPACE)
        self.lengths = np.diff(self.words.first)
        self.tables = []
        longest = int(self.lengths.max(initial=0))
        for mask, least, most in [*((mask, WHOLE, longest) for mask in MASKS), (SHORT_MASK, WHOLE, SHORT),
                                  *(("1" * size, size, size) for size in range(1, WHOLE))]:
            hashes, places = seed_hashes(self.words, mask)
            size = self.lengths[np.searchsorted(self.words.first, places, side="right") - 1]
            hashes, places = (values[(size >= least) & (size <= most)] for values in (hashes, places))
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((mask, hashes[order], places[order], present, most < WHOLE))

    def hits(self, words: Words) -> np.ndarray:
        """Distinct (text, item, item word minus text word) of all common seed hashes."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, hashes, places, present, whole in self.tables:
            own, at = seed_hashes(words, mask)
            likely = present[own >> np.uint64(64 - FILTER_BITS)]
            own, at = own[likely], at[likely]
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            count = high - low
            begin = np.repeat(low - (np.cumsum(count) - count), count)
            there, here = places[begin + np.arange(count.sum())], np.repeat(at, count)
            item, text = (np.searchsorted(w.first, p, side="right") - 1 for w, p in ((self.words, there), (words, here)))
            hit = np.stack([text, item, there - here], axis=1)
            if whole:
                hit = hit[np.unique(hit[:, :2], axis=0, return_index=True)[1]]
            found.append(hit)
        return np.unique(np.concatenate(found), axis=0)

    def needed(self, min_words: int) -> np.ndarray:
        """How many equal words make an overlap with each item."""
        enough = np.ceil(ENOUGH * self.lengths - 1e-9).astype(np.int64)
        return np.where(self.lengths < WHOLE, np.minimum(self.lengths, min_words), np.minimum(enough, min_words))

    def stretch(self, words: Words, text: int, item: int, shift: int) -> tuple[int, int, int]:
        """(first word in the text, length, equal words) of the stretch with most equal words on one diagonal."""
        low = max(words.first[text], self.words.first[item] - shift)
        high = min(words.first[text + 1], self.words.first[item + 1] - shift)
        equal = words.hashes[low:high] == self.words.hashes[low + shift:high + shift]
        total = np.r_[0, np.cumsum(np.where(equal, 1, -REPLACED_COST))]
        # For each end, the first begin from which on enough words are equal.
        begins = np.searchsorted(-np.minimum.accumulate(total), -total)
        count = np.r_[0, np.cumsum(equal)]
        end = int((count - count[begins]).argmax())
        begin = int(begins[end])
        begin += int(equal[begin:end].argmax())
        return int(low - words.first[text]) + begin, end - begin, int(equal[begin:end].sum())


def find_overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Passages that documents share with benchmark items, one row per document and item.

    Gives doc_id, item_id, first_word, n_words and n_equal of the stretch with most
    equal words, at least three of four. ``min_words`` equal words are enough, or
    four fifths of the item if that is less; an item under 8 words must be there
    whole. Words are runs of letters and digits, A-Z as a-z. Null or
    empty texts, items without id and rows without doc_id overlap with nothing.
    Repeated rows give one row. Other columns are ignored.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    found = [overlaps_with(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), min_words)
             for block in range(blocks)]
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("first_word"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def overlaps_with(documents: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """Overlaps with one block of items, which is small enough for every worker."""
    rows = [tuple(row) for row in items.collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SeedTable(rows)
        needed = table.needed(min_words)
        for batch in slices(batches):
            words = words_of(batch["text"], PUNCTUATION | WHITE_SPACE)
            found = []
            for text, item, shift in table.hits(words).tolist():
                stretch = table.stretch(words, text, item, shift)
                if stretch[2] >= needed[item]:
                    found.append((batch["doc_id"][text].as_py(), table.ids[item], *stretch))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    return documents.mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, n_equal long")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    leaked = find_overlaps(documents, benchmark, min_words).select(F.col("doc_id").alias("leaked")).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked["leaked"], "left_anti")
