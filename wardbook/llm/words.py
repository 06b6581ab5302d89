"""Words of a batch of texts as arrays: positions and 64-bit hashes, computed with numpy over the raw UTF-8 bytes.

A word is a run of bytes other than the separators; A-Z count as a-z. The hash
of a word depends on its bytes only, so it is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
#: Odd multipliers of the 64-bit mixing steps, and the multiplier of the running hash with its inverse.
MIX_A, MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(33))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse for i < count, modulo 2 ** 64."""
    if len(_powers["up"]) < count:
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:count], _powers["down"][:count]


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text i; ``start``, ``end`` are byte positions in ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another (null: empty) and the position where each begins, then the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True) -> Words:
    data, bounds = text_bytes(texts)
    if fold_case:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    up, down = powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=running[1:])
    hashes = mix((running[end] - running[start]) * down[start])
    return Words(hashes, start, end, np.searchsorted(start, bounds), data)


def windows_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` successive words of one text; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = (total + hashes[i:i + count]) * np.uint64(BASE) ^ (total >> np.uint64(31))
    return mix(total)


def label_repeats(hashes: np.ndarray) -> np.ndarray:
    """Tell repeated values apart by how often each has occurred before, so that all values differ."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    again = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
    if not len(again):
        return hashes
    place = np.arange(len(hashes))
    begins = np.where(np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]], place, 0)
    seen = place - np.maximum.accumulate(begins)
    labelled = hashes.copy()
    labelled[order[again]] = mix(sorted_hashes[again] + seen[again].astype(np.uint64) * MIX_A)
    return labelled


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
