"""Token counts of byte-level BPE by merging, without producing any ids.

Each piece of text that the split pattern gives starts as one symbol per
byte. A heap holds the adjacent pairs that the merge list knows; the pair of
lowest rank is popped and merged in a linked list until none is left. The
count is the number of first symbols minus the number of merges. Frequent
pieces are counted once per worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.words import slices

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces remembered per worker, and the longest piece worth remembering.
REMEMBERED, LONGEST = 500_000, 64


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


class PieceCounts(dict):
    """Number of tokens per piece, computed when first asked for."""

    def __init__(self, merges: list):
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.symbols = byte_symbols()

    def __missing__(self, piece: str) -> int:
        count = self.merge([*piece.encode().decode("latin-1").translate(self.symbols)])
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merge(self, symbols: list) -> int:
        ranks, size = self.ranks, len(symbols)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        count = size
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= size or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one side was merged meanwhile
            symbols[i] += symbols[j]
            symbols[j] = None
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h))
        return count


class TokenCounter:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.pieces = PieceCounts(config["model"]["merges"])
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.pieces.__getitem__, SPLIT.findall(text)))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) for every row.

    ``tokenizer`` is the path of a byte-level BPE file (.json) that every executor
    can read. A null text counts as empty: no bytes, no tokens. Repeated rows and
    null ids come back as they are; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in slices(batches):
            texts = pc.fill_null(batch["text"], "")
            counts = [counter.count(text) for text in texts.to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
