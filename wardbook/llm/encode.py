"""Token ids of many texts with the tokenizers library, each distinct word encoded once per batch.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are those of its white-space separated words one after another.
Words are found by Arrow as a dictionary; the library's model encodes each new
run of letters, digits or signs once and the ids are laid out with numpy.
"""

from __future__ import annotations

from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Runs remembered per worker, at about 200 bytes each.
REMEMBERED = 300_000
#: The tokenizer's own split pattern, applied to lower-cased text.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes for a lower-casing BPE tokenizer that drops white space, such as word_bpe_49k.json."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.special = tuple(t.content for t in self.whole.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def run_ids(self, run: str, plain: bool) -> bytes:
        """Ids of a run as little-endian unsigned 32-bit; the model takes plain lower-case ASCII letters as they are."""
        ids = self.known.get(run)
        if ids is None:
            model = self.whole.model
            ids = packed([t.id for t in model.tokenize(run)] if plain else self.whole.encode(run, add_special_tokens=False).ids)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[run] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        if word.isascii():
            lower = word.lower()
            if lower.isalpha():
                return self.run_ids(lower, True)
            if lower[:-1].isalpha() and word[-1] in ".,":
                return self.run_ids(lower[:-1], True) + self.run_ids(word[-1], False)
        if "<|" in word and any(s in word for s in self.special):
            return packed(self.whole.encode(word, add_special_tokens=False).ids)
        lower = normalize("NFC", word).replace("Σ", "σ").lower()
        return b"".join([self.run_ids(run, run.isascii() and run.isalpha()) for run in RUNS.findall(lower)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where those of each text begin, then the end. Null counts as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        table = [self.word_ids(word) for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat = np.frombuffer(b"".join(table), "<u4")
        codes = np.asarray(coded.indices)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        shift = np.r_[0, np.cumsum(sizes)][codes] - (ends - lengths)
        ids = flat[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.r_[0, ends][bounds]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
