"""Token counts, packing and token files against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from wardbook.llm import bitplanes, bpe_counts, packing


def ids_of(path, text, end):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


def test_counts_equal_the_library(documents, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    expected = [(r.doc_id, len((r.text or "").encode()), n := len(whole.encode(r.text or "", add_special_tokens=False).ids), n > 1024)
                for r in documents.collect()]
    assert sorted(map(tuple, bpe_counts.count_tokens(documents, path).collect()), key=repr) == sorted(expected, key=repr)
    assert bpe_counts.count_tokens(documents.limit(0), path).count() == 0


def test_token_files_give_all_ids_back(spark, documents, tokenizers_dir, scratch):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    bitplanes.write_token_files(documents, f"{scratch}/files", path)
    back = sorted(bitplanes.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    assert len(back) == len(texts)
    for row, (doc_id, text) in zip(back, texts):
        ids = np.array(ids_of(path, text, 2), "<u4")
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, start, ids.tobytes())
        start += len(ids)


def test_bit_planes_round_trip():
    import zstandard
    for ids in ([0], [0] * 9, [1, 2**32 - 1, 0], list(range(70_000))):
        ids = np.array(ids, "<u4")
        planes = bitplanes.pack_block(ids, zstandard.ZstdCompressor())
        assert (bitplanes.unpack_block(planes, len(ids), zstandard.ZstdDecompressor()) == ids).all()


def test_pieces_are_placed_without_gaps(documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    rows = packing.pack_documents(documents, path, capacity=512).collect()
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 512
    found = sorted(((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows), key=repr)
    expected = []
    for r in documents.collect():
        ids = np.array(ids_of(path, r.text, 0), "<u4")
        expected += [(r.doc_id, i, len(ids[i:i + 512]), zlib.crc32(ids[i:i + 512].tobytes())) for i in range(0, len(ids), 512)]
    assert found == sorted(expected, key=repr)
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_plan_uses_exact_complements():
    plan = packing.plan_sequences({6: 2, 4: 1, 3: 1, 1: 1, 10: 1, 5: 2}, 10)
    assert sum(repeats for _, repeats in plan) == 4
    assert all(sum(pattern) == 10 for pattern, _ in plan)
