"""Windows of several lengths: every id once, no padding, steps of equal size."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from wardbook.llm.window_tiers import Places, pack_in_tiers, plan_windows


def check_plan(counts: dict[int, int], tiers: tuple[int, ...]) -> int:
    """Place every document by the plan and return how many are cut."""
    rows, windows = plan_windows(counts, tiers)
    places, filled, cut = Places(rows), {}, 0
    for length, count in counts.items():
        for number in range(count):
            pieces = sorted(places.of(length, number).tolist())
            assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
            assert sum(p[1] for p in pieces) == length
            cut += len(pieces) > 1
            for _, size, sequence, offset in pieces:
                filled.setdefault(sequence + number, []).append((offset, size))
    sizes = np.repeat([size for size, _ in windows], [n for _, n in windows])
    assert sorted(filled) == list(range(len(sizes)))
    for sequence, own in filled.items():
        own.sort()
        assert [o for o, _ in own] == [sum(s for _, s in own[:i]) for i in range(len(own))]
        assert sum(s for _, s in own) == sizes[sequence] or sequence == len(sizes) - 1
    return cut


def test_plans_fill_every_window_but_the_last():
    chosen = random.Random(5)
    for tiers in ((8, 16, 32), (4, 32), (16,)):
        for _ in range(200):
            check_plan({length: chosen.randint(1, 30) for length in chosen.sample(range(1, tiers[-1] + 1), chosen.randint(0, tiers[-1]))}, tiers)
    check_plan({7: 1000}, (8, 16))
    many = {length: 2000 // length + 1 for length in range(1, 513)}
    assert check_plan(many, (128, 256, 512)) < 0.05 * sum(many.values())


def test_every_id_lies_in_one_piece(documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    rows = pack_in_tiers(documents, path, tiers=(64, 128), step_tokens=256).collect()
    whole, pieces = Tokenizer.from_file(path), {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, bytes(r.ids), r.doc_tokens))
    texts: dict = {}
    for r in documents.collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids + [1]
        texts.setdefault(r.doc_id, []).append(np.array(ids, "<u4").tobytes())
    assert set(pieces) == set(texts)
    for doc_id, own in texts.items():
        assert sum(length for _, length, _, _ in pieces[doc_id]) == sum(map(len, own)) // 4
        for start, length, ids, tokens in pieces[doc_id]:
            assert any(len(t) == 4 * tokens and t[4 * start:4 * (start + length)] == ids for t in own)
    windows = {r.sequence_id: (r.window, r.step) for r in rows}
    filled = {s: sum(r.length for r in rows if r.sequence_id == s) for s in windows}
    assert all(filled[s] == window for s, (window, _) in windows.items() if s < max(windows))
    steps: dict = {}
    for s, (_, step) in windows.items():
        steps[step] = steps.get(step, 0) + filled[s]
    assert all(tokens == 256 for step, tokens in steps.items() if step < max(steps))
    assert pack_in_tiers(documents.limit(0), path).count() == 0
