"""Vector links and groups against all pairs."""

from __future__ import annotations

import numpy as np

from wardbook.llm.sign_hashing import near_duplicate_vectors


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(7)
    centres = random.standard_normal((6, 32))
    vectors = np.repeat(centres, 40, axis=0) + random.standard_normal((240, 32)) * random.choice([0.0, 0.1, 0.2], 240)[:, None]
    rows = [(i, v.tolist(), i // 80) for i, v in enumerate(vectors)]
    odd = [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, [None] * 32, 1), (304, rows[0][1], None),
           (305, [1.0, 2.0], 0), (306, [2.0, 4.0], 0)]
    source = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, size int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] // 80 == np.arange(240) // 80)
    component = np.arange(240)
    while (after := np.where(linked, component, 999).min(axis=1)).tolist() != component.tolist():
        component = after
    expected = {i: (int(linked[i].sum()) - 1, int(component[i]), component[i] == i) for i in range(240)}
    expected |= {i: (0, i, True) for i in range(300, 305)} | {305: (1, 305, True), 306: (1, 305, False)}
    assert {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(source).collect()} == expected
    assert near_duplicate_vectors(source.limit(0)).count() == 0
