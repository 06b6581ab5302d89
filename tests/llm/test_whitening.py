"""Whitened vectors against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np

from wardbook.llm.whitening import total, whiten

COLUMNS = "vec_id long, embedding array<double>, component string, N int"


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 12)) * np.linspace(1, 4, 12) + 5
    vectors[:, 7] = vectors[:, 2]  # one direction without variance
    rows = [(i, v.tolist(), "a", 0) for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [], "a", 0), (902, [None] * 12, "a", 0), (903, [float("nan")] * 12, "a", 0),
           (904, [float("-inf")] + [0.0] * 11, "a", 0), (905, [1.0, 2.0], "a", 0), (None, *rows[0][1:]), rows[5]]
    got = whiten(spark.createDataFrame(rows + odd, COLUMNS), components=32).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[0], vectors[5]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:11], directions[:, ::-1][:, :11]
    expected = centred @ directions / np.sqrt(values)
    assert len(got) == n * 11 and {r.n for r in got} == {n}
    assert {r.deviation for r in got if r.vec_id == 9} == {int(((n * x[9] - sums) ** 2).sum())}
    for k in range(11):
        column = {r.vec_id: r for r in got if r.component == k + 1}
        found = np.array([column[i].whitened for i in range(300)])
        assert np.abs(found * np.sign(found @ expected[:300, k]) - expected[:300, k]).max() < 1e-9
        assert abs(column[0].explained - values[k] / np.trace(centred.T @ centred / n)) < 1e-12
    assert got[0].identity_error < 1e-9


def test_equal_deviations_are_found_as_often_as_they_occur(spark):
    corners = [(i, [float(i >> k & 1) for k in range(4)], None, None) for i in range(16)]
    got = whiten(spark.createDataFrame(corners, COLUMNS)).collect()
    assert len(got) == 64 and all(abs(r.explained - 0.25) < 1e-12 for r in got) and got[0].identity_error < 1e-12


def test_nothing_to_whiten(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "a", 0), (2, [1.0, 2.0], "a", 0)], COLUMNS)
    assert whiten(one).count() == 0
    assert whiten(one.limit(0)).count() == 0


def test_sums_over_many_partitions_take_no_shuffle(spark):
    context = spark.sparkContext
    context.setJobGroup("sum-of-blocks", "one pass over all blocks")
    numbers = context.parallelize(range(100), 40)
    assert total(numbers, lambda i: np.array([i, 1])).tolist() == [4950, 100]
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("sum-of-blocks")] == [1]
