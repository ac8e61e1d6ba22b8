"""Eigenvectors against numpy's solver and whitened embeddings against a direct computation."""

import numpy as np
import pytest

from lectern.llm.eigen import leading_components
from lectern.llm.whitening import whiten

_RANDOM = np.random.default_rng(3)
_TURN = np.linalg.qr(_RANDOM.standard_normal((40, 40)))[0]
_LINES = _RANDOM.standard_normal((70, 60))


@pytest.mark.parametrize("matrix", [
    np.array([[2.0]]), np.array([[2.0, 1], [1, 3]]), np.eye(6), np.zeros((5, 5)), np.ones((7, 7)), np.diag([5.0, 5, 5, 1, 1]),
    _LINES.T @ _LINES, _TURN @ np.diag([9, 9, 9 - 1e-13, 9 - 1e-6] + [1.0] * 36) @ _TURN.T, 1e-30 * np.outer(_TURN[0], _TURN[0]),
], ids=str)
def test_leading_components_solve_the_matrix(matrix):
    values, vectors = leading_components(matrix, 4)
    scale = np.abs(matrix).max() or 1
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.abs(values - expected).max() <= 1e-12 * scale * len(matrix)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-12 * scale * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() <= 1e-12


def test_whitened_rows_equal_a_direct_computation(spark):
    vectors = [v.tolist() for v in _RANDOM.standard_normal((300, 9)) * np.arange(1, 10)]
    unusable = [None, [], [1.0] * 8 + [None], [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0, 2.0]]
    rows = [*enumerate(vectors + vectors[:50]), *enumerate(unusable, 1000), (None, vectors[0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, component string")
    steps = {i: [int(np.floor(256 * c)) for c in v] for i, v in rows if v in vectors}
    fit = np.array(sorted(set(map(tuple, steps.values()))), dtype=float)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whiten(frame.repartition(3)).collect()
    assert len(found) == 4 * 351
    for row in found:
        x, k = steps[row.vec_id], -row.component
        assert row.n == n and row.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        assert abs(row.whitened) == pytest.approx(abs((x - sums / n) @ axes[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert row.explained == pytest.approx(values[k] / values.sum()) and row.identity_error < 1e-9


def test_embeddings_without_variance_and_of_extreme_size(spark):
    schema = "vec_id long, embedding array<double>"
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert {(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in same} == {
        (i, k, 0, None, 0.0) for i in (1, 2) for k in (1, 2)}
    huge = whiten(spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e30, 2.0]), (3, [1.0, 1e9])], schema)).collect()
    assert len(huge) == 6 and {r.explained > 0.99 for r in huge if r.component == 1} == {True}
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
