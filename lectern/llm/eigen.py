"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Bisection on the
number of eigenvalues below a point (a Sturm count) finds the eigenvalues, inverse
iteration the vectors. Vectors of eigenvalues that lie close together are made orthogonal
to each other in every iteration.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps
# Eigenvalues nearer than this share of the matrix norm belong to one cluster.
CLUSTER_GAP = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors (each for the last rows) of ``matrix``."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        v[0] += norm if v[0] >= 0 else -norm
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point."""
    smallest = max(_TINY, _EPS * np.abs(off).max(initial=0) ** 2 * _EPS)
    pivot = diagonal[0] - points
    below = (pivot < 0).astype(int)
    for value, link in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = value - points - link * link / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix in falling order."""
    n = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    high += _EPS * np.abs(high) + _TINY
    rank = n - 1 - np.arange(count)  # as many eigenvalues lie below the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; zero pivots become tiny."""
    n = len(diagonal)
    smallest = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), _TINY / _EPS)
    d, x = (diagonal - shift).tolist(), right.tolist()
    upper, far, links = [*off.tolist(), 0.0], [0.0] * n, off.tolist()
    for i in range(n - 1):
        link = links[i]
        if abs(link) > abs(d[i]):  # exchange the rows i and i + 1
            factor = d[i] / link
            d[i], upper[i], far[i], d[i + 1], upper[i + 1] = (
                link, d[i + 1], upper[i + 1], upper[i] - factor * d[i + 1], -factor * upper[i + 1])
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            d[i] = d[i] or smallest
            factor = link / d[i]
            d[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        pivot = d[i] if abs(d[i]) > smallest else smallest
        after = upper[i] * x[i + 1] if i + 1 < n else 0.0
        after += far[i] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - after) / pivot
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and, as rows, their unit eigenvectors.

    Of at most ``len(matrix)`` components; each vector's largest entry is positive.
    """
    matrix = np.asarray(matrix, float)
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(min(count, n)), np.eye(n)[:count]
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, min(count, n))
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    random = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        # Equal eigenvalues get slightly different shifts.
        shift = value - (k - first) * 4 * _EPS * norm
        v = random.standard_normal(n)
        for _ in range(5):
            v = _solve(diagonal, off, shift, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                for other in vectors[first:]:
                    v -= (other @ v) * other
            v /= np.linalg.norm(v)
        vectors.append(v)
    found = np.array(vectors)
    for k in range(n - 3, -1, -1):
        tail = found[:, k + 1:]
        tail -= 2 * np.outer(tail @ reflections[k], reflections[k])
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    return values * scale, found
