"""Leading eigenpairs of a symmetric matrix, without computing the others.

Reflections turn the matrix tridiagonal (Householder), counts of sign changes
bracket each wanted eigenvalue (Sturm), and inverse iteration gives its vector.
Vectors of close eigenvalues are kept at right angles. The methods are those of
Wilkinson, "The Algebraic Eigenvalue Problem" (1965).
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's size form a cluster.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the unit vectors of the reflections, first one first."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        side = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            rest = a[k + 1:, k + 1:]
            p = 2 * rest @ v
            p -= (v @ p) * v
            rest -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] = side
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0.0)) + np.finfo(float).tiny
    squares = np.concatenate(([0.0], side ** 2))
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, halving their brackets until they close."""
    reach = np.concatenate(([0.0], np.abs(side))) + np.concatenate((np.abs(side), [0.0]))
    wanted = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += _EPS * np.abs(high) + np.finfo(float).tiny
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination, taking the larger of two rows as pivot."""
    n = len(diagonal)
    a, b, c = diagonal.tolist(), [*side.tolist(), 0.0], [0.0] * n
    low, x = side.tolist(), right.tolist()
    for i in range(n - 1):
        if abs(low[i]) > abs(a[i]):
            a[i], low_i, b[i], a[i + 1] = low[i], a[i], a[i + 1], b[i]
            c[i], b[i + 1] = b[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            low_i = low[i]
        share = low_i / (a[i] or tiny)
        a[i + 1] -= share * b[i]
        b[i + 1] -= share * c[i]
        x[i + 1] -= share * x[i]
    for i in reversed(range(n)):
        known = (b[i] * x[i + 1] if i + 1 < n else 0.0) + (c[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (a[i] if abs(a[i]) > tiny else tiny)
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, largest first, and their unit vectors as columns."""
    k = min(k, len(matrix))
    scale = np.abs(matrix).max() or 1.0
    diagonal, side, mirrors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, side, k)
    size = (np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)) or 1.0
    starts = np.random.default_rng(0)
    vectors = np.empty((len(matrix), k))
    for j, value in enumerate(values):
        close = vectors[:, :j][:, np.abs(values[:j] - value) <= CLUSTER * size]
        x = starts.normal(size=len(matrix))
        for _ in range(5):
            x = _solve(diagonal - value, side, x / np.linalg.norm(x), _EPS * size)
            x /= np.abs(x).max()
            for _ in range(2):  # once more, as the first pass leaves rounding errors
                x -= close @ (close.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i, v in reversed(list(enumerate(mirrors))):
        vectors[i + 1:] -= 2 * np.outer(v, v @ vectors[i + 1:])
    return values * scale, vectors
