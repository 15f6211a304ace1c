"""Eigenpairs against numpy's, and whitened embeddings against a plain computation."""

import numpy as np
import pytest

from ringside.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _symmetric(n, seed):
    a = np.random.default_rng(seed).normal(size=(n, n))
    return a + a.T


@pytest.mark.parametrize("matrix", [
    _symmetric(1, 0), _symmetric(2, 1), _symmetric(3, 2), _symmetric(60, 3), np.eye(7), np.zeros((4, 4)),
    np.diag([3.0, 3.0, 1.0, 3.0, 0.0]), np.kron(np.eye(3), _symmetric(4, 4)), 1e-12 * _symmetric(9, 5),
    np.ones((8, 8)), np.diag(np.arange(6.0)) + 1e-9 * _symmetric(6, 6)])
def test_leading_eigenpairs(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 4)
    k, size = len(values), max(np.abs(matrix).max(), 1e-300)
    assert k == min(4, len(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-12 * size * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-11 * size * len(matrix))


def plain_whitening(rows):
    """Rows of the result by numpy, from (vec_id, vector) pairs; signs of components are free."""
    rows = [(i, np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(int)) for i, v in rows]
    fit = np.array(sorted({tuple(x) for _, x in rows}))
    n, total = len(fit), fit.sum(0)
    v = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(v)
    out = {}
    for i, x in rows:
        for c in range(min(4, len(values))):
            e = values[-1 - c]
            white = (x - total / n) @ vectors[:, -1 - c] / np.sqrt(e)
            out.setdefault((i, c + 1), []).append(
                (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total)), abs(white), e / np.trace(v)))
    return {k: sorted(r) for k, r in out.items()}


def test_whitened_like_a_plain_computation(spark):
    # Made-up vectors: 300 distinct ones with very uneven spread, copies of one, and unusable rows.
    made = np.random.default_rng(1).normal(size=(300, 12)) * np.linspace(4, 0.2, 12) + 3
    good = [(i, [float(c) for c in v]) for i, v in enumerate(made)] + [(0, [float(c) for c in made[0]])] * 40
    bad = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11),
           (904, []), (905, [1.0, 2.0])]
    rows = whitening.whiten(spark.createDataFrame([(*r, "x") for r in good + bad], SCHEMA).repartition(7)).collect()
    want, got = plain_whitening(good), {}
    for r in rows:
        assert r["identity_error"] <= 1e-9
        got.setdefault((r["vec_id"], r["component"]), []).append(
            (r["n"], int(r["deviation"]), abs(r["whitened"]), r["explained"]))
    assert got.keys() == want.keys() and len(rows) == 4 * len(good)
    for key, expected in want.items():
        for g, w in zip(sorted(got[key]), expected, strict=True):
            assert g[:2] == w[:2] and np.allclose(g[2:], w[2:], rtol=1e-8, atol=1e-9)
    signs = {}
    for r in rows:
        x = np.floor(256 * np.float32(made[r["vec_id"]]).astype(float))
        signs.setdefault(r["component"], []).append((x, r["whitened"]))
    for values in signs.values():  # one direction for all rows: whitened values are linear in the vectors
        x, white = np.array([v for v, _ in values]), np.array([w for _, w in values])
        x = np.column_stack([x, np.ones(len(x))])
        assert np.abs(x @ np.linalg.lstsq(x, white, rcond=None)[0] - white).max() < 1e-8


def test_deviation_beyond_64_bits():
    x, n = np.array([[1 << 20, -3], [5, 7]]), 10 ** 7
    total = np.array([12345, -678])
    want = [sum((n * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]
    assert [int(d) for d in whitening._deviation(x, n, total)] == want and want[0] > 1 << 63


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [0.5, 0.25], "a"), (2, [0.5, 0.25], "b")]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_fewer_entries_than_components(spark):
    rows = [(i, [float(i % 3), float(i * i)], "a") for i in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component"] for r in found} == {1, 2} and found[0]["identity_error"] < 1e-9
