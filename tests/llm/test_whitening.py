"""Whitening on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from evfleet.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, entries string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", None) for i, v in enumerate(vectors)], SCHEMA)


def whitened(spark, vectors, wanted=32):
    rows = whitening.whitened_components(table(spark, vectors), wanted=wanted).orderBy("vec_id", "component").collect()
    ids = sorted({r.vec_id for r in rows})
    entries = np.array([r.whitened for r in rows]).reshape(len(ids), len(rows) // max(1, len(ids)))
    return rows, ids, entries


def test_matches_floating_point(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 12)) @ random.standard_normal((12, 12)) - 3).tolist()
    rest = [None, [], [None] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], vectors[0]]
    rows, ids, entries = whitened(spark, vectors + rest, wanted=5)
    assert ids == [*range(300), 307]
    x = np.floor(64 * np.array(vectors + vectors[:1])).astype(int)
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ parts[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.allclose(entries * np.sign((entries * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose([r.explained for r in rows[:5]], values[:-6:-1] / values.sum(), rtol=1e-12)
    far = ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in rows[::5]] == far.tolist()
    assert {r.n for r in rows} == {301} and rows[0].identity_error < 1e-12
    assert [r.component for r in rows[:5]] == [1, 2, 3, 4, 5]


def test_equal_and_missing_variances(spark):
    """Three directions with the same variance, one of a tiny variance, and two without any."""
    corners = [[a, b, c, 0.0, a, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.4140625) for c in (0.0, 1.4140625)]
    corners = [[*v[:3], float(i % 2 * 1e6), *v[4:]] for i, v in enumerate(corners * 2)]
    rows, ids, entries = whitened(spark, corners)
    assert entries.shape[0] == 16 and rows[0].identity_error < 1e-9
    assert np.allclose(entries.T @ entries / 16, np.eye(entries.shape[1]), atol=1e-9)
    assert entries.shape[1] == np.linalg.matrix_rank(np.floor(64 * np.array(corners)) - np.floor(64 * np.array(corners)).mean(axis=0))

    square = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    rows, _, entries = whitened(spark, square)
    assert np.allclose([r.explained for r in rows[:3]], 1 / 3) and np.allclose(np.abs(entries.T @ entries), 8 * np.eye(3))


def test_large_entries_stay_exact(spark):
    vectors = [[3e9, 1.0], [-3e9, 2.0], [0.0, 4.0], [1e30, 0.0]]
    rows, ids, _ = whitened(spark, vectors)
    x = [[int(64 * v) for v in row] for row in vectors[:3]]
    sums = [sum(column) for column in zip(*x)]
    want = [sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert ids == [0, 1, 2] and [r.deviation for r in rows[::2]] == [v if v < 2**63 else None for v in want]


def test_nothing_varies(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitened(spark, vectors)[0] == []


def test_polynomial(spark):
    random = np.random.default_rng(1)
    half = random.integers(-50, 50, (7, 5))
    matrix = (half @ half.T).astype(object)  # two eigenvalues are zero
    found = whitening.characteristic_polynomial(spark, matrix)
    want, power = [1], np.eye(7, dtype=int).astype(object)
    for k in range(1, 8):  # exact coefficients, one after the other, from traces
        power = matrix @ power
        want.append(-np.trace(power) // k)
        power = power + want[-1] * np.eye(7, dtype=int).astype(object)
    assert found == want and found[-2:] == [0, 0]
    roots = [root / 2**shift for root, shift, _ in whitening.largest_roots(found, 9)]
    assert np.allclose(roots, np.linalg.eigvalsh(matrix.astype(float))[:1:-1])
    cubed = np.poly([3, 3, 3, 1, 0]).round().astype(int).tolist()
    assert [(r / 2**s, times) for r, s, times in whitening.largest_roots(cubed, 9)] == [(3, 3), (1, 1)]
