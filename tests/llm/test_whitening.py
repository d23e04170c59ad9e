"""Whitening against numpy's dense eigenvalue routine and plain Python sums."""

import math

import numpy as np
import pytest

from edgelytics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("seed", range(20))
def test_leading_eigenpairs_equal_the_dense_routine(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 40))
    basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
    spectrum = {
        0: rng.uniform(0, 1, size),
        1: np.repeat(2.0, size),
        2: np.array([3.0, 3.0, 3.0, 1.0] * 10)[:size],
        3: 10.0 ** -np.arange(size),
    }[seed % 4]
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    expected = expected[expected > 1e-12 * expected[0]]
    assert np.allclose(values[: len(expected)], expected, rtol=1e-9, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    for shift in rng.uniform(-1, 4, 5):
        assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_indefinite_matrices_and_zero_diagonals():
    matrix = np.array([[0.0, 2.0, 0.0], [2.0, 0.0, 0.0], [0.0, 0.0, 0.0]])
    assert [whitening.eigenvalues_above(matrix, s) for s in (-3, -1, 0, 1, 3)] == [3, 2, 1, 1, 0]
    assert whitening.eigenvalues_above(np.zeros((0, 0)), 0.0) == 0


def test_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i % 290, v, "clash") for i, v in enumerate([*vectors, *vectors[:40], vectors[0], *odd])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whitening.whiten(table).collect()

    grid = [tuple(math.floor(256 * float(c)) for c in v) for v in vectors]
    distinct = np.array(sorted(set(grid)))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(found) == 4 * 341 and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9

    ids = [i % 290 for i in range(341)]
    expected = sorted(
        (i, k + 1, int(((n * np.array(x) - sums) ** 2).sum()), round(abs(w), 6))
        for i, x in zip(ids, [*grid, *grid[:40], grid[0]])
        for k, w in enumerate((np.array(x) - sums / n) @ axes / np.sqrt(values))
    )
    assert sorted((r.vec_id, r.component, int(r.deviation), round(abs(r.whitened), 6)) for r in found) == expected
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[k] for k in range(1, 5)], values / np.trace(np.cov(distinct.T, bias=True)))


def test_large_entries_stay_exact(spark):
    rows = [(i, [60000.0 * (-1) ** i, float(i)]) for i in range(2000)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    sums = 256 * sum(range(2000))
    for r in found:
        x = (256 * 60000 * (-1) ** r.vec_id, 256 * r.vec_id)
        assert int(r.deviation) == (2000 * x[0]) ** 2 + (2000 * x[1] - sums) ** 2
    with pytest.raises(ValueError, match="grid steps"):
        whitening.whiten(spark.createDataFrame([(1, [1e9]), (2, [0.0])], "vec_id long, embedding array<double>"))


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
