"""Whitened vectors compared with numpy's own decomposition and with sums over Python's integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from changeflow.llm import whitening


def matrices():
    rng = np.random.default_rng(0)
    for size in (1, 2, 3, 7, 64):
        a = rng.normal(size=(size, size))
        yield a @ a.T
        yield np.outer(a[0], a[0])  # rank 1
        yield np.eye(size) * 3  # all eigenvalues equal
        yield np.diag(rng.integers(0, 3, size)).astype(float)
        yield np.zeros((size, size))
        yield np.kron(np.eye(2), a @ a.T)  # each eigenvalue twice


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_components_solve_the_eigenproblem(matrix):
    values, vectors = whitening.leading_components(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    close = 1e-12 * max(expected[0], 1)
    assert np.abs(values - expected).max() < close
    assert np.abs(matrix @ vectors - vectors * values).max() < close
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def table(spark, data):
    return spark.createDataFrame([(*r, "x", 1.0) for r in data],
                                 "vec_id bigint, embedding array<float>, x string, component double")


def test_whitened_vectors_equal_a_full_decomposition(spark, scratch):
    rng = np.random.default_rng(4)
    mixed = (rng.normal(size=(150, 12)) * [3, 2, 1.5, 1.2, *[0.5] * 8]) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    data = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(500 + i, mixed[3].tolist()) for i in range(60)]
    odd = [(700, None), (701, [None] + [1.0] * 11), (702, [float("nan")] * 12), (703, [math.inf] * 12), (704, [])]
    found = whitening.whiten(table(spark, data + odd), f"{scratch}/work").toPandas()
    assert len(found) == 4 * len(data) and set(found.vec_id) == {i for i, _ in data}

    grid = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in data}
    distinct = sorted(set(map(tuple, grid.values())))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    assert set(found.n) == {n} and n == 150
    for i, deviation in zip(found.vec_id, found.deviation):
        assert deviation == sum((n * c - s) ** 2 for c, s in zip(grid[i], sums))
    values, axes = np.linalg.eigh(np.cov(np.array(distinct).T, bias=True))
    for k in range(4):
        value, axis, rows = values[-1 - k], axes[:, -1 - k], found[found.component == k + 1].sort_values("vec_id")
        expected = np.array([(np.array(grid[i]) - np.array(sums) / n) @ axis / value ** 0.5 for i in rows.vec_id])
        assert min(np.abs(rows.whitened - sign * expected).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(rows.explained, value / values.sum(), rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10


def test_vectors_without_variance_or_of_other_lengths(spark, scratch):
    data = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0]), (4, [2.0]), (5, [1e38, 0.0, 0.0]), (6, [-1e38, 0.0, 0.0])]
    found = whitening.whiten(table(spark, data), f"{scratch}/work").orderBy("vec_id", "component").collect()
    show = [(r.vec_id, r.component, r.n, r.deviation, r.whitened and round(abs(r.whitened), 9)) for r in found]
    assert show == [(1, 1, 1, 0, None), (1, 2, 1, 0, None), (2, 1, 1, 0, None), (2, 2, 1, 0, None),
                    (3, 1, 2, 65536, 1.0), (4, 1, 2, 65536, 1.0),
                    (5, 1, 2, None, 1.0), (5, 2, 2, None, None), (5, 3, 2, None, None),
                    (6, 1, 2, None, 1.0), (6, 2, 2, None, None), (6, 3, 2, None, None)]
    assert whitening.whiten(table(spark, []), f"{scratch}/none").count() == 0
