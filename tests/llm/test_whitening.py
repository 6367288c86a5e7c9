"""Whitening against a direct computation; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from gradewise.llm import whitening as W

SCHEMA = "vec_id long, embedding array<double>, x string, id string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in rows], SCHEMA)


def direct(vectors):
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T.astype(float), bias=True).reshape(x.shape[1], -1))
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return x, once, n, sums, values[::-1], axes[:, ::-1].T, deviation


@pytest.mark.parametrize("spread", [0.1, 3e5])
def test_matches_a_direct_computation(spark, spread):
    rng = np.random.default_rng(5)
    made = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) * spread).tolist()
    made += [made[0]] * 300  # copies count once in the fit
    white, model = W.whiten(table(spark, enumerate(made)), components=16)
    x, once, n, sums, values, axes, deviation = direct(made)
    assert (model.n, model.sums) == (n, sums.tolist())
    assert np.allclose(model.values, values[:16], rtol=1e-9)
    assert np.allclose(model.explained, values[:16] / values.sum(), rtol=1e-9)
    rows = sorted(white.collect())
    assert [int(r.deviation) for r in rows] == deviation
    want = (x - sums / n) @ axes[:16].T / np.sqrt(values[:16])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    fitted = np.array([r.whitened for r in rows[:400]])
    error = np.abs(np.cov(fitted.T, bias=True) - np.eye(16)).max()
    assert model.identity_error < 1e-6 and error < 1e-6


def test_covariance_is_exact(spark):
    x = [[5, -3, 2 ** 29], [7, 11, -2 ** 29], [0, 1, 2 ** 29 - 1]]
    n, sums, matrix = W.covariance(spark.createDataFrame([(v,) for v in x], "x array<long>"))
    want = [[sum((3 * r[a] - sums[a]) * (3 * r[b] - sums[b]) for r in x) / 27 for b in range(3)] for a in range(3)]
    assert n == 3 and matrix.tolist() == want


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 2.0]), (None, [3.0, 2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (9, [1e300, 1.0]), (2, [2.0, 2.0])]
    white, model = W.whiten(table(spark, rows))
    got = white.collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 1, 2, 2]
    assert model.n == 3 and len(model.values) == 1 and all(len(r.whitened) == 1 for r in got)
    assert W.whiten(table(spark, []))[0].collect() == []
    same, model = W.whiten(table(spark, [(1, [1.0, 2.0])] * 3))
    assert [r.whitened for r in same.collect()] == [[], [], []] and model.identity_error == 0
