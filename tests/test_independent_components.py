"""FastICA scores against a numpy run of the same fixed-point steps on every row."""

from __future__ import annotations

import numpy as np

from gradewise.plans import features as FE
from gradewise.plans.sql_common import with_clean
from tests.oracle import duck

MARKS = ["q1", "q2", "q3", "q4", "q5"]


def _decorrelate(w):
    vals, vecs = np.linalg.eigh(w @ w.T)
    return (vecs / np.sqrt(vals)) @ vecs.T @ w


def _fast_ica(x, n, seed=42, tol=1e-4, max_iter=200):
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    k = vecs[:, :n].T / np.sqrt(vals[:n])[:, None]
    xw = xc @ k.T
    w = _decorrelate(np.random.default_rng(seed).normal(size=(n, n)))
    for _ in range(max_iter):
        g = np.tanh(xw @ w.T)
        w_new = _decorrelate(g.T @ xw / len(xw) - (1 - g ** 2).mean(axis=0)[:, None] * w)
        gap = np.max(np.abs(np.abs(np.einsum("ij,ij->i", w_new, w)) - 1))
        w = w_new
        if gap < tol:
            break
    return xc @ (w @ k).T


def test_marks_components_match_numpy(spark, sf_small):
    got = FE.independent_components(spark, sf_small, sets=["marks"]).toPandas().sort_values("result_id")
    train = duck(sf_small, with_clean(" SELECT result_id, q1, q2, q3, q4, q5 FROM train")).sort_values("result_id")
    assert list(got["result_id"]) == list(train["result_id"])
    x = train[MARKS].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    want = _fast_ica(z, 5)
    s = np.array(got["components"].tolist())
    assert s.shape == want.shape
    assert np.allclose(np.cov(s, rowvar=False, bias=True), np.eye(5), atol=1e-6)
    assert np.allclose(s, want, atol=1e-4)


def test_representation_grid_shapes_and_pca(spark, sf_small):
    got = FE.representation_grid(spark, sf_small).toPandas()
    train = duck(sf_small, with_clean(" SELECT result_id, q1, q2, q3, q4, q5 FROM train")).sort_values("result_id")
    assert got["representation"].nunique() == 27
    assert (got.groupby("representation")["result_id"].nunique() == len(train)).all()
    x = train[MARKS].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    zs = got[got.representation == "marks/zscore/none"].sort_values("result_id")
    assert np.allclose(np.array(zs["coords"].tolist()), z, atol=1e-8)
    mm = (x - x.min(axis=0)) / (x.max(axis=0) - x.min(axis=0))
    pc = got[got.representation == "marks/minmax/pca"].sort_values("result_id")
    s = np.array(pc["coords"].tolist())
    vals, vecs = np.linalg.eigh(np.cov(mm, rowvar=False))
    vecs = vecs[:, np.argsort(vals)[::-1]][:, : s.shape[1]]
    want = (mm - mm.mean(axis=0)) @ vecs
    assert np.allclose(np.abs(s), np.abs(want), atol=1e-6)
    ratios = np.sort(vals)[::-1] / vals.sum()
    assert s.shape[1] == int(np.searchsorted(np.cumsum(ratios), 0.95 - 1e-12) + 1)
    adv = got[got.representation == "advanced/zscore/ica"]
    assert adv["coords"].map(len).eq(10).all()
