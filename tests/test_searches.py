"""Searches for settings against refits on all rows."""

from __future__ import annotations

import numpy as np
import pytest
from gradewise.plans import searches
from gradewise.plans.common import train_set
from gradewise.sources.tables import MARKS


@pytest.fixture(scope="module")
def rows(spark, sf_small):
    found = train_set(spark, sf_small).select("result_id", "programme", *MARKS).toPandas().sort_values("result_id")
    place, size = found.groupby("programme").cumcount(), found.groupby("programme")["result_id"].transform("size")
    return found.assign(fold=5 * place // size)


def parts(rows):
    for f in range(5):
        out = (rows["fold"] == f).to_numpy()
        x = rows[MARKS].to_numpy()
        yield (x - x[~out].mean(axis=0)) / x[~out].std(axis=0), rows["programme"].to_numpy(), out


def naive_bayes(z, label, names):
    floor = 1e-9 * z.var(axis=0).max()
    found = []
    for c in names:
        own = z[label == c]
        found.append((np.log(len(own) / len(z)), own.mean(axis=0), own.var(axis=0) + floor))
    return lambda x: np.column_stack([
        p - 0.5 * np.log(2 * np.pi * v).sum() - ((x - m) ** 2 / (2 * v)).sum(axis=1) for p, m, v in found])


def test_thresholds_equal_refits(spark, sf_small, rows):
    got = {(r.confidence_threshold, r.margin_threshold): r for r in searches.ambiguity_threshold_search(spark, sf_small).collect()}
    assert len(got) == 20 and sum(r.best for r in got.values()) == 1
    for (c, m), r in got.items():
        accuracy, relabelled = [], []
        for z, label, out in parts(rows):
            names = np.unique(label[~out])
            p = np.exp(naive_bayes(z[~out], label[~out], names)(z[~out]))
            p = np.sort(p / p.sum(axis=1, keepdims=True), axis=1)
            unsure = (p[:, -1] < c) | (p[:, -1] - p[:, -2] < m)
            new = np.where(unsure, "E", label[~out])
            real = [x for x in np.unique(new) if x != "E"]
            scores = naive_bayes(z[~out], new, [*real, "E"] if unsure.any() else real)(z[out])[:, :len(real)]
            accuracy.append((np.array(real)[scores.argmax(axis=1)] == label[out]).mean())
            relabelled.append(unsure.mean())
        assert r.fold_accuracy == pytest.approx(accuracy) and r.relabelled_share == pytest.approx(np.mean(relabelled))
    best = next(r for r in got.values() if r.best)
    assert best.mean_accuracy == max(r.mean_accuracy for r in got.values())
