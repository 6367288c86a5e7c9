"""Nearest vectors against all inner products; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gradewise.llm import nearest_vectors as N

SCHEMA = "vec_id long, embedding array<double>, rank int, score string"


def brute_force(vectors: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for q in queries:
        scores = [(-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def search(spark, rows, k=20, every=20):
    table = spark.createDataFrame([(i, v, None, "clash") for i, v in rows], SCHEMA)
    found: dict[int, list] = {}
    for r in N.nearest_vectors(table, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_VALUES", 48 * 700)
    rng = np.random.default_rng(2)
    made = rng.standard_normal((3000, 48)) * rng.uniform(0.2, 3, (3000, 1))
    vectors = {i: list(map(float, v)) for i, v in enumerate(made)}
    got, want = search(spark, vectors.items()), brute_force(vectors, list(range(0, 3000, 20)), 20)
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (20 * len(want)) > 0.97
    for q, found in got.items():
        for i, score in found:
            assert abs(score - np.dot(vectors[q], vectors[i])) < 1e-12


def test_odd_rows(spark):
    good = {0: [1.0, 0.0, 2.0], 1: [1.0, 1.0, 0.0], 2: [1.0, 1.0, 0.0], 3: [-1.0, 0.0, 0.0], 20: [5.0, 5.0, 1.0],
            40: [1.0, 2.0], 41: [0.5, 0.5], 60: [7.0]}
    odd = [(4, None), (5, []), (6, [0.0, 0.0, 0.0]), (7, [1.0, None, 0.0]), (8, [float("nan"), 1.0, 1.0]),
           (9, [float("inf"), 1.0, 1.0]), (None, [9.0, 9.0, 9.0]), (2, [1.0, 1.0, 0.0]), (80, None)]
    got = search(spark, [*good.items(), *odd])
    want = brute_force(good, [0, 20, 40], 20)
    assert got == want  # the only vector of its length has no neighbours
    assert search(spark, []) == {}


def test_many_equal_vectors(spark):
    vectors = {i: [1.0, 2.0, 3.0, 4.0] for i in range(500)}
    assert search(spark, vectors.items(), k=5, every=100)[100] == [(i, 30.0) for i in range(5)]
