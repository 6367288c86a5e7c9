"""Forests fitted on different rows and their numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradewise.models.forests import StoredForest
from gradewise.plans import bundle as B


@pytest.fixture(scope="module")
def counted(spark):
    rows = [(float(i % 7), float(i * i % 11), "A" if i % 7 + i * i % 11 > 8 else "B", 1 + i % 4) for i in range(77)]
    return spark.createDataFrame(rows, "a double, b double, label string, n long")


def repeated(rows):
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "n"))).drop("_copy").withColumn("n", F.lit(1))


def test_equal_results_are_one_point_of_a_forest(counted):
    """Repeated rows and the same rows with their numbers give one and the same forest."""
    found = [StoredForest.fit(rows, ["a", "b"], "label", "n", trees=5, depth=4).trees for rows in (counted, repeated(counted))]
    assert [t.numNodes for t in found[0].trees] == [t.numNodes for t in found[1].trees]
    assert found[0].featureImportances.toArray() == pytest.approx(found[1].featureImportances.toArray())


def test_each_different_row_is_scored_once_and_answers_reach_all_results(spark, monkeypatch):
    """Two results with equal marks share one answer; marks with many digits still find theirs."""
    def result(i, kind, mark):
        return (i, kind, "A", "p", 2, 1, *[mark] * 5)
    valid = spark.createDataFrame([result(1, "eval", 1 / 3), result(2, "unseen", 1 / 3), result(3, "eval", 2.0), result(4, "train", 2.0)],
                                  "result_id long, batch_kind string, programme string, exam_code string, grade int, gender int, "
                                  "q1 double, q2 double, q3 double, q4 double, q5 double")
    papers = spark.createDataFrame([("p", *[8.0] * 5)], "exam_code string, q1_max double, q2_max double, q3_max double, q4_max double, q5_max double")
    seen = []
    monkeypatch.setattr(B, "valid_set", lambda *_: valid)
    monkeypatch.setattr(B, "read_papers", lambda *_: papers)
    monkeypatch.setattr(B, "load_bundle", lambda *_: None)
    monkeypatch.setattr(B, "add_forests", lambda rows, *_: seen.append(rows.count()) or rows)
    got = B.score_rows(spark, "", 5, 42, lambda rows: rows.withColumn("fused", F.col("q1") * 3))
    assert {r["result_id"]: r["fused"] for r in got.collect()} == {1: 1.0, 2: 1.0, 3: 6.0}
    assert seen == [2]
