"""Jobs about students, papers and requests, on rows made up for the tests with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gradewise.models.scaling import ZScore
from gradewise.plans import requests, students
from gradewise.sources.tables import SCHEMAS

NAN = float("nan")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("exams"))
    at = dt.datetime(2025, 1, 1)
    lines = [  # student, kind, file, paper, marks, mcq, total
        ("S1 ", "train", "a", "P", (1, 2, 3, 4, 5), None, 15),
        ("S2", "train", "a", "P", (2, 2, 3, 4, 6), None, 17),
        ("S3", "train", "a", "P", (None, 2, 3, 4, 6), None, 17),  # invalid, so S3 counts as new
        ("S1", "eval", "b", "Q", (3, 3, 3, 3, 3), 10, 25),
        ("S3", "eval", "b", "P", (3, 1, 3, 5, 1), None, 99),
        ("S3", "unseen", "b", "P", (3, 1, 3, 5, 1), None, NAN),
        ("", "eval", "b", "Q", (4, 4, 4, 4, 4), 10, 20),
        (None, "eval", "c", "Q", (5, 5, 5, 5, 5), 10, None)]
    defaults = {"row_index": 1, "gender": 1, "grade": 2, "programme": "A", "marker_note": None, "sat_at": at, "loaded_at": at}
    names = SCHEMAS["exam_results"].fieldNames()
    rows = []
    for i, (who, kind, file, paper, marks, mcq, total) in enumerate(lines):
        row = defaults | {"result_id": i, "source_file": file, "batch_kind": kind, "student_ref": who, "exam_code": paper,
                          "mcq": None if mcq is None else float(mcq), "total": None if total is None else float(total)}
        row |= {f"q{j}": None if m is None else float(m) for j, m in enumerate(marks, 1)}
        rows.append(tuple(row[n] for n in names))
    spark.createDataFrame(rows, SCHEMAS["exam_results"]).write.parquet(f"{out}/exam_results.parquet")
    papers = [{"exam_code": c, "title": c, "exam_year": 2025, "mcq_max": m, **{f"q{j}_max": 10.0 for j in range(1, 6)}}
              for c, m in (("P", None), ("Q", 50.0))]
    spark.createDataFrame([tuple(p[n] for n in SCHEMAS["exam_papers"].fieldNames()) for p in papers],
                          SCHEMAS["exam_papers"]).write.parquet(f"{out}/exam_papers.parquet")
    return out


def test_new_students(spark, folder):
    got = students.evaluation_of_new_students(spark, folder).collect()
    assert sorted((r.result_id, r.student_ref, r.q_total) for r in got) == [(4, "S3", 13), (5, "S3", 13)]


def test_delivered_totals(spark, folder):
    got = sorted(map(tuple, students.audit_delivered_totals(spark, folder).collect()))
    assert got == [("a", 3, 2, 0, 0, 1), ("b", 4, 1, 1, 1, 1), ("c", 1, 0, 0, 0, 1)]


def test_strength_profile(spark, folder):
    got = {r.student_ref: r for r in students.student_strength_profile(spark, folder).collect()}
    assert got.keys() == {"S1", "S2", "S3"}
    # Paper P has the q1 marks 1, 2, 3, 3 and the q2 marks 2, 2, 1, 1; on Q, S1 is the weakest of three.
    assert (got["S1"].results, got["S1"].papers) == (2, 2) and (got["S3"].results, got["S3"].papers) == (2, 1)
    assert got["S1"].standing == {"q1": 0, "q2": 25, "q3": 0, "q4": 0, "q5": 25, "total": 25}
    assert got["S2"].standing == {"q1": 25, "q2": 50, "q3": 0, "q4": 0, "q5": 75, "total": 75}
    assert got["S3"].standing == {"q1": 50, "q2": 0, "q3": 0, "q4": 50, "q5": 0, "total": 0}
    assert [(got[s].strongest, got[s].weakest) for s in ("S1", "S2", "S3")] == [("q2", "q1"), ("q5", "q3"), ("q1", "q2")]


def test_strength_profile_moves_each_result_once(spark, folder):
    plan = students.student_strength_profile(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [student_ref") == 1 and plan.index("Expand") < plan.index("RepartitionByExpression")


def test_question_quality(spark, folder):
    got = {(r.exam_code, r.question): r for r in students.question_quality_report(spark, folder).collect()}
    assert len(got) == 10 and got["P", "q1"].rows == 4 and got["Q", "q1"].rows == 3
    assert got["P", "q1"].difficulty == pytest.approx(0.225) and got["P", "q3"].discrimination is None
    # On Q all questions have the marks 3, 4, 5.
    assert got["Q", "q2"].discrimination == pytest.approx(1) and got["Q", "q2"].reliability == pytest.approx(1)
    # q1 1, 2, 3, 3 against the other marks 14, 15, 10, 10
    assert got["P", "q1"].discrimination == pytest.approx(-6.25 / (2.75 * 20.75) ** 0.5)
    # variances 11, 4, 0, 4 and 83 sixteenths, and 44 sixteenths for the totals 15, 17, 13, 13
    assert got["P", "q5"].reliability == pytest.approx(1.25 * (1 - 102 / 44))


def test_requests_of_any_width(spark):
    names = ["gender", "grade", "q1", "q2", "q3", "q4", "q5", "total"]
    schema = ZScore(names, dict.fromkeys(names, 1.0), dict.fromkeys(names, 2.0))
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 2, 1), (2, [1.0, None, NAN, 5.0, 1.0, 7.0, 8.0], 4, None), (3, [3.0], None, 1),
            (4, [], 2, 2), (5, None, 2, 2)]
    table = spark.createDataFrame(rows, "request_id long, scores array<double>, grade int, gender int")
    got = {(r.request_id, r.feature_set): r for r in requests.aligned_requests(table, schema).collect()}
    assert len(got) == 15
    full = got[1, "all"]
    assert (full.features, full.absent, full.dropped) == ([0, 0.5, 0, 0.5, 1, 1.5, 2, -0.5], ["total"], 0)
    assert got[1, "exam"].absent == [] and got[1, "no_grade"].features == [0, -0.5, 0, 0.5, 1, 1.5, 2]
    long = got[2, "all"]
    assert (long.features, long.absent, long.dropped) == ([None, 1.5, 0, None, None, 2, 0, -0.5], ["total"], 2)
    short = got[3, "no_grade"]
    assert (short.features, short.absent) == ([0, -0.5, 1, -0.5, -0.5, -0.5, -0.5], ["total", "q2", "q3", "q4", "q5"])
    assert got[4, "exam"].absent == got[5, "exam"].absent == ["q1", "q2", "q3", "q4", "q5"]


def test_schema_comes_from_the_training_rows(spark, sf_small):
    got = requests.align_requests_to_training_schema(spark, sf_small)
    assert got.count() == 3 * got.select("request_id").distinct().count() > 0
