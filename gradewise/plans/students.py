"""Jobs about people and papers: who is new, who is strong where, and what the questions are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.plans.common import clean_table, scored_part, train_part, valid_set
from gradewise.session import keep_table, round_doubles
from gradewise.sources.tables import MARKS, read_papers

TOLERANCE = 1e-6


def _named(rows: DataFrame) -> DataFrame:
    return rows.where(F.length("student_ref") > 0)


def evaluation_of_new_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation rows of students without a training row, written as a table of their own.

    Rows without a student reference are left out, as nothing shows that they are new.
    """
    rows = _named(valid_set(spark, base_dir))
    known = train_part(rows).select("student_ref").distinct()
    new = scored_part(rows).join(known, "student_ref", "left_anti")
    return keep_table(new.select("result_id", "batch_kind", "student_ref", "exam_code", "gender", "grade", "programme",
                                 *MARKS, "mcq", "q_total"), "new-students")


def student_strength_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each student stands in every question, among all who sat the same papers.

    ``standing`` is the mean percentage of results with a lower mark.  Percentages come from
    counts per paper and mark, so no paper's results are sorted in one task.
    """
    questions = [*MARKS, "total"]
    rows = keep_table(valid_set(spark, base_dir).select("student_ref", "exam_code", *MARKS, F.col("q_total").alias("total")),
                      "student-marks")
    place = ["exam_code", "question"]
    lower = Window.partitionBy(*place).orderBy("mark").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.select("exam_code", *questions).unpivot(["exam_code"], questions, "question", "mark").groupBy(
        *place, "mark").agg(F.count(F.lit(1)).alias("n"))
    percent = keep_table(counts.select(
        *place, "mark", (100 * F.coalesce(F.sum("n").over(lower), F.lit(0)) / F.sum("n").over(Window.partitionBy(*place)))
        .alias("percent")), "mark-percentages")
    # Dealt by student before marks become rows of their own: the plain marks are the least to
    # move, and the sums per student need no other shuffle.
    asked = _named(rows).repartition("student_ref").unpivot(["student_ref", "exam_code"], questions, "question", "mark")
    standing = asked.join(percent, [*place, "mark"]).groupBy("student_ref").agg(
        F.count_if(F.col("question") == "total").alias("results"),
        F.count_distinct("exam_code").alias("papers"),
        *[F.avg(F.when(F.col("question") == q, F.col("percent"))).alias(q) for q in questions])

    def first(limit, beats):
        return F.coalesce(*[F.when(beats(F.col(q), limit(*MARKS)), q) for q in MARKS])

    return round_doubles(standing.select(
        "student_ref", "results", "papers",
        F.create_map(*[x for q in [*MARKS, "total"] for x in (F.lit(q), F.col(q))]).alias("standing"),
        first(F.greatest, lambda q, top: q >= top - 1e-9).alias("strongest"),
        first(F.least, lambda q, low: q <= low + 1e-9).alias("weakest")))


def question_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paper and question: difficulty, discrimination and the reliability of the paper's total."""
    rows = valid_set(spark, base_dir).select("exam_code", "q_total", *MARKS, *[
        sum((F.col(other) for other in MARKS if other != q), F.lit(0.0)).alias(f"rest_{q}") for q in MARKS])

    def varies(c: str):
        return F.min(c) != F.max(c)

    alpha = 1.25 * (1 - sum((F.var_pop(q) for q in MARKS), F.lit(0.0)) / F.var_pop("q_total"))
    found = rows.groupBy("exam_code").agg(
        F.count(F.lit(1)).alias("rows"), F.when(varies("q_total"), alpha).alias("reliability"),
        *[F.avg(q).alias(f"mean_{q}") for q in MARKS],
        *[F.when(varies(q) & varies(f"rest_{q}"), F.covar_pop(q, f"rest_{q}") / F.stddev_pop(q) / F.stddev_pop(f"rest_{q}")).alias(f"corr_{q}") for q in MARKS])
    questions = F.inline(F.array(*[F.struct(
        F.lit(q).alias("question"),
        F.when(F.col(f"{q}_max") != 0, F.col(f"mean_{q}") / F.col(f"{q}_max")).alias("difficulty"),
        F.col(f"corr_{q}").alias("discrimination")) for q in MARKS]))
    return round_doubles(found.join(read_papers(spark, base_dir), "exam_code").select(
        "exam_code", "rows", "reliability", questions).select(
        "exam_code", "question", "rows", "difficulty", "discrimination", "reliability"))


def audit_delivered_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, how many delivered totals are the sum of the questions, or that with the multiple-choice mark."""
    total = F.when(~F.isnan("total"), F.col("total"))
    kind = (F.when(total.isNull() | F.col("q_total").isNull(), "unchecked")
            .when(F.abs(total - F.col("q_total")) <= TOLERANCE, "marks_only")
            .when(F.abs(total - F.col("q_total") - F.col("mcq")) <= TOLERANCE, "with_mcq").otherwise("inconsistent"))
    return clean_table(spark, base_dir).select("source_file", kind.alias("kind")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("kind") == k).alias(k) for k in (
            "marks_only", "with_mcq", "inconsistent", "unchecked")])
