"""Result-log ingest: latest delivery per result line, recoding and validation.

The raw log is an append log: files are re-delivered (exact copies) and corrected
(a later ``loaded_at`` for the same ``result_id``).  The clean table keeps one row per
``result_id`` -- the latest delivery -- recodes the class label, turns NaN marks into
nulls, derives ``q_total`` and flags each row valid or not, with the failed rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.recode import recode_column
from gradewise.sources.tables import MARKS

CLEAN_COLUMNS = [
    "result_id", "batch_kind", "source_file", "row_index", "student_ref", "exam_code",
    "gender", "grade", "programme", "q1", "q2", "q3", "q4", "q5", "mcq", "total",
    "q_total", "sat_at", "loaded_at", "valid",
]

RULES = ["bad_gender", "bad_grade", "bad_programme", "missing_mark", "mark_out_of_range", "bad_mcq"]


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in ``(key, order_col)`` must be identical copies, so any of them may be
    kept.  Expressed as a rank-1 window so Spark applies a partial group limit before
    the shuffle on ``key``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _nan_to_null(c: str) -> Column:
    """NaN becomes null; adding 0.0 turns a negative zero into a plain zero."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c) + 0.0).alias(c)


def rule_flags(df: DataFrame) -> DataFrame:
    """Add one boolean column per validation rule (``bad_gender`` ... ``bad_mcq``).

    Expects recoded ``programme``, NaN-free marks and the paper maxima ``q1_max`` ..
    ``q5_max``, ``mcq_max``.  Each rule is evaluated on its own, so a row can fail
    several.
    """
    missing = F.lit(False)
    out_of_range = F.lit(False)
    for q in MARKS:
        mx = F.col(f"{q}_max")
        missing = missing | F.col(q).isNull()
        bad = F.col(q).isNotNull() & ((F.col(q) < 0) | F.coalesce(F.col(q) > mx, F.lit(True)))
        out_of_range = out_of_range | bad
    mcq = F.col("mcq")
    mcq_max = F.col("mcq_max")
    bad_mcq = mcq.isNotNull() & (mcq_max.isNull() | (mcq < 0) | (mcq > mcq_max))
    return df.select(
        "*",
        F.coalesce(~F.col("gender").isin(1, 2), F.lit(True)).alias("bad_gender"),
        F.coalesce(~F.col("grade").isin(2, 3), F.lit(True)).alias("bad_grade"),
        F.col("programme").isNull().alias("bad_programme"),
        missing.alias("missing_mark"),
        out_of_range.alias("mark_out_of_range"),
        F.coalesce(bad_mcq, F.lit(True)).alias("bad_mcq"),
    )


def current_rows(raw: DataFrame) -> DataFrame:
    """Latest delivery per ``result_id`` with only the columns the clean table needs."""
    needed = [c for c in raw.columns if c != "marker_note"]
    return latest_per_key(raw.select(*needed), "result_id", "loaded_at")


def clean_results(raw: DataFrame, papers: DataFrame, with_rules: bool = False) -> DataFrame:
    """The clean result table: one typed, recoded, validated row per ``result_id``.

    ``with_rules=True`` also keeps the six rule flags and a ``failed_rules`` array,
    which the quarantine output uses.
    """
    cur = current_rows(raw)
    return clean_rows(cur, papers, with_rules)


def clean_rows(cur: DataFrame, papers: DataFrame, with_rules: bool = False) -> DataFrame:
    """Type, recode and validate rows as they are (no deduplication), of a table or a stream."""
    cur = cur.select(
        *[F.col(c) for c in cur.columns if c not in MARKS + ["mcq", "student_ref", "marker_note"]],
        F.trim(F.col("student_ref")).alias("student_ref"),
        *[_nan_to_null(c) for c in MARKS + ["mcq"]],
    )
    cur = cur.withColumn("programme", recode_column(F.col("programme")))
    maxima = papers.select("exam_code", *[f"{q}_max" for q in MARKS], "mcq_max")
    joined = cur.join(maxima, "exam_code", "left")
    flagged = rule_flags(joined)
    q_total = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4") + F.col("q5")
    failed = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    flagged = flagged.withColumn("q_total", q_total).withColumn("failed_rules", failed)
    flagged = flagged.withColumn("valid", F.size("failed_rules") == 0)
    cols = list(CLEAN_COLUMNS)
    if with_rules:
        cols += RULES + ["failed_rules"]
    return flagged.select(*cols)


def valid_rows(clean: DataFrame, batch_kind: str | None = None) -> DataFrame:
    """Valid rows of the clean table, optionally of one batch kind (train, eval, unseen)."""
    out = clean.where(F.col("valid"))
    if batch_kind is not None:
        out = out.where(F.col("batch_kind") == batch_kind)
    return out


def quarantine(clean_with_rules: DataFrame) -> DataFrame:
    """Invalid clean rows with the list of rules they fail."""
    return clean_with_rules.where(~F.col("valid")).select(*CLEAN_COLUMNS, "failed_rules")


def quarantine_counts(clean_with_rules: DataFrame) -> DataFrame:
    """``(batch_kind, rule, rows)``: current rows failing each rule, per batch kind."""
    stacked = clean_with_rules.select(
        "batch_kind", F.explode("failed_rules").alias("rule")
    )
    return stacked.groupBy("batch_kind", "rule").agg(F.count("*").alias("rows"))


def domain_violations(raw: DataFrame) -> DataFrame:
    """Out-of-domain gender, grade and raw programme values among current rows.

    ``(column_name, value, rows)``; the value is text (null stays null).  The rows
    themselves are kept in the clean table; this is a warning report.
    """
    cur = current_rows(raw.select("result_id", "loaded_at", "gender", "grade", "programme"))
    cur = cur.withColumnRenamed("programme", "raw_programme")
    cur = cur.withColumn("recoded", recode_column(F.col("raw_programme")))
    bad = F.array(
        F.when(F.coalesce(~F.col("gender").isin(1, 2), F.lit(True)),
               F.struct(F.lit("gender").alias("column_name"), F.col("gender").cast("string").alias("value"))),
        F.when(F.coalesce(~F.col("grade").isin(2, 3), F.lit(True)),
               F.struct(F.lit("grade").alias("column_name"), F.col("grade").cast("string").alias("value"))),
        F.when(F.col("recoded").isNull(),
               F.struct(F.lit("programme").alias("column_name"), F.col("raw_programme").alias("value"))),
    )
    exploded = cur.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("v"))
    return exploded.groupBy(F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value")).agg(
        F.count("*").alias("rows")
    )
