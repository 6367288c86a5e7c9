"""DuckDB SQL shared by the reference queries of the jobs.

The reference queries restate each job's result in plain SQL over views named after
the tables; the test suite runs them in DuckDB and compares them with the Spark jobs.
``CLEAN_CTE`` is the clean result table as a chain of CTEs ending in ``clean``.
"""

# Full-width ASCII variants U+FF01..U+FF5E and the characters NFKC maps them to
# (U+0021..U+007E); the ideographic space U+3000 maps to a plain space.
_WIDE = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_NARROW = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def normalised_label_sql(col: str) -> str:
    """Trim, map full-width characters to ASCII, trim again and upper-case."""
    return f"upper(trim(translate(trim({col}), {_sql_text(_WIDE)}, {_sql_text(_NARROW)})))"


def recode_sql(col: str) -> str:
    norm = normalised_label_sql(col)
    return (
        f"CASE WHEN {norm} IN ('A', 'B', 'C', 'D') THEN {norm} "
        f"WHEN regexp_full_match({norm}, '0*[1-4]') THEN chr(64 + CAST({norm} AS INTEGER)) END"
    )


CLEAN_CTE = f"""
cur AS (
  SELECT * EXCLUDE (marker_note) FROM exam_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1
),
typed AS (
  SELECT result_id, batch_kind, source_file, row_index, trim(student_ref) AS student_ref,
         exam_code, gender, grade, {recode_sql('programme')} AS programme,
         CASE WHEN isnan(q1) THEN NULL ELSE q1 + 0.0 END AS q1,
         CASE WHEN isnan(q2) THEN NULL ELSE q2 + 0.0 END AS q2,
         CASE WHEN isnan(q3) THEN NULL ELSE q3 + 0.0 END AS q3,
         CASE WHEN isnan(q4) THEN NULL ELSE q4 + 0.0 END AS q4,
         CASE WHEN isnan(q5) THEN NULL ELSE q5 + 0.0 END AS q5,
         CASE WHEN isnan(mcq) THEN NULL ELSE mcq + 0.0 END AS mcq,
         total, sat_at, loaded_at
  FROM cur
),
flagged AS (
  SELECT t.*,
    coalesce(gender NOT IN (1, 2), true) AS bad_gender,
    coalesce(grade NOT IN (2, 3), true) AS bad_grade,
    programme IS NULL AS bad_programme,
    (q1 IS NULL OR q2 IS NULL OR q3 IS NULL OR q4 IS NULL OR q5 IS NULL) AS missing_mark,
    coalesce((q1 IS NOT NULL AND (q1 < 0 OR q1 > p.q1_max))
          OR (q2 IS NOT NULL AND (q2 < 0 OR q2 > p.q2_max))
          OR (q3 IS NOT NULL AND (q3 < 0 OR q3 > p.q3_max))
          OR (q4 IS NOT NULL AND (q4 < 0 OR q4 > p.q4_max))
          OR (q5 IS NOT NULL AND (q5 < 0 OR q5 > p.q5_max)), true) AS mark_out_of_range,
    coalesce(mcq IS NOT NULL AND (p.mcq_max IS NULL OR isnan(p.mcq_max) OR mcq < 0 OR mcq > p.mcq_max), true) AS bad_mcq
  FROM typed t LEFT JOIN exam_papers p USING (exam_code)
),
clean AS (
  SELECT result_id, batch_kind, source_file, row_index, student_ref, exam_code, gender, grade,
         programme, q1, q2, q3, q4, q5, mcq, total, q1 + q2 + q3 + q4 + q5 AS q_total,
         sat_at, loaded_at,
         NOT (bad_gender OR bad_grade OR bad_programme OR missing_mark OR mark_out_of_range OR bad_mcq) AS valid,
         bad_gender, bad_grade, bad_programme, missing_mark, mark_out_of_range, bad_mcq
  FROM flagged
),
valid AS (SELECT * FROM clean WHERE valid),
train AS (SELECT * FROM valid WHERE batch_kind = 'train')
"""


def with_clean(body: str) -> str:
    """Prefix ``body`` (a query using ``clean``, ``valid`` or ``train``) with the CTEs."""
    return "WITH " + CLEAN_CTE + body
