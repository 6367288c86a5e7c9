"""Ingest and reporting jobs over the result log.

Each job reads the tables under ``base_dir`` and returns one DataFrame.  The ``*_SQL``
constants restate the same results in DuckDB SQL over views named after the tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import histograms, ingest, profile, ranking
from gradewise.plans.common import clean_table, train_part, train_set, valid_once, valid_set
from gradewise.plans.sql_common import with_clean
from gradewise.session import keep_table, round_doubles, run_dir
from gradewise.sources.tables import MARKS, read_results, read_table

# ---------------------------------------------------------------- ingest and quarantine


def load_exam_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the raw log: latest delivery per result line, recoded, typed and flagged.

    Writes the clean table, the quarantine table (invalid rows with their failed rules)
    and the per-column domain warnings in a folder of this run, so a rerun after
    a stop starts afresh and earlier results stay readable.  Returns the clean table as
    written.
    """
    out = run_dir(spark, "load_exam_results")
    clean = clean_table(spark, base_dir, with_rules=True)
    clean.select(*ingest.CLEAN_COLUMNS, "failed_rules").write.mode("overwrite").parquet(f"{out}/_staged")
    staged = spark.read.parquet(f"{out}/_staged")
    staged.select(*ingest.CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{out}/clean")
    ingest.quarantine(staged).write.mode("overwrite").parquet(f"{out}/quarantine")
    ingest.domain_violations(read_results(spark, base_dir)).write.mode("overwrite").parquet(
        f"{out}/domain_warnings"
    )
    return spark.read.parquet(f"{out}/clean")


LOAD_EXAM_RESULTS_SQL = with_clean(
    """SELECT result_id, batch_kind, source_file, row_index, student_ref, exam_code, gender, grade,
       programme, q1, q2, q3, q4, q5, mcq, total, q_total, sat_at, loaded_at, valid FROM clean"""
)


def quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows failing each validation rule, per batch kind and rule."""
    return ingest.quarantine_counts(clean_table(spark, base_dir, with_rules=True))


QUARANTINE_REASONS_SQL = with_clean(
    """SELECT batch_kind, rule, count(*) AS rows FROM (
         SELECT batch_kind, unnest([
           CASE WHEN bad_gender THEN 'bad_gender' END, CASE WHEN bad_grade THEN 'bad_grade' END,
           CASE WHEN bad_programme THEN 'bad_programme' END, CASE WHEN missing_mark THEN 'missing_mark' END,
           CASE WHEN mark_out_of_range THEN 'mark_out_of_range' END, CASE WHEN bad_mcq THEN 'bad_mcq' END
         ]) AS rule FROM clean) WHERE rule IS NOT NULL GROUP BY ALL"""
)


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-domain gender, grade and raw programme values among current rows."""
    return ingest.domain_violations(read_results(spark, base_dir))


DOMAIN_VIOLATIONS_SQL = with_clean(
    """, dv AS (SELECT c.gender, c.grade, r.programme AS raw_programme, c.programme
             FROM clean c JOIN cur r USING (result_id))
    SELECT column_name, value, count(*) AS rows FROM (
      SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM dv
        WHERE coalesce(gender NOT IN (1, 2), true)
      UNION ALL SELECT 'grade', CAST(grade AS VARCHAR) FROM dv WHERE coalesce(grade NOT IN (2, 3), true)
      UNION ALL SELECT 'programme', raw_programme FROM dv WHERE programme IS NULL
    ) GROUP BY ALL"""
)


def delivery_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: delivered lines, exact repeats, superseded and current lines."""
    raw = read_results(spark, base_dir).select("source_file", "result_id", "loaded_at")
    return profile.delivery_report(raw)


DELIVERY_DEDUP_REPORT_SQL = """
WITH grouped AS (
  SELECT source_file, result_id, loaded_at, count(*) AS n FROM exam_results GROUP BY ALL
), pairs AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY result_id) AS latest FROM grouped
)
SELECT source_file, sum(n)::BIGINT AS delivered, (sum(n) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE loaded_at < latest) AS superseded,
       count(DISTINCT CASE WHEN loaded_at = latest THEN result_id END) AS current
FROM pairs GROUP BY source_file
"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw log: position, type, rows, nulls and distinct values."""
    return profile.table_profile(read_results(spark, base_dir))


def _profile_sql() -> str:
    from gradewise.sources.tables import EXAM_RESULTS

    parts = []
    for i, f in enumerate(EXAM_RESULTS.fields, 1):
        c = f'"{f.name}"'
        is_double = f.dataType.simpleString() == "double"
        v = f"CASE WHEN NOT isnan({c}) THEN {c} END" if is_double else c
        parts.append(
            f"SELECT {i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS spark_type, "
            f"count(*) AS rows, count(*) - count({v}) AS nulls, count(DISTINCT {v}) AS distinct "
            f"FROM exam_results"
        )
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

# ---------------------------------------------------------------- summaries and counts

DESCRIBE_MEASURES = MARKS + ["mcq", "q_total"]


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics per mark measure over valid rows, per batch kind and overall."""
    df = valid_set(spark, base_dir)
    return round_doubles(profile.describe(df, DESCRIBE_MEASURES, "batch_kind"))


DESCRIBE_MEASURES_SQL = with_clean(
    """, long AS (UNPIVOT valid ON q1, q2, q3, q4, q5, mcq, q_total INTO NAME measure VALUE value)
    SELECT batch_kind, measure, count(value) AS count, round(avg(value), 9) AS mean,
           round(stddev_samp(value), 9) AS sd, min(value) AS min,
           round(quantile_cont(value, 0.25), 9) AS q25, round(quantile_cont(value, 0.5), 9) AS q50,
           round(quantile_cont(value, 0.75), 9) AS q75, max(value) AS max,
           round(max(value) - min(value), 9) AS span
    FROM long WHERE value IS NOT NULL
    GROUP BY GROUPING SETS ((batch_kind, measure), (measure))"""
)


def class_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts, shares and ranks of the train set per grade and overall."""
    return round_doubles(profile.class_frequencies(train_set(spark, base_dir), "programme", "grade"))


CLASS_FREQUENCIES_SQL = with_clean(
    """, g AS (SELECT grade, programme, count(*) AS rows, GROUPING(grade) AS gid FROM train
              GROUP BY GROUPING SETS ((grade, programme), (programme)))
    SELECT grade, programme, rows, round(rows / sum(rows) OVER (PARTITION BY gid, grade), 9) AS share,
           CAST(row_number() OVER (PARTITION BY gid, grade ORDER BY rows DESC, programme) AS INTEGER) AS rank
    FROM g"""
)


def cohort_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct students per observed (batch kind, grade, gender, programme)."""
    df = valid_set(spark, base_dir)
    return profile.group_sizes(df, ["batch_kind", "grade", "gender", "programme"], "student_ref")


COHORT_GROUP_SIZES_SQL = with_clean(
    """SELECT batch_kind, grade, gender, programme, count(*) AS rows, count(DISTINCT student_ref) AS students
    FROM valid GROUP BY ALL"""
)

# ---------------------------------------------------------------- rank tables

RANK_MEASURES = MARKS + ["mcq", "total"]


def _long_measures(df: DataFrame, keep: list[str], measures: list[str]) -> DataFrame:
    """Stack measures into ``(keep..., measure, score)``; ``total`` is the recomputed sum."""
    cols = [F.col("q_total" if m == "total" else m).alias(m) for m in measures]
    return df.select(*keep, *cols).unpivot(keep, measures, "measure", "score")


def score_rank_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank table of distinct scores per paper and measure, and over all papers."""
    long = _long_measures(valid_set(spark, base_dir), ["exam_code"], RANK_MEASURES)
    return round_doubles(ranking.score_rank_table(long, "exam_code"))


_SCORE_RANK_CTE = """, long AS (UNPIVOT (SELECT exam_code, q1, q2, q3, q4, q5, mcq, q_total AS total FROM valid)
                 ON q1, q2, q3, q4, q5, mcq, total INTO NAME measure VALUE score),
    scopes AS (SELECT exam_code, count(*) AS n, GROUPING(exam_code) AS gid FROM valid
               GROUP BY GROUPING SETS ((exam_code), ())),
    counts AS (SELECT exam_code, measure, score, count(*) AS count, GROUPING(exam_code) AS gid FROM long
               WHERE score IS NOT NULL GROUP BY GROUPING SETS ((exam_code, measure, score), (measure, score))),
    cum AS (SELECT c.*, s.n, sum(count) OVER (PARTITION BY c.gid, c.exam_code, measure ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_count
            FROM counts c JOIN scopes s ON c.gid = s.gid AND c.exam_code IS NOT DISTINCT FROM s.exam_code),
    rank_table AS (SELECT exam_code, measure, score, count, cum_count::BIGINT AS cum_count, n,
           100.0 * cum_count / n AS cum_pct, (cum_count - count + 1)::BIGINT AS rank,
           100.0 - 100.0 * cum_count / n AS percentile FROM cum)
"""

SCORE_RANK_TABLE_SQL = with_clean(
    _SCORE_RANK_CTE
    + """    SELECT exam_code, measure, score, count, cum_count, n, round(cum_pct, 9) AS cum_pct, rank,
           round(percentile, 9) AS percentile FROM rank_table"""
)


def class_rank_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative score distribution per measure and class of the train set."""
    long = _long_measures(train_set(spark, base_dir), ["programme"], RANK_MEASURES)
    return round_doubles(ranking.class_rank_table(long, "programme"))


_CLASS_RANK_CTE = """, long AS (UNPIVOT (SELECT programme, q1, q2, q3, q4, q5, mcq, q_total AS total FROM train)
                 ON q1, q2, q3, q4, q5, mcq, total INTO NAME measure VALUE score),
    counts AS (SELECT measure, programme, score, count(*) AS count FROM long WHERE score IS NOT NULL GROUP BY ALL),
    cum AS (SELECT *, sum(count) OVER (PARTITION BY measure, programme) AS class_size,
                   sum(count) OVER (PARTITION BY measure, programme ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_count FROM counts),
    rank_table AS (SELECT measure, programme, score, count, cum_count::BIGINT AS cum_count,
           class_size::BIGINT AS class_size, cum_count / class_size AS cum_share,
           (cum_count - count + 1)::BIGINT AS best_rank, cum_count::BIGINT AS worst_rank,
           100.0 * (1.0 - cum_count / class_size) AS percentile FROM cum)
"""

CLASS_RANK_TABLE_SQL = with_clean(
    _CLASS_RANK_CTE
    + """    SELECT measure, programme, score, count, cum_count, class_size, round(cum_share, 9) AS cum_share,
           best_rank, worst_rank, round(percentile, 9) AS percentile FROM rank_table"""
)


def _probes(spark: SparkSession, base_dir: str) -> DataFrame:
    probes = read_table(spark, base_dir, "percentile_probes")
    m = F.lower(F.trim(F.col("measure")))
    return probes.select(
        "probe_id", "exam_code",
        F.when(m.isin(*RANK_MEASURES), m).alias("measure"), "score",
    )


def percentile_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing of each probe score within its paper (or all papers) for its measure."""
    long = _long_measures(
        valid_once(spark, base_dir, "exam_code", *MARKS, "mcq", "q_total"), ["exam_code"], RANK_MEASURES)
    table = keep_table(ranking.score_rank_table(long, "exam_code").select(
        "exam_code", "measure", "score", "count", "cum_count", "cum_pct", "rank", "percentile"
    ), "rank-table")
    hit = ranking.asof_lookup(_probes(spark, base_dir), table, ["exam_code", "measure"], "score", "score")
    matched = F.col("t_score").isNotNull()
    return round_doubles(hit.select(
        "probe_id", matched.alias("matched"), F.col("t_score").alias("matched_score"),
        "count", "cum_count", "cum_pct", "rank", "percentile",
    ))


PERCENTILE_LOOKUP_SQL = with_clean(
    _SCORE_RANK_CTE
    + """, tops AS (SELECT exam_code, measure, max(score) AS top FROM rank_table GROUP BY ALL),
    probes AS (SELECT p.probe_id, p.exam_code,
                 CASE WHEN lower(trim(p.measure)) IN ('q1','q2','q3','q4','q5','mcq','total')
                      THEN lower(trim(p.measure)) END AS measure, p.score FROM percentile_probes p),
    clamped AS (SELECT p.*, least(p.score, t.top) AS s FROM probes p LEFT JOIN tops t
                ON p.exam_code IS NOT DISTINCT FROM t.exam_code AND p.measure = t.measure),
    hit AS (SELECT c.probe_id, r.score AS matched_score, r.count, r.cum_count, r.cum_pct, r.rank, r.percentile
            FROM clamped c ASOF LEFT JOIN rank_table r
            ON c.exam_code IS NOT DISTINCT FROM r.exam_code AND c.measure = r.measure AND c.s >= r.score)
    SELECT probe_id, matched_score IS NOT NULL AS matched, matched_score, count, cum_count,
           round(cum_pct, 9) AS cum_pct, rank, round(percentile, 9) AS percentile FROM hit"""
)


def class_percentile_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing of each probe score within every class of the train set."""
    train = train_part(valid_once(spark, base_dir, "programme", *MARKS, "mcq", "q_total"))
    long = _long_measures(train, ["programme"], RANK_MEASURES)
    table = ranking.class_rank_table(long, "programme").select(
        "measure", "programme", "score", "cum_count", "class_size", "cum_share", "percentile"
    )
    classes = histograms.class_list(train, "programme")
    probes = _probes(spark, base_dir).where(F.col("measure").isNotNull() & F.col("score").isNotNull())
    probes = probes.select(
        "probe_id", "measure", "score", F.explode(F.array(*[F.lit(c) for c in classes])).alias("programme")
    )
    hit = ranking.asof_lookup(probes, table, ["measure", "programme"], "score", "score")
    matched = F.col("t_score").isNotNull()
    return round_doubles(hit.select(
        "probe_id", "programme", matched.alias("matched"), "cum_count", "class_size", "cum_share",
        F.col("cum_count").alias("worst_rank"), "percentile",
    ))


CLASS_PERCENTILE_LOOKUP_SQL = with_clean(
    _CLASS_RANK_CTE
    + """, classes AS (SELECT DISTINCT programme FROM train),
    tops AS (SELECT measure, programme, max(score) AS top FROM rank_table GROUP BY ALL),
    probes AS (SELECT p.probe_id, lower(trim(p.measure)) AS measure, p.score, c.programme
               FROM percentile_probes p, classes c
               WHERE lower(trim(p.measure)) IN ('q1','q2','q3','q4','q5','mcq','total') AND p.score IS NOT NULL),
    clamped AS (SELECT p.*, least(p.score, t.top) AS s FROM probes p LEFT JOIN tops t
                USING (measure, programme)),
    hit AS (SELECT c.probe_id, c.programme, r.score AS matched_score, r.cum_count, r.class_size, r.cum_share,
                   r.percentile
            FROM clamped c ASOF LEFT JOIN rank_table r
            ON c.measure = r.measure AND c.programme = r.programme AND c.s >= r.score)
    SELECT probe_id, programme, matched_score IS NOT NULL AS matched, cum_count, class_size,
           round(cum_share, 9) AS cum_share, cum_count AS worst_rank, round(percentile, 9) AS percentile FROM hit"""
)


# ---------------------------------------------------------------- distribution tables


def stack_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and score, each class's count and the count of classes before it."""
    train = train_part(valid_once(spark, base_dir, "programme", *MARKS, "mcq", "q_total"))
    long = _long_measures(train, ["programme"], MARKS + ["total"])
    return histograms.stack_offsets(long, "programme", histograms.class_list(train))


STACK_OFFSETS_SQL = with_clean(
    """, long AS (UNPIVOT (SELECT programme, q1, q2, q3, q4, q5, q_total AS total FROM train)
                 ON q1, q2, q3, q4, q5, total INTO NAME measure VALUE score),
    scores AS (SELECT DISTINCT measure, score FROM long WHERE score IS NOT NULL),
    classes AS (SELECT DISTINCT programme FROM train),
    counts AS (SELECT measure, score, programme, count(*) AS n FROM long WHERE score IS NOT NULL GROUP BY ALL),
    grid AS (SELECT s.measure, s.score, c.programme, coalesce(n, 0) AS count
             FROM scores s CROSS JOIN classes c LEFT JOIN counts k USING (measure, score, programme))
    SELECT measure, score, programme, count::BIGINT AS count,
           coalesce(sum(count) OVER (PARTITION BY measure, score ORDER BY programme
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS offset
    FROM grid"""
)


def score_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled counts and class shares of each score value for every mark measure."""
    train = train_part(valid_once(spark, base_dir, "programme", *MARKS, "mcq", "q_total"))
    long = _long_measures(train, ["programme"], MARKS + ["mcq"])
    return round_doubles(histograms.score_class_counts(long, "programme", histograms.class_list(train)))


SCORE_CLASS_DISTRIBUTION_SQL = with_clean(
    """, long AS (UNPIVOT (SELECT programme, q1, q2, q3, q4, q5, mcq FROM train)
                 ON q1, q2, q3, q4, q5, mcq INTO NAME measure VALUE score),
    scores AS (SELECT DISTINCT measure, score FROM long WHERE score IS NOT NULL),
    classes AS (SELECT DISTINCT programme FROM train),
    counts AS (SELECT measure, score, programme, count(*) AS n FROM long WHERE score IS NOT NULL GROUP BY ALL),
    totals AS (SELECT measure, programme, count(*) AS class_n FROM long WHERE score IS NOT NULL GROUP BY ALL)
    SELECT s.measure, s.score, c.programme, coalesce(k.n, 0)::BIGINT AS rows,
           round(coalesce(coalesce(k.n, 0) / t.class_n, 0.0), 9) AS share
    FROM scores s CROSS JOIN classes c LEFT JOIN counts k USING (measure, score, programme)
    LEFT JOIN totals t ON t.measure = s.measure AND t.programme = c.programme"""
)


def equal_width_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per measure and class (and over all classes)."""
    train = train_part(valid_once(spark, base_dir, "programme", *MARKS, "q_total"))
    long = _long_measures(train, ["programme"], MARKS + ["total"])
    return round_doubles(histograms.equal_width_histogram(long, "programme", bins))


def equal_width_histogram_sql(bins: int = 20) -> str:
    return with_clean(
        f""", long AS (UNPIVOT (SELECT programme, q1, q2, q3, q4, q5, q_total AS total FROM train)
                 ON q1, q2, q3, q4, q5, total INTO NAME measure VALUE score),
    vals AS (SELECT measure, programme, score FROM long WHERE score IS NOT NULL
             UNION ALL SELECT measure, NULL, score FROM long WHERE score IS NOT NULL),
    st AS (SELECT measure, programme, count(*) AS n,
                  CASE WHEN max(score) = min(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
                  CASE WHEN max(score) = min(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
           FROM vals GROUP BY ALL),
    st2 AS (SELECT *, (hi - lo) / {bins} AS w FROM st),
    binned AS (SELECT v.measure, v.programme,
                      least(CAST(floor((v.score - s.lo) * {bins} / (s.hi - s.lo)) AS INTEGER), {bins - 1}) AS bin, count(*) AS cnt
               FROM vals v JOIN st2 s ON v.measure = s.measure AND v.programme IS NOT DISTINCT FROM s.programme
               GROUP BY ALL),
    grid AS (SELECT s.*, CAST(b AS INTEGER) AS bin FROM st2 s, range(0, {bins}) t(b))
    SELECT g.measure, g.programme, g.bin, round(g.lo + g.bin * g.w, 9) AS lower,
           round(g.lo + (g.bin + 1) * g.w, 9) AS upper, coalesce(b.cnt, 0)::BIGINT AS count,
           round(coalesce(b.cnt, 0) / (g.n * g.w), 9) AS density
    FROM grid g LEFT JOIN binned b ON g.measure = b.measure AND g.programme IS NOT DISTINCT FROM b.programme
         AND g.bin = b.bin"""
    )


EQUAL_WIDTH_HISTOGRAM_SQL = equal_width_histogram_sql(20)


def box_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per class and measure of the train set."""
    train = train_part(valid_once(spark, base_dir, "programme", *MARKS, "q_total"))
    long = _long_measures(train, ["programme"], MARKS + ["total"])
    return round_doubles(histograms.box_statistics(long, "programme"))


BOX_STATISTICS_SQL = with_clean(
    """, long AS (UNPIVOT (SELECT programme, q1, q2, q3, q4, q5, q_total AS total FROM train)
                 ON q1, q2, q3, q4, q5, total INTO NAME measure VALUE score),
    q AS (SELECT programme, measure, count(*) AS n, quantile_cont(score, 0.25) AS q1q,
                 quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3q
          FROM long WHERE score IS NOT NULL GROUP BY ALL)
    SELECT q.programme, q.measure, q.n, round(q.q1q, 9) AS q1q, round(q.median, 9) AS median,
           round(q.q3q, 9) AS q3q,
           min(l.score) FILTER (WHERE l.score >= q.q1q - 1.5 * (q.q3q - q.q1q)) AS low_whisker,
           max(l.score) FILTER (WHERE l.score <= q.q3q + 1.5 * (q.q3q - q.q1q)) AS high_whisker,
           count(*) FILTER (WHERE l.score < q.q1q - 1.5 * (q.q3q - q.q1q)
                                OR l.score > q.q3q + 1.5 * (q.q3q - q.q1q)) AS outliers
    FROM q JOIN long l ON l.programme = q.programme AND l.measure = q.measure AND l.score IS NOT NULL
    GROUP BY ALL"""
)


def joint_score_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed joint counts per class for each pair of question marks."""
    return histograms.joint_counts(train_set(spark, base_dir), MARKS, "programme")


def _joint_sql() -> str:
    parts = [
        f"SELECT '{a}' AS x_measure, '{b}' AS y_measure, programme, {a} AS x, {b} AS y FROM train"
        for i, a in enumerate(MARKS) for b in MARKS[i + 1:]
    ]
    return with_clean(
        ", pairs AS (" + " UNION ALL ".join(parts) + ")\n    SELECT x_measure, y_measure, programme, x, y, "
        "count(*) AS rows FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"
    )


JOINT_SCORE_BINS_SQL = _joint_sql()

QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles per paper and measure with rank error at most n/10000."""
    long = _long_measures(valid_set(spark, base_dir), ["exam_code"], RANK_MEASURES)
    return histograms.approx_quantiles(long, "exam_code", QUANTILE_PROBS)
