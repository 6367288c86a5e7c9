"""Row-feature and scaling jobs over valid result rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.functions import features as X
from gradewise.models.scaling import MinMax, OneHotDropFirst, ZScore, l2_norm, l2_normalised
from gradewise.plans.common import train_part, train_set, valid_once, valid_set
from gradewise.plans.sql_common import with_clean
from gradewise.session import keep_table, round_doubles, work_dir
from gradewise.sources.tables import MARKS, read_papers


def with_paper_maxima(df: DataFrame, papers: DataFrame) -> DataFrame:
    maxima = papers.select("exam_code", *[f"{q}_max" for q in MARKS])
    return df.join(maxima, "exam_code", "left")


def basic_row_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row total, share of maximum per question, reciprocals and row statistics."""
    df = with_paper_maxima(valid_set(spark, base_dir), read_papers(spark, base_dir))
    return round_doubles(df.select("result_id", *X.basic_features()))


_SHARES = ", ".join(f"q{i} / p.q{i}_max AS share_{i}" for i in range(1, 6))
_INVS = ", ".join(f"1.0 / (share_{i} + 1e-6) AS inv_{i}" for i in range(1, 6))
_MEAN = "(q1 + q2 + q3 + q4 + q5) / 5.0"
_SD = "sqrt((" + " + ".join(f"(q{i} - {_MEAN}) * (q{i} - {_MEAN})" for i in range(1, 6)) + ") / 4.0)"


def _r(cols: str) -> str:
    return ", ".join(f"round({c}, 9) AS {c}" for c in cols.split(", "))


BASIC_ROW_FEATURES_SQL = with_clean(
    f""", f AS (SELECT v.result_id, q1 + q2 + q3 + q4 + q5 AS sum_q, {_SHARES},
                  {_MEAN} AS row_mean, {_SD} AS row_sd,
                  greatest(q1, q2, q3, q4, q5) - least(q1, q2, q3, q4, q5) AS row_range
           FROM valid v LEFT JOIN exam_papers p USING (exam_code)),
    g AS (SELECT *, {_INVS}, row_sd / (row_mean + 1e-7) AS row_cv FROM f)
    SELECT result_id, {_r("sum_q, share_1, share_2, share_3, share_4, share_5, inv_1, inv_2, inv_3, inv_4, inv_5, row_mean, row_sd, row_range, row_cv")}
    FROM g"""
)


def pairwise_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten pairwise mark ratios q_i / (q_j + 1e-7) for i < j."""
    return round_doubles(valid_set(spark, base_dir).select("result_id", *X.ratio_features()))


PAIRWISE_RATIOS_SQL = with_clean(
    "SELECT result_id, "
    + ", ".join(f"round(q{i} / (q{j} + 1e-7), 9) AS r{i}_{j}" for i, j in X.RATIO_PAIRS)
    + " FROM valid"
)


def advanced_feature_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25-value advanced feature vector per valid row, with grade and class."""
    df = with_paper_maxima(valid_set(spark, base_dir), read_papers(spark, base_dir))
    return round_doubles(df.select("result_id", "grade", "programme", X.advanced_vector().alias("features")))


ADVANCED_FEATURE_BUNDLE_SQL = with_clean(
    f""", f AS (SELECT v.*, {_SHARES}, {_MEAN} AS row_mean, {_SD} AS row_sd,
                  greatest(q1, q2, q3, q4, q5) - least(q1, q2, q3, q4, q5) AS row_range
           FROM valid v LEFT JOIN exam_papers p USING (exam_code))
    SELECT result_id, grade, programme,
      list_transform([q1, q2, q3, q4, q5, CAST(gender AS DOUBLE), """
    + ", ".join(f"q{i} / (q{j} + 1e-7)" for i, j in X.RATIO_PAIRS)
    + """, row_mean, row_sd, row_range, row_sd / (row_mean + 1e-7),
        share_1, share_2, share_3, share_4, share_5], lambda x: round(x, 9)) AS features
    FROM f"""
)


def polynomial_expansion(spark: SparkSession, base_dir: str, degree: int = 2) -> DataFrame:
    """All monomials of the five marks up to ``degree``, without the constant."""
    df = valid_set(spark, base_dir)
    return round_doubles(df.select("result_id", X.polynomial_terms(MARKS, degree).alias("terms")))


def polynomial_expansion_sql(degree: int = 2) -> str:
    terms = []
    for exps in X.monomial_exponents(5, degree):
        terms.append(" * ".join(f"q{i + 1}" for i, e in enumerate(exps) for _ in range(e)))
    return with_clean(f"SELECT result_id, list_transform([{', '.join(terms)}], lambda x: round(x, 9)) AS terms FROM valid")


POLYNOMIAL_EXPANSION_SQL = polynomial_expansion_sql(2)

INTERACTION_INPUTS = MARKS + ["q_total", "gender", "grade"]


def interaction_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs, pairwise and three-way products of marks, total, gender and grade (92)."""
    df = valid_set(spark, base_dir)
    return round_doubles(df.select("result_id", X.interaction_terms(INTERACTION_INPUTS).alias("terms")))


def _interaction_sql() -> str:
    from itertools import combinations

    terms = []
    for order in (1, 2, 3):
        for combo in combinations(INTERACTION_INPUTS, order):
            terms.append(" * ".join(f"CAST({c} AS DOUBLE)" for c in combo))
    return with_clean(f"SELECT result_id, list_transform([{', '.join(terms)}], lambda x: round(x, 9)) AS terms FROM valid")


INTERACTION_EXPANSION_SQL = _interaction_sql()


def zscore_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks standardised with train means and population sds, for every valid row."""
    df = valid_once(spark, base_dir, "result_id", *MARKS)
    scaler = ZScore(MARKS).fit(train_part(df))
    return round_doubles(df.select("result_id", *[scaler.column(q).alias(f"z{i}") for i, q in enumerate(MARKS, 1)]))


_ZFIT = ", ".join(
    f"avg(q{i}) AS m{i}, CASE WHEN stddev_pop(q{i}) = 0 THEN 1.0 ELSE stddev_pop(q{i}) END AS s{i}" for i in range(1, 6)
)
ZSCORE_SCALING_SQL = with_clean(
    f", fit AS (SELECT {_ZFIT} FROM train)\n    SELECT result_id, "
    + ", ".join(f"round((q{i} - m{i}) / s{i}, 9) AS z{i}" for i in range(1, 6))
    + " FROM valid, fit"
)


def minmax_and_l2_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks min-max scaled with train minima and maxima, and L2-normalised per row."""
    df = valid_once(spark, base_dir, "result_id", *MARKS)
    mm = MinMax(MARKS).fit(train_part(df))
    l2 = l2_normalised(MARKS)
    return round_doubles(df.select(
        "result_id",
        *[mm.column(q).alias(f"m{i}") for i, q in enumerate(MARKS, 1)],
        *[c.alias(f"l{i}") for i, c in enumerate(l2, 1)],
    ))


_NORM = "sqrt(" + " + ".join(f"q{i} * q{i}" for i in range(1, 6)) + ")"
MINMAX_AND_L2_SCALING_SQL = with_clean(
    ", fit AS (SELECT " + ", ".join(f"min(q{i}) AS lo{i}, max(q{i}) AS hi{i}" for i in range(1, 6))
    + " FROM train)\n    SELECT result_id, "
    + ", ".join(f"round(CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (q{i} - lo{i}) / (hi{i} - lo{i}) END, 9) AS m{i}"
                for i in range(1, 6))
    + ", "
    + ", ".join(f"round(CASE WHEN {_NORM} = 0 THEN 0.0 ELSE q{i} / {_NORM} END, 9) AS l{i}" for i in range(1, 6))
    + " FROM valid, fit"
)


def mixed_type_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scored marks plus one-hot gender and grade (first level dropped), fitted on train.

    Rows holding a level the encoder never saw are left out and counted in a side
    report written under the work folder.
    """
    rows = valid_once(spark, base_dir, "result_id", "gender", "grade", *MARKS)
    train = train_part(rows)
    scaler = ZScore(MARKS).fit(train)
    onehot = OneHotDropFirst(["gender", "grade"]).fit(train)
    df = rows.withColumn("_unseen", onehot.unseen())
    report = df.where("_unseen").groupBy("batch_kind").agg(F.count(F.lit(1)).alias("rows"))
    report.write.mode("overwrite").parquet(work_dir(spark, "mixed_type_encoding", "unseen_levels"))
    kept = df.where(~F.col("_unseen"))
    return round_doubles(kept.select(
        "result_id", *[scaler.column(q).alias(f"z{i}") for i, q in enumerate(MARKS, 1)], *onehot.indicators()
    ))


MIXED_TYPE_ENCODING_SQL = with_clean(
    f", fit AS (SELECT {_ZFIT} FROM train)\n    SELECT result_id, "
    + ", ".join(f"round((q{i} - m{i}) / s{i}, 9) AS z{i}" for i in range(1, 6))
    + ", CAST(gender = 2 AS DOUBLE) AS gender_2, CAST(grade = 3 AS DOUBLE) AS grade_3 FROM valid, fit"
    + " WHERE gender IN (SELECT gender FROM train) AND grade IN (SELECT grade FROM train)"
)


def anova_feature_ranking(spark: SparkSession, base_dir: str, m: int = 5, top: int = 10) -> DataFrame:
    """Top advanced features per qualifying grade by ANOVA F against the class.

    A grade qualifies when at least two of its classes have ``m`` or more training rows;
    only those classes' rows are used.
    """
    from gradewise.operators.selection import anova_f, top_features
    from gradewise.plans.tuning import segment_rows

    # Qualifying (grade, class) pairs come from a small count table and become a literal
    # filter, so no window ever holds a whole class.
    rows, _ = segment_rows(spark, base_dir, m)
    long = rows.select("grade", F.col("programme").alias("label"), *X.ADVANCED_NAMES)
    long = long.unpivot(["grade", "label"], X.ADVANCED_NAMES, "feature", "value")
    return round_doubles(top_features(anova_f(long, ["grade"]), ["grade"], X.ADVANCED_NAMES, top))


def _anova_sql() -> str:
    adv = ADVANCED_FEATURE_BUNDLE_SQL[len("WITH "):]
    adv = adv.replace("FROM valid v LEFT JOIN", "FROM train v LEFT JOIN")
    names = ", ".join(f"'{n}'" for n in X.ADVANCED_NAMES)
    return f"""WITH adv AS (WITH {adv}),
sizes AS (SELECT grade, programme, count(*) AS c FROM adv GROUP BY ALL),
okg AS (SELECT grade FROM sizes WHERE c >= 5 GROUP BY grade HAVING count(*) >= 2),
rows AS (SELECT a.* FROM adv a JOIN sizes s USING (grade, programme) WHERE s.c >= 5 AND grade IN (SELECT grade FROM okg)),
long AS (SELECT grade, programme, unnest(features) AS value, unnest(range(1, 26)) AS idx FROM rows),
per AS (SELECT grade, idx, programme, count(*) AS n_c, avg(value) AS m_c, var_pop(value) * count(*) AS ss_c
        FROM long GROUP BY ALL),
tot AS (SELECT grade, idx, sum(n_c) AS n, count(*) AS k, sum(n_c * m_c) / sum(n_c) AS grand, sum(ss_c) AS within
        FROM per GROUP BY ALL),
f AS (SELECT t.grade, t.idx, CASE WHEN within > 0 AND k > 1 AND n > k THEN
          (sum(p.n_c * (p.m_c - t.grand) * (p.m_c - t.grand)) / (k - 1)) / (within / (n - k)) END AS f_score
      FROM tot t JOIN per p USING (grade, idx) GROUP BY t.grade, t.idx, t.within, t.k, t.n),
r AS (SELECT *, row_number() OVER (PARTITION BY grade ORDER BY CASE WHEN f_score > 0 THEN round(log10(f_score), 7) WHEN f_score IS NOT NULL THEN -1e300 END DESC NULLS LAST, idx) AS rank FROM f)
SELECT grade, [{names}][idx] AS feature, round(f_score, 9) AS f_score, rank::INTEGER AS rank FROM r WHERE rank <= 10"""


ANOVA_FEATURE_RANKING_SQL = _anova_sql()


def feature_sets() -> dict[str, dict[str, Column]]:
    """The named feature sets of a result row (rows must carry the paper maxima)."""
    adv = X.advanced_columns()
    basic = {m: F.col(m) for m in MARKS}
    basic.update({n: X.share(i) for i, n in enumerate(X.SHARE_NAMES, 1)})
    basic.update({n: X.reciprocal(X.share(i)) for i, n in enumerate(X.INV_NAMES, 1)})
    return {"marks": {m: F.col(m) for m in MARKS}, "basic": basic, "advanced": adv}


def independent_components(spark: SparkSession, base_dir: str, max_components: int = 10, seed: int = 42,
                           sets: list[str] | None = None) -> DataFrame:
    """Independent component scores of every training row for each z-scored feature set.

    Per set (marks; marks, shares and reciprocal shares; the advanced bundle) the
    features are z-scored on the training rows and min(d, ``max_components``)
    components are extracted by FastICA (``models.ica``) on the distinct z-scored
    vectors weighted by their row counts.  One row per (training row, set) with the
    component scores; each set's unmixing is saved.
    """
    from gradewise.models.clustering import weighted_points
    from gradewise.models.ica import FastICA

    from gradewise.session import cut_lineage

    train = with_paper_maxima(train_set(spark, base_dir), read_papers(spark, base_dir))
    defs = feature_sets()
    every: dict[str, Column] = {}
    for cols in defs.values():
        every.update(cols)
    rows = cut_lineage(train.select("result_id", *[c.alias(n) for n, c in every.items()]))

    def fit_one(name: str) -> DataFrame:
        cols = list(defs[name])
        scaler = ZScore(cols).fit(rows)
        znames = [f"_z{i}" for i in range(len(cols))]
        zcols = [scaler.column(n) for n in cols]
        points = weighted_points(rows, zcols, znames)
        model = FastICA(min(len(cols), max_components), seed=seed).fit(points, znames)
        spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(
            work_dir(spark, "independent_components", name))
        return rows.select("result_id", F.lit(name).alias("feature_set"), F.array(*model.scores(zcols)).alias("components"))

    # The sets are independent fits of many small jobs each; running them side by side
    # keeps the cluster busy between one set's steps.
    names = sets or list(defs)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        outs = list(pool.map(fit_one, names))
    return round_doubles(reduce(DataFrame.unionByName, outs))


# Scalers and reducers combined with every feature set by the representation grid.
REPRESENTATION_SCALERS = ["zscore", "minmax", "l2"]
REPRESENTATION_REDUCERS = ["none", "pca", "ica"]


def representation_names() -> list[str]:
    """``set/scaler/reducer`` of every representation."""
    return [f"{s}/{c}/{r}" for s in feature_sets() for c in REPRESENTATION_SCALERS for r in REPRESENTATION_REDUCERS]


def _features(rows: DataFrame, *keep: str) -> DataFrame:
    sets = feature_sets()
    every: dict[str, Column] = {}
    for cols in sets.values():
        every.update(cols)
    found = rows.select(*keep, *[c.alias(n) for n, c in every.items()])
    return found.select("*", *[l2_norm(list(cols)).alias(f"norm_{name}") for name, cols in sets.items()])


def feature_rows(rows: DataFrame, papers: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, the features of all sets and each set's Euclidean norm."""
    return _features(with_paper_maxima(rows, papers), *keep)


FEATURE_INPUTS = [*MARKS, "gender", *[f"{q}_max" for q in MARKS]]


def feature_points(rows: DataFrame) -> DataFrame:
    """The different features of ``rows`` (which carry ``FEATURE_INPUTS``) and the number ``w`` of rows with them.

    Marks take few distinct values, so fits have far fewer points than results.
    """
    return _features(rows.groupBy(*FEATURE_INPUTS).agg(F.count(F.lit(1)).cast("double").alias("w")), "w")


@dataclass
class Representation:
    """Scaled features, or the products of ``axes`` with what they are off from ``mean``.

    Features are shifted and divided by fitted numbers, or divided by the row's column ``norm``.
    """

    features: list[str]
    shift: np.ndarray | None = None
    scale: np.ndarray | None = None
    norm: str | None = None
    mean: np.ndarray | None = None
    axes: np.ndarray | None = None

    def columns(self) -> list[Column]:
        if self.norm:
            scaled = l2_normalised(self.features, F.col(self.norm))
        else:
            scaled = [(F.col(c) - F.lit(float(a))) / F.lit(float(b)) for c, a, b in zip(self.features, self.shift, self.scale)]
        if self.axes is None:
            return scaled
        apart = [c - F.lit(float(m)) for c, m in zip(scaled, self.mean)]
        return [reduce(lambda a, b: a + b, [c * F.lit(float(w)) for c, w in zip(apart, axis)]) for axis in self.axes]

    def values(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        """The coordinates of ``columns()`` for arrays of rows."""
        x = np.column_stack([columns[c] for c in self.features])
        if self.norm:
            norm = columns[self.norm][:, None]
            x = x / np.where(norm == 0, 1, norm)
        else:
            x = (x - self.shift) / self.scale
        return x if self.axes is None else (x - self.mean) @ self.axes.T


def fit_representation(points: DataFrame, name: str, fraction: float = 0.95, max_components: int = 10,
                       seed: int = 42) -> Representation:
    """The representation ``name``, fitted on ``points`` (``feature_points``), for these or other rows."""
    from gradewise.models.ica import FastICA
    from gradewise.models.pca import PCA

    set_name, scaler_name, reducer = name.split("/")
    names = list(feature_sets()[set_name])
    if scaler_name == "l2":
        found = Representation(names, norm=f"norm_{set_name}")
    elif scaler_name == "zscore":
        scaler = ZScore(names).fit(points, "w")
        found = Representation(names, np.array([scaler.means[c] for c in names]), np.array([scaler.scales[c] for c in names]))
    else:
        scaler = MinMax(names).fit(points)
        low, high = (np.array([limits[c] for c in names]) for limits in (scaler.mins, scaler.maxs))
        # A constant feature is 0 for any row, as a finite number divided by infinity.
        found = Representation(names, low, np.where(high > low, high - low, np.inf))
    if reducer == "pca":
        pca = PCA().fit(points, found.columns(), "w")
        found.mean, found.axes = np.array(pca.mean), np.array(pca.components[:pca.count_for(fraction)])
    elif reducer == "ica":
        snames = [f"_s{i}" for i in range(len(names))]
        scaled = points.select("w", *[c.alias(s) for c, s in zip(found.columns(), snames)])
        ica = FastICA(min(len(names), max_components), seed=seed).fit(scaled, snames)
        found.mean, found.axes = np.array(ica.mean), np.array(ica.unmixing)
    return found


def representation_grid(spark: SparkSession, base_dir: str, fraction: float = 0.95, max_components: int = 10,
                        seed: int = 42) -> DataFrame:
    """Every (feature set, scaler, reducer) representation of the training rows.

    Feature sets: marks; marks with shares and reciprocal shares; the advanced bundle.
    Scalers: z-score or min-max, fitted on the training rows, or a Euclidean norm of 1 per
    row.  Reducers: none, principal components reaching ``fraction`` of the variance, or
    FastICA with min(d, ``max_components``) components.  One row per (training row,
    representation) named ``set/scaler/reducer`` with its coordinates.  Fits go over the
    different features and their numbers; one pass over the rows then writes all coordinates.
    """
    rows = keep_table(with_paper_maxima(train_set(spark, base_dir), read_papers(spark, base_dir)).select(
        "result_id", *FEATURE_INPUTS), "representation-inputs")
    points = keep_table(feature_points(rows), "feature-points")
    names = representation_names()
    with ThreadPoolExecutor(max_workers=8) as pool:  # each fit is a handful of small jobs
        found = dict(zip(names, pool.map(lambda name: fit_representation(points, name, fraction, max_components, seed), names)))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names if c != "result_id"}
            for name, representation in found.items():
                coords = np.round(representation.values(columns), 9) + 0.0  # no negative zeros
                ends = np.arange(0, coords.size + 1, coords.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("result_id"), pa.repeat(name, len(batch)),
                     pa.ListArray.from_arrays(ends, pa.array(coords.ravel(), from_pandas=True))], ["result_id", "representation", "coords"])

    return _features(rows, "result_id").mapInArrow(represent, T.StructType([
        rows.schema["result_id"], T.StructField("representation", T.StringType(), False),
        T.StructField("coords", T.ArrayType(T.DoubleType()), False)]))
