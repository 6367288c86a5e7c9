"""Prediction requests of any width, brought into the form that fitted models expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.models.scaling import ZScore
from gradewise.plans.common import table, train_set
from gradewise.session import run_dir
from gradewise.sources.tables import MARKS

FEATURE_SETS = {"exam": MARKS, "no_grade": ["gender", "total", *MARKS], "all": ["gender", "grade", *MARKS, "total"]}


def aligned_requests(requests: DataFrame, schema: ZScore, feature_sets: dict[str, list[str]] = FEATURE_SETS) -> DataFrame:
    """Scaled features of each request (``request_id, scores, grade, gender``) in every feature set.

    ``schema`` has the training columns with their means and scales.  Columns that a request
    doesn't deliver are 0 before scaling and named in ``absent``; a delivered null or NaN is a
    null feature; scores behind the last mark are counted in ``dropped``.
    """
    given = F.coalesce(F.array_size("scores"), F.lit(0))

    def value(name: str) -> Column:
        if name in MARKS:
            at = MARKS.index(name)
            return F.when(given > at, F.get("scores", F.lit(at))).otherwise(F.lit(0.0))
        return F.lit(0.0) if name == "total" else F.col(name).cast("double")

    def scaled(name: str) -> Column:
        x = value(name)
        return (F.when(~F.isnan(x), x) - schema.means[name]) / schema.scales[name]

    def absent(name: str) -> Column:
        missing = given <= MARKS.index(name) if name in MARKS else F.lit(name == "total")
        return F.when(missing, name)

    sets = F.inline(F.array(*[F.struct(
        F.lit(kind).alias("feature_set"), F.array(*map(scaled, names)).alias("features"),
        F.array_compact(F.array(*map(absent, names))).alias("absent")) for kind, names in feature_sets.items()]))
    return requests.select("request_id", sets, F.greatest(given - len(MARKS), F.lit(0)).cast("int").alias("dropped"))


def align_requests_to_training_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """All prediction requests as features scaled like the training rows; saves the schema that it uses."""
    train = train_set(spark, base_dir).select("gender", "grade", *MARKS, F.col("q_total").alias("total"))
    path = run_dir(spark, "training-schema")
    ZScore(["gender", "grade", *MARKS, "total"]).fit(train).save(spark, path)
    return aligned_requests(table(spark, base_dir, "prediction_requests"), ZScore.load(spark, path))
