"""Univariate feature ranking by the one-way ANOVA F statistic.

Features are stacked into ``(keys..., feature, label, value)`` rows; one grouped
aggregate gives per-class counts, means and sums of squares, a second combines them
per feature.  Only a (keys x features) table reaches the ranking window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def anova_f(long: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """``(keys..., feature, f_score)``: between-class over within-class mean square;
    null when the within-class variation is zero or there are too few classes or rows."""
    per = long.where(F.col("value").isNotNull()).groupBy(*keys, "feature", label).agg(
        F.count(F.lit(1)).alias("n_c"), F.avg("value").alias("m_c"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("ss_c"))
    w = Window.partitionBy(*keys, "feature")
    per = per.withColumn("_n", F.sum("n_c").over(w)).withColumn(
        "_grand", F.sum(F.col("n_c") * F.col("m_c")).over(w) / F.col("_n"))
    g = per.groupBy(*keys, "feature").agg(
        F.first("_n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n_c") * (F.col("m_c") - F.col("_grand")) ** 2).alias("between"),
        F.sum("ss_c").alias("within"))
    ok = (F.col("within") > 0) & (F.col("k") > 1) & (F.col("n") > F.col("k"))
    f = (F.col("between") / (F.col("k") - 1)) / (F.col("within") / (F.col("n") - F.col("k")))
    return g.select(*keys, "feature", F.when(ok, f).alias("f_score"))


def top_features(scores: DataFrame, keys: list[str], order: list[str], top: int = 10) -> DataFrame:
    """Best ``top`` features per key by F descending (null last), ties by ``order``.

    F is compared on a log scale at seven decimals (a relative step of about 2e-7), so
    features that are exact rescalings of each other tie as they should instead of
    being ordered by rounding noise.
    """
    pos = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("feature"))
    key = F.when(F.col("f_score") > 0, F.round(F.log10("f_score"), 7)).when(F.col("f_score").isNotNull(), -1e300)
    w = Window.partitionBy(*keys).orderBy(key.desc_nulls_last(), pos)
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(*keys, "feature", "f_score", "rank")
