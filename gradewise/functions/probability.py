"""Class-probability maps: arg-max, confidence, margin, softmax of log scores and
mixture densities, all as higher-order column expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def argmax_label(probs: Column) -> Column:
    """Label with the largest value; the smallest label wins a tie; empty or null map -> null."""
    entries = F.map_entries(probs)
    best = F.array_min(F.transform(entries, lambda e: F.struct((-e["value"]).alias("v"), e["key"].alias("k"))))
    return best["k"]


def top_value(probs: Column) -> Column:
    return F.array_max(F.map_values(probs))


def margin(probs: Column) -> Column:
    """Top value minus the second (the top itself when there is one class)."""
    vals = F.sort_array(F.map_values(probs), asc=False)
    second = F.coalesce(F.try_element_at(vals, F.lit(2)), F.lit(0.0))
    return F.element_at(vals, 1) - second


def softmax_from_log(scores: Column) -> Column:
    """Map of log scores -> probabilities: subtract the row maximum, exponentiate and
    normalise.  A row whose scores are all -inf (or NaN) becomes uniform."""
    mx = F.array_max(F.map_values(scores))
    shifted = F.transform_values(scores, lambda _k, v: F.exp(v - mx))
    total = F.aggregate(F.map_values(shifted), F.lit(0.0), lambda a, x: a + x)
    n = F.size(F.map_keys(scores)).cast("double")
    ok = mx.isNotNull() & ~F.isnan(mx) & (mx > F.lit(float("-inf"))) & (total > 0)
    return F.when(ok, F.transform_values(shifted, lambda _k, v: v / total)).otherwise(
        F.transform_values(scores, lambda _k, _v: F.lit(1.0) / n)
    )


def with_probabilities(df: DataFrame, scores: Column, keep: list[str], name: str = "probs") -> DataFrame:
    """Select ``keep`` plus ``name``, the softmax of the log-score map ``scores``.

    The scores are projected first: the softmax reads them several times, and a
    separate projection keeps the optimizer from repeating the score expression
    (which would also push the projection out of whole-stage code generation).
    """
    staged = df.select(*keep, scores.alias("_log_scores"))
    return staged.select(*keep, softmax_from_log(F.col("_log_scores")).alias(name))


def normal_pdf(x: Column, mean: Column, sd: Column) -> Column:
    z = (x - mean) / sd
    return F.exp(F.lit(-0.5) * z * z) * F.lit(INV_SQRT_2PI) / sd


def normal_logpdf(x: Column, mean: Column, var: Column) -> Column:
    return F.lit(-0.5) * F.log(F.lit(2.0 * math.pi) * var) - (x - mean) * (x - mean) / (F.lit(2.0) * var)


def mixture_pdf(x: Column, weights: Column, means: Column, sds: Column) -> Column:
    """Sum over components of weight * normal density; arrays of equal length."""
    comps = F.arrays_zip(weights.alias("w"), means.alias("m"), sds.alias("s"))
    return F.aggregate(comps, F.lit(0.0), lambda acc, c: acc + c["w"] * normal_pdf(x, c["m"], c["s"]))
