"""Searches for the settings with which a classifier predicts best, by cross-validation.

Rows are reduced to counts per fold, class and marks once.  The marks bound that table,
so what a search does afterwards does not grow with the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.models.grids import PROFILES, kernel_hits
from gradewise.models.naive_bayes import VAR_SMOOTHING
from gradewise.operators.splits import ordered_folds
from gradewise.plans.classification import ambiguity_class_classifier, kde_classifier
from gradewise.plans.common import train_set
from gradewise.session import keep_table, round_doubles, spread
from gradewise.sources.tables import MARKS

FOLDS = 5
BANDWIDTHS = [0.5, 0.75, 1.0, 1.18, 1.185, 1.19, 1.195, 1.2, 1.225, 1.25, 1.375, 1.5, 2.0]
SHARE = 4  # tasks per kernel and fold
CONFIDENCES = [0.3, 0.4, 0.5, 0.6, 0.7]
MARGINS = [0.05, 0.1, 0.15, 0.2]


def _fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``fold, programme, q1..q5, n`` of the train set, once for every fold ``left_out``."""
    train = train_set(spark, base_dir).select("result_id", "programme", *MARKS)
    counts = ordered_folds(train, "programme", "result_id", FOLDS).groupBy("fold", "programme", *MARKS).agg(
        F.count(F.lit(1)).alias("n"))
    return keep_table(counts, "fold-counts").withColumn(
        "left_out", F.explode(F.array(*[F.lit(f) for f in range(FOLDS)])))


def kernel_classifier_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold accuracy of the kernel density classifier on all marks for every kernel and bandwidth.

    The best setting is refitted on all training rows, and its predictions are written.
    """
    held_out = F.col("fold") == F.col("left_out")
    counts = _fold_counts(spark, base_dir).groupBy("left_out", "programme", *MARKS).agg(
        F.sum(F.when(held_out, 0).otherwise(F.col("n"))).alias("fitted"),
        F.sum(F.when(held_out, F.col("n")).otherwise(0)).alias("held_out"))
    tasks = [(k, BANDWIDTHS[i::SHARE]) for k in PROFILES for i in range(SHARE)]

    def score(part: pd.DataFrame) -> pd.DataFrame:
        kernel, bandwidths = tasks[part["task"].iloc[0]]
        shares = kernel_hits(part[MARKS].to_numpy(float), part["programme"].to_numpy(), part["fitted"].to_numpy(float),
                             part["held_out"].to_numpy(float), kernel, bandwidths)
        return pd.DataFrame({"kernel": kernel, "bandwidth": bandwidths, "accuracy": shares})

    tried = (spread(counts.withColumn("task", F.explode(F.array(*[F.lit(i) for i in range(len(tasks))]))), "left_out", "task")
             .groupBy("left_out", "task").applyInPandas(score, "kernel string, bandwidth double, accuracy double"))
    found = tried.groupBy("kernel", "bandwidth").agg(F.avg("accuracy").alias("accuracy")).collect()
    accuracy = {(r["kernel"], r["bandwidth"]): round(r["accuracy"], 9) for r in found}
    if not accuracy:
        return spark.createDataFrame([], "kernel string, bandwidth double, mean_accuracy double, best boolean")
    settings = [(k, h) for h in BANDWIDTHS for k in PROFILES]
    best = max(settings, key=accuracy.get)  # the first of equal ones
    kde_classifier(spark, base_dir, *best)
    return spark.createDataFrame([(k, h, accuracy[k, h], (k, h) == best) for k, h in settings],
                                 "kernel string, bandwidth double, mean_accuracy double, best boolean")


def _log_scores(z: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Log prior plus log densities per row and class; ``model`` has a row (n, means, variances) per class."""
    d = z.shape[1]
    n, means, variances = model[:, 0], model[:, 1:d + 1], model[:, d + 1:]
    with np.errstate(divide="ignore"):
        scores = np.log(n / n.sum()) - 0.5 * np.log(2 * np.pi * variances).sum(axis=1)
    for i in range(d):
        scores = scores - 0.5 * (z[:, i, None] - means[:, i]) ** 2 / variances[:, i]
    return scores


def _naive_bayes(sums: np.ndarray) -> np.ndarray:
    """Models for ``_log_scores`` from a class's (n, sums, sums of squares) per row; empty classes get no prior."""
    d = (sums.shape[1] - 1) // 2
    n = np.maximum(sums[:, :1], 1)
    total = sums.sum(axis=0)
    spread = VAR_SMOOTHING * (total[d + 1:] / total[0] - (total[1:d + 1] / total[0]) ** 2).max()
    means = sums[:, 1:d + 1] / n
    return np.hstack([sums[:, :1], means, np.maximum(sums[:, d + 1:] / n - means ** 2, 0) + max(spread, 1e-300)])


def _row_sums(z: np.ndarray, n: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    columns = [n, *(n[:, None] * z).T, *(n[:, None] * z * z).T]
    return np.column_stack([np.bincount(group, c, groups) for c in columns])


def threshold_scores(part: pd.DataFrame) -> pd.DataFrame:
    """Accuracy on one held-out fold and share of relabelled rows, for every pair of thresholds.

    The base model's confidence and margin put each fitted row into one cell of the grid of
    thresholds.  What a pair relabels is a sum of cells, so the rows are read once for all pairs.
    """
    names, own = np.unique(part["programme"].to_numpy(), return_inverse=True)
    x, n = part[MARKS].to_numpy(float), part["n"].to_numpy(float)
    test = (part["fold"] == part["left_out"]).to_numpy()
    mean = np.average(x[~test], axis=0, weights=n[~test])
    scale = np.sqrt(np.average((x[~test] - mean) ** 2, axis=0, weights=n[~test]))
    z = (x - mean) / np.where(scale > 0, scale, 1)

    fitted, k = z[~test], len(names)
    scores = _log_scores(fitted, _naive_bayes(_row_sums(fitted, n[~test], own[~test], k)))
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    chance = np.sort(chance / chance.sum(axis=1, keepdims=True), axis=1)
    confidence = chance[:, -1]
    margin = confidence - (chance[:, -2] if k > 1 else 0)
    low = np.searchsorted(CONFIDENCES, confidence, side="right")
    near = np.searchsorted(MARGINS, margin, side="right")
    shape = (len(CONFIDENCES) + 1, len(MARGINS) + 1, k)
    cells = _row_sums(fitted, n[~test], np.ravel_multi_index((low, near, own[~test]), shape), int(np.prod(shape)))
    cells = cells.reshape(*shape, -1)
    rows = []
    for i, c in enumerate(CONFIDENCES):
        for j, m in enumerate(MARGINS):
            sure = cells[i + 1:, j + 1:].sum(axis=(0, 1))
            unsure = cells.sum(axis=(0, 1, 2)) - sure.sum(axis=0)
            hits = 0.0
            if sure[:, 0].sum() > 0:
                real = _log_scores(z[test], _naive_bayes(np.vstack([sure, unsure])))[:, :k]
                hits = float(n[test] @ (real.argmax(axis=1) == own[test]) / n[test].sum())
            rows.append((int(part["left_out"].iloc[0]), c, m, hits, float(unsure[0] / n[~test].sum())))
    return pd.DataFrame(rows, columns=["left_out", "c", "m", "accuracy", "relabelled"])


def ambiguity_threshold_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold accuracy of the ambiguity-class classifier for every pair of thresholds.

    The best pair is refitted on all training rows, and its predictions are written.
    """
    tried = spread(_fold_counts(spark, base_dir), "left_out").groupBy("left_out").applyInPandas(
        threshold_scores, "left_out int, c double, m double, accuracy double, relabelled double")
    found = tried.groupBy("c", "m").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("left_out", "accuracy"))), lambda f: f["accuracy"]).alias("folds"),
        F.avg("accuracy").alias("mean"), F.avg("relabelled").alias("relabelled")).orderBy("c", "m").collect()
    schema = ("confidence_threshold double, margin_threshold double, fold_accuracy array<double>, mean_accuracy double, "
              "relabelled_share double, best boolean")
    if not found:
        return spark.createDataFrame([], schema)
    highest = max(r["mean"] for r in found)
    best = next(r for r in found if r["mean"] >= highest - 1e-9)
    ambiguity_class_classifier(spark, base_dir, best["c"], best["m"])
    return round_doubles(spark.createDataFrame([(*r, r == best) for r in found], schema))
