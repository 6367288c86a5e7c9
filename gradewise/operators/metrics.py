"""Evaluation metrics over prediction tables.

Classification metrics start from one small aggregate -- counts per (group, truth,
prediction) -- and derive everything else from those counts, so the prediction table is
scanned once whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.session import cut_lineage


def accuracy_table(pred: DataFrame, by: str, segment: str, truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """Correct / total per ``by`` overall, per ``segment`` and per true class.

    A null prediction is wrong; accuracy is 0 for an empty scope.
    """
    ok = F.coalesce(F.col(predicted) == F.col(truth), F.lit(False))
    g = pred.groupingSets([[by], [by, segment], [by, truth]], by, segment, truth).agg(
        F.count_if(ok).alias("correct"), F.count(F.lit(1)).alias("total")
    )
    acc = F.when(F.col("total") > 0, F.col("correct") / F.col("total")).otherwise(F.lit(0.0))
    return g.select(by, segment, F.col(truth).alias("programme"), "correct", "total", acc.alias("accuracy"))


def pair_counts(pred: DataFrame, by: list[str], truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """Rows per (group, truth, prediction), checkpointed.

    This is the only pass over the prediction table; every metric is derived from the
    small checkpointed result, so the (possibly expensive) predictions are computed once
    and a lost executor does not send the metric stages back to the scan.
    """
    return cut_lineage(pred.groupBy(*by, truth, predicted).agg(F.count(F.lit(1)).alias("rows")))


def label_sets(counts: DataFrame, by: list[str], truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """Sorted union of truths and non-null predictions per group: ``(by..., label)``."""
    t = counts.select(*by, F.col(truth).alias("label"))
    p = counts.select(*by, F.col(predicted).alias("label"))
    return t.unionByName(p).where(F.col("label").isNotNull()).distinct()


def confusion(pred: DataFrame, by: list[str], truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """Zero-filled counts over labels x (labels plus null) per group."""
    counts = pair_counts(pred, by, truth, predicted)
    labels = label_sets(counts, by, truth, predicted)
    cols = labels.select(*by, F.col("label").alias("_p")).unionByName(
        labels.select(*by).distinct().withColumn("_p", F.lit(None).cast("string"))
    )
    grid = labels.select(*by, F.col("label").alias("_t")).join(cols, by, "inner")
    c = counts.select(*[F.col(b).alias(f"_c_{b}") for b in by], F.col(truth).alias("_ct"),
                      F.col(predicted).alias("_cp"), "rows")
    on = F.col("_t").eqNullSafe(F.col("_ct")) & F.col("_p").eqNullSafe(F.col("_cp"))
    for b in by:
        on = on & F.col(b).eqNullSafe(F.col(f"_c_{b}"))
    out = grid.join(c, on, "left")
    return out.select(*by, F.col("_t").alias(truth), F.col("_p").alias(predicted),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def classification_report(pred: DataFrame, by: list[str], truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per label; macro and weighted means; accuracy."""
    counts = pair_counts(pred, by, truth, predicted)
    labels = label_sets(counts, by, truth, predicted)
    tp = counts.where(F.col(truth) == F.col(predicted)).groupBy(*by, F.col(truth).alias("label")).agg(
        F.sum("rows").alias("tp"))
    sup = counts.groupBy(*by, F.col(truth).alias("label")).agg(F.sum("rows").alias("support"))
    npred = counts.where(F.col(predicted).isNotNull()).groupBy(*by, F.col(predicted).alias("label")).agg(
        F.sum("rows").alias("npred"))
    per = labels.join(tp, by + ["label"], "left").join(sup, by + ["label"], "left").join(npred, by + ["label"], "left")
    per = per.fillna(0, subset=["tp", "support", "npred"])
    prec = F.when(F.col("npred") > 0, F.col("tp") / F.col("npred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    labels_out = per.select(*by, "label", "precision", "recall", "f1", F.col("support").cast("long"), "tp")
    tot = labels_out.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"), F.sum("tp").alias("ntp"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n").cast("double")
    acc = F.when(n > 0, F.col("ntp") / n).otherwise(0.0)
    def row(label, p, r, f):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        F.col("n").cast("long").alias("support"))

    extra = tot.select(*by, F.explode(F.array(
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", _over("wp", n), _over("wr", n), _over("wf", n)),
        row("accuracy", acc, acc, acc),
    )).alias("e")).select(*by, "e.*")
    return labels_out.drop("tp").unionByName(extra)


def _over(c: str, n):
    return F.when(n > 0, F.col(c) / n).otherwise(0.0)


def _pairs(x):
    return x * (x - 1) / 2.0


def agreement_indices(pred: DataFrame, by: list[str], a: str, b: str) -> DataFrame:
    """Adjusted Rand index and normalised mutual information (arithmetic mean of the
    entropies, natural log) between labelings ``a`` and ``b`` per group.

    Pair counts are kept as doubles: their products overflow 64-bit integers at scale.
    A group of one row agrees with itself: both indices are 1.
    """
    cells = pair_counts(pred, by, a, b).select(*by, a, b, F.col("rows").cast("double").alias("nij"))
    w_a = Window.partitionBy(*by, a)
    w_b = Window.partitionBy(*by, b)
    w = Window.partitionBy(*by)
    cells = cells.withColumn("ai", F.sum("nij").over(w_a)).withColumn("bj", F.sum("nij").over(w_b)).withColumn(
        "n", F.sum("nij").over(w))
    first_a = F.row_number().over(w_a.orderBy(b)) == 1
    first_b = F.row_number().over(w_b.orderBy(a)) == 1
    cells = cells.withColumn("fa", first_a).withColumn("fb", first_b)
    agg = cells.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(_pairs(F.col("nij"))).alias("sij"),
        F.sum(F.when(F.col("fa"), _pairs(F.col("ai")))).alias("sa"),
        F.sum(F.when(F.col("fb"), _pairs(F.col("bj")))).alias("sb"),
        F.sum(F.col("nij") / F.col("n") * F.log(F.col("nij") * F.col("n") / (F.col("ai") * F.col("bj")))).alias("mi"),
        F.sum(F.when(F.col("fa"), -(F.col("ai") / F.col("n")) * F.log(F.col("ai") / F.col("n")))).alias("ha"),
        F.sum(F.when(F.col("fb"), -(F.col("bj") / F.col("n")) * F.log(F.col("bj") / F.col("n")))).alias("hb"),
        F.count_if(F.col("fa")).alias("ka"), F.count_if(F.col("fb")).alias("kb"),
    )
    expected = F.when(F.col("n") > 1, F.col("sa") * F.col("sb") / _pairs(F.col("n"))).otherwise(0.0)
    maxi = 0.5 * (F.col("sa") + F.col("sb"))
    denom = maxi - expected
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("sij") - expected) / denom)
    both_single = (F.col("ka") == 1) & (F.col("kb") == 1)
    norm = 0.5 * (F.col("ha") + F.col("hb"))
    nmi = F.when(both_single, F.lit(1.0)).when(norm <= 0, F.lit(0.0)).otherwise(
        F.greatest(F.col("mi"), F.lit(0.0)) / norm)
    return agg.select(*by, F.col("n").cast("long").alias("rows"), ari.alias("ari"), nmi.alias("nmi"))
