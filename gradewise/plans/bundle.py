"""Scoring with a model bundle: a global forest, per-grade forests and stored Bayes.

The forests are MLlib random forests (distributed, level-wise tree growth), fitted with
fixed settings on the training rows and stored; later calls load them.  The global one
takes z-scored marks, shares and reciprocal shares projected on the principal components
that reach 95% of the variance, and there is one per qualifying grade on that grade's
z-scored advanced features.  The stored Bayes member scores marks, grade and gender with
the stored back-off parameters.

The members' probabilities are fused per class with a gate on class C: weights
(global, grade forest, Bayes) = (0.7, 0.2, 0.1) when any member gives C more than 0.4,
else (0.3, 0.6, 0.1); each class's fused score is the weighted mean over the members
that know the class.  Fusion is a projection of map expressions, no UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.features import ADVANCED_NAMES, INV_NAMES, SHARE_NAMES
from gradewise.functions.probability import argmax_label
from gradewise.models import stored_bayes
from gradewise.models.forests import StoredForest
from gradewise.plans.common import scored_part, table, train_part, valid_set
from gradewise.plans.features import feature_sets, with_paper_maxima
from gradewise.plans.tuning import qualifying_classes
from gradewise.session import keep_table, round_doubles, run_dir, spread, work_dir
from gradewise.sources.tables import MARKS, read_papers

# Fixed forest settings of the bundle members.
FOREST_TREES = 100
FOREST_DEPTH = 10
SIDE_BY_SIDE = 4

BASIC = [f"f_{name}" for name in [*MARKS, *SHARE_NAMES, *INV_NAMES]]
ADVANCED = [f"f_{name}" for name in ADVANCED_NAMES]
FEATURES = list(dict.fromkeys(BASIC + ADVANCED))
INPUTS = ["grade", "gender", *MARKS, *[f"{q}_max" for q in MARKS]]

# Gate on class C: member weights (global, grade forest, Bayes) when any member gives C
# more than GATE_LEVEL, and otherwise.
GATE_CLASS = "C"
GATE_LEVEL = 0.4
GATED_WEIGHTS = (0.7, 0.2, 0.1)
DEFAULT_WEIGHTS = (0.3, 0.6, 0.1)


def gated_fusion(members: list[tuple[Column, float, float]]) -> Column:
    """Fused map from ``(probs map, gated weight, default weight)`` members.

    A member whose map is null does not vote; a class a member lacks gets none of its
    weight.  The gate opens when any member gives the gate class more than the level.
    """
    gate = reduce(lambda a, b: a | b, [F.coalesce(F.element_at(m, F.lit(GATE_CLASS)) > GATE_LEVEL, F.lit(False))
                                       for m, _, _ in members])
    keys = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(m), F.array().cast("array<string>"))
                                                for m, _, _ in members])))

    def fused(c):
        num, den = F.lit(0.0), F.lit(0.0)
        for m, wg, wd in members:
            w = F.when(gate, F.lit(wg)).otherwise(F.lit(wd))
            p = F.element_at(m, c)
            num = num + F.when(p.isNotNull(), w * p).otherwise(0.0)
            den = den + F.when(p.isNotNull(), w).otherwise(0.0)
        return num / den

    return F.map_from_arrays(keys, F.transform(keys, fused))


def with_features(rows: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES``, those of the basic and the advanced set, to rows with their ``INPUTS``."""
    sets = feature_sets()
    return rows.withColumns({f"f_{name}": column for kind in ("basic", "advanced") for name, column in sets[kind].items()})


def stored_forest(spark: SparkSession, path: str, fit) -> StoredForest:
    """The forest saved at ``path``; what ``fit`` returns is saved there first if there is none."""
    found = StoredForest.load(spark, path)
    if found is None:
        fit().save(spark, path)
        found = StoredForest.load(spark, path)
    return found


def load_bundle(rows: DataFrame, m: int = 5, seed: int = 42) -> tuple[StoredForest, dict[int, StoredForest]]:
    """The global forest and those of the grades of the training ``rows``, fitted only where they aren't stored.

    The bundle's folder is named by a fingerprint of the training rows, so corrected or new
    results get new forests and scoring again fits nothing.  Marks take few distinct values, so
    the forests are fitted on the different rows and their numbers.
    """
    spark = rows.sparkSession
    train = keep_table(with_features(rows.groupBy("programme", *INPUTS).agg(F.count(F.lit(1)).alias("n_rows"))).select(
        "grade", "programme", "n_rows", *FEATURES), "training-features")
    n, mark = train.agg(F.sum("n_rows"), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)"))).first()
    if not n:
        raise ValueError("there are no training rows to fit forests on")
    path = work_dir(spark, "model-bundles", f"rows-{n}-{mark}-support-{m}-seed-{seed}")
    settings = {"trees": FOREST_TREES, "depth": FOREST_DEPTH, "seed": seed}

    def fitted(grade: int | None, classes: list[str] | None) -> StoredForest:
        if grade is None:
            return stored_forest(spark, f"{path}/global", lambda: StoredForest.fit(
                train, BASIC, "programme", "n_rows", variance=0.95, **settings))
        own = train.where((F.col("grade") == grade) & F.col("programme").isin(classes))
        return stored_forest(spark, f"{path}/grade-{grade}", lambda: StoredForest.fit(
            own, ADVANCED, "programme", "n_rows", **settings))

    kept = {None: None, **qualifying_classes(rows, m)}
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:  # between the passes of one fit the cluster is idle
        forests = dict(zip(kept, pool.map(fitted, kept, kept.values())))
    return forests.pop(None), forests


def add_forests(rows: DataFrame, bundle: tuple[StoredForest, dict[int, StoredForest]]) -> DataFrame:
    """Give rows of ``INPUTS`` ``global_probs`` and ``forest_probs`` (null where the row's grade has no forest).

    Each grade's forest scores the rows of its grade only.
    """
    whole, grades = bundle
    scored = whole.add_probabilities(with_features(rows), "global_probs")
    parts = [forest.add_probabilities(scored.where(F.col("grade") == g), "forest_probs") for g, forest in grades.items()]
    others = scored.where(~F.col("grade").isin(*grades)).withColumn("forest_probs", F.lit(None).cast("map<string,double>"))
    return reduce(DataFrame.unionByName, [*parts, others]).select(*INPUTS, "global_probs", "forest_probs")


def add_bayes(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``bayes_probs`` from the stored back-off parameters."""
    scored = stored_bayes.score(rows.withColumn("scores", F.array(*MARKS)), params)
    return scored.select(*rows.columns, F.col("probs").alias("bayes_probs"))


def score_rows(spark: SparkSession, base_dir: str, m: int, seed: int, fuse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``fuse`` makes of the forests' probabilities, for every eval and unseen row by ``result_id``.

    Rows with the same ``INPUTS`` get the same answer, so each different row is scored once.
    """
    valid = keep_table(with_paper_maxima(valid_set(spark, base_dir), read_papers(spark, base_dir)).select(
        "result_id", "batch_kind", "programme", *INPUTS), "valid-rows")
    bundle = load_bundle(train_part(valid), m, seed)
    rows = scored_part(valid).select("result_id", *INPUTS)
    different = spread(keep_table(rows.select(*INPUTS).distinct(), "different-rows"))
    fused = fuse(add_forests(different, bundle))
    found = [c for c in fused.columns if c not in INPUTS]
    # Inside a struct the inputs are not rounded, so they still match their rows.
    rounded = round_doubles(fused.select(F.struct(*INPUTS).alias("inputs"), *found)).select("inputs.*", *found)
    return rows.join(keep_table(rounded, "answers"), INPUTS).drop(*INPUTS)


def score_with_model_bundle(spark: SparkSession, base_dir: str, m: int = 5, seed: int = 42) -> DataFrame:
    """Score every eval and unseen row with the bundle: each member's probabilities, the
    gated fused map, the predicted class (smallest label on ties) and each member's
    class."""
    members = [(F.col("global_probs"), GATED_WEIGHTS[0], DEFAULT_WEIGHTS[0]),
               (F.col("forest_probs"), GATED_WEIGHTS[1], DEFAULT_WEIGHTS[1]),
               (F.col("bayes_probs"), GATED_WEIGHTS[2], DEFAULT_WEIGHTS[2])]
    names = {"global": "global_probs", "forest": "forest_probs", "bayes": "bayes_probs"}
    member_pred = F.map_filter(F.create_map(*[x for k_, c in names.items() for x in (F.lit(k_), argmax_label(F.col(c)))]),
                               lambda _k, v: v.isNotNull())
    params = table(spark, base_dir, "stored_bayes_params")
    final = score_rows(spark, base_dir, m, seed, lambda out: add_bayes(out, params).withColumn("fused", gated_fusion(members)).select(
        *INPUTS, "global_probs", "forest_probs", "bayes_probs", "fused",
        argmax_label(F.col("fused")).alias("predicted"), member_pred.alias("members")))
    path = run_dir(spark, "score_with_model_bundle", "predictions")
    final.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Class-weighted fusion of a grade forest with the global forest: (grade forest, global)
# weights for the favoured class and for every other class.
HYBRID_CLASS = "C"
HYBRID_CLASS_WEIGHTS = (0.3, 0.7)
HYBRID_OTHER_WEIGHTS = (0.7, 0.3)


def hybrid_fusion(segment: Column, global_: Column) -> Column:
    """``ws * p_seg(c) + wg * p_glob(c)`` over the union of both class sets, a class a
    member lacks counting 0, not renormalised; the global map alone where there is no
    segment map."""
    keys = F.array_distinct(F.concat(F.map_keys(segment), F.map_keys(global_)))

    def fused(c):
        ws = F.when(c == F.lit(HYBRID_CLASS), F.lit(HYBRID_CLASS_WEIGHTS[0])).otherwise(F.lit(HYBRID_OTHER_WEIGHTS[0]))
        wg = F.when(c == F.lit(HYBRID_CLASS), F.lit(HYBRID_CLASS_WEIGHTS[1])).otherwise(F.lit(HYBRID_OTHER_WEIGHTS[1]))
        return ws * F.coalesce(F.element_at(segment, c), F.lit(0.0)) + wg * F.coalesce(
            F.element_at(global_, c), F.lit(0.0))

    return F.when(segment.isNull(), global_).otherwise(F.map_from_arrays(keys, F.transform(keys, fused)))


def hybrid_two_model_fusion(spark: SparkSession, base_dir: str, m: int = 5, seed: int = 42) -> DataFrame:
    """Fuse the row's grade forest with the global forest (route 'ensemble'), or take the
    global forest alone where the grade has no forest (route 'pca')."""
    route = F.when(F.col("forest_probs").isNull(), F.lit("pca")).otherwise(F.lit("ensemble"))
    final = score_rows(spark, base_dir, m, seed, lambda out: out.withColumn(
        "fused", hybrid_fusion(F.col("forest_probs"), F.col("global_probs"))).select(
        *INPUTS, "fused", argmax_label(F.col("fused")).alias("predicted"), route.alias("route")))
    path = run_dir(spark, "hybrid_two_model_fusion", "predictions")
    final.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gated_three_model_fusion(spark: SparkSession, base_dir: str, m: int = 5, seed: int = 42) -> DataFrame:
    """The bundle's gated fusion of global forest, grade forest and stored Bayes:
    ``result_id``, ``fused``, ``predicted`` and each member's class in ``members``."""
    return score_with_model_bundle(spark, base_dir, m, seed).select("result_id", "fused", "predicted", "members")
