"""Random forests stored together with everything that scoring needs.

A stored forest has its feature names, scaler, optional principal components and classes
beside MLlib's trees, so new rows are scored from the folder alone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.models.pca import PCA
from gradewise.models.scaling import ZScore
from gradewise.session import cut_lineage, keep_table


@dataclass
class StoredForest:
    """A forest on scaled columns or their leading principal components."""

    classes: list[str]
    scaler: ZScore
    trees: RandomForestClassificationModel
    pca: PCA | None = None
    components: int = 0

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str], label: str, weight: str, variance: float | None = None,
            trees: int = 100, depth: int = 10, seed: int = 42) -> "StoredForest":
        """Fit on ``rows``, each of which stands for ``weight`` results; ``variance`` is the share that the
        principal components have to reach, if any.

        Results that are equal in ``columns`` and ``label`` are one weighted point: a tree's
        bootstrap sample draws them together, and its splits and leaves count all of them.
        """
        points = keep_table(rows.groupBy(label, *columns).agg(F.sum(weight).cast("double").alias("__weight")), "forest-points")
        classes = sorted(r[0] for r in points.select(label).distinct().collect())
        scaler = ZScore(columns).fit(points, "__weight")
        model = cls(classes, scaler, None)
        if variance:
            model.pca = PCA().fit(points, [scaler.column(c) for c in columns], "__weight")
            model.components = model.pca.count_for(variance)
        number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
        # Samples are drawn by partition and place, so a fixed order gives the same forest again.  Every partition
        # sends the counts of all open nodes, so there is one per core.
        cores = points.sparkSession.sparkContext.defaultParallelism
        ordered = points.repartition(cores, label, *columns).sortWithinPartitions(label, *columns)
        data = cut_lineage(ordered.select(number.cast("double").alias("label"), model._vector().alias("features"), "__weight"))
        model.trees = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, weightCol="__weight",
                                             cacheNodeIds=True, maxMemoryInMB=512).fit(data)
        return model

    def _vector(self) -> Column:
        columns = [self.scaler.column(c) for c in self.scaler.columns]
        return array_to_vector(F.array(*(self.pca.project(columns, self.components) if self.pca else columns)))

    def add_probabilities(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the map ``name`` of class probabilities to ``rows``; no join, no shuffle."""
        trees = (self.trees.copy().setFeaturesCol("__features").setProbabilityCol("__probability")
                 .setRawPredictionCol("").setPredictionCol(""))
        labels = F.array(*[F.lit(c) for c in self.classes])
        return (trees.transform(rows.withColumn("__features", self._vector()))
                .withColumn(name, F.map_from_arrays(labels, vector_to_array("__probability")))
                .drop("__features", "__probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest; its description comes last, so a broken save is not taken for a model."""
        self.trees.write().save(f"{path}/trees")
        self.scaler.save(spark, f"{path}/scaler")
        if self.pca:
            self.pca.save(spark, f"{path}/components")
        about = json.dumps({"classes": self.classes, "components": self.components})
        spark.createDataFrame([(about,)], "model string").coalesce(1).write.text(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredForest | None":
        """The forest saved at ``path``, or None if there is none."""
        try:
            about = json.loads(spark.read.text(f"{path}/about").first()[0])
        except AnalysisException:
            return None
        pca = PCA.load(spark, f"{path}/components") if about["components"] else None
        return cls(about["classes"], ZScore.load(spark, f"{path}/scaler"),
                   RandomForestClassificationModel.load(f"{path}/trees"), pca, about["components"])
