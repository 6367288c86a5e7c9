"""Representations are fitted on the different results and mean the same as columns and as arrays."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.plans import features as FE


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up marks of 60 results, each there three times; the last question has one mark only."""
    draw = np.random.default_rng(5).integers(1, 9, (60, 4))
    return spark.createDataFrame([(*map(float, r), 2.0, 1 + i % 2, *[8.0] * 5) for i, r in enumerate(draw)] * 3,
                                 "q1 double, q2 double, q3 double, q4 double, q5 double, gender int, "
                                 "q1_max double, q2_max double, q3_max double, q4_max double, q5_max double")


def test_equal_results_are_one_point(rows):
    points = FE.feature_points(rows)
    assert points.count() == rows.distinct().count() < rows.count() == points.agg(F.sum("w")).first()[0]


@pytest.mark.parametrize("name", ["marks/minmax/none", "basic/l2/pca", "advanced/zscore/pca", "marks/zscore/ica"])
def test_columns_and_arrays_agree(rows, name):
    points = FE.feature_points(rows).cache()
    found = FE.fit_representation(points, name)
    table = points.select("*", F.array(*found.columns()).alias("coords")).toPandas()
    got = found.values({c: table[c].to_numpy(float) for c in points.columns})
    assert np.isfinite(got).all() and np.allclose(got, np.stack(table["coords"]), atol=1e-9)
    if name == "marks/minmax/none":
        assert (got[:, 4] == 0).all()
