"""Feature, scaling and stored-parameter prediction jobs against SQL restatements."""

from __future__ import annotations

import os

import pytest

from gradewise.plans import features as FE
from tests.conftest import data_root
from tests.oracle import assert_same


def _dirs():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("scale", _dirs())
def test_anova_ranking_matches_sql(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same(FE.anova_feature_ranking(spark, base), base, FE.ANOVA_FEATURE_RANKING_SQL)
