"""Expensive expressions are worked out once per row, and wide tables are profiled by column."""

from __future__ import annotations
from gradewise.operators import profile


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profile_counts_the_values_of_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, 0.5, "a"), (1, float("nan"), None), (2, None, "b")], "i int, d double, s string")
    found = profile.table_profile(rows)
    assert "Expand" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [
        (1, "i", "int", 3, 0, 2), (2, "d", "double", 3, 2, 1), (3, "s", "string", 3, 1, 2)]
