"""Cases whose results are fixed by definition, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gradewise.functions.recode import recode_column
from gradewise.operators.metrics import agreement_indices


def test_group_of_one_row_agrees_with_itself(spark):
    rows = spark.createDataFrame([("eval", "A", "B")], "kind string, predicted string, truth string")
    assert tuple(agreement_indices(rows, ["kind"], "predicted", "truth").first()) == ("eval", 1, 1.0, 1.0)


@pytest.mark.parametrize("raw, label", [
    ("A\t", "A"), (" b ", "B"), ("Ⓒ", "C"), ("\U0001d403", "D"), ("²", "B"), ("０３", "C"),
    ("004", "D"), ("5", None), ("E", None), ("", None), (None, None), ("A B", None), ("10", None)])
def test_label_spellings(spark, raw, label):
    assert spark.createDataFrame([(raw,)], "v string").select(recode_column(F.col("v"))).first()[0] == label
