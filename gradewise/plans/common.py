"""Shared inputs for the jobs: the clean table and its train / eval / unseen sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.ingest import clean_results, valid_rows
from gradewise.session import keep_table
from gradewise.sources.tables import read_papers, read_results, read_table


def clean_table(spark: SparkSession, base_dir: str, with_rules: bool = False) -> DataFrame:
    return clean_results(read_results(spark, base_dir), read_papers(spark, base_dir), with_rules)


def valid_set(spark: SparkSession, base_dir: str, batch_kind: str | None = None) -> DataFrame:
    return valid_rows(clean_table(spark, base_dir), batch_kind)


def train_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_set(spark, base_dir, "train")


def valid_once(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """``batch_kind`` and ``columns`` of the valid rows, cleaned once and kept as a table.

    For jobs that go over the rows several times, say to fit on one part and score another.
    """
    return keep_table(valid_set(spark, base_dir).select("batch_kind", *columns), "valid-rows")


def train_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("batch_kind") == "train")


def scored_part(rows: DataFrame) -> DataFrame:
    """The rows that classifiers are judged on."""
    return rows.where(F.col("batch_kind").isin("eval", "unseen"))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
