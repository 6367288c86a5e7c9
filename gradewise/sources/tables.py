"""Declared schemas and readers for the result log and its companion tables.

Reading with a declared schema keeps types stable across deliveries (no inference pass)
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKS = ["q1", "q2", "q3", "q4", "q5"]
MEASURES = MARKS + ["mcq", "total"]

EXAM_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("batch_kind", T.StringType()),
        T.StructField("student_ref", T.StringType()),
        T.StructField("exam_code", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("programme", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q2", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("q4", T.DoubleType()),
        T.StructField("q5", T.DoubleType()),
        T.StructField("mcq", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("marker_note", T.StringType()),
        T.StructField("sat_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

EXAM_PAPERS = T.StructType(
    [
        T.StructField("exam_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("exam_year", T.IntegerType()),
        T.StructField("q1_max", T.DoubleType()),
        T.StructField("q2_max", T.DoubleType()),
        T.StructField("q3_max", T.DoubleType()),
        T.StructField("q4_max", T.DoubleType()),
        T.StructField("q5_max", T.DoubleType()),
        T.StructField("mcq_max", T.DoubleType()),
    ]
)

PERCENTILE_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("exam_code", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

PREDICTION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("grade", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STORED_BAYES_PARAMS = T.StructType(
    [
        T.StructField("param_id", T.LongType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("programme", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("measure", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("sds", T.ArrayType(T.DoubleType())),
        T.StructField("prior", T.DoubleType()),
    ]
)

SCHEMAS = {
    "exam_results": EXAM_RESULTS,
    "exam_papers": EXAM_PAPERS,
    "percentile_probes": PERCENTILE_PROBES,
    "prediction_requests": PREDICTION_REQUESTS,
    "stored_bayes_params": STORED_BAYES_PARAMS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exam_results")


def read_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exam_papers")
