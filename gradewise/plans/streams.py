"""Streaming jobs: the upserting ingest and the rank table maintained on arrival.

Each job runs its stream until everything available has been read (``availableNow``)
and returns the resulting table.  State, checkpoints and outputs live in a folder of
the shared work location keyed by the source, so rerunning the job resumes from its
checkpoint instead of reprocessing or doubling rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gradewise.plans.reports import SCORE_RANK_TABLE_SQL
from gradewise.plans.sql_common import with_clean
from gradewise.session import round_doubles, work_dir
from gradewise.streaming import results as S

INGEST_COLUMNS = ["result_id", "batch_kind", "exam_code", "gender", "grade", "programme", "q1", "q2", "q3", "q4",
                  "q5", "mcq", "q_total", "loaded_at", "valid"]


def _out(spark: SparkSession, job: str, source: str) -> str:
    return work_dir(spark, job, hashlib.sha1(source.encode()).hexdigest()[:16])


def streaming_results_ingest(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the result log into the clean table, upserting by result_id."""
    source = S.table_source(base_dir)
    out = _out(spark, "streaming_results_ingest", source)
    query = S.start_ingest(spark, source, S.log_schema(spark, base_dir), S.papers_table(spark, base_dir), out,
                           max_files_per_trigger)
    query.awaitTermination()
    return S.read_clean_table(spark, out).select(*INGEST_COLUMNS)


def streaming_rank_table(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-paper score rank table kept current while results stream in."""
    source = S.table_source(base_dir)
    out = _out(spark, "streaming_rank_table", source)
    query = S.start_rank_stream(spark, source, S.log_schema(spark, base_dir), S.papers_table(spark, base_dir), out,
                                max_files_per_trigger)
    query.awaitTermination()
    return round_doubles(S.read_rank_table(spark, out))


STREAMING_RESULTS_INGEST_SQL = with_clean(" SELECT " + ", ".join(INGEST_COLUMNS) + " FROM clean")
STREAMING_RANK_TABLE_SQL = SCORE_RANK_TABLE_SQL
