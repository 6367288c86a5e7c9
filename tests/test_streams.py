"""Streaming ingest and rank table: the final tables equal the batch results, also
when the log arrives in several files, out of order and across a restart."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradewise.plans import reports, streams
from gradewise.plans.sql_common import with_clean
from gradewise.streaming import results as S
from tests.conftest import data_root
from tests.oracle import assert_same, duck

SCALES = ["sf0.001", "odd"]
INGEST_SQL = with_clean(" SELECT " + ", ".join(streams.INGEST_COLUMNS) + " FROM clean")


def _base(scale):
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"{scale} not present")
    return path


@pytest.mark.parametrize("scale", SCALES)
def test_stream_ingest_equals_batch_clean_table(spark, scale):
    base = _base(scale)
    assert_same(streams.streaming_results_ingest(spark, base), base, INGEST_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_rank_table_equals_batch(spark, scale):
    base = _base(scale)
    assert_same(streams.streaming_rank_table(spark, base), base, reports.SCORE_RANK_TABLE_SQL)


def _landing_parts(base: str, parts: int, seed: int) -> list[pa.Table]:
    """The log cut into parts that arrive newest-first: a correction can come before its
    original, and repeats are spread over parts."""
    log = pq.read_table(os.path.join(base, "exam_results.parquet"))
    loaded = log.column("loaded_at").to_pandas()
    jitter = np.random.default_rng(seed).permutation(len(log))
    order = pd.DataFrame({"t": loaded, "j": jitter}).sort_values(["t", "j"], ascending=[False, True]).index
    log = log.take(pa.array(order.to_numpy()))
    cuts = np.linspace(0, len(log), parts + 1).astype(int)
    return [log.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]


def test_out_of_order_files_and_restart(spark):
    base = _base("odd")
    schema = S.log_schema(spark, base)
    papers = S.papers_table(spark, base)
    landing = tempfile.mkdtemp(prefix="landing-")
    out_ingest = tempfile.mkdtemp(prefix="ingest-")
    out_rank = tempfile.mkdtemp(prefix="rank-")
    parts = _landing_parts(base, 4, seed=3)
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
    S.start_ingest(spark, landing, schema, papers, out_ingest, max_files_per_trigger=1).awaitTermination()
    S.start_rank_stream(spark, landing, schema, papers, out_rank, max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
    # Restart from the checkpoints: only the new files are read.
    S.start_ingest(spark, landing, schema, papers, out_ingest, max_files_per_trigger=1).awaitTermination()
    S.start_rank_stream(spark, landing, schema, papers, out_rank, max_files_per_trigger=1).awaitTermination()
    # Running again with nothing new changes nothing.
    S.start_ingest(spark, landing, schema, papers, out_ingest, max_files_per_trigger=1).awaitTermination()
    assert_same(S.read_clean_table(spark, out_ingest).select(*streams.INGEST_COLUMNS), base, INGEST_SQL)
    from gradewise.session import round_doubles

    assert_same(round_doubles(S.read_rank_table(spark, out_rank)), base, reports.SCORE_RANK_TABLE_SQL)
    invalid = int(duck(base, with_clean(" SELECT count(*) AS n FROM clean WHERE NOT valid"))["n"][0])
    assert S.read_quarantine(spark, out_ingest).count() == invalid
