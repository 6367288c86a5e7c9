"""Ingest, profiling, rank-table and distribution jobs against their SQL restatements."""

from __future__ import annotations

import os

import pytest

from gradewise.plans import reports as R
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("load_exam_results", R.load_exam_results, R.LOAD_EXAM_RESULTS_SQL),
    ("quarantine_reasons", R.quarantine_reasons, R.QUARANTINE_REASONS_SQL),
    ("domain_violations", R.domain_violations, R.DOMAIN_VIOLATIONS_SQL),
    ("delivery_dedup_report", R.delivery_dedup_report, R.DELIVERY_DEDUP_REPORT_SQL),
    ("table_profile", R.table_profile, R.TABLE_PROFILE_SQL),
    ("describe_measures", R.describe_measures, R.DESCRIBE_MEASURES_SQL),
    ("class_frequencies", R.class_frequencies, R.CLASS_FREQUENCIES_SQL),
    ("cohort_group_sizes", R.cohort_group_sizes, R.COHORT_GROUP_SIZES_SQL),
    ("score_rank_table", R.score_rank_table, R.SCORE_RANK_TABLE_SQL),
    ("class_rank_table", R.class_rank_table, R.CLASS_RANK_TABLE_SQL),
    ("percentile_lookup", R.percentile_lookup, R.PERCENTILE_LOOKUP_SQL),
    ("class_percentile_lookup", R.class_percentile_lookup, R.CLASS_PERCENTILE_LOOKUP_SQL),
    ("stack_offsets", R.stack_offsets, R.STACK_OFFSETS_SQL),
    ("score_class_distribution", R.score_class_distribution, R.SCORE_CLASS_DISTRIBUTION_SQL),
    ("equal_width_histogram", R.equal_width_histogram, R.EQUAL_WIDTH_HISTOGRAM_SQL),
    ("box_statistics", R.box_statistics, R.BOX_STATISTICS_SQL),
    ("joint_score_bins", R.joint_score_bins, R.JOINT_SCORE_BINS_SQL),
]


def _dirs():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("scale", _dirs())
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    base = os.path.normpath(os.path.join(data_root(), scale))
    assert_same(job(spark, base), base, sql)
