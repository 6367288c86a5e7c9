"""Jobs that go over the result log several times clean it once and read the kept rows."""

from __future__ import annotations

import pytest

from gradewise.plans import common, features, reports


@pytest.mark.parametrize("job", [reports.percentile_lookup,
                                 reports.box_statistics, features.zscore_scaling,
                                 ])
def test_log_is_cleaned_once_and_kept(spark, sf_small, monkeypatch, job):
    cleaned, kept = [], []
    clean, keep = common.clean_results, common.keep_table
    monkeypatch.setattr(common, "clean_results", lambda *a: cleaned.append(1) or clean(*a))
    monkeypatch.setattr(common, "keep_table", lambda df, name: kept.append(name) or keep(df, name))
    got = job(spark, sf_small)
    assert (len(cleaned), kept) == (1, ["valid-rows"])
    assert not any("exam_results" in f for f in got.inputFiles())
