"""Trend and concentration reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from civicsift import jobs
from civicsift.plans import trends_sql
from tests.compare import assert_same_rows

CASES = {
    "council_spend_concentration": trends_sql.COUNCIL_SPEND_CONCENTRATION_SQL,
    "deprivation_band_drift": trends_sql.DEPRIVATION_BAND_DRIFT_SQL,
    "road_condition_trend": trends_sql.ROAD_CONDITION_TREND_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_trend_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
