"""Analysis reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from civicsift import jobs
from civicsift.plans import reports_sql
from tests.compare import assert_same_rows

CASES = {
    "region_spend_per_capita": reports_sql.REGION_SPEND_PER_CAPITA_SQL,
    "spend_by_deprivation_band": reports_sql.SPEND_BY_DEPRIVATION_BAND_SQL,
    "budget_variance_by_category": reports_sql.BUDGET_VARIANCE_BY_CATEGORY_SQL,
    "council_spend_year_over_year": reports_sql.COUNCIL_SPEND_YEAR_OVER_YEAR_SQL,
    "funding_source_mix": reports_sql.FUNDING_SOURCE_MIX_SQL,
    "region_spend_inequality": reports_sql.REGION_SPEND_INEQUALITY_SQL,
    "road_condition_by_region": reports_sql.ROAD_CONDITION_BY_REGION_SQL,
    "road_backlog_by_deprivation_band": reports_sql.ROAD_BACKLOG_BY_DEPRIVATION_BAND_SQL,
    "top_backlog_councils_per_region": reports_sql.TOP_BACKLOG_COUNCILS_PER_REGION_SQL,
    "project_delay_by_contractor": reports_sql.PROJECT_DELAY_BY_CONTRACTOR_SQL,
    "project_cost_overrun_by_type": reports_sql.PROJECT_COST_OVERRUN_BY_TYPE_SQL,
    "delay_reason_breakdown": reports_sql.DELAY_REASON_BREAKDOWN_SQL,
    "project_completion_timeliness": reports_sql.PROJECT_COMPLETION_TIMELINESS_SQL,
    "council_scorecard": reports_sql.COUNCIL_SCORECARD_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
