"""Statistics, consistency reports and update-feed jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from civicsift import jobs
from civicsift.plans import consistency_sql, statistics_sql, updates_sql
from tests.compare import assert_same_rows

CASES = {
    "deprivation_rank_check": statistics_sql.DEPRIVATION_RANK_CHECK_SQL,
    "deprivation_domain_correlation": statistics_sql.DEPRIVATION_DOMAIN_CORRELATION_SQL,
    "spend_variance_outliers": statistics_sql.SPEND_VARIANCE_OUTLIERS_SQL,
    "spend_identity_consistency": consistency_sql.SPEND_IDENTITY_CONSISTENCY_SQL,
    "imputation_coverage": consistency_sql.IMPUTATION_COVERAGE_SQL,
    "survey_share_repair_report": consistency_sql.SURVEY_SHARE_REPAIR_REPORT_SQL,
    "project_update_lateness": updates_sql.PROJECT_UPDATE_LATENESS_SQL,
    "project_update_activity_sessions": updates_sql.PROJECT_UPDATE_ACTIVITY_SESSIONS_SQL,
    "stream_project_updates_latest": updates_sql.STREAM_PROJECT_UPDATES_LATEST_SQL,
    "project_update_daily_counts": updates_sql.PROJECT_UPDATE_DAILY_COUNTS_SQL,
    "merge_project_updates": updates_sql.MERGE_PROJECT_UPDATES_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_statistic_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
