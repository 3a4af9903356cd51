"""Project checks and cross-table checks against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from civicsift import jobs
from civicsift.plans import checks_sql, crosscheck_sql
from tests.compare import assert_same_rows

CASES = {
    "project_end_before_start": checks_sql.PROJECT_END_BEFORE_START_SQL,
    "project_planning_with_end_date": checks_sql.PROJECT_PLANNING_WITH_END_DATE_SQL,
    "project_planning_with_progress": checks_sql.PROJECT_PLANNING_WITH_PROGRESS_SQL,
    "project_pct_out_of_range": checks_sql.PROJECT_PCT_OUT_OF_RANGE_SQL,
    "project_completed_missing_fields": checks_sql.PROJECT_COMPLETED_MISSING_FIELDS_SQL,
    "project_rule_violations": checks_sql.PROJECT_RULE_VIOLATIONS_SQL,
    "project_duration_gap": checks_sql.PROJECT_DURATION_GAP_SQL,
    "project_council_orphans": checks_sql.PROJECT_COUNCIL_ORPHANS_SQL,
    "project_quality_review": checks_sql.PROJECT_QUALITY_REVIEW_SQL,
    "quarantine_invalid_projects": checks_sql.QUARANTINE_INVALID_PROJECTS_SQL,
    "cross_table_region_mismatch": crosscheck_sql.CROSS_TABLE_REGION_MISMATCH_SQL,
    "cross_table_council_names": crosscheck_sql.CROSS_TABLE_COUNCIL_NAMES_SQL,
    "council_fk_coverage": crosscheck_sql.COUNCIL_FK_COVERAGE_SQL,
    "council_region_id_check": crosscheck_sql.COUNCIL_REGION_ID_CHECK_SQL,
    "region_population_reconciliation": crosscheck_sql.REGION_POPULATION_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
