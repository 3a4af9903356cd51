"""Report jobs against independent DuckDB SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from civicsift import jobs
from civicsift.plans import profiling_sql
from tests.compare import assert_same_rows

CASES = {
    "preview_raw_councils": profiling_sql.PREVIEW_RAW_COUNCILS_SQL,
    "council_duplicate_keys": profiling_sql.COUNCIL_DUPLICATE_KEYS_SQL,
    "council_duplicate_rows_ranked": profiling_sql.COUNCIL_DUPLICATE_ROWS_RANKED_SQL,
    "council_name_padding_audit": profiling_sql.COUNCIL_NAME_PADDING_AUDIT_SQL,
    "spending_duplicate_ids": profiling_sql.SPENDING_DUPLICATE_IDS_SQL,
    "road_duplicate_records": profiling_sql.ROAD_DUPLICATE_RECORDS_SQL,
    "deprivation_duplicate_councils": profiling_sql.DEPRIVATION_DUPLICATE_COUNCILS_SQL,
    "project_duplicate_ids": profiling_sql.PROJECT_DUPLICATE_IDS_SQL,
    "region_alias_report": profiling_sql.REGION_ALIAS_REPORT_SQL,
    "date_format_mix": profiling_sql.DATE_FORMAT_MIX_SQL,
    "money_format_mix": profiling_sql.MONEY_FORMAT_MIX_SQL,
    "status_label_report": profiling_sql.STATUS_LABEL_REPORT_SQL,
    "cast_failure_report": profiling_sql.CAST_FAILURE_REPORT_SQL,
    "whitespace_audit_all_columns": profiling_sql.WHITESPACE_AUDIT_ALL_COLUMNS_SQL,
    "null_profile": profiling_sql.NULL_PROFILE_SQL,
    "exact_duplicate_rows": profiling_sql.EXACT_DUPLICATE_ROWS_SQL,
    "flag_distribution": profiling_sql.FLAG_DISTRIBUTION_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
