"""Single operator steps against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from civicsift import steps, steps_sql
from tests.compare import assert_same_rows

CASES = {
    "write_clean_table": steps_sql.WRITE_CLEAN_TABLE_SQL,
    "find_duplicate_keys": steps_sql.FIND_DUPLICATE_KEYS_SQL,
    "rank_duplicates": steps_sql.RANK_DUPLICATES_SQL,
    "dedupe_keep_best": steps_sql.DEDUPE_KEEP_BEST_SQL,
    "preview": steps_sql.PREVIEW_SQL,
    "find_violations": steps_sql.FIND_VIOLATIONS_SQL,
    "conform_columns": steps_sql.CONFORM_COLUMNS_SQL,
    "normalize_dates": steps_sql.NORMALIZE_DATES_SQL,
    "canonicalize_labels": steps_sql.CANONICALIZE_LABELS_SQL,
    "override_values": steps_sql.OVERRIDE_VALUES_SQL,
    "trim_columns": steps_sql.TRIM_COLUMNS_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(steps, name)(spark, folder), folder, CASES[name])
