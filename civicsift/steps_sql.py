"""Reference SQL (DuckDB) for the single operator steps that state an exact
result over the raw tables."""

from __future__ import annotations

from civicsift.plans.checks_sql import PROJECT_RULE_VIOLATIONS_SQL
from civicsift.plans.clean_sql import CLEAN_REGION_SQL, COUNCIL_SURVIVORS_SQL
from civicsift.plans.profiling_sql import (
    COUNCIL_DUPLICATE_KEYS_SQL,
    COUNCIL_DUPLICATE_ROWS_RANKED_SQL,
    PREVIEW_RAW_COUNCILS_SQL,
)
from civicsift.plans.sql_rules import date, q, region, trim
from civicsift.sources.tables import RAW_COLUMNS


def _replace(table: str, exprs: dict[str, str]) -> str:
    cols = ", ".join(f"{exprs[c]} AS {q(c)}" if c in exprs else q(c) for c in RAW_COLUMNS[table])
    return f"SELECT {cols} FROM {table}"


WRITE_CLEAN_TABLE_SQL = CLEAN_REGION_SQL
FIND_DUPLICATE_KEYS_SQL = COUNCIL_DUPLICATE_KEYS_SQL
RANK_DUPLICATES_SQL = COUNCIL_DUPLICATE_ROWS_RANKED_SQL
DEDUPE_KEEP_BEST_SQL = COUNCIL_SURVIVORS_SQL
PREVIEW_SQL = PREVIEW_RAW_COUNCILS_SQL
FIND_VIOLATIONS_SQL = PROJECT_RULE_VIOLATIONS_SQL
READ_RAW_CSV_SQL = "SELECT * FROM local_authorities"

CONFORM_COLUMNS_SQL = (
    "SELECT region_id, region_name, country, total_population_2021, area_sq_km, num_local_authorities, "
    "gdp_per_capita_GBP AS gdp_per_capital_GBP FROM regions"
)

NORMALIZE_DATES_SQL = _replace("projects_register", {c: date(q(c)) for c in
                                                     ("start_date", "planned_end_date", "actual_end_date")})

CANONICALIZE_LABELS_SQL = _replace("local_authorities", {"region_name": region("region_name")})

OVERRIDE_VALUES_SQL = _replace("local_authorities", {"council_name": (
    "CASE WHEN lower(rtrim(council_name, ' ')) = 'leicester city council' THEN 'Leicester City Council' "
    "ELSE council_name END")})

TRIM_COLUMNS_SQL = _replace("road_conditions", {c: trim(q(c)) for c in
                                                ("record_id", "council_id", "council_name", "road_type")})
