"""Reference SQL (DuckDB) for the publishing jobs: what they write, stated
as row counts and round-trip results over the raw tables."""

from __future__ import annotations

from civicsift.plans.clean_sql import (
    CLEAN_DEPRIVATION_SCORE_SQL,
    CLEAN_INFRASTRUCTURE_SPENDING_SQL,
    CLEAN_LOCAL_AUTHORITIES_SQL,
    CLEAN_PROJECTS_REGISTER_SQL,
    CLEAN_REGION_SQL,
    CLEAN_ROAD_CONDITIONS_SQL,
)
from civicsift.sources.tables import TEXT_TABLES

CLEAN_TABLE_SQL = {
    "region": CLEAN_REGION_SQL,
    "local_authorities": CLEAN_LOCAL_AUTHORITIES_SQL,
    "deprivation_score": CLEAN_DEPRIVATION_SCORE_SQL,
    "road_conditions": CLEAN_ROAD_CONDITIONS_SQL,
    "infrastructure_spending": CLEAN_INFRASTRUCTURE_SPENDING_SQL,
    "projects_register": CLEAN_PROJECTS_REGISTER_SQL,
}

BUILD_CLEAN_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM ({sql})" for t, sql in CLEAN_TABLE_SQL.items()
)

EXPORT_CLEAN_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, CAST(0 AS BIGINT) AS round_trip_mismatches "
    f"FROM ({sql})" for t, sql in CLEAN_TABLE_SQL.items()
)

LOAD_RAW_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, count(*) AS rows_in, count(*) AS rows_read, "
    f"CAST(0 AS BIGINT) AS mismatched_rows FROM {t}" for t in TEXT_TABLES
)

PUBLISH_SPENDING_BY_YEAR_SQL = f"""
SELECT spend_year, count(*) AS rows FROM ({CLEAN_INFRASTRUCTURE_SPENDING_SQL}) GROUP BY spend_year
"""

STREAM_SPEND_INGEST_SQL = CLEAN_INFRASTRUCTURE_SPENDING_SQL
COUNCIL_REGISTER_UPSERT_SQL = CLEAN_LOCAL_AUTHORITIES_SQL
