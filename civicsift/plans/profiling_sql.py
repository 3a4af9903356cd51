"""Reference SQL (DuckDB) for the data-quality reports over the raw tables."""

from __future__ import annotations

from civicsift.plans.clean_sql import (
    CLEAN_DEPRIVATION_SCORE_SQL,
    CLEAN_PROJECTS_REGISTER_SQL,
    CLEAN_ROAD_CONDITIONS_SQL,
    STAGE_PROJECTS_SQL,
)
from civicsift.plans.profiling import CONVERSIONS, DATE_COLUMNS, MONEY_COLUMNS, PROFILE_TABLES, REGION_TABLES
from civicsift.plans.sql_rules import (
    date,
    date_style,
    dec,
    money,
    plain_money,
    q,
    region,
    region_known,
    status,
    trim,
    whole,
    whole_commas,
)
from civicsift.sources.tables import RAW_COLUMNS, RAW_TYPES, TEXT_TABLES


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_ALL_COUNCIL_COLS = ", ".join(f"{q(c)} ASC NULLS LAST" for c in RAW_COLUMNS["local_authorities"])

PREVIEW_RAW_COUNCILS_SQL = f"SELECT * FROM local_authorities ORDER BY {_ALL_COUNCIL_COLS} LIMIT 10"

COUNCIL_DUPLICATE_KEYS_SQL = """
SELECT council_id, count(*) AS occurrences FROM local_authorities GROUP BY council_id HAVING count(*) > 1
"""

_COUNCIL_ORDER = ", ".join(
    ["year_established DESC NULLS LAST", "population_2021 DESC NULLS LAST"]
    + [f"{q(c)} ASC NULLS LAST" for c in RAW_COLUMNS["local_authorities"]]
)

COUNCIL_DUPLICATE_ROWS_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY council_id ORDER BY {_COUNCIL_ORDER}) AS INTEGER) AS rn
FROM local_authorities
WHERE council_id IN (SELECT council_id FROM local_authorities WHERE council_id IS NOT NULL
                     GROUP BY council_id HAVING count(*) > 1)
"""

COUNCIL_NAME_PADDING_AUDIT_SQL = f"""
SELECT {trim('council_id')} AS council_id, {trim('council_name')} AS council_name,
       CAST(length(council_name) AS INTEGER) AS raw_length,
       CAST(length({trim('council_name')}) AS INTEGER) AS trimmed_length,
       CAST(length(council_name) - length({trim('council_name')}) AS INTEGER) AS spaces_removed
FROM local_authorities WHERE council_name <> {trim('council_name')}
"""

SPENDING_DUPLICATE_IDS_SQL = """
SELECT column1 AS spend_id, count(*) AS occurrences FROM infrastructure_spending GROUP BY column1 HAVING count(*) > 1
"""

ROAD_DUPLICATE_RECORDS_SQL = f"""
SELECT {trim('record_id')} AS record_id, count(*) AS occurrences FROM road_conditions
GROUP BY {trim('record_id')} HAVING count(*) > 1
"""


def _dups_with_distinct(table: str, key: str) -> str:
    return f"""
SELECT k AS {key}, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_rows FROM (
  SELECT {trim(key)} AS k, count(*) AS n FROM {table} GROUP BY ALL_COLS
) GROUP BY k HAVING sum(n) > 1
""".replace("GROUP BY ALL_COLS", "GROUP BY " + ", ".join(q(c) for c in RAW_COLUMNS[table]))


DEPRIVATION_DUPLICATE_COUNCILS_SQL = _dups_with_distinct("deprivation_score", "council_id")
PROJECT_DUPLICATE_IDS_SQL = _dups_with_distinct("projects_register", "project_id")

REGION_ALIAS_REPORT_SQL = _union([
    f"SELECT '{t}' AS source_table, region_name AS raw_value, {region('region_name')} AS canonical, "
    f"{region_known('region_name')} AS known, count(*) AS rows FROM {t} GROUP BY region_name"
    for t in REGION_TABLES
])

DATE_FORMAT_MIX_SQL = _union([
    f"SELECT '{t}.{c}' AS source_column, CAST({date_style(c)} AS INTEGER) AS style, count(*) AS rows "
    f"FROM {t} GROUP BY 2"
    for t, cols in DATE_COLUMNS.items() for c in cols
])

MONEY_FORMAT_MIX_SQL = _union([
    f"SELECT '{t}.{c}' AS source_column, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {plain_money(c)} IS NOT NULL) AS plain_rows, "
    f"count(*) FILTER (WHERE {plain_money(c)} IS NULL AND {money(c)} IS NOT NULL) AS symbol_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {money(c)} IS NULL) AS unreadable_rows FROM {t}"
    for t, cols in MONEY_COLUMNS.items() for c in cols
])

STATUS_LABEL_REPORT_SQL = f"""
SELECT status AS raw_value, {status('status')} AS canonical, count(*) AS rows FROM projects_register GROUP BY status
"""


def _conversion_sql(c: str, conv) -> str:
    name = getattr(conv, "__name__", "")
    rules = {
        "_int": whole(q(c)), "_int_commas": whole_commas(q(c)), "money_read": money(q(c)),
        "plain_money_read": plain_money(q(c)), "read_date": date(q(c)),
    }
    if name in rules:
        return rules[name]
    p, s = conv.precision_scale
    return dec(q(c), p, s)


CAST_FAILURE_REPORT_SQL = _union([
    f"SELECT '{t}' AS source_table, '{c}' AS source_column, {q(c)} AS raw_value, count(*) AS rows FROM {t} "
    f"WHERE {q(c)} IS NOT NULL AND ({_conversion_sql(c, conv)}) IS NULL GROUP BY {q(c)}"
    for t, convs in CONVERSIONS.items() for c, conv in convs.items()
])

_OTHER = "'^[\\t\\n\\r\u00a0]|[\\t\\n\\r\u00a0]$'"

WHITESPACE_AUDIT_ALL_COLUMNS_SQL = _union([
    f"SELECT '{t}' AS source_table, '{c}' AS source_column, "
    f"count(*) FILTER (WHERE starts_with({q(c)}, ' ')) AS leading_rows, "
    f"count(*) FILTER (WHERE ends_with({q(c)}, ' ')) AS trailing_rows, "
    f"count(*) FILTER (WHERE regexp_matches({q(c)}, {_OTHER})) AS other_space_rows FROM {t}"
    for t in TEXT_TABLES for c in RAW_COLUMNS[t]
])


def _blank(t: str, c: str) -> str:
    if c in RAW_TYPES.get(t, {}):
        return "0"
    return f"count(*) FILTER (WHERE trim({q(c)}, ' ') = '')"


NULL_PROFILE_SQL = _union([
    f"SELECT '{t}' AS source_table, '{c}' AS source_column, count(*) AS rows, "
    f"count(*) FILTER (WHERE {q(c)} IS NULL) AS null_rows, CAST({_blank(t, c)} AS BIGINT) AS blank_rows, "
    f"CAST(count(*) FILTER (WHERE {q(c)} IS NULL) AS DOUBLE) / count(*) AS null_share FROM {t}"
    for t in PROFILE_TABLES for c in RAW_COLUMNS[t]
])

EXACT_DUPLICATE_ROWS_SQL = _union([
    f"SELECT '{t}' AS source_table, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(q(c) for c in RAW_COLUMNS[t])})"
    for t in PROFILE_TABLES
])

_GAP_FLAG = """CASE WHEN start_date IS NULL OR planned_end_date IS NULL THEN 'Missing Date'
     WHEN planned_end_date < start_date THEN 'Impossible Date'
     WHEN abs(planned_duration_months - ((year(planned_end_date) - year(start_date)) * 12
          + month(planned_end_date) - month(start_date))) <= 1 THEN 'Acceptable'
     WHEN abs(planned_duration_months - ((year(planned_end_date) - year(start_date)) * 12
          + month(planned_end_date) - month(start_date))) BETWEEN 2 AND 3 THEN 'Review Recommended'
     ELSE 'Date Error' END"""


def _flag_counts(source: str, table: str, col: str) -> str:
    return (f"SELECT '{table}.{col}' AS flag_column, {col} AS label, count(*) AS rows "
            f"FROM ({source}) GROUP BY {col}")


FLAG_DISTRIBUTION_SQL = _union([
    _flag_counts(CLEAN_DEPRIVATION_SCORE_SQL, "deprivation_score", "imd_score_quality_flag"),
    _flag_counts(CLEAN_DEPRIVATION_SCORE_SQL, "deprivation_score", "imd_rank_quality_flag"),
    _flag_counts(CLEAN_ROAD_CONDITIONS_SQL, "road_conditions", "survey_quality_flag"),
    _flag_counts(CLEAN_PROJECTS_REGISTER_SQL, "projects_register", "council_fk_flag"),
    _flag_counts(CLEAN_PROJECTS_REGISTER_SQL, "projects_register", "status_duration_flag"),
    _flag_counts(CLEAN_PROJECTS_REGISTER_SQL, "projects_register", "pct_complete_flag"),
    _flag_counts(f"SELECT {_GAP_FLAG} AS duration_diff_flag FROM ({STAGE_PROJECTS_SQL})",
                 "projects_register", "duration_diff_flag"),
])
