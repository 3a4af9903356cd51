"""Reference SQL (DuckDB) for the project checks over the staged register."""

from __future__ import annotations

from civicsift.plans.clean_sql import (
    CLEAN_LOCAL_AUTHORITIES_SQL,
    CLEAN_PROJECTS_REGISTER_SQL,
    STAGE_PROJECTS_SQL,
)

_STAGED = f"WITH staged AS ({STAGE_PROJECTS_SQL})"

# Conditions of the five business rules, as SQL over staged columns.
RULE_CONDITIONS = {
    "end_before_start": "planned_end_date < start_date",
    "planning_with_end_date": "lower(status) = 'planning' AND actual_end_date IS NOT NULL",
    "planning_with_progress": "lower(status) = 'planning' AND pct_complete > 0",
    "pct_out_of_range": "pct_complete < 0 OR pct_complete > 100",
    "completed_missing_fields": (
        "lower(status) = 'completed' AND (actual_end_date IS NULL OR planned_duration_months IS NULL)"
    ),
}

PROJECT_END_BEFORE_START_SQL = (
    f"{_STAGED} SELECT project_id, start_date, planned_end_date FROM staged "
    f"WHERE {RULE_CONDITIONS['end_before_start']}"
)
PROJECT_PLANNING_WITH_END_DATE_SQL = (
    f"{_STAGED} SELECT project_id, actual_end_date, status FROM staged "
    f"WHERE {RULE_CONDITIONS['planning_with_end_date']}"
)
PROJECT_PLANNING_WITH_PROGRESS_SQL = (
    f"{_STAGED} SELECT project_id, pct_complete, status FROM staged "
    f"WHERE {RULE_CONDITIONS['planning_with_progress']}"
)
PROJECT_PCT_OUT_OF_RANGE_SQL = (
    f"{_STAGED} SELECT project_id, pct_complete FROM staged WHERE {RULE_CONDITIONS['pct_out_of_range']}"
)
PROJECT_COMPLETED_MISSING_FIELDS_SQL = (
    f"{_STAGED} SELECT project_id, actual_end_date, actual_duration_months, status FROM staged "
    f"WHERE {RULE_CONDITIONS['completed_missing_fields']}"
)

PROJECT_RULE_VIOLATIONS_SQL = _STAGED + " " + "\nUNION ALL\n".join(
    f"SELECT project_id, '{name}' AS rule FROM staged WHERE {cond}" for name, cond in RULE_CONDITIONS.items()
)

_GAP = ("(year(planned_end_date) - year(start_date)) * 12 + month(planned_end_date) - month(start_date)")

PROJECT_DURATION_GAP_SQL = f"""{_STAGED}
SELECT project_id, start_date, planned_end_date,
       CAST(abs(planned_duration_months - ({_GAP})) AS INTEGER) AS duration_diff,
       CASE WHEN start_date IS NULL OR planned_end_date IS NULL THEN 'Missing Date'
            WHEN planned_end_date < start_date THEN 'Impossible Date'
            WHEN abs(planned_duration_months - ({_GAP})) <= 1 THEN 'Acceptable'
            WHEN abs(planned_duration_months - ({_GAP})) BETWEEN 2 AND 3 THEN 'Review Recommended'
            ELSE 'Date Error' END AS duration_diff_flag
FROM staged
"""

PROJECT_COUNCIL_ORPHANS_SQL = f"""{_STAGED}, councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL})
SELECT project_id, council_id, council_name FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM councils c WHERE c.council_id = s.council_id)
"""

_REVIEW_RULES = dict(RULE_CONDITIONS)
_REVIEW_RULES["duration_gap"] = "duration_diff_flag IN ('Impossible Date', 'Review Recommended', 'Date Error')"
_REVIEW_RULES["orphan_council"] = "NOT EXISTS (SELECT 1 FROM councils c WHERE c.council_id = g.council_id)"

PROJECT_QUALITY_REVIEW_SQL = f"""
WITH staged AS ({STAGE_PROJECTS_SQL}),
     councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL}),
     flagged AS (
       SELECT g.project_id, {", ".join(f"COALESCE({c}, false) AS r{i}" for i, c in enumerate(_REVIEW_RULES.values()))}
       FROM (SELECT *, CASE WHEN start_date IS NULL OR planned_end_date IS NULL THEN 'Missing Date'
            WHEN planned_end_date < start_date THEN 'Impossible Date'
            WHEN abs(planned_duration_months - ({_GAP})) <= 1 THEN 'Acceptable'
            WHEN abs(planned_duration_months - ({_GAP})) BETWEEN 2 AND 3 THEN 'Review Recommended'
            ELSE 'Date Error' END AS duration_diff_flag FROM staged) g)
{" UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE r{i}) AS rows, "
    f"count(DISTINCT project_id) FILTER (WHERE r{i}) AS projects, "
    f"CAST(count(*) FILTER (WHERE r{i}) AS DOUBLE) / count(*) AS share FROM flagged"
    for i, name in enumerate(_REVIEW_RULES))}
"""

QUARANTINE_INVALID_PROJECTS_SQL = f"""
SELECT project_id, council_id,
       CASE WHEN council_fk_flag = 'Invalid - Broken FK' THEN 'broken_council'
            WHEN pct_complete_flag = 'Invalid' THEN 'invalid_progress'
            WHEN start_date IS NULL THEN 'missing_start' END AS reason
FROM ({CLEAN_PROJECTS_REGISTER_SQL})
WHERE council_fk_flag = 'Invalid - Broken FK' OR pct_complete_flag = 'Invalid' OR start_date IS NULL
"""
