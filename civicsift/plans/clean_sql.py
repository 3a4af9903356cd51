"""Reference SQL (DuckDB) for the table cleaning plans, over the raw tables
registered as views under their own names."""

from __future__ import annotations

from civicsift.plans.clean import DOMAIN_SCORES, ROAD_SHARES
from civicsift.plans.sql_rules import (
    dec,
    half_up_div,
    money,
    plain_money,
    q,
    region,
    status,
    trim,
    whole,
    whole_commas,
)
from civicsift.plans.sql_rules import date as date_rule
from civicsift.sources.tables import RAW_COLUMNS

CLEAN_REGION_SQL = f"""
SELECT substr(region_id, 1, 10) AS region_id,
       substr({trim('region_name')}, 1, 50) AS region_name,
       substr(country, 1, 20) AS country,
       {whole_commas('total_population_2021')} AS total_population_2021,
       {whole_commas('area_sq_km')} AS area_sq_km,
       {whole('num_local_authorities')} AS num_local_authorities,
       {whole_commas('gdp_per_capita_GBP')} AS gdp_per_capital_GBP
FROM regions
"""

_COUNCIL_ORDER = ", ".join(
    ["year_established DESC NULLS LAST", "population_2021 DESC NULLS LAST"]
    + [f"{q(c)} ASC NULLS LAST" for c in RAW_COLUMNS["local_authorities"]]
)

COUNCIL_SURVIVORS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rtrim(council_id, ' ') ORDER BY {_COUNCIL_ORDER}) AS _rn
  FROM local_authorities) WHERE _rn = 1
"""

_TYPE_COUNCILS = f"""
SELECT {trim('council_id')} AS council_id,
       CASE WHEN lower(rtrim(council_name, ' ')) = 'leicester city council' THEN 'Leicester City Council'
            ELSE council_name END AS council_name,
       {trim('region_id')} AS region_id,
       {region('region_name')} AS region_name,
       {trim('country')} AS country,
       {whole_commas('population_2021')} AS population_2021,
       {dec('area_sq_km', 10, 1)} AS area_sq_km,
       {trim('urban_rural_classification')} AS urban_rural_classification,
       deprivation_band,
       {whole('imd_rank')} AS imd_rank,
       {whole('year_established')} AS year_established
"""

CLEAN_LOCAL_AUTHORITIES_SQL = f"{_TYPE_COUNCILS} FROM ({COUNCIL_SURVIVORS_SQL})"


def _SCORE_FLAG(c: str, lo: int, hi: int, v: str) -> str:
    return f"CASE WHEN {v} BETWEEN {lo} AND {hi} THEN 'Valid' WHEN {c} IS NULL THEN 'Missing' ELSE 'Invalid' END"


CLEAN_DEPRIVATION_SCORE_SQL = f"""
SELECT {trim('council_id')} AS council_id, {trim('council_name')} AS council_name,
       {region('region_name')} AS region_name, {whole('reference_year')} AS reference_year,
       {dec('overall_imd_score', 5, 2)} AS overall_imd_score,
       {_SCORE_FLAG('overall_imd_score', 0, 100, dec('overall_imd_score', 5, 2))} AS imd_score_quality_flag,
       {whole('overall_imd_rank')} AS overall_imd_rank,
       {_SCORE_FLAG('overall_imd_rank', 1, 100, whole('overall_imd_rank'))} AS imd_rank_quality_flag,
       {trim('deprivation_band')} AS deprivation_band,
       {dec('income_deprivation', 10, 2)} AS income_deprivation,
       {', '.join(f"{dec(c, 5, 2)} AS {c}" for c in DOMAIN_SCORES[1:])}
FROM deprivation_score
"""

_SHARES = {c: dec(c, 10, 2) for c in ROAD_SHARES}
_SHARE_SUM = " + ".join(_SHARES.values())
_SCORE_FILL = (f"round((1.0 * {_SHARES['pct_good_condition']} + 0.6 * {_SHARES['pct_satisfactory']} "
               f"+ 0.25 * {_SHARES['pct_poor']} + 0 * {_SHARES['pct_very_poor']}) * 0.01, 3)")

CLEAN_ROAD_CONDITIONS_SQL = f"""
SELECT {trim('record_id')} AS record_id, {trim('council_id')} AS council_id,
       {trim('council_name')} AS council_name, {region('region_name')} AS region_name,
       {whole('survey_year')} AS survey_year, {trim('road_type')} AS road_type,
       {dec('total_road_length_km', 10, 2)} AS total_road_length_km,
       {', '.join(f'{v} AS {c}' for c, v in _SHARES.items())},
       CASE WHEN {' OR '.join(f'({v}) IS NULL' for v in _SHARES.values())} THEN 'Incomplete Data'
            WHEN {_SHARE_SUM} <> 100 THEN 'Bad Survey Input' ELSE 'Good' END AS survey_quality_flag,
       CAST(round(COALESCE({dec('avg_condition_score', 10, 3)}, {_SCORE_FILL}), 3) AS DECIMAL(10,3))
         AS avg_condition_score,
       {plain_money('maintenance_backlog_GBP')} AS maintenance_backlog_GBP,
       {date_rule('survey_date')} AS survey_date
FROM road_conditions
"""

_STAGE_TYPED = f"""
SELECT {trim('project_id')} AS project_id, {trim('council_id')} AS council_id,
       {trim('council_name')} AS council_name, {region('region_name')} AS region_name,
       {trim('project_type')} AS project_type, {trim('project_name')} AS project_name,
       {date_rule('start_date')} AS start_date, {date_rule('planned_end_date')} AS planned_end_date,
       {date_rule('actual_end_date')} AS actual_end_date,
       {money('budget_GBP')} AS budget_GBP, {money('actual_cost_GBP')} AS actual_cost_GBP,
       {dec('cost_variance_GBP', 18, 2)} AS cost_variance_GBP,
       {whole('planned_duration_months')} AS p, {whole('actual_duration_months')} AS a,
       {whole('delay_months')} AS d,
       {trim('status')} AS status, {trim('primary_delay_reason')} AS primary_delay_reason,
       {trim('contractor')} AS contractor, {trim('consultant')} AS consultant,
       {whole('pct_complete')} AS pct_complete
FROM projects_register
"""

STAGE_PROJECTS_SQL = f"""
SELECT project_id, council_id, council_name, region_name, project_type, project_name,
       start_date, planned_end_date, actual_end_date, budget_GBP, actual_cost_GBP, cost_variance_GBP,
       p AS planned_duration_months,
       CAST(CASE WHEN p IS NOT NULL AND d IS NOT NULL THEN p + d ELSE a END AS INTEGER) AS actual_duration_months,
       CAST(CASE WHEN a IS NOT NULL AND p IS NOT NULL THEN a - p ELSE d END AS INTEGER) AS delay_months,
       status, primary_delay_reason, contractor, consultant, pct_complete
FROM ({_STAGE_TYPED})
"""

CLEAN_PROJECTS_REGISTER_SQL = f"""
WITH staged AS ({STAGE_PROJECTS_SQL}),
     councils AS (SELECT DISTINCT council_id FROM ({CLEAN_LOCAL_AUTHORITIES_SQL}) WHERE council_id IS NOT NULL)
SELECT s.project_id, s.council_id,
       CASE WHEN s.council_id IN (SELECT council_id FROM councils) THEN 'Valid' ELSE 'Invalid - Broken FK' END
         AS council_fk_flag,
       s.council_name, s.region_name, s.project_type, s.project_name, s.start_date, s.planned_end_date,
       CAST(s.start_date + to_months(s.planned_duration_months) AS DATE) AS derived_planned_end_date,
       s.actual_end_date,
       CAST(s.start_date + to_months(s.actual_duration_months) AS DATE) AS derived_actual_end_date,
       s.budget_GBP, s.actual_cost_GBP, s.cost_variance_GBP, s.planned_duration_months,
       s.actual_duration_months, s.delay_months,
       {status('s.status')} AS status,
       CASE WHEN lower(s.status) = 'planning' AND s.actual_duration_months IS NOT NULL
              THEN 'Invalid - Actual Duration in Planning'
            WHEN lower(s.status) = 'planning' AND s.actual_end_date IS NOT NULL
              THEN 'Invalid - Actual End date in Planning'
            WHEN lower(s.status) = 'completed' AND s.actual_end_date IS NULL THEN 'Incomplete Data Entry'
            ELSE 'Valid' END AS status_duration_flag,
       s.primary_delay_reason, s.contractor, s.consultant, s.pct_complete,
       CASE WHEN s.pct_complete BETWEEN 0 AND 100 THEN 'Valid' WHEN s.pct_complete IS NULL THEN 'Unknown'
            ELSE 'Invalid' END AS pct_complete_flag
FROM staged s
"""

# Spending measures as scaled integers: b, a, v in pence, p in tenths of a percent.
_MEASURES = f"""
SELECT column1 AS spend_id, {trim('council_id')} AS council_id, {trim('council_name')} AS council_name,
       {region('region_name')} AS region_name, {whole('spend_year')} AS spend_year,
       {trim('spend_category')} AS spend_category,
       CAST({money('budget_GBP')} * 100 AS HUGEINT) AS b,
       CAST({money('actual_spend_GBP')} * 100 AS HUGEINT) AS a,
       CAST({dec('variance_GBP', 18, 2)} * 100 AS HUGEINT) AS v,
       CAST({dec('pct_budget_utilised', 10, 1)} * 10 AS HUGEINT) AS p,
       {dec('spend_per_capita_GBP', 10, 2)} AS s,
       {trim('funding_source')} AS funding_source
FROM infrastructure_spending
"""

H = half_up_div
_CANDIDATES = f"""
SELECT *,
  CASE WHEN a IS NOT NULL AND v IS NOT NULL THEN a - v
       WHEN a IS NOT NULL AND p IS NOT NULL THEN {H('1000 * a', 'p')}
       WHEN v IS NOT NULL AND p IS NOT NULL THEN {H('1000 * v', 'p - 1000')} END AS b2,
  CASE WHEN b IS NOT NULL AND v IS NOT NULL THEN b + v
       WHEN b IS NOT NULL AND p IS NOT NULL THEN {H('b * p', '1000')}
       WHEN p IS NOT NULL AND v IS NOT NULL THEN {H('p * v', 'p - 1000')} END AS a2,
  (b IS NOT NULL AND v IS NOT NULL) OR (b IS NOT NULL AND p IS NOT NULL) OR (p IS NOT NULL AND v IS NOT NULL)
    AS a2_applied,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a - b
       WHEN a IS NOT NULL AND p IS NOT NULL THEN {H('a * (p - 1000)', 'p')}
       WHEN b IS NOT NULL AND p IS NOT NULL THEN {H('b * (p - 1000)', '1000')} END AS v2,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN {H('1000 * a', 'b')}
       WHEN v IS NOT NULL AND b IS NOT NULL THEN {H('1000 * (v + b)', 'b')}
       WHEN a IS NOT NULL AND v IS NOT NULL THEN {H('1000 * a', 'a - v')} END AS p2
FROM ({_MEASURES})
"""

CLEAN_INFRASTRUCTURE_SPENDING_SQL = f"""
WITH c AS ({_CANDIDATES}),
     councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL})
SELECT c.spend_id, c.council_id, c.council_name, c.region_name, c.spend_year, c.spend_category,
       TRY_CAST(CAST(COALESCE(c.b, c.b2) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS budget_GBP,
       TRY_CAST(CAST(COALESCE(c.a, c.a2) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS actual_spend_GBP,
       TRY_CAST(CAST(COALESCE(c.v, c.v2) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS variance_GBP,
       TRY_CAST(CAST(COALESCE(c.p, c.p2) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS pct_budget_utilised,
       COALESCE(c.s, TRY_CAST(CAST({H('CASE WHEN c.a2_applied THEN c.a2 ELSE c.a END', 'k.population_2021')}
                AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))) AS spend_per_capita_GBP,
       c.funding_source
FROM c LEFT JOIN councils k ON c.council_id = k.council_id
"""
