"""Reference SQL (DuckDB) for the analysis reports."""

from __future__ import annotations

from civicsift.plans.clean_sql import (
    CLEAN_DEPRIVATION_SCORE_SQL,
    CLEAN_INFRASTRUCTURE_SPENDING_SQL,
    CLEAN_LOCAL_AUTHORITIES_SQL,
    CLEAN_PROJECTS_REGISTER_SQL,
    CLEAN_REGION_SQL,
    CLEAN_ROAD_CONDITIONS_SQL,
)


def _one_per(sql: str, key: str) -> str:
    """One row per key of a result whose rows sharing the key agree."""
    return f"SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {key}) AS _k FROM ({sql})) WHERE _k = 1"


SPENDING = _one_per(
    f"SELECT * EXCLUDE (spend_per_capita_GBP) FROM ({CLEAN_INFRASTRUCTURE_SPENDING_SQL})", "spend_id")
ROADS = f"SELECT DISTINCT * FROM ({CLEAN_ROAD_CONDITIONS_SQL})"
PROJECTS = f"SELECT DISTINCT * FROM ({CLEAN_PROJECTS_REGISTER_SQL})"
BANDS = (f"SELECT council_id, min(deprivation_band) AS deprivation_band FROM ({CLEAN_DEPRIVATION_SCORE_SQL}) "
         "WHERE council_id IS NOT NULL GROUP BY 1")

REGION_SPEND_PER_CAPITA_SQL = f"""
WITH s AS ({SPENDING}),
     pop AS (SELECT region_name, CASE WHEN count(*) = 1 THEN max(total_population_2021) END AS population
             FROM ({CLEAN_REGION_SQL}) WHERE region_name IS NOT NULL GROUP BY 1),
     g AS (SELECT region_name, spend_year, count(*) AS returns,
                  CAST(COALESCE(sum(budget_GBP), 0) AS DECIMAL(28,2)) AS total_budget,
                  CAST(COALESCE(sum(actual_spend_GBP), 0) AS DECIMAL(28,2)) AS total_actual
           FROM s WHERE region_name IS NOT NULL AND spend_year IS NOT NULL GROUP BY 1, 2)
SELECT g.*, CAST(p.population AS INTEGER) AS population,
       CASE WHEN p.population <> 0 THEN CAST(g.total_actual AS DOUBLE) / p.population END AS actual_per_capita
FROM g LEFT JOIN pop p USING (region_name)
"""

SPEND_BY_DEPRIVATION_BAND_SQL = f"""
WITH s AS ({SPENDING}), b AS ({BANDS})
SELECT b.deprivation_band, s.spend_year, count(DISTINCT s.council_id) AS councils, count(*) AS returns,
       CAST(COALESCE(sum(s.actual_spend_GBP), 0) AS DECIMAL(28,2)) AS total_actual,
       count(*) FILTER (WHERE s.variance_GBP > 0) AS overspend_returns,
       CASE WHEN count(s.variance_GBP) > 0 THEN CAST(count(*) FILTER (WHERE s.variance_GBP > 0) AS DOUBLE)
            / count(s.variance_GBP) END AS overspend_share
FROM s LEFT JOIN b ON s.council_id = b.council_id
WHERE s.spend_year IS NOT NULL GROUP BY 1, 2
"""

BUDGET_VARIANCE_BY_CATEGORY_SQL = f"""
SELECT lower(spend_category) AS category, spend_year, count(*) AS returns,
       CAST(COALESCE(sum(budget_GBP), 0) AS DECIMAL(28,2)) AS total_budget,
       CAST(COALESCE(sum(actual_spend_GBP), 0) AS DECIMAL(28,2)) AS total_actual,
       CAST(COALESCE(sum(variance_GBP), 0) AS DECIMAL(28,2)) AS total_variance,
       avg(CAST(pct_budget_utilised AS DOUBLE)) AS mean_utilisation,
       count(*) FILTER (WHERE variance_GBP > 0) AS over_budget,
       count(*) FILTER (WHERE budget_GBP IS NULL OR actual_spend_GBP IS NULL) AS unrecoverable
FROM ({SPENDING}) GROUP BY 1, 2
"""

COUNCIL_SPEND_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (SELECT council_id, spend_year, CAST(COALESCE(sum(actual_spend_GBP), 0) AS DECIMAL(28,2)) AS actual
           FROM ({SPENDING}) WHERE council_id IS NOT NULL AND spend_year IS NOT NULL GROUP BY 1, 2)
SELECT y.council_id, y.spend_year, y.actual, p.actual AS previous_actual,
       CAST(y.actual - p.actual AS DECIMAL(29,2)) AS change,
       CASE WHEN p.actual <> 0 THEN 100 * CAST(y.actual - p.actual AS DOUBLE) / CAST(p.actual AS DOUBLE) END
         AS change_pct
FROM y LEFT JOIN y p ON p.council_id = y.council_id AND p.spend_year = y.spend_year - 1
"""

FUNDING_SOURCE_MIX_SQL = f"""
WITH g AS (SELECT region_name, lower(funding_source) AS funding_source, count(*) AS returns,
                  CAST(sum(actual_spend_GBP) AS DECIMAL(28,2)) AS actual
           FROM ({SPENDING}) WHERE actual_spend_GBP IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(actual) OVER (PARTITION BY region_name) <> 0
               THEN CAST(actual AS DOUBLE) / CAST(sum(actual) OVER (PARTITION BY region_name) AS DOUBLE) END AS share
FROM g
"""

REGION_SPEND_INEQUALITY_SQL = f"""
WITH s AS ({SPENDING}),
     k AS (SELECT council_id, max(population_2021) AS pop, min(region_name) AS region_name
           FROM ({CLEAN_LOCAL_AUTHORITIES_SQL}) WHERE council_id IS NOT NULL GROUP BY 1),
     x AS (SELECT k.region_name, s.spend_year, s.council_id,
                  CAST(sum(s.actual_spend_GBP) AS DOUBLE) / k.pop AS x
           FROM s JOIN k ON s.council_id = k.council_id
           WHERE s.council_id IS NOT NULL AND s.spend_year IS NOT NULL AND s.actual_spend_GBP IS NOT NULL
             AND k.pop IS NOT NULL AND k.pop > 0 AND k.region_name IS NOT NULL
           GROUP BY 1, 2, 3, k.pop),
     pairs AS (SELECT a.region_name, a.spend_year, sum(abs(a.x - b.x)) AS d
               FROM x a JOIN x b ON a.region_name = b.region_name AND a.spend_year = b.spend_year GROUP BY 1, 2),
     g AS (SELECT region_name, spend_year, count(*) AS n, avg(x) AS mean, max(x) AS mx, min(x) AS mn
           FROM x GROUP BY 1, 2)
SELECT g.region_name, g.spend_year, g.n AS councils, g.mean AS mean_per_capita,
       CASE WHEN g.mean = 0 THEN 0.0 ELSE p.d / (2 * g.n * g.n * g.mean) END AS gini,
       CASE WHEN g.mn > 0 THEN g.mx / g.mn END AS max_to_min
FROM g JOIN pairs p USING (region_name, spend_year)
"""

_BOTH = "maintenance_backlog_GBP IS NOT NULL AND total_road_length_km IS NOT NULL"

ROAD_CONDITION_BY_REGION_SQL = f"""
SELECT region_name, survey_year, count(*) AS surveys,
       count(*) FILTER (WHERE survey_quality_flag = 'Good') AS good_surveys,
       avg(CAST(avg_condition_score AS DOUBLE)) AS mean_score,
       CAST(sum(total_road_length_km) AS DECIMAL(20,2)) AS total_length,
       CAST(sum(maintenance_backlog_GBP) AS DECIMAL(28,2)) AS total_backlog,
       CASE WHEN count(*) FILTER (WHERE {_BOTH}) > 0
                 AND sum(total_road_length_km) FILTER (WHERE {_BOTH}) <> 0
            THEN CAST(sum(maintenance_backlog_GBP) FILTER (WHERE {_BOTH}) AS DOUBLE)
                 / CAST(sum(total_road_length_km) FILTER (WHERE {_BOTH}) AS DOUBLE) END AS backlog_per_km
FROM ({ROADS}) GROUP BY 1, 2
"""

ROAD_BACKLOG_BY_DEPRIVATION_BAND_SQL = f"""
WITH r AS ({ROADS}), b AS ({BANDS})
SELECT b.deprivation_band, r.survey_year, count(DISTINCT r.council_id) AS councils, count(*) AS surveys,
       avg(CAST(r.avg_condition_score AS DOUBLE)) AS mean_score,
       CASE WHEN count(*) FILTER (WHERE {_BOTH}) > 0
                 AND sum(total_road_length_km) FILTER (WHERE {_BOTH}) <> 0
            THEN CAST(sum(maintenance_backlog_GBP) FILTER (WHERE {_BOTH}) AS DOUBLE)
                 / CAST(sum(total_road_length_km) FILTER (WHERE {_BOTH}) AS DOUBLE) END AS backlog_per_km
FROM r LEFT JOIN b ON r.council_id = b.council_id GROUP BY 1, 2
"""

TOP_BACKLOG_COUNCILS_PER_REGION_SQL = f"""
WITH t AS (SELECT region_name, council_id, CAST(sum(maintenance_backlog_GBP) AS DECIMAL(28,2)) AS total_backlog,
                  count(*) AS surveys
           FROM ({ROADS}) WHERE council_id IS NOT NULL AND region_name IS NOT NULL
             AND maintenance_backlog_GBP IS NOT NULL GROUP BY 1, 2)
SELECT region_name, rank, council_id, total_backlog, surveys FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region_name ORDER BY total_backlog DESC, council_id) AS INTEGER)
    AS rank FROM t) WHERE rank <= 5
"""

_OVERRUN = ("CASE WHEN actual_cost_GBP IS NOT NULL AND budget_GBP > 0 THEN "
            "100 * CAST(actual_cost_GBP - budget_GBP AS DOUBLE) / CAST(budget_GBP AS DOUBLE) END")

PROJECT_DELAY_BY_CONTRACTOR_SQL = f"""
SELECT contractor, count(*) AS projects, count(delay_months) AS with_delay,
       count(*) FILTER (WHERE delay_months > 0) AS delayed, avg(CAST(delay_months AS DOUBLE)) AS mean_delay,
       avg({_OVERRUN}) AS mean_overrun_pct
FROM ({PROJECTS}) GROUP BY 1
"""

_COSTED = "budget_GBP IS NOT NULL AND actual_cost_GBP IS NOT NULL"

PROJECT_COST_OVERRUN_BY_TYPE_SQL = f"""
WITH g AS (
  SELECT lower(project_type) AS type, CAST(year(start_date) AS INTEGER) AS start_year, count(*) AS projects,
         count(*) FILTER (WHERE {_COSTED}) AS costed,
         CAST(COALESCE(sum(budget_GBP) FILTER (WHERE {_COSTED}), 0) AS DECIMAL(28,2)) AS total_budget,
         CAST(COALESCE(sum(actual_cost_GBP) FILTER (WHERE {_COSTED}), 0) AS DECIMAL(28,2)) AS total_cost,
         count(*) FILTER (WHERE {_COSTED} AND actual_cost_GBP > budget_GBP) AS over_budget
  FROM ({PROJECTS}) GROUP BY 1, 2)
SELECT type, start_year, projects, costed, total_budget, total_cost,
       CASE WHEN total_budget <> 0 THEN 100 * CAST(total_cost - total_budget AS DOUBLE) / CAST(total_budget AS DOUBLE)
       END AS overrun_pct, over_budget
FROM g
"""

DELAY_REASON_BREAKDOWN_SQL = f"""
SELECT status, primary_delay_reason, count(*) AS projects, avg(CAST(delay_months AS DOUBLE)) AS mean_delay,
       CAST(max(delay_months) AS INTEGER) AS max_delay
FROM ({PROJECTS}) GROUP BY 1, 2
"""

PROJECT_COMPLETION_TIMELINESS_SQL = f"""
SELECT CAST(date_trunc('month', derived_planned_end_date) AS DATE) AS month, count(*) AS completed,
       count(*) FILTER (WHERE actual_end_date <= derived_planned_end_date) AS on_time,
       count(*) FILTER (WHERE actual_end_date > derived_planned_end_date) AS late,
       avg(CAST(date_diff('day', derived_planned_end_date, actual_end_date) AS DOUBLE))
         FILTER (WHERE actual_end_date > derived_planned_end_date) AS mean_days_late
FROM ({PROJECTS})
WHERE status = 'Completed' AND actual_end_date IS NOT NULL AND derived_planned_end_date IS NOT NULL
GROUP BY 1
"""

COUNCIL_SCORECARD_SQL = f"""
WITH k AS (SELECT council_id, min(council_name) AS council_name, min(region_name) AS region_name,
                  max(population_2021) AS population
           FROM ({CLEAN_LOCAL_AUTHORITIES_SQL}) WHERE council_id IS NOT NULL GROUP BY 1),
     d AS (SELECT council_id, max(overall_imd_score) AS imd_score, min(deprivation_band) AS band
           FROM ({CLEAN_DEPRIVATION_SCORE_SQL}) WHERE council_id IS NOT NULL GROUP BY 1),
     s AS (SELECT council_id, sum(actual_spend_GBP) AS total FROM ({SPENDING}) GROUP BY 1),
     r AS (SELECT council_id, avg(CAST(avg_condition_score AS DOUBLE)) AS mean_road_score FROM ({ROADS}) GROUP BY 1),
     p AS (SELECT council_id, count(*) AS projects, count(*) FILTER (WHERE delay_months > 0) AS delayed
           FROM ({PROJECTS}) GROUP BY 1)
SELECT k.council_id, k.council_name, k.region_name, k.population, d.imd_score, d.band,
       CAST(COALESCE(s.total, 0) AS DECIMAL(28,2)) AS total_actual,
       CASE WHEN k.population <> 0 THEN CAST(COALESCE(s.total, 0) AS DOUBLE) / k.population END AS actual_per_capita,
       r.mean_road_score, COALESCE(p.projects, 0) AS projects, COALESCE(p.delayed, 0) AS delayed_projects
FROM k LEFT JOIN d USING (council_id) LEFT JOIN s USING (council_id) LEFT JOIN r USING (council_id)
LEFT JOIN p USING (council_id)
"""
