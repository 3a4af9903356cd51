"""Reference SQL (DuckDB) for the trend and concentration reports."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_DEPRIVATION_SCORE_SQL, CLEAN_LOCAL_AUTHORITIES_SQL
from civicsift.plans.reports_sql import ROADS, SPENDING

COUNCIL_SPEND_CONCENTRATION_SQL = f"""
WITH k AS (SELECT council_id, min(region_name) AS region_name FROM ({CLEAN_LOCAL_AUTHORITIES_SQL})
           WHERE council_id IS NOT NULL GROUP BY 1),
     c AS (SELECT s.council_id, s.spend_year, k.region_name, sum(s.actual_spend_GBP) AS actual
           FROM ({SPENDING}) s JOIN k ON s.council_id = k.council_id
           WHERE s.council_id IS NOT NULL AND s.spend_year IS NOT NULL AND s.actual_spend_GBP IS NOT NULL
             AND k.region_name IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY region_name, spend_year ORDER BY actual DESC, council_id) AS rk,
                  count(*) OVER (PARTITION BY region_name, spend_year) AS n FROM c)
SELECT region_name, spend_year, max(n) AS councils, CAST(greatest(1, ceil(max(n) * 0.1)) AS BIGINT) AS top_councils,
       CAST(sum(actual) AS DECIMAL(28,2)) AS total_actual,
       CASE WHEN sum(actual) <> 0 THEN CAST(sum(actual) FILTER (WHERE rk <= greatest(1, ceil(n * 0.1))) AS DOUBLE)
            / CAST(sum(actual) AS DOUBLE) END AS top_share
FROM r GROUP BY 1, 2
"""

DEPRIVATION_BAND_DRIFT_SQL = f"""
WITH y AS (SELECT council_id, reference_year, min(deprivation_band) AS band, max(overall_imd_score) AS score
           FROM ({CLEAN_DEPRIVATION_SCORE_SQL}) WHERE council_id IS NOT NULL AND reference_year IS NOT NULL
           GROUP BY 1, 2),
     p AS (SELECT *, lag(reference_year) OVER w AS previous_year, lag(band) OVER w AS previous_band,
                  lag(score) OVER w AS previous_score
           FROM y WINDOW w AS (PARTITION BY council_id ORDER BY reference_year))
SELECT council_id, previous_year, reference_year, previous_band, band, previous_score, score,
       CAST(score - previous_score AS DECIMAL(6,2)) AS score_change
FROM p WHERE previous_year IS NOT NULL
  AND (band IS DISTINCT FROM previous_band OR score IS DISTINCT FROM previous_score)
"""

_BOTH = "maintenance_backlog_GBP IS NOT NULL AND total_road_length_km IS NOT NULL"

ROAD_CONDITION_TREND_SQL = f"""
WITH y AS (
  SELECT council_id, survey_year, count(*) AS surveys, avg(CAST(avg_condition_score AS DOUBLE)) AS mean_score,
         CASE WHEN sum(total_road_length_km) FILTER (WHERE {_BOTH}) <> 0
              THEN CAST(sum(maintenance_backlog_GBP) FILTER (WHERE {_BOTH}) AS DOUBLE)
                   / CAST(sum(total_road_length_km) FILTER (WHERE {_BOTH}) AS DOUBLE) END AS backlog_per_km
  FROM ({ROADS}) WHERE council_id IS NOT NULL AND survey_year IS NOT NULL GROUP BY 1, 2)
SELECT council_id, survey_year, surveys, mean_score, backlog_per_km,
       CAST(lag(survey_year) OVER w AS INTEGER) AS previous_year,
       mean_score - lag(mean_score) OVER w AS score_change,
       backlog_per_km - lag(backlog_per_km) OVER w AS backlog_per_km_change
FROM y WINDOW w AS (PARTITION BY council_id ORDER BY survey_year)
"""
