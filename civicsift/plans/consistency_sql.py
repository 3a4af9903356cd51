"""Reference SQL (DuckDB) for the spending and survey consistency reports."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_INFRASTRUCTURE_SPENDING_SQL
from civicsift.plans.reports_sql import ROADS, SPENDING
from civicsift.plans.sql_rules import dec, money

SPEND_IDENTITY_CONSISTENCY_SQL = f"""
WITH s AS (SELECT * FROM ({SPENDING}) WHERE budget_GBP IS NOT NULL AND actual_spend_GBP IS NOT NULL
           AND variance_GBP IS NOT NULL AND pct_budget_utilised IS NOT NULL)
SELECT spend_id, 'variance' AS rule, CAST(actual_spend_GBP - budget_GBP - variance_GBP AS DOUBLE) AS gap FROM s
WHERE abs(actual_spend_GBP - budget_GBP - variance_GBP) > 0.01
UNION ALL
SELECT spend_id, 'utilisation' AS rule,
       CAST(CAST(pct_budget_utilised AS DECIMAL(38,10)) - CAST(100 * actual_spend_GBP AS DECIMAL(38,10))
            / budget_GBP AS DOUBLE) AS gap FROM s
WHERE budget_GBP <> 0
  AND abs(CAST(pct_budget_utilised * budget_GBP AS DECIMAL(38,4)) - 100 * actual_spend_GBP) > 0.05 * abs(budget_GBP)
"""

_OBSERVED = f"""
SELECT column1 AS spend_id, {money('budget_GBP')} AS budget_GBP, {money('actual_spend_GBP')} AS actual_spend_GBP,
       {dec('variance_GBP', 18, 2)} AS variance_GBP, {dec('pct_budget_utilised', 10, 1)} AS pct_budget_utilised,
       {dec('spend_per_capita_GBP', 10, 2)} AS spend_per_capita_GBP
FROM infrastructure_spending
"""

_MEASURES = ["budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised", "spend_per_capita_GBP"]

IMPUTATION_COVERAGE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({_OBSERVED})),
     c AS (SELECT spend_id, {", ".join(f"min({m}) AS {m}" for m in _MEASURES)}
           FROM ({CLEAN_INFRASTRUCTURE_SPENDING_SQL}) GROUP BY spend_id),
     j AS (SELECT {", ".join(f"o.{m} AS o_{m}, c.{m} AS c_{m}" for m in _MEASURES)} FROM o JOIN c USING (spend_id))
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count(*) FILTER (WHERE o_{m} IS NOT NULL) AS observed, "
    f"count(*) FILTER (WHERE o_{m} IS NULL AND c_{m} IS NOT NULL) AS filled, "
    f"count(*) FILTER (WHERE c_{m} IS NULL) AS still_missing FROM j"
    for m in _MEASURES
)

SURVEY_SHARE_REPAIR_REPORT_SQL = f"""
SELECT record_id,
       CAST(pct_good_condition + pct_satisfactory + pct_poor + pct_very_poor AS DECIMAL(13,2)) AS share_total,
       avg_condition_score AS score,
       CASE WHEN pct_good_condition + pct_satisfactory + pct_poor + pct_very_poor <> 0 THEN
         CAST(round(CAST(1.0 * pct_good_condition + 0.6 * pct_satisfactory + 0.25 * pct_poor AS DECIMAL(38,10))
              / CAST(pct_good_condition + pct_satisfactory + pct_poor + pct_very_poor AS DECIMAL(38,10)), 3)
              AS DECIMAL(10,3)) END AS rescaled_score
FROM ({ROADS}) WHERE survey_quality_flag = 'Bad Survey Input'
"""

