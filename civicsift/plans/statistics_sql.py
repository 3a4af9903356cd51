"""Reference SQL (DuckDB) for the exact statistics."""

from __future__ import annotations

import itertools

from civicsift.plans.clean import DOMAIN_SCORES
from civicsift.plans.clean_sql import CLEAN_DEPRIVATION_SCORE_SQL
from civicsift.plans.reports_sql import SPENDING
from civicsift.plans.statistics import MAD_SCALE, ROBUST_Z_LIMIT

DEPRIVATION_RANK_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_DEPRIVATION_SCORE_SQL})
           WHERE council_id IS NOT NULL AND reference_year IS NOT NULL AND overall_imd_score IS NOT NULL)
SELECT council_id, reference_year, overall_imd_score, overall_imd_rank AS stated_rank,
       CAST(rank() OVER (PARTITION BY reference_year ORDER BY overall_imd_score DESC) AS INTEGER) AS computed_rank,
       CAST(overall_imd_rank - rank() OVER (PARTITION BY reference_year ORDER BY overall_imd_score DESC) AS INTEGER)
         AS rank_gap
FROM d
"""

_PAIRS = list(itertools.combinations(sorted(DOMAIN_SCORES), 2))

DEPRIVATION_DOMAIN_CORRELATION_SQL = f"WITH d AS (SELECT DISTINCT * FROM ({CLEAN_DEPRIVATION_SCORE_SQL}))\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS domain_a, '{b}' AS domain_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END) > 0 "
        f"AND var_pop(CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END) > 0 "
        f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation FROM d"
        for a, b in _PAIRS
    )

SPEND_VARIANCE_OUTLIERS_SQL = f"""
WITH s AS (SELECT spend_id, lower(spend_category) AS category, pct_budget_utilised FROM ({SPENDING})
           WHERE pct_budget_utilised IS NOT NULL),
     m AS (SELECT category, median(CAST(pct_budget_utilised AS DOUBLE)) AS med FROM s GROUP BY category),
     mad AS (SELECT s.category, median(abs(CAST(s.pct_budget_utilised AS DOUBLE) - m.med)) AS mad
             FROM s JOIN m ON s.category IS NOT DISTINCT FROM m.category GROUP BY s.category)
SELECT s.spend_id, s.category, s.pct_budget_utilised, m.med AS category_median,
       (CAST(s.pct_budget_utilised AS DOUBLE) - m.med) / ({MAD_SCALE} * mad.mad) AS robust_z
FROM s JOIN m ON s.category IS NOT DISTINCT FROM m.category
JOIN mad ON s.category IS NOT DISTINCT FROM mad.category
WHERE mad.mad > 0 AND abs((CAST(s.pct_budget_utilised AS DOUBLE) - m.med) / ({MAD_SCALE} * mad.mad)) > {ROBUST_Z_LIMIT}
"""
