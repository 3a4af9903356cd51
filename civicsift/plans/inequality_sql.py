"""Reference SQL (DuckDB) for the decomposed inequality of spend per resident."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_LOCAL_AUTHORITIES_SQL
from civicsift.plans.reports_sql import SPENDING

# Shares of spend and population are formed first, as in the definition of the Theil index.
REGIONAL_INEQUALITY_DECOMPOSITION_SQL = f"""
WITH k AS (SELECT council_id, max(population_2021) AS pop, min(region_name) AS region_name
           FROM ({CLEAN_LOCAL_AUTHORITIES_SQL}) WHERE council_id IS NOT NULL GROUP BY 1),
     x AS (SELECT s.spend_year, k.region_name, s.council_id, CAST(sum(s.actual_spend_GBP) AS DOUBLE) AS a, k.pop
           FROM ({SPENDING}) s JOIN k USING (council_id)
           WHERE s.spend_year IS NOT NULL AND s.actual_spend_GBP IS NOT NULL AND k.pop > 0 AND k.region_name IS NOT NULL
           GROUP BY ALL HAVING sum(s.actual_spend_GBP) >= 0),
     shares AS (SELECT *, a / sum(a) OVER y AS s, pop / sum(pop) OVER y AS p FROM x WINDOW y AS (PARTITION BY spend_year)),
     regions AS (SELECT spend_year, region_name, count(*) AS n, sum(s) AS s, sum(p) AS p,
                        sum(CASE WHEN s > 0 THEN s * ln(s / p) ELSE 0 END) AS t FROM shares GROUP BY 1, 2),
     years AS (SELECT spend_year, CAST(sum(n) AS BIGINT) AS councils, count(*) AS regions, sum(t) AS total_inequality,
                      sum(CASE WHEN s > 0 THEN s * ln(s / p) ELSE 0 END) AS between_regions FROM regions GROUP BY 1
               HAVING sum(s) > 0.5)
SELECT *, total_inequality - between_regions AS within_regions,
       CASE WHEN total_inequality >= 1e-9 THEN between_regions / total_inequality END AS between_share
FROM years
"""
