"""Reference SQL (DuckDB) for repaired council links and recovered gaps."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_DEPRIVATION_SCORE_SQL, CLEAN_LOCAL_AUTHORITIES_SQL, CLEAN_REGION_SQL
from civicsift.plans.sql_rules import region, trim, whole_commas

_NAME = f"regexp_replace(lower({trim('council_name')}), ' {{2,}}', ' ', 'g')"
_CHILDREN = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, council_id, council_name, region_name FROM {t}"
    for t in ("infrastructure_spending", "road_conditions", "deprivation_score", "projects_register")
)

REPAIR_COUNCIL_LINKS_SQL = f"""
WITH councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL}),
     links AS (SELECT source_table, {trim('council_id')} AS council_id, {_NAME} AS council_name, {region('region_name')} AS region_name
               FROM ({_CHILDREN})),
     broken AS (SELECT * FROM links WHERE council_id IS NULL OR council_id NOT IN (SELECT council_id FROM councils WHERE council_id IS NOT NULL)),
     counted AS (SELECT source_table, council_id, council_name, region_name, count(*) AS rows FROM broken GROUP BY ALL),
     named AS (SELECT DISTINCT council_id AS found, {_NAME} AS council_name, region_name FROM councils)
SELECT source_table, council_id, council_name, region_name, rows, count(DISTINCT found) AS candidates,
       CASE WHEN count(DISTINCT found) = 1 THEN min(found) END AS repaired_council_id
FROM counted LEFT JOIN named USING (council_name, region_name) GROUP BY ALL
"""


def _only(value: str, rows: str, match: str) -> str:
    return f"(SELECT CASE WHEN count(DISTINCT {value}) = 1 THEN min({value}) END FROM {rows} AS o WHERE {match})"


RECOVER_COUNCIL_GAPS_SQL = f"""
WITH councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL}), listed AS ({CLEAN_REGION_SQL}), bands AS ({CLEAN_DEPRIVATION_SCORE_SQL}),
     found AS (
        SELECT c.*, {_only("trim(o.region_id, ' ')", 'listed', f"{region('o.region_name')} = {region('c.region_name')}")} AS f_id,
               {_only(region('o.region_name'), 'listed', "trim(o.region_id, ' ') = c.region_id")} AS f_name,
               {_only(whole_commas('o.population_2021'), 'local_authorities', "trim(o.council_id, ' ') = c.council_id")} AS f_population,
               {_only('o.deprivation_band', 'bands', 'o.council_id = c.council_id')} AS f_band
        FROM councils c)
SELECT council_id, COALESCE(region_id, f_id) AS region_id, COALESCE(region_name, f_name) AS region_name,
       COALESCE(population_2021, f_population) AS population_2021, COALESCE(deprivation_band, f_band) AS deprivation_band,
       concat_ws(',', CASE WHEN region_id IS NULL AND f_id IS NOT NULL THEN 'region_id' END,
                      CASE WHEN region_name IS NULL AND f_name IS NOT NULL THEN 'region_name' END,
                      CASE WHEN population_2021 IS NULL AND f_population IS NOT NULL THEN 'population_2021' END,
                      CASE WHEN deprivation_band IS NULL AND f_band IS NOT NULL THEN 'deprivation_band' END) AS recovered
FROM found
"""
