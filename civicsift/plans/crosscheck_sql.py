"""Reference SQL (DuckDB) for the cross-table consistency checks."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_LOCAL_AUTHORITIES_SQL, CLEAN_REGION_SQL
from civicsift.plans.crosscheck import CHILD_TABLES
from civicsift.plans.sql_rules import region, trim

_COUNCILS = f"WITH councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL})"

CROSS_TABLE_REGION_MISMATCH_SQL = _COUNCILS + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source_table, cid AS council_id, child_region,
       (SELECT min(region_name) FROM councils k WHERE k.council_id = x.cid) AS register_region,
       count(*) AS rows
FROM (SELECT {trim('council_id')} AS cid, {region('region_name')} AS child_region FROM {t}
      WHERE region_name IS NOT NULL) x
WHERE cid IN (SELECT council_id FROM councils)
  AND NOT EXISTS (SELECT 1 FROM councils k WHERE k.council_id = x.cid AND k.region_name = x.child_region)
GROUP BY cid, child_region""" for t in CHILD_TABLES)

CROSS_TABLE_COUNCIL_NAMES_SQL = _COUNCILS + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source_table, cid AS council_id, child_name,
       (SELECT min({trim('council_name')}) FROM councils k WHERE k.council_id = x.cid) AS register_name,
       count(*) AS rows
FROM (SELECT {trim('council_id')} AS cid, {trim('council_name')} AS child_name FROM {t}
      WHERE council_name IS NOT NULL) x
WHERE cid IN (SELECT council_id FROM councils)
  AND NOT EXISTS (SELECT 1 FROM councils k WHERE k.council_id = x.cid
                  AND lower({trim('k.council_name')}) = lower(x.child_name))
GROUP BY cid, child_name""" for t in CHILD_TABLES)

COUNCIL_FK_COVERAGE_SQL = _COUNCILS + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source_table, count(*) AS rows,
       count(*) FILTER (WHERE cid IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE cid IS NOT NULL AND cid NOT IN (SELECT council_id FROM councils
                                                                WHERE council_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT cid) FILTER (WHERE cid IS NOT NULL AND cid NOT IN (SELECT council_id FROM councils
                                                                WHERE council_id IS NOT NULL)) AS orphan_ids,
       COALESCE((SELECT n FROM (SELECT {trim('council_id')} AS h, count(*) AS n FROM {t}
                 WHERE council_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, h ASC LIMIT 1)), 0) AS hot_id_rows
FROM (SELECT {trim('council_id')} AS cid FROM {t})""" for t in CHILD_TABLES)

COUNCIL_REGION_ID_CHECK_SQL = f"""
WITH councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL}),
     regions_clean AS (SELECT {trim('region_id')} AS rid, min(region_name) AS rname
                       FROM ({CLEAN_REGION_SQL}) WHERE region_id IS NOT NULL GROUP BY 1),
     checked AS (
       SELECT c.council_id, c.region_id, c.region_name, r.rname AS expected_region_name,
              CASE WHEN c.region_id IS NULL THEN 'missing_region_id'
                   WHEN r.rid IS NULL THEN 'unknown_region_id'
                   WHEN c.region_name IS NULL THEN 'missing_region_name'
                   WHEN COALESCE({region('c.region_name')} <> {region('r.rname')}, true) THEN 'region_name_mismatch'
              END AS problem
       FROM councils c LEFT JOIN regions_clean r ON c.region_id = r.rid)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

REGION_POPULATION_RECONCILIATION_SQL = f"""
WITH councils AS ({CLEAN_LOCAL_AUTHORITIES_SQL}),
     per_council AS (SELECT region_name, council_id, max(population_2021) AS pop FROM councils
                     WHERE region_name IS NOT NULL AND council_id IS NOT NULL GROUP BY 1, 2),
     per_region AS (SELECT region_name, count(*) AS councils, sum(pop) AS council_population
                    FROM per_council GROUP BY 1)
SELECT r.region_id, r.region_name, r.total_population_2021 AS stated_population,
       CAST(COALESCE(p.council_population, 0) AS BIGINT) AS council_population,
       CAST(r.total_population_2021 - COALESCE(p.council_population, 0) AS BIGINT) AS population_gap,
       r.num_local_authorities AS stated_councils, CAST(COALESCE(p.councils, 0) AS BIGINT) AS councils
FROM ({CLEAN_REGION_SQL}) r LEFT JOIN per_region p ON r.region_name = p.region_name
"""
