"""Reference SQL (DuckDB) for the update feed reports and the register merge."""

from __future__ import annotations

from civicsift.plans.clean_sql import CLEAN_PROJECTS_REGISTER_SQL
from civicsift.plans.sql_rules import date, money, status, trim, whole

UPDATES = f"""
SELECT DISTINCT update_id, {trim('project_id')} AS project_id, status, pct_complete, actual_cost_GBP,
       actual_end_date, source, reported_at, received_at
FROM project_updates
"""

_LAG = "(epoch_us(received_at) - epoch_us(reported_at)) / 3600000000.0"

PROJECT_UPDATE_LATENESS_SQL = f"""
SELECT source, count(*) AS updates, count(*) FILTER (WHERE {_LAG} > 48) AS late_updates,
       avg({_LAG}) AS mean_lag_hours, max({_LAG}) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE {_LAG} > 48) AS DOUBLE) / count(*) AS late_share
FROM ({UPDATES}) GROUP BY source
"""

PROJECT_UPDATE_ACTIVITY_SESSIONS_SQL = f"""
WITH u AS ({UPDATES}),
     g AS (SELECT project_id, reported_at,
                  CASE WHEN lag(reported_at) OVER w IS NULL
                         OR reported_at > lag(reported_at) OVER w + INTERVAL 30 DAYS THEN 1 ELSE 0 END AS new
           FROM u WINDOW w AS (PARTITION BY project_id ORDER BY reported_at)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY project_id ORDER BY reported_at ROWS UNBOUNDED PRECEDING) AS sid
           FROM g)
SELECT project_id, (min(reported_at) AT TIME ZONE 'UTC') AS session_start,
       (max(reported_at) AT TIME ZONE 'UTC') AS session_end, count(*) AS updates
FROM s GROUP BY project_id, sid
"""

STREAM_PROJECT_UPDATES_LATEST_SQL = f"""
WITH u AS ({UPDATES}),
     r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY reported_at DESC, update_id DESC) AS rn,
                  count(*) OVER (PARTITION BY project_id) AS updates FROM u)
SELECT project_id, update_id, (reported_at AT TIME ZONE 'UTC') AS reported_at,
       (received_at AT TIME ZONE 'UTC') AS received_at, {status('status')} AS status,
       {whole('pct_complete')} AS pct_complete, {money('actual_cost_GBP')} AS actual_cost_GBP,
       {date('actual_end_date')} AS actual_end_date, updates
FROM r WHERE rn = 1
"""

PROJECT_UPDATE_DAILY_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(floor(epoch(reported_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE {_LAG} <= 48) AS accepted, count(*) FILTER (WHERE {_LAG} > 48) AS late_dropped,
       count(DISTINCT project_id) FILTER (WHERE {_LAG} <= 48) AS projects
FROM ({UPDATES}) GROUP BY 1
"""

_FIELDS = {
    "status": status("status"), "pct_complete": whole("pct_complete"),
    "actual_cost_GBP": money("actual_cost_GBP"), "actual_end_date": date("actual_end_date"),
}

MERGE_PROJECT_UPDATES_SQL = f"""
WITH reg AS (SELECT project_id, {", ".join(f"min({f}) AS r_{f}" for f in _FIELDS)}
             FROM ({CLEAN_PROJECTS_REGISTER_SQL}) GROUP BY project_id),
     u AS (SELECT project_id, update_id, reported_at, {", ".join(f"{e} AS {f}" for f, e in _FIELDS.items())}
           FROM ({UPDATES})),
     latest AS (SELECT project_id, max(reported_at) AS last_reported_at,
                {", ".join(f"arg_max({f}, (reported_at, update_id)) FILTER (WHERE {f} IS NOT NULL) AS u_{f}"
                           for f in _FIELDS)}
                FROM u GROUP BY project_id),
     m AS (SELECT reg.project_id, {", ".join(f"COALESCE(latest.u_{f}, reg.r_{f}) AS {f}, reg.r_{f}" for f in _FIELDS)},
                  (latest.last_reported_at AT TIME ZONE 'UTC') AS last_reported_at
           FROM reg LEFT JOIN latest USING (project_id))
SELECT project_id, status, pct_complete, actual_cost_GBP, actual_end_date, last_reported_at,
       {" OR ".join(f"({f} IS DISTINCT FROM r_{f})" for f in _FIELDS)} AS changed
FROM m
"""

PROJECT_UPDATE_STATUS_TRANSITIONS_SQL = f"""
WITH once AS (SELECT DISTINCT update_id, trim(project_id, ' ') AS project_id, reported_at, {status('status')} AS status FROM project_updates),
moves AS (
    SELECT project_id, lag(status) OVER (PARTITION BY project_id ORDER BY reported_at, update_id) AS from_status, status AS to_status
    FROM once WHERE status IS NOT NULL),
types AS (SELECT trim(project_id, ' ') AS project_id, min(lower(trim(project_type, ' '))) AS type FROM projects_register GROUP BY 1)
SELECT type, from_status, to_status, count(*) AS transitions, count(DISTINCT project_id) AS projects
FROM moves LEFT JOIN types USING (project_id) WHERE from_status <> to_status GROUP BY ALL
"""

# Every project is looked up at the end of every month.
PROJECT_STATUS_BY_MONTH_SQL = f"""
WITH once AS (SELECT update_id, project_id, reported_at AT TIME ZONE 'UTC' AS reported_at, {status('status')} AS status
              FROM ({UPDATES}) WHERE status IS NOT NULL),
     months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(reported_at)), date_trunc('month', max(reported_at)),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month FROM once),
     held AS (SELECT month, project_id, arg_max(status, (reported_at, update_id)) AS status
              FROM months JOIN once ON reported_at < month + INTERVAL 1 MONTH GROUP BY ALL),
     moves AS (SELECT *, lag(status) OVER (PARTITION BY project_id ORDER BY month) AS before FROM held)
SELECT month, status, count(*) AS projects, count(*) FILTER (WHERE before IS DISTINCT FROM status) AS entered
FROM moves GROUP BY ALL
"""
