"""DuckDB queries for the expected output of the streaming plans once all input is processed."""

from clickmill.feeds import FEEDS
from clickmill.plans import shared_sql as sql

STREAM_DISTINCT_HITS = f"""
SELECT DISTINCT * EXCLUDE (row_no, delivery_date) REPLACE ({sql.VALID_HIT_TIME} AS hit_time) FROM hits_new
"""

STREAM_SESSION_FLAGS = f"""
SELECT session_id, count(*) OVER session AS hits, {sql.TARGET} AS target, row_no, hit_page_path, event_action,
       max(delivery_date) OVER session AS last_delivery
FROM hits_new WHERE session_id IS NOT NULL
WINDOW session AS (PARTITION BY session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY target DESC, row_no) = 1
"""

STREAM_NEW_CONVERSIONS = f"""
SELECT session_id, CASE WHEN target = 0 THEN 'promoted' ELSE 'new' END AS kind, hit_date AS stored_date,
       client_id, utm_campaign
FROM (SELECT DISTINCT session_id FROM hits_new WHERE session_id IS NOT NULL AND {sql.TARGET} = 1)
LEFT JOIN stored_hits USING (session_id) LEFT JOIN stored_sessions USING (session_id)
WHERE target IS DISTINCT FROM 1
"""

STREAM_WAITING_SESSIONS = """
WITH statuses AS (
    SELECT *, CASE WHEN session_id IN (SELECT session_id FROM stored_hits) THEN 'stored'
                   WHEN hit_delivery IS NULL THEN 'waiting'
                   WHEN hit_delivery <= session_delivery THEN 'on_time' ELSE 'released' END AS status
    FROM (SELECT session_id, min(delivery_date) AS session_delivery FROM sessions_new GROUP BY 1)
    LEFT JOIN (SELECT session_id, min(delivery_date) AS hit_delivery FROM hits_new GROUP BY 1) USING (session_id)
    WHERE session_id IS NOT NULL)
SELECT *, CASE status WHEN 'released' THEN hit_delivery - session_delivery WHEN 'waiting' THEN NULL ELSE 0 END::INT
       AS days_waited
FROM statuses
"""

STREAM_DAILY_TRAFFIC = f"""
WITH hits AS (
    SELECT session_id, {sql.day("hit_date")} AS dated, {sql.TARGET} AS converts FROM hits_new WHERE dated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY converts DESC, row_no) = 1),
sessions AS (SELECT session_id, max({sql.ORGANIC}) AS organic FROM sessions_new GROUP BY 1)
SELECT dated AS hit_date, count(*) AS active_actions, avg(converts) AS target, avg(organic) AS organic_traff
FROM hits JOIN sessions USING (session_id) GROUP BY 1
"""

STREAM_TOP_CAMPAIGNS = f"""
WITH firsts AS (
    SELECT {sql.day("visit_date")} AS dated, utm_campaign, {sql.ORGANIC} AS organic FROM sessions_new
    WHERE session_id IS NOT NULL AND dated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY row_no) = 1),
cells AS (
    SELECT dated AS visit_date, utm_campaign, count(*) AS sessions, sum(organic)::BIGINT AS organic_sessions,
           sessions / sum(sessions) OVER (PARTITION BY dated) AS day_share
    FROM firsts GROUP BY 1, 2)
SELECT visit_date,
       row_number() OVER (PARTITION BY visit_date ORDER BY sessions DESC, utm_campaign)::INT - 1 AS campaign_rank,
       utm_campaign, sessions, organic_sessions, day_share
FROM cells WHERE utm_campaign <> '' QUALIFY campaign_rank < 6
"""


def _missing_percent(column: str) -> str:
    return sql.round_two_places(
        f"(count(*) - count({sql.nan_to_null(column)})) / nullif(count(*), 0) * 100"
    )


STREAM_QUALITY_MONITOR = sql.union(
    f"""
    SELECT '{feed.name}' AS feed, delivery_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({sql.nan_to_null(name)}) AS null_count, {_missing_percent(name)} AS null_percent,
           (SELECT {_missing_percent(name)} FROM {feed.name}_raw) AS history_percent
    FROM {feed.name}_new GROUP BY delivery_date"""
    for feed in FEEDS
    for name in feed.raw.names
)
