"""DuckDB reference queries for the cleaning plans."""

from string import ascii_lowercase, ascii_uppercase

from clickmill.feeds import CONVERSION_ACTIONS, FEEDS, HITS, SESSIONS, Feed
from clickmill.plans import shared_sql as sql

CLEAN_HITS = f"SELECT * FROM {sql.CLEAN_HITS}"

CLEAN_SESSIONS = f"SELECT * FROM {sql.CLEAN_SESSIONS}"

CLEAN_WITH_HISTORY_STATS = f"""
SELECT * FROM {sql.cleaned(HITS, "hits_new", fitted_on="hits_raw")}
FULL JOIN {sql.cleaned(SESSIONS, "sessions_new", fitted_on="sessions_raw")} USING (session_id)
"""

IMPUTE_HIT_TIME = f"""
SELECT row_no, event_category, coalesce(own, median) AS hit_time, own IS NULL AND median IS NOT NULL AS imputed
FROM (SELECT *, {sql.VALID_HIT_TIME} AS own FROM hits_raw) LEFT JOIN {sql.median_hit_times("hits_raw")} USING (event_category)
"""

FILL_MISSING_OS = f"""
SELECT row_no, session_id, coalesce({sql.VALID_OS}, donor.device_os_y) AS device_os_y,
       CASE WHEN {sql.VALID_OS} IS NOT NULL THEN 'own'
            WHEN donor.device_os_y IS NOT NULL THEN 'peer' ELSE 'none' END AS os_source
FROM sessions_raw LEFT JOIN {sql.os_lookup("sessions_raw")} donor USING (device_category, device_brand)
"""

DEVICE_OS_LOOKUP = f"""
SELECT device_category, device_brand, device_os_y,
       count(DISTINCT {sql.VALID_OS}) AS candidates,
       count(*) AS row_count,
       count(*) FILTER ({sql.VALID_OS} IS NULL) AS missing_rows,
       count(*) FILTER ({sql.VALID_OS} <> device_os_y) AS overwritten_rows
FROM sessions_raw LEFT JOIN {sql.os_lookup("sessions_raw")} USING (device_category, device_brand)
WHERE device_category IS NOT NULL AND device_brand IS NOT NULL
GROUP BY 1, 2, 3
"""


def _build_rejects_query(feed: Feed) -> str:
    raw_table = f"{feed.name}_raw"
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in feed.clean.names
    )
    return f"""
        SELECT '{feed.name}' AS feed, row_no, session_id,
               CASE WHEN NOT ({sql.is_complete(feed)}) THEN 'incomplete'
                    WHEN row_no NOT IN (SELECT row_no FROM {sql.kept(feed, raw_table)}) THEN 'superseded'
                    WHEN session_id NOT IN (SELECT session_id FROM {sql.CLEAN_HITS}) THEN 'orphan' END AS reason,
               nullif(concat_ws(',', {null_checks}), '') AS missing_columns
        FROM {sql.prepared(feed, raw_table)}"""


CLEANING_REJECTS = f"SELECT * FROM ({sql.union(map(_build_rejects_query, FEEDS))}) WHERE reason IS NOT NULL"

LOST_CONVERSIONS = f"""
SELECT * FROM (
    SELECT session_id, converting_hits,
           CASE WHEN session_id NOT IN (SELECT session_id FROM {sql.CLEAN_HITS} WHERE target = 1) THEN 'hit_dropped'
                WHEN NOT EXISTS (SELECT 1 FROM sessions_raw s WHERE s.session_id = c.session_id) THEN 'no_session'
                WHEN session_id NOT IN (SELECT session_id FROM {sql.CLEAN_SESSIONS}) THEN 'session_dropped'
           END AS reason
    FROM (SELECT session_id, count(*) AS converting_hits FROM hits_raw
          WHERE session_id IS NOT NULL AND {sql.TARGET} = 1 GROUP BY 1) c)
WHERE reason IS NOT NULL
"""

CONVERSION_ACTION_AUDIT = f"""
WITH flagged AS (SELECT session_id, event_action, {sql.TARGET} AS target FROM hits_raw WHERE event_action IS NOT NULL),
converting AS (SELECT session_id, count(DISTINCT event_action) AS actions FROM flagged WHERE target = 1 GROUP BY 1)
SELECT event_action,
       CASE WHEN event_action IN {CONVERSION_ACTIONS} THEN 'exact'
            WHEN target = 1 THEN 'contains'
            WHEN regexp_matches(translate(event_action, '{ascii_uppercase}', '{ascii_lowercase}'),
                                '{sql.KEYWORD_PATTERN}') THEN 'case_only'
            ELSE 'none' END AS match_kind,
       target, count(*) AS hits, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (target = 1 AND actions = 1) AS sole_sessions
FROM flagged LEFT JOIN converting USING (session_id)
GROUP BY event_action, target
"""
