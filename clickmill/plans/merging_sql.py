"""DuckDB reference queries for the merging plans."""

from clickmill.feeds import HITS, SESSIONS, Feed
from clickmill.plans import shared_sql as sql

FLAG_SNAPSHOT = """
SELECT 'hits' AS feed, session_id, target AS flag FROM stored_hits
UNION ALL SELECT 'sessions', session_id, organic_traff FROM stored_sessions
"""

CARRY_CONVERSION_FLAG = f"""
SELECT n.* REPLACE (greatest(n.target, s.target) AS target)
FROM {sql.NEW_HITS} n LEFT JOIN stored_hits s ON n.session_id = s.session_id
"""

CARRY_ORGANIC_FLAG = f"""
SELECT n.* REPLACE (greatest(n.organic_traff, s.organic_traff) AS organic_traff)
FROM {sql.NEW_SESSIONS} n LEFT JOIN stored_sessions s ON n.session_id = s.session_id
"""


def _merge_increments(hits: str, sessions: str) -> tuple[str, str]:
    merged_hits = sql.merged(HITS, hits, sql.NEW_HITS)
    return merged_hits, sql.merged(
        SESSIONS, sessions, sql.sessions_with_hits(sql.NEW_SESSIONS, merged_hits)
    )


_HITS_AFTER, _SESSIONS_AFTER = _merge_increments("stored_hits", "stored_sessions")

UPSERT_HITS = f"SELECT * FROM {_HITS_AFTER}"

UPSERT_SESSIONS = f"SELECT * FROM {_SESSIONS_AFTER}"


def _build_change_log_query(feed: Feed, incoming: str) -> str:
    return f"""
        SELECT '{feed.name}' AS feed, n.session_id,
               CASE WHEN n.session_id NOT IN (SELECT session_id FROM {_HITS_AFTER}) THEN 'orphan'
                    WHEN s.session_id IS NULL THEN 'inserted'
                    WHEN s.{feed.flag} = 0 AND n.{feed.flag} = 1 THEN 'promoted' ELSE 'ignored' END AS outcome,
               s.{feed.flag} AS old_flag, n.{feed.flag} AS new_flag,
               s.{feed.date} AS old_date, n.{feed.date} AS new_date
        FROM {incoming} n LEFT JOIN stored_{feed.name} s ON n.session_id = s.session_id"""


UPSERT_CHANGE_LOG = sql.union(
    [
        _build_change_log_query(HITS, sql.NEW_HITS),
        _build_change_log_query(SESSIONS, sql.NEW_SESSIONS),
    ]
)

DAILY_TRAFFIC_REFRESH = f"""
WITH states AS (
    SELECT hit_date, target, organic_traff, false AS is_after FROM {sql.VISITS}
    UNION ALL
    SELECT hit_date, target, organic_traff, true FROM {_HITS_AFTER} JOIN {_SESSIONS_AFTER} USING (session_id))
SELECT hit_date,
       count(*) FILTER (NOT is_after) AS sessions_before,
       count(*) FILTER (is_after) AS sessions_after,
       count(*) FILTER (NOT is_after AND target = 1) AS conversions_before,
       count(*) FILTER (is_after AND target = 1) AS conversions_after,
       count(*) FILTER (NOT is_after AND organic_traff = 1) AS organic_before,
       count(*) FILTER (is_after AND organic_traff = 1) AS organic_after
FROM states GROUP BY 1
HAVING sessions_before <> sessions_after OR conversions_before <> conversions_after OR organic_before <> organic_after
"""


def _build_rebuild_query(feed: Feed) -> str:
    all_raw_rows = f"""(
        SELECT * REPLACE (row_number() OVER (ORDER BY delivery_date IS NOT NULL, row_no) AS row_no)
        FROM (SELECT * FROM {feed.name}_raw UNION ALL BY NAME SELECT * FROM {feed.name}_new))"""
    return sql.cleaned(feed, all_raw_rows)


def _build_diff_query(feed: Feed, incremental: str, rebuilt: str) -> str:
    change_checks = ", ".join(
        f"CASE WHEN a.{name} <> b.{name} THEN '{name}' END" for name in feed.clean.names
    )
    return f"""
        SELECT '{feed.name}' AS feed, coalesce(a.session_id, b.session_id) AS session_id,
               CASE WHEN b.session_id IS NULL THEN 'only_incremental'
                    WHEN a.session_id IS NULL THEN 'only_rebuilt' ELSE 'changed' END AS difference,
               nullif(concat_ws(',', {change_checks}), '') AS changed_columns
        FROM {incremental} a FULL JOIN {rebuilt} b ON a.session_id = b.session_id
        WHERE difference <> 'changed' OR changed_columns IS NOT NULL"""


_GROWN_HITS, _GROWN_SESSIONS = _merge_increments(
    sql.CLEAN_HITS, sql.sessions_with_hits(sql.CLEAN_SESSIONS, sql.CLEAN_HITS)
)

INCREMENTAL_DRIFT = sql.union(
    [
        _build_diff_query(HITS, _GROWN_HITS, _build_rebuild_query(HITS)),
        _build_diff_query(
            SESSIONS,
            _GROWN_SESSIONS,
            sql.sessions_with_hits(
                _build_rebuild_query(SESSIONS), _build_rebuild_query(HITS)
            ),
        ),
    ]
)
