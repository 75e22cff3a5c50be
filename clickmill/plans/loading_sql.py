"""DuckDB reference queries for the loading plans that do not read files."""

from clickmill.plans import shared_sql as sql

HISTORY_LOAD = (
    f"SELECT * FROM {sql.CLEAN_HITS} LEFT JOIN {sql.CLEAN_SESSIONS} USING (session_id)"
)

EXPORT_TABLES_CSV = (
    "SELECT * FROM stored_hits FULL JOIN stored_sessions USING (session_id)"
)

DATABASE_LOAD = """
SELECT session_id, hit_date, target, utm_campaign, organic_traff
FROM stored_hits LEFT JOIN stored_sessions USING (session_id)
"""
