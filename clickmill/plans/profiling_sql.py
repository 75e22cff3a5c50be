"""DuckDB queries for the exact profiling plans."""

from pyspark.sql.types import StructType

from clickmill.feeds import FEEDS
from clickmill.plans import shared_sql as sql


def _build_profile_query(table: str, schema: StructType) -> str:
    column_profiles = sql.union(
        f"""
        SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, count(*) - count(v) AS null_count,
               {sql.round_two_places("null_count / nullif(row_count, 0) * 100")} AS null_percent,
               count(DISTINCT v) + (null_count > 0)::INT AS distinct_count
        FROM (SELECT {sql.nan_to_null(field.name)} AS v FROM profiled)"""
        for position, field in enumerate(schema, 1)
    )
    return f"(WITH profiled AS MATERIALIZED (SELECT * FROM {table}) {column_profiles})"


DATA_PROFILE = sql.union(
    f"SELECT '{feed.name}' AS feed, '{stage}' AS stage, * FROM {_build_profile_query(table, schema)}"
    for feed in FEEDS
    for stage, table, schema in (
        ("raw", f"{feed.name}_raw", feed.raw),
        ("clean", sql.cleaned(feed, f"{feed.name}_raw"), feed.clean),
    )
)

KEY_DISCOVERY = sql.union(
    f"""
    SELECT '{table}' AS table_name, max(p.row_count) AS row_count,
           first(column_name ORDER BY position) FILTER (distinct_count = p.row_count) AS key_column,
           first(column_name ORDER BY distinct_count DESC, position) AS closest_column,
           max(p.row_count) - max(distinct_count) AS surplus_rows
    FROM {_build_profile_query(table, schema)} p"""
    for feed in FEEDS
    for table, schema in (
        (f"{feed.name}_raw", feed.raw),
        (f"stored_{feed.name}", feed.clean),
    )
)

KEY_VIOLATIONS = """
WITH ids AS (
    SELECT 'hits' AS feed, session_id, count(*) AS row_count FROM hits_raw GROUP BY 2
    UNION ALL SELECT 'sessions', session_id, count(*) FROM sessions_raw GROUP BY 2)
SELECT feed, 'null_key' AS violation, session_id, row_count FROM ids WHERE session_id IS NULL
UNION ALL
SELECT feed, 'duplicate_key', session_id, row_count FROM ids WHERE session_id IS NOT NULL AND row_count > 1
UNION ALL
SELECT feed, 'orphan', session_id, row_count FROM ids ANTI JOIN hits_raw USING (session_id)
WHERE feed = 'sessions' AND session_id IS NOT NULL
"""

_UNPIVOTED_VALUES = sql.union(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value FROM {table}"
    for name, table in (
        ("event_category", "hits_raw"),
        ("hit_date", sql.VISITS),
        ("utm_campaign", sql.VISITS),
        ("organic_traff", sql.VISITS),
    )
)

VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS value_rank
FROM ({_UNPIVOTED_VALUES}) WHERE value IS NOT NULL GROUP BY 1, 2
"""
