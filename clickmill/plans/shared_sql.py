"""Shared SQL fragments for the DuckDB queries, written for clarity rather than scalability."""

from clickmill.feeds import CONVERSION_ACTIONS, HITS, ORGANIC_MEDIA, SESSIONS, Feed

KEYWORD_PATTERN = "|".join(CONVERSION_ACTIONS)
TARGET = f"coalesce(regexp_matches(event_action, '{KEYWORD_PATTERN}'), false)::INT"
ORGANIC = f"coalesce(utm_medium IN {ORGANIC_MEDIA}, false)::INT"
VALID_HIT_TIME = "CASE WHEN NOT isnan(hit_time) THEN hit_time END"
VALID_OS = "nullif(device_os, '(not set)')"

VISITS = "(SELECT * FROM stored_hits JOIN stored_sessions USING (session_id))"


def union(queries) -> str:
    """Combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def day(expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd string as a date, or returns null if it is invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def round_two_places(expr: str) -> str:
    """Build an expression that rounds to two decimal places, using half-even rounding."""
    return f"round_even(({expr}) * 100, 0) / 100"


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null in a raw column."""
    return VALID_HIT_TIME if column == "hit_time" else column


def is_complete(feed: Feed) -> str:
    """Build a predicate that checks a prepared row has no nulls in the clean schema's columns."""
    return " AND ".join(f"{name} IS NOT NULL" for name in feed.clean.names)


def median_hit_times(hits: str) -> str:
    """Build a subquery for the median hit time per event category."""
    return f"(SELECT event_category, median({VALID_HIT_TIME}) AS median FROM {hits} GROUP BY 1)"


def os_lookup(sessions: str) -> str:
    """Build a subquery for the first valid operating system per device category and brand."""
    return f"""(
        SELECT device_category, device_brand, arg_min(device_os, row_no) AS device_os_y
        FROM {sessions} WHERE device_os <> '(not set)' GROUP BY 1, 2)"""


def prepared(feed: Feed, table: str, fitted_on: str | None = None) -> str:
    """Build a subquery that parses dates, imputes missing values and derives flags, without dropping rows."""
    if feed is HITS:
        return f"""(
            SELECT * REPLACE ({day("hit_date")} AS hit_date, coalesce({VALID_HIT_TIME}, median) AS hit_time),
                   {TARGET} AS target
            FROM {table} LEFT JOIN {median_hit_times(fitted_on or table)} USING (event_category))"""
    return f"""(
        SELECT * REPLACE ({day("visit_date")} AS visit_date), {ORGANIC} AS organic_traff
        FROM {table} LEFT JOIN {os_lookup(fitted_on or table)} USING (device_category, device_brand))"""


def kept(feed: Feed, table: str, fitted_on: str | None = None) -> str:
    """Build a subquery that drops incomplete prepared rows and deduplicates by session ID."""
    order_by = "target DESC, row_no" if feed is HITS else "row_no"
    return f"""(
        SELECT * FROM {prepared(feed, table, fitted_on)} WHERE {is_complete(feed)}
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {order_by}) = 1)"""


def cleaned(feed: Feed, table: str, fitted_on: str | None = None) -> str:
    """Build a subquery for the cleaned table. Imputed values come from `fitted_on`, which defaults to `table`."""
    return f"(SELECT {', '.join(feed.clean.names)} FROM {kept(feed, table, fitted_on)})"


def sessions_with_hits(sessions: str, hits: str) -> str:
    """Build a subquery for the sessions with at least one hit."""
    return f"(SELECT * FROM {sessions} WHERE session_id IN (SELECT session_id FROM {hits}))"


def merged(feed: Feed, stored: str, incoming: str) -> str:
    """Build a subquery that merges by session ID, keeping the row with the higher flag, or the stored row on a tie."""
    return f"""(
        SELECT * EXCLUDE (is_new)
        FROM (SELECT *, 0 AS is_new FROM {stored} UNION ALL SELECT *, 1 FROM {incoming})
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {feed.flag} DESC, is_new) = 1)"""


CLEAN_HITS = cleaned(HITS, "hits_raw")
CLEAN_SESSIONS = cleaned(SESSIONS, "sessions_raw")
NEW_HITS = cleaned(HITS, "hits_new")
NEW_SESSIONS = cleaned(SESSIONS, "sessions_new")
