"""DuckDB queries for the exact reporting plans."""

from clickmill.plans import shared_sql as sql
from clickmill.reports.segments import ATTRIBUTES, SEGMENT_DIMENSIONS, NUMERIC_COLUMNS
from clickmill.reports.traffic import SERIES_COLUMNS


def _build_ranking_ctes(visits: str = sql.VISITS) -> str:
    """Build the shared CTEs: `visits`, `days` (daily totals), `top_six` (daily top campaigns) and `winners`."""
    return f"""
        WITH visits AS (SELECT * FROM {visits}),
        days AS (
            SELECT hit_date AS date, count(*) AS all_sessions, sum(target)::BIGINT AS all_target,
                   sum(organic_traff)::BIGINT AS all_organic_traff
            FROM visits GROUP BY 1),
        top_six AS (
            SELECT hit_date AS date, utm_campaign AS add_compain, count(*) AS sessions,
                   sum(target)::BIGINT AS value_target, sum(organic_traff)::BIGINT AS organic_traff_add,
                   sum(target * organic_traff)::BIGINT AS organic_traff_on_target_one,
                   row_number() OVER (PARTITION BY hit_date ORDER BY count(*) DESC, utm_campaign)::INT - 1
                       AS campaign_rank
            FROM visits WHERE utm_campaign <> '' GROUP BY 1, 2 QUALIFY campaign_rank < 6),
        winners AS (
            SELECT *, sum(value_target) OVER (PARTITION BY date)::BIGINT AS top_six_target FROM top_six
            QUALIFY row_number() OVER (PARTITION BY date ORDER BY value_target DESC, campaign_rank) = 1)"""


_DAILY_CONVERSION_SHARE = sql.round_two_places("value_target / nullif(all_target, 0)")
_SESSIONS_PER_CONVERSION = sql.round_two_places("sessions / nullif(value_target, 0)")

_DAILY_REPORT = f"""
SELECT date, add_compain, value_target, coalesce({_DAILY_CONVERSION_SHARE}, 0) AS coff_target,
       coalesce({_SESSIONS_PER_CONVERSION}, 0) AS add_on_target, organic_traff_add, organic_traff_on_target_one
FROM top_six JOIN days USING (date)
"""

CAMPAIGN_DAILY_REPORT = _build_ranking_ctes() + _DAILY_REPORT

RAW_TO_CAMPAIGN_REPORT = (
    _build_ranking_ctes(
        f"{sql.CLEAN_HITS} JOIN {sql.CLEAN_SESSIONS} USING (session_id)"
    )
    + _DAILY_REPORT
)

DAY_DRILLDOWN = f"""{_build_ranking_ctes()}
SELECT date, campaign_rank, add_compain, coalesce(days.all_sessions, 0) AS all_sessions,
       coalesce(days.all_target, 0) AS all_target, coalesce(days.all_organic_traff, 0) AS all_organic_traff,
       sessions, value_target, {_DAILY_CONVERSION_SHARE} AS coff_target, {_SESSIONS_PER_CONVERSION} AS add_on_target,
       organic_traff_add, organic_traff_on_target_one
FROM (VALUES (DATE '2021-12-21'), (DATE '2021-05-24')) chosen(date)
LEFT JOIN days USING (date) LEFT JOIN top_six USING (date)
"""

BEST_CAMPAIGN_SERIES = f"""{_build_ranking_ctes()}
SELECT date, add_compain, value_target, coalesce({_SESSIONS_PER_CONVERSION}, 0) AS add_on_target,
       top_six_target, value_target > 210 AS is_peak
FROM winners
"""

EXPORT_AND_ANALYSE = f"""{_build_ranking_ctes()}
SELECT date, all_sessions AS active_actions, all_target / all_sessions AS target,
       all_organic_traff / all_sessions AS organic_traff, add_compain, value_target, top_six_target
FROM days LEFT JOIN winners USING (date)
"""

CAMPAIGN_EFFICIENCY_TREND = f"""{_build_ranking_ctes()}
SELECT date_trunc('month', date)::DATE AS month, count(*) AS days, sum(sessions)::BIGINT AS winner_sessions,
       sum(value_target)::BIGINT AS winner_conversions, sum(all_target)::BIGINT AS all_conversions,
       winner_sessions / nullif(winner_conversions, 0) AS sessions_per_conversion,
       count(*) FILTER (value_target > all_target / 2) AS dominated_days
FROM winners JOIN days USING (date) GROUP BY 1
"""

CAMPAIGN_SCORECARD = f"""{_build_ranking_ctes()}
SELECT utm_campaign, min(hit_date) AS first_date, max(hit_date) AS last_date,
       count(DISTINCT hit_date) AS active_days, count(*) AS sessions, count(DISTINCT client_id) AS clients,
       sum(target)::BIGINT AS conversions, count(*) / nullif(conversions, 0) AS sessions_per_conversion,
       (SELECT count(*) FROM top_six WHERE add_compain = utm_campaign) AS days_in_top_six,
       (SELECT count(*) FROM winners WHERE add_compain = utm_campaign) AS days_won
FROM visits WHERE utm_campaign <> '' GROUP BY 1
"""

TRAFFIC_OUTLIER_DAYS = f"""{_build_ranking_ctes()},
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days),
filled AS (
    SELECT date, coalesce(all_sessions, 0) AS n,
           median(n) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING) AS baseline
    FROM calendar LEFT JOIN days USING (date))
SELECT date AS hit_date, n AS sessions, baseline,
       CASE WHEN n > 2 * baseline THEN 'spike' WHEN n < baseline / 2 THEN 'dip' ELSE 'normal' END AS status,
       add_compain AS top_campaign, leader.sessions / n AS top_share
FROM filled LEFT JOIN (SELECT * FROM top_six WHERE campaign_rank = 0) leader USING (date)
"""

SESSION_FACTS = f"SELECT * FROM {sql.VISITS}"

HOURLY_CONVERSION = f"""
SELECT isodow(visit_date)::INT AS weekday,
       CASE WHEN regexp_full_match(visit_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
            THEN try_cast(left(visit_time, 2) AS INT) END AS hour,
       organic_traff, count(*) AS sessions, sum(target)::BIGINT AS conversions, avg(target) AS conversion_rate
FROM {sql.VISITS} GROUP BY 1, 2, 3
"""

DAILY_TRAFFIC = f"""
SELECT hit_date, count(*) AS active_actions, avg(target) AS target, avg(organic_traff) AS organic_traff
FROM {sql.VISITS} GROUP BY 1
"""

_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

TRAFFIC_TRENDS = sql.union(
    f"""
    SELECT '{name}' AS series, count(*) AS days, avg(y) AS mean_value,
           CASE WHEN days > 1 THEN regr_slope(y, hit_date - DATE '2021-01-01') END AS slope_per_day,
           {_CORRELATION} AS corr_with_volume
    FROM (SELECT hit_date, active_actions AS x, {name} AS y FROM ({DAILY_TRAFFIC}))"""
    for name in SERIES_COLUMNS
)

ORGANIC_VS_PAID = f"""
WITH months AS (
    SELECT date_trunc('month', hit_date)::DATE AS month,
           count(*) FILTER (organic_traff = 1) AS organic_sessions,
           count(*) FILTER (organic_traff = 1 AND target = 1) AS organic_conversions,
           count(*) FILTER (organic_traff = 0) AS paid_sessions,
           count(*) FILTER (organic_traff = 0 AND target = 1) AS paid_conversions,
           avg(target) FILTER (organic_traff = 1) - avg(target) FILTER (organic_traff = 0) AS rate_gap,
           avg(target) AS p
    FROM {sql.VISITS} GROUP BY 1)
SELECT * EXCLUDE (p),
       CASE WHEN rate_gap IS NOT NULL AND p NOT IN (0, 1)
            THEN rate_gap / sqrt(p * (1 - p) * (1 / organic_sessions + 1 / paid_sessions)) END AS z_score
FROM months
"""

_PAIRWISE_CORRELATIONS = sql.union(
    f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, {_CORRELATION} AS corr
    FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM numbers) WHERE isfinite(x) AND isfinite(y)"""
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

CORRELATION_MATRIX = f"""
WITH numbers AS MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(client_id, '[0-9]+([.][0-9]+)?') THEN try_cast(client_id AS DOUBLE) END
        AS client_id)
    FROM {sql.VISITS})
{_PAIRWISE_CORRELATIONS}
"""

SEGMENT_CONVERSION = sql.union(f"""
    SELECT '{name}' AS dimension, {name} AS value, count(*) AS sessions, sum(target)::BIGINT AS conversions,
           sum(organic_traff)::BIGINT AS organic_sessions, count(DISTINCT client_id) AS clients,
           avg(target) AS conversion_rate, avg(target) / (SELECT nullif(avg(target), 0) FROM {sql.VISITS}) AS lift
    FROM {sql.VISITS} GROUP BY 2""" for name in SEGMENT_DIMENSIONS)

CONVERSION_DRIVERS = sql.union(f"""
    SELECT '{name}' AS column_name, count(*) AS levels,
           CASE WHEN levels > 1 THEN sum(
               pow(k - n * p, 2) / nullif(n * p, 0) + pow(n - k - n * (1 - p), 2) / nullif(n * (1 - p), 0)
           ) END AS chi_square,
           sqrt(chi_square / sum(n)) AS cramers_v
    FROM (SELECT count(*) AS n, sum(target) AS k, sum(k) OVER () / sum(n) OVER () AS p
          FROM {sql.VISITS} GROUP BY {name})""" for name in ATTRIBUTES)
