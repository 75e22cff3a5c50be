"""DuckDB reference queries for the journey plans that do not require linear algebra."""

from clickmill.plans import shared_sql as sql
from clickmill.reports.journeys import FUNNEL_ACTIONS

SESSION_JOURNEYS = f"""
WITH steps AS (
    SELECT session_id, {sql.TARGET} AS converts, {sql.VALID_HIT_TIME} AS known_time,
           CASE WHEN hit_page_path IS NOT NULL THEN split_part(hit_page_path, '?', 1) END AS page,
           row_number() OVER (PARTITION BY session_id ORDER BY hit_number NULLS LAST, row_no) AS step
    FROM hits_raw WHERE session_id IS NOT NULL)
SELECT session_id, count(*) AS hits, count(DISTINCT page) AS pages,
       arg_min(page, step) FILTER (page IS NOT NULL) AS entry_page,
       arg_max(page, step) FILTER (page IS NOT NULL) AS exit_page,
       max(known_time) AS max_hit_time, max(converts) AS target,
       min(step - 1) FILTER (converts = 1) AS hits_before_conversion
FROM steps GROUP BY 1
"""

RUNAWAY_SESSIONS = f"""
SELECT session_id, min({sql.day("hit_date")}) AS first_date, max({sql.day("hit_date")}) AS last_date,
       count(*) AS hits, sum({sql.TARGET})::BIGINT AS converting_hits,
       count(*) / (SELECT count(*) FROM hits_raw) AS hit_share
FROM hits_raw WHERE session_id IS NOT NULL GROUP BY 1 HAVING last_date - first_date + 1 > 2
"""

ACTION_CONVERSION_LIFT = f"""
WITH unconverted AS (
    SELECT session_id, event_action, max({sql.TARGET}) OVER (PARTITION BY session_id) AS converts_later
    FROM hits_raw WHERE session_id IS NOT NULL AND event_action IS NOT NULL
    QUALIFY max({sql.TARGET}) OVER (PARTITION BY session_id ORDER BY hit_number NULLS LAST, row_no) = 0),
overall AS (SELECT avg(converts_later) AS rate FROM (SELECT DISTINCT session_id, converts_later FROM unconverted))
SELECT event_action, count(*) AS sessions, sum(converts_later)::BIGINT AS conversions,
       avg(converts_later) AS conversion_rate, avg(converts_later) / (SELECT nullif(rate, 0) FROM overall) AS lift
FROM (SELECT DISTINCT * FROM unconverted) GROUP BY 1
"""

LANDING_PAGE_CONVERSION = f"""
SELECT entry_page AS landing_page, organic_traff, count(*) AS sessions, sum(target)::BIGINT AS conversions,
       avg(target) AS conversion_rate
FROM ({SESSION_JOURNEYS})
LEFT JOIN (SELECT session_id, arg_min({sql.ORGANIC}, row_no) AS organic_traff FROM sessions_raw GROUP BY 1)
USING (session_id)
WHERE entry_page IS NOT NULL GROUP BY 1, 2
"""

_SESSION_ORDER_BY = "ORDER BY visit_date, visit_time, session_id"

TOUCH_ATTRIBUTION = f"""
WITH numbered AS (
    SELECT *, sum(target) OVER (PARTITION BY client_id {_SESSION_ORDER_BY}) - target AS journey FROM {sql.VISITS}),
converted AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, journey {_SESSION_ORDER_BY}) AS step,
           count(*) OVER (PARTITION BY client_id, journey) AS steps
    FROM numbered QUALIFY max(target) OVER (PARTITION BY client_id, journey) = 1)
SELECT utm_campaign, count(*) FILTER (step = 1) AS first_touch, count(*) FILTER (step = steps) AS last_touch,
       sum(1 / steps) AS linear_credit
FROM converted GROUP BY 1
"""

TIME_TO_CONVERSION = f"""
WITH visitors AS (
    SELECT utm_medium, target,
           CASE WHEN target = 0
                THEN min(visit_date) FILTER (target = 1) OVER (PARTITION BY client_id) - visit_date END AS days
    FROM {sql.VISITS} QUALIFY row_number() OVER (PARTITION BY client_id {_SESSION_ORDER_BY}) = 1)
SELECT utm_medium AS first_medium, count(*) AS visitors, sum(target)::BIGINT AS converted_at_once,
       count(days) AS converted_later, avg(days) AS mean_days, median(days) AS median_days
FROM visitors GROUP BY 1
"""

CLIENT_COHORTS = f"""
WITH clients AS (
    SELECT client_id, date_trunc('month', visit_date)::DATE AS cohort_month, organic_traff AS first_organic
    FROM {sql.VISITS} QUALIFY row_number() OVER (PARTITION BY client_id {_SESSION_ORDER_BY}) = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month, first_organic) AS cohort_clients FROM clients)
SELECT cohort_month, first_organic, date_diff('month', cohort_month, visit_date)::INT AS months_since,
       cohort_clients, count(DISTINCT client_id) AS active_clients,
       count(DISTINCT client_id) FILTER (target = 1) AS converted_clients,
       active_clients / cohort_clients AS retention
FROM {sql.VISITS} JOIN sized USING (client_id) GROUP BY 1, 2, 3, 4
"""

_FUNNEL_STEP_CONDITIONS = {
    step: f"regexp_matches(event_action, '{'|'.join(actions)}')"
    for step, actions in FUNNEL_ACTIONS.items()
}

CONVERSION_FUNNEL = f"""
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY hit_number NULLS LAST, row_no) AS step
    FROM hits_raw WHERE session_id IS NOT NULL),
opened AS (SELECT *, min(step) FILTER ({_FUNNEL_STEP_CONDITIONS["opening"]}) OVER (PARTITION BY session_id) AS opened_at FROM steps),
submitted AS (
    SELECT *, min(step) FILTER ({_FUNNEL_STEP_CONDITIONS["submission"]} AND step > opened_at) OVER (PARTITION BY session_id) AS sent_at
    FROM opened),
visits AS (
    SELECT session_id, opened_at, sent_at, max({sql.TARGET}) AS target,
           min(step) FILTER ({_FUNNEL_STEP_CONDITIONS["success"]} AND step > sent_at) AS done_at
    FROM submitted GROUP BY ALL),
origins AS (SELECT * FROM sessions_raw QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY row_no) = 1)
SELECT utm_campaign, count(*) AS sessions, sum(target)::BIGINT AS conversions, count(opened_at) AS opened,
       count(sent_at) AS submitted, count(done_at) AS succeeded,
       count(done_at) / nullif(count(opened_at), 0) AS completion_rate
FROM visits LEFT JOIN origins USING (session_id) GROUP BY 1
"""
