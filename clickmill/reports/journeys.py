"""In-session journey reports, built from raw hits because cleaning deduplicates them by session.

A monitoring bot can generate a large share of all hits under one session id. To handle this skew, sessions
are aggregated or processed in slices, never gathered into a single window partition or list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import SESSION_KEY, ROW_NO
from clickmill.functions.flags import (
    contains_any,
    conversion_flag,
    organic_flag,
    strip_query_string,
)
from clickmill.functions.parsing import nan_to_null, parse_day
from clickmill.operators.joins import lookup_join
from clickmill.operators.markov import MarkovChain
from clickmill.operators.ordered import add_window_columns
from clickmill.runtime import materialize

# A visit can cross midnight once; a longer-lived session id indicates a bot.
MAX_VISIT_DAYS = 2

# Conversion actions by funnel stage: opening a request, submitting it and receiving confirmation.
FUNNEL_ACTIONS = {
    "opening": (
        "sub_open_dialog_click",
        "sub_car_claim_click",
        "sub_call_number_click",
    ),
    "submission": (
        "sub_car_claim_submit_click",
        "sub_car_request_submit_click",
        "sub_callback_submit_click",
        "sub_custom_question_submit_click",
    ),
    "success": ("sub_submit_success",),
}

_NULL_HIT_NUMBER_SENTINEL = 2**31
_ORDER = ("number", ROW_NO)


def _prepare_journey_steps(hits: DataFrame, *columns: str) -> DataFrame:
    """Select hits that have a session id, with `page`, `target` and a sort key that puts null hit numbers last."""
    return hits.where(F.isnotnull(SESSION_KEY)).select(
        SESSION_KEY,
        F.coalesce("hit_number", F.lit(_NULL_HIT_NUMBER_SENTINEL)).alias("number"),
        ROW_NO,
        strip_query_string().alias("page"),
        conversion_flag().alias("target"),
        *columns,
    )


def _with_pre_conversion_flag(steps: DataFrame) -> DataFrame:
    """Add `leads_up`: whether the hit comes before its session's first conversion, null if there is none."""
    sort_key = F.struct(*_ORDER)
    first_conversions = (
        steps.where(F.col("target") == 1)
        .groupBy(SESSION_KEY)
        .agg(F.min(sort_key).alias("converted_at"))
    )
    joined = lookup_join(steps, materialize(first_conversions), [SESSION_KEY])
    return joined.withColumn("leads_up", sort_key < F.col("converted_at"))


def _page_sort_key() -> Column:
    return F.when(F.isnotnull("page"), F.struct(*_ORDER))


def summarise_sessions(hits: DataFrame) -> DataFrame:
    """Return each session's depth, entry and exit pages, and number of hits before its first conversion."""
    return (
        _with_pre_conversion_flag(_prepare_journey_steps(hits, "hit_time"))
        .groupBy(SESSION_KEY)
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("page").alias("pages"),
            F.min_by("page", _page_sort_key()).alias("entry_page"),
            F.max_by("page", _page_sort_key()).alias("exit_page"),
            F.max(nan_to_null(F.col("hit_time"))).alias("max_hit_time"),
            F.max("target").alias("target"),
            F.sum(F.col("leads_up").cast("int")).alias("hits_before_conversion"),
        )
    )


def conversion_after_action(hits: DataFrame) -> DataFrame:
    """Count the sessions that perform each event action while unconverted, and how many convert later.

    `lift` is that conversion rate relative to the rate of all sessions that perform any action while unconverted.
    """
    steps = _with_pre_conversion_flag(
        _prepare_journey_steps(
            hits.where(F.isnotnull("event_action")), "event_action"
        ).drop("page")
    )
    # Also count every session under a null action to get the overall rate in the same pass.
    counts = materialize(
        steps.where(F.col("leads_up").isNull() | F.col("leads_up"))
        .select(
            SESSION_KEY,
            F.explode(F.array("event_action", F.lit(None))).alias("event_action"),
            "leads_up",
        )
        .distinct()
        .groupBy("event_action")
        .agg(F.count("*").alias("sessions"), F.count("leads_up").alias("conversions"))
        .withColumn("conversion_rate", F.col("conversions") / F.col("sessions"))
    )
    overall_rate = (
        counts.where(F.isnull("event_action")).select("conversion_rate").scalar()
    )
    return counts.where(F.isnotnull("event_action")).withColumn(
        "lift", F.try_divide("conversion_rate", overall_rate)
    )


def long_lived_sessions(hits: DataFrame, max_days: int = MAX_VISIT_DAYS) -> DataFrame:
    """Return sessions whose hits span more than `max_days` calendar days, with their share of all hits."""
    day = parse_day(F.col("hit_date"))
    return (
        hits.where(F.isnotnull(SESSION_KEY))
        .groupBy(SESSION_KEY)
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").alias("hits"),
            F.sum(conversion_flag()).alias("converting_hits"),
        )
        .where(F.datediff("last_date", "first_date") >= max_days)
        .withColumn("hit_share", F.col("hits") / hits.agg(F.count("*")).scalar())
    )


def conversion_by_landing_page(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the conversion rate per landing page for organic, paid and unknown (null) traffic."""
    landing_pages = (
        _prepare_journey_steps(hits)
        .groupBy(SESSION_KEY)
        .agg(
            F.min_by("page", _page_sort_key()).alias("landing_page"),
            F.max("target").alias("target"),
        )
        .where(F.isnotnull("landing_page"))
    )
    traffic_types = sessions.groupBy(SESSION_KEY).agg(
        F.min_by(organic_flag(), ROW_NO).alias("organic_traff")
    )
    return (
        landing_pages.join(traffic_types, SESSION_KEY, "left")
        .groupBy("landing_page", "organic_traff")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("target").alias("conversions"),
            F.avg("target").alias("conversion_rate"),
        )
    )


def funnel_by_campaign(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count each campaign's sessions, conversions, and sessions that reach each funnel stage in order."""
    stage_positions = {
        stage: F.when(contains_any(F.col("event_action"), actions), F.struct(*_ORDER))
        for stage, actions in FUNNEL_ACTIONS.items()
    }
    steps = materialize(
        _prepare_journey_steps(hits, "event_action")
        .where("target = 1")
        .withColumns(stage_positions)
        .select(SESSION_KEY, *stage_positions)
    )
    # A submission counts if it follows the first opening, and is successful if it also precedes the last success.
    funnel_bounds = materialize(
        steps.groupBy(SESSION_KEY).agg(
            F.min("opening").alias("first"), F.max("success").alias("last")
        )
    )
    stage_flags = (
        lookup_join(steps, funnel_bounds, [SESSION_KEY])
        .groupBy(SESSION_KEY)
        .agg(
            F.expr("bool_or(opening IS NOT NULL) AS opened"),
            F.expr("bool_or(submission > first) AS submitted"),
            F.expr("bool_or(submission > first AND submission < last) AS succeeded"),
        )
    )
    campaigns = sessions.groupBy(SESSION_KEY).agg(
        F.min_by("utm_campaign", ROW_NO).alias("utm_campaign")
    )
    visits = (
        _prepare_journey_steps(hits)
        .select(SESSION_KEY)
        .distinct()
        .join(stage_flags, SESSION_KEY, "left")
        .join(campaigns, SESSION_KEY, "left")
    )
    stage_counts = [
        F.count_if(F.col(name)).alias(name)
        for name in ("opened", "submitted", "succeeded")
    ]
    return (
        visits.groupBy("utm_campaign")
        .agg(
            F.count("*").alias("sessions"),
            F.count("opened").alias("conversions"),
            *stage_counts,
        )
        .withColumn("completion_rate", F.try_divide("succeeded", "opened"))
    )


def build_page_transitions(hits: DataFrame) -> DataFrame:
    """Map each hit up to its session's first conversion to a Markov transition: success, next page or exit."""
    steps = add_window_columns(
        _prepare_journey_steps(hits).where(F.isnotnull("page")),
        SESSION_KEY,
        _ORDER,
        sum_before={"earlier_conversions": "target"},
        following={"next_page": "page"},
    )
    return steps.where(F.col("earlier_conversions") == 0).select(
        F.col("page").alias("state"),
        F.when(F.col("target") == 0, F.col("next_page")).alias("next_state"),
        F.col("target").alias("success"),
    )


def conversion_probability_by_page(hits: DataFrame) -> DataFrame:
    """Estimate the probability of eventually converting from each page, using a Markov chain of page transitions."""
    return (
        MarkovChain(build_page_transitions(hits))
        .success_chances()
        .withColumnRenamed("state", "page")
    )
