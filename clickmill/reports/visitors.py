"""Cross-session visitor reports: conversion attribution and retention.

A journey is a visitor's sessions in order, up to and including a converted one. Placeholder ids cause
heavy skew on the visitor key, so sessions are processed in slices or pre-aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.feeds import SESSION_KEY
from clickmill.operators.markov import MarkovChain
from clickmill.operators.medians import group_medians
from clickmill.operators.ordered import add_window_columns
from clickmill.runtime import materialize

VISITOR_KEY = "client_id"
_ORDER = ("visit_date", "visit_time", SESSION_KEY)


def _select_touchpoints(visits: DataFrame) -> DataFrame:
    return visits.select(VISITOR_KEY, *_ORDER, "utm_campaign", "target")


def attribute_by_touch(visits: DataFrame) -> DataFrame:
    """Attribute conversions to campaigns using first-touch, last-touch and linear models."""
    touchpoints = add_window_columns(
        _select_touchpoints(visits),
        VISITOR_KEY,
        _ORDER,
        sum_before={"journey": "target"},
    )
    # Pre-aggregate so each window partition has one row per campaign, regardless of journey length.
    campaign_touches = touchpoints.groupBy(VISITOR_KEY, "journey", "utm_campaign").agg(
        F.count("*").alias("touches"),
        F.min(F.struct(*_ORDER)).alias("start"),
        F.max("target").alias("closes"),
    )
    journey_window = Window.partitionBy(VISITOR_KEY, "journey")
    shares = campaign_touches.select(
        "utm_campaign",
        "closes",
        (F.col("start") == F.min("start").over(journey_window)).alias("opens"),
        (F.col("touches") / F.sum("touches").over(journey_window)).alias("share"),
        F.max("closes").over(journey_window).alias("converted"),
    )
    return (
        shares.where(F.col("converted") == 1)
        .groupBy("utm_campaign")
        .agg(
            F.count_if("opens").alias("first_touch"),
            F.sum("closes").alias("last_touch"),
            F.sum("share").alias("linear_credit"),
        )
    )


def build_campaign_transitions(visits: DataFrame) -> DataFrame:
    """Map each session to a Markov transition from its campaign: success, the visitor's next campaign or exit."""
    touchpoints = add_window_columns(
        _select_touchpoints(visits),
        VISITOR_KEY,
        _ORDER,
        following={"next_campaign": "utm_campaign"},
    )
    return touchpoints.select(
        F.col("utm_campaign").alias("state"),
        F.when(F.col("target") == 0, F.col("next_campaign")).alias("next_state"),
        F.col("target").alias("success"),
    )


def attribute_by_removal_effect(visits: DataFrame) -> DataFrame:
    """Attribute conversions in proportion to the drop in conversion probability when each campaign is removed."""
    effects = materialize(
        MarkovChain(build_campaign_transitions(visits)).removal_effects()
    )
    scale_factor = effects.agg(
        F.try_divide(F.sum("successes"), F.sum("removal_effect"))
    ).scalar()
    return effects.select(
        F.col("state").alias("utm_campaign"),
        "removal_effect",
        F.coalesce(F.col("removal_effect") * scale_factor, F.lit(0.0)).alias(
            "credited_conversions"
        ),
    )


def conversion_delay(visits: DataFrame) -> DataFrame:
    """Count visitors who convert in their first session or later, with conversion lag, by acquisition medium.

    The lag is the days from a visitor's first session to their first converted one, and covers only
    visitors who returned to convert. It indicates how long to wait before evaluating a campaign.
    """
    first_session = F.min(F.struct(*_ORDER, "utm_medium", "target"))
    converted_on = F.min(F.when(F.col("target") == 1, F.col("visit_date")))
    visitors = visits.groupBy(VISITOR_KEY).agg(
        first_session.alias("start"), converted_on.alias("converted_on")
    )
    delays = materialize(
        visitors.select(
            F.col("start.utm_medium").alias("first_medium"),
            F.col("start.target").alias("at_once"),
            F.when(
                F.col("start.target") == 0,
                F.datediff("converted_on", "start.visit_date"),
            ).alias("days"),
        )
    )
    counts = delays.groupBy("first_medium").agg(
        F.count("*").alias("visitors"),
        F.sum("at_once").alias("converted_at_once"),
        F.count("days").alias("converted_later"),
        F.avg("days").alias("mean_days"),
    )
    medians = group_medians(delays, ["first_medium"], "days").selectExpr(
        "first_medium", "median AS median_days"
    )
    return counts.join(medians, "first_medium", "left")


def cohorts(visits: DataFrame) -> DataFrame:
    """Compute monthly retention and conversions for cohorts defined by first-session month and traffic type."""
    # Pre-aggregation limits both windows to at most one row per calendar month in each partition.
    monthly_activity = visits.groupBy(
        VISITOR_KEY, F.trunc("visit_date", "month").alias("month")
    ).agg(
        F.min_by("organic_traff", F.struct(*_ORDER)).alias("organic"),
        F.max("target").alias("converted"),
    )
    visitor_window = Window.partitionBy(VISITOR_KEY).orderBy("month")
    cohort_counts = (
        monthly_activity.withColumns(
            {
                "cohort_month": F.first("month").over(visitor_window),
                "first_organic": F.first("organic").over(visitor_window),
            }
        )
        .groupBy(
            "cohort_month",
            "first_organic",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_clients"),
            F.sum("converted").alias("converted_clients"),
        )
    )
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("cohort_month", "first_organic").orderBy("months_since")
    )
    return cohort_counts.select(
        "cohort_month",
        "first_organic",
        "months_since",
        cohort_size.alias("cohort_clients"),
        "active_clients",
        "converted_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
    )
