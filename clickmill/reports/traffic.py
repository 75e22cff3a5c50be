"""Traffic time series. `visits` are cleaned hits joined with their sessions, dated by `hit_date`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.measures import pearson

COUNT_COLUMNS = ("sessions", "conversions", "organic")
SERIES_COLUMNS = ("active_actions", "target", "organic_traff")

# Number of days on each side of a date included in its rolling median baseline.
BASELINE_RADIUS_DAYS = 14


def to_visit_counts(visits: DataFrame, *keys: str | Column) -> DataFrame:
    """Select the keys and each visit's contribution to the session, conversion and organic session counts."""
    counts = (F.lit(1), F.col("target"), F.col("organic_traff"))
    return visits.select(
        *keys,
        *(
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts, strict=True)
        ),
    )


def daily_totals(visits: DataFrame) -> DataFrame:
    """Count sessions, conversions and organic sessions for each day with traffic."""
    return (
        to_visit_counts(visits, "hit_date")
        .groupBy("hit_date")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def daily_shares(totals: DataFrame) -> DataFrame:
    """Convert daily totals to the three traffic series: volume, conversion rate and organic share."""
    return totals.select(
        "hit_date",
        F.col("sessions").alias("active_actions"),
        (F.col("conversions") / F.col("sessions")).alias("target"),
        (F.col("organic") / F.col("sessions")).alias("organic_traff"),
    )


def trends(visits: DataFrame) -> DataFrame:
    """Compute each daily series' mean, regression slope per day and correlation with volume."""
    day = F.unix_date("hit_date")
    volume = F.col("active_actions")
    series_stats = [
        F.struct(
            F.lit(name).alias("series"),
            F.count("*").alias("days"),
            F.avg(name).alias("mean_value"),
            F.regr_slope(name, day).alias("slope_per_day"),
            pearson(F.col(name), volume).alias("corr_with_volume"),
        )
        for name in SERIES_COLUMNS
    ]
    return (
        daily_shares(daily_totals(visits))
        .agg(F.array(*series_stats).alias("fits"))
        .select(F.inline("fits"))
    )


def mark_outliers(
    daily_counts: DataFrame, radius_days: int = BASELINE_RADIUS_DAYS
) -> DataFrame:
    """Zero-fill missing dates in a materialized table of `sessions` per `hit_date`; add `baseline` and `status`.

    The baseline is the rolling median over `radius_days` on each side, which is robust to spikes and outages.
    A day is a spike above twice its baseline and a dip below half of it.
    """
    date_spine = daily_counts.agg(
        F.explode(F.sequence(F.min("hit_date"), F.max("hit_date"))).alias("hit_date")
    )
    filled = date_spine.join(daily_counts, "hit_date", "left").fillna({"sessions": 0})
    window_dates = F.sequence(
        F.date_sub("hit_date", radius_days), F.date_add("hit_date", radius_days)
    )
    baselines = (
        filled.select(F.explode(window_dates).alias("hit_date"), "sessions")
        .groupBy("hit_date")
        .agg(F.median("sessions").alias("baseline"))
    )
    sessions = F.col("sessions")
    baseline = F.col("baseline")
    status = (
        F.when(sessions > 2 * baseline, "spike")
        .when(sessions < baseline / 2, "dip")
        .otherwise("normal")
    )
    return filled.join(baselines, "hit_date").withColumn("status", status)


def compare_organic_and_paid(visits: DataFrame) -> DataFrame:
    """Compare organic and paid conversions by month, with the rate difference and its two-proportion z-score."""
    traffic_filters = {
        "organic": F.col("organic_traff") == 1,
        "paid": F.col("organic_traff") != 1,
    }
    count_exprs = [
        F.count_if(condition).alias(f"{traffic_type}_{name}")
        for traffic_type, traffic_filter in traffic_filters.items()
        for name, condition in (
            ("sessions", traffic_filter),
            ("conversions", traffic_filter & (F.col("target") == 1)),
        )
    ]
    monthly_counts = visits.groupBy(F.trunc("hit_date", "month").alias("month")).agg(
        *count_exprs
    )

    rate_gap = F.try_divide("organic_conversions", "organic_sessions") - F.try_divide(
        "paid_conversions", "paid_sessions"
    )
    pooled_rate = F.expr(
        "(organic_conversions + paid_conversions) / (organic_sessions + paid_sessions)"
    )
    inverse_sizes = F.try_divide(F.lit(1), "organic_sessions") + F.try_divide(
        F.lit(1), "paid_sessions"
    )
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_sizes)
    return monthly_counts.withColumns(
        {"rate_gap": rate_gap, "z_score": F.try_divide(rate_gap, standard_error)}
    )


def conversion_by_hour(visits: DataFrame) -> DataFrame:
    """Compute organic and paid conversion rates by session start `weekday` (1 is Monday) and `hour`.

    The hour is null when `visit_time` is not a valid HH:mm:ss time.
    """
    hour = F.regexp_extract(
        "visit_time", r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", 1
    ).try_cast("int")
    return visits.groupBy(
        (F.weekday("visit_date") + 1).alias("weekday"),
        hour.alias("hour"),
        "organic_traff",
    ).agg(
        F.count("*").alias("sessions"),
        F.sum("target").alias("conversions"),
        F.avg("target").alias("conversion_rate"),
    )
