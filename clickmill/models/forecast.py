"""Daily session forecasts per medium, modelled as trend x weekly seasonality x the medium's share.

Most media have too few daily sessions to fit their own trend, so trend and seasonality are fitted on
all traffic. Spikes and outages are excluded, and the remaining days get exponentially decaying weights.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.reshape import literal_frame
from clickmill.reports.traffic import mark_outliers
from clickmill.runtime import materialize

HALF_LIFE_DAYS = 28


def forecast_sessions(
    visits: DataFrame, first_day: datetime.date, days: int = 14
) -> DataFrame:
    """Forecast sessions for `days` days from `first_day` for each previously seen medium, using only earlier visits.

    `actual_sessions` is the observed visit count on each forecast day, for evaluating the forecast.
    """
    horizon = [first_day + datetime.timedelta(offset) for offset in range(days)]
    in_scope = visits.where(F.col("hit_date") <= horizon[-1])
    counts = materialize(
        in_scope.groupBy("utm_medium", "hit_date").agg(F.count("*").alias("sessions"))
    )
    history = counts.where(F.col("hit_date") < first_day)
    non_outlier_days = materialize(_get_non_outlier_days(history))

    weighted = history.join(non_outlier_days.drop("sessions"), "hit_date", "left")
    volume = F.sum(F.col("sessions") * F.col("weight"))
    medium_volumes = weighted.groupBy("utm_medium").agg(volume.alias("volume"))
    share = F.try_divide("volume", non_outlier_days.agg(volume).scalar())
    return (
        medium_volumes.select(
            "utm_medium",
            share.alias("share"),
            F.explode(F.lit(horizon)).alias("hit_date"),
        )
        .join(_forecast_daily_totals(non_outlier_days, horizon), "hit_date", "left")
        .join(counts, ["utm_medium", "hit_date"], "left")
        .select(
            "utm_medium",
            "hit_date",
            F.coalesce("sessions", F.lit(0)).alias("actual_sessions"),
            F.greatest(F.col("share") * F.col("total"), F.lit(0.0)).alias("forecast"),
        )
    )


def _get_non_outlier_days(history: DataFrame) -> DataFrame:
    """Return the non-outlier calendar days, with their `sessions` and a `weight` that decays with age."""
    daily = history.groupBy("hit_date").agg(F.sum("sessions").alias("sessions"))
    # At low daily volumes, doubling or halving is just sampling noise, so those days must be kept.
    is_within_noise = F.abs(F.col("sessions") - F.col("baseline")) <= 4 * F.sqrt(
        F.col("baseline") + 1
    )
    age_days = F.datediff(history.agg(F.max("hit_date")).scalar(), "hit_date")
    return (
        mark_outliers(daily)
        .where((F.col("status") == "normal") | is_within_noise)
        .select(
            "hit_date",
            "sessions",
            F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("weight"),
        )
    )


def _forecast_daily_totals(
    non_outlier_days: DataFrame, horizon: list[datetime.date]
) -> DataFrame:
    """Forecast the `total` sessions across all media for each day of the horizon.

    Each day's count is divided by its weekday mean. A weighted linear regression on these ratios gives
    the trend, which is extrapolated and multiplied by the weekday means.
    """
    weekday = F.weekday("hit_date").alias("weekday")
    weekday_means = non_outlier_days.groupBy(weekday).agg(
        F.avg("sessions").alias("weekday_mean")
    )

    x = F.datediff("hit_date", F.lit(horizon[0])).cast("double")
    y = F.try_divide("sessions", "weekday_mean")
    weight = F.col("weight") * F.col("weekday_mean")
    mean_x, mean_y, mean_xx, mean_xy = (
        F.try_divide(F.sum(weight * t), F.sum(weight)) for t in (x, y, x * x, x * y)
    )
    # Regularize by adding (7 days)^2 to the variance, so that a short history cannot produce a steep slope.
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x + 7**2)
    trend = (
        non_outlier_days.select("*", weekday)
        .join(weekday_means, "weekday")
        .agg(F.struct(slope.alias("slope"), (mean_y - slope * mean_x).alias("level")))
    )
    return (
        literal_frame(
            non_outlier_days.sparkSession, "hit_date date", [(day,) for day in horizon]
        )
        .select("hit_date", weekday, trend.scalar().alias("line"))
        .join(weekday_means, "weekday", "left")
        .withColumn(
            "weekday_mean",
            F.coalesce(
                "weekday_mean", non_outlier_days.agg(F.avg("sessions")).scalar()
            ),
        )
        .select(
            "hit_date",
            (
                (F.col("line.level") + F.col("line.slope") * x) * F.col("weekday_mean")
            ).alias("total"),
        )
    )
