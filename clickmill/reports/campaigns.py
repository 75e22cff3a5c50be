"""Campaign reports, all built on the daily ranking of campaigns by session count.

Output columns such as `add_compain` and `coff_target` keep their names for compatibility with existing dashboards.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.measures import round_two_decimals
from clickmill.operators.reshape import literal_frame
from clickmill.reports.traffic import COUNT_COLUMNS, to_visit_counts, mark_outliers
from clickmill.runtime import materialize

# Report settings: the number of campaigns ranked per day, the conversion threshold a day's best campaign
# must exceed to count as a peak, and the two highest-traffic days in the historical data.
TOP_CAMPAIGNS = 6
PEAK_CONVERSIONS = 210
DRILLDOWN_DAYS = (datetime.date(2021, 12, 21), datetime.date(2021, 5, 24))


def rank_campaigns(counts: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """Rank each day's `top` campaigns by session count, starting at 0 and breaking ties by ascending name.

    `counts` has `date`, `campaign` and additive count columns, including `sessions`. The result sums each
    count per campaign and, as `day_<count>`, per day. Null and empty campaigns are included in the daily
    totals but never ranked; a day with no named campaign yields one row with only its totals.

    The daily total row is ranked with the campaigns and sorts first. This lets Spark apply the top-N
    limit before the shuffle, and no task needs all of a day's campaigns to compute their sum.
    """
    metric_columns = [
        name for name in counts.columns if name not in ("date", "campaign")
    ]
    aggregated = counts.groupingSets(
        [["date", "campaign"], ["date"]], "date", "campaign"
    ).agg(
        (F.grouping("campaign") == 1).alias("_is_total"),
        *(F.sum(name).alias(name) for name in metric_columns),
    )
    volume_window = Window.partitionBy("date").orderBy(
        F.desc("_is_total"), F.desc("sessions"), "campaign"
    )
    is_total = F.col("_is_total")
    top_rows = (
        aggregated.where(is_total | (F.col("campaign") != ""))
        .withColumn("_place", F.row_number().over(volume_window))
        .where(F.col("_place") <= top + 1)
    )
    ranking = top_rows.select(
        "date",
        F.when(~is_total, F.col("_place") - 2).alias("campaign_rank"),
        "campaign",
        *(F.when(~is_total, F.col(name)).alias(name) for name in metric_columns),
        *(
            F.first(name).over(volume_window).alias(f"day_{name}")
            for name in metric_columns
        ),
        (is_total & F.lead("_place").over(volume_window).isNotNull()).alias(
            "_passed_on"
        ),
    )
    return ranking.where(~F.col("_passed_on")).drop("_passed_on")


def daily_ranking(visits: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """Rank campaigns by visit count per `hit_date`. The result is the input to the reports below."""
    counts = to_visit_counts(
        visits, F.col("hit_date").alias("date"), F.col("utm_campaign").alias("campaign")
    )
    return rank_campaigns(
        counts.withColumn(
            "organic_conversions", F.col("organic") * F.col("conversions")
        ),
        top,
    )


def day_totals(ranking: DataFrame) -> DataFrame:
    """Return total sessions, conversions and organic sessions per `hit_date`, across all campaigns."""
    return ranking.groupBy(F.col("date").alias("hit_date")).agg(
        *(F.max(f"day_{name}").alias(name) for name in COUNT_COLUMNS)
    )


def _sessions_per_conversion() -> Column:
    return round_two_decimals(F.try_divide("sessions", "conversions"))


def _campaign_metrics() -> list[Column]:
    return [
        F.col("conversions").alias("value_target"),
        round_two_decimals(F.try_divide("conversions", "day_conversions")).alias(
            "coff_target"
        ),
        _sessions_per_conversion().alias("add_on_target"),
        F.col("organic").alias("organic_traff_add"),
        F.col("organic_conversions").alias("organic_traff_on_target_one"),
    ]


def daily_report(ranking: DataFrame) -> DataFrame:
    """Return conversions, daily conversion share, sessions per conversion and organic counts per ranked campaign.

    Both ratios are 0 for a campaign without conversions.
    """
    return (
        ranking.where(F.isnotnull("campaign_rank"))
        .select("date", F.col("campaign").alias("add_compain"), *_campaign_metrics())
        .fillna({"coff_target": 0.0, "add_on_target": 0.0})
    )


def drilldown(
    ranking: DataFrame, days: Sequence[datetime.date] = DRILLDOWN_DAYS
) -> DataFrame:
    """Return totals and ranked campaigns for `days`, including days without data. Division by zero yields null."""
    requested_dates = literal_frame(
        ranking.sparkSession, "date date", [(day,) for day in dict.fromkeys(days)]
    )
    total_aliases = {
        "day_sessions": "all_sessions",
        "day_conversions": "all_target",
        "day_organic": "all_organic_traff",
    }
    return requested_dates.join(ranking, "date", "left").select(
        "date",
        "campaign_rank",
        F.col("campaign").alias("add_compain"),
        *(
            F.coalesce(source, F.lit(0)).alias(name)
            for source, name in total_aliases.items()
        ),
        "sessions",
        *_campaign_metrics(),
    )


def daily_winners(ranking: DataFrame) -> DataFrame:
    """Return each day's winner: the ranked campaign with the most conversions, breaking ties by ascending rank.

    `top_conversions` sums only the ranked campaigns, so it can be less than the daily total.
    """
    winner = F.min_by(
        F.struct(*ranking.drop("date").columns),
        F.struct(-F.col("conversions"), "campaign_rank"),
    )
    daily_df = ranking.groupBy("date").agg(
        winner.alias("winner"), F.sum("conversions").alias("top_conversions")
    )
    return daily_df.select("date", "winner.*", "top_conversions")


def best_campaigns(ranking: DataFrame, peak_above: int = PEAK_CONVERSIONS) -> DataFrame:
    """Return each day's winner with its sessions per conversion, flagging conversions above `peak_above` as a peak."""
    return daily_winners(ranking.where(F.isnotnull("campaign_rank"))).select(
        "date",
        F.col("campaign").alias("add_compain"),
        F.col("conversions").alias("value_target"),
        F.coalesce(_sessions_per_conversion(), F.lit(0.0)).alias("add_on_target"),
        F.col("top_conversions").alias("top_six_target"),
        (F.col("conversions") > peak_above).alias("is_peak"),
    )


def daily_overview(ranking: DataFrame) -> DataFrame:
    """Return daily traffic metrics with the day's winner, which is null if no campaign is ranked."""
    return daily_winners(ranking).select(
        "date",
        F.col("day_sessions").alias("active_actions"),
        (F.col("day_conversions") / F.col("day_sessions")).alias("target"),
        (F.col("day_organic") / F.col("day_sessions")).alias("organic_traff"),
        F.col("campaign").alias("add_compain"),
        F.col("conversions").alias("value_target"),
        F.col("top_conversions").alias("top_six_target"),
    )


def efficiency_by_month(ranking: DataFrame) -> DataFrame:
    """Aggregate daily winners by month: sessions per conversion and days with over half of all conversions."""
    winners = daily_winners(ranking.where(F.isnotnull("campaign_rank")))
    return winners.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.sum("sessions").alias("winner_sessions"),
        F.sum("conversions").alias("winner_conversions"),
        F.sum("day_conversions").alias("all_conversions"),
        F.try_divide(F.sum("sessions"), F.sum("conversions")).alias(
            "sessions_per_conversion"
        ),
        F.count_if(2 * F.col("conversions") > F.col("day_conversions")).alias(
            "dominated_days"
        ),
    )


def outlier_days(visits: DataFrame) -> DataFrame:
    """Classify each calendar day as spike, dip or normal, with its top campaign and that campaign's session share."""
    daily_df = daily_ranking(visits, top=1).select(
        F.col("date").alias("hit_date"),
        F.col("day_sessions").alias("sessions"),
        F.col("campaign").alias("top_campaign"),
        (F.col("sessions") / F.col("day_sessions")).alias("top_share"),
    )
    classified_df = mark_outliers(materialize(daily_df))
    return classified_df.select(
        "hit_date", "sessions", "baseline", "status", "top_campaign", "top_share"
    )


def scorecard(visits: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """Return lifetime metrics per named campaign: date range, reach, conversions, days ranked and days won."""
    # Two aggregations reuse the join, so materialize it once with only the columns they need.
    campaign_visits = visits.where(F.col("utm_campaign") != "")
    campaign_visits = materialize(
        campaign_visits.select(
            "hit_date", "utm_campaign", "client_id", "target", "organic_traff"
        )
    )
    lifetime_stats = campaign_visits.groupBy("utm_campaign").agg(
        F.min("hit_date").alias("first_date"),
        F.max("hit_date").alias("last_date"),
        F.count_distinct("hit_date").alias("active_days"),
        F.count("*").alias("sessions"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("target").alias("conversions"),
        F.try_divide(F.count("*"), F.sum("target")).alias("sessions_per_conversion"),
    )
    conversion_window = Window.partitionBy("date").orderBy(
        F.desc("conversions"), "campaign_rank"
    )
    ranking_stats = (
        daily_ranking(campaign_visits, top)
        .withColumn("won", F.row_number().over(conversion_window) == 1)
        .groupBy(F.col("campaign").alias("utm_campaign"))
        .agg(F.count("*").alias("days_in_top_six"), F.count_if("won").alias("days_won"))
    )
    return lifetime_stats.join(ranking_stats, "utm_campaign", "left").fillna(
        {"days_in_top_six": 0, "days_won": 0}
    )
