"""Plans that report on traffic, campaigns and segments."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.analysis import analyse_store, publish_visits
from clickmill.jobs.landing import land_csv_folder
from clickmill.operators import cleaning
from clickmill.reports import audiences, campaigns, segments, spend, traffic
from clickmill.runtime import for_both, resolve_work_folder
from clickmill.sources.dataset import Dataset
from clickmill.sources.warehouse import Warehouse, raw_table_name


def _load_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.daily_ranking(Dataset(spark, data_dir).visits())


def export_and_analyse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store, write all standard reports from the exports, and return the daily overview."""
    return analyse_store(
        Dataset(spark, data_dir).store(), resolve_work_folder(spark, work_dir)
    )["daily_overview"]


def session_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the fact table for analysts: stored hits joined to their sessions, clustered by date."""
    return publish_visits(
        Dataset(spark, data_dir).store(), resolve_work_folder(spark, work_dir)
    )


def campaign_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and organic traffic metrics for each day's top six campaigns by session count."""
    return campaigns.daily_report(_load_daily_ranking(spark, data_dir))


def raw_to_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feeds and build the daily campaign report directly from them."""
    required_columns = ["hit_date", "target", "utm_campaign", "organic_traff"]
    cleaned = for_both(
        Dataset(spark, data_dir).history(),
        partial(cleaning.clean, columns=required_columns),
    )
    return campaigns.daily_report(campaigns.daily_ranking(cleaned.joined()))


def campaign_cost_per_conversion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest ad spend without type inference and compute each campaign's daily cost per conversion."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    csv_dir = dataset.restore_csv(warehouse.path, f"{spend.SPEND_FILE_STEM}.")
    raw_tables = land_csv_folder(warehouse, csv_dir, infer_types=False)
    raw_spend = raw_tables.get(raw_table_name(spend.SPEND_FILE_STEM), spark.range(0))
    return spend.cost_per_conversion(dataset.visits(), spend.parse_spend(raw_spend))


def day_drilldown(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[datetime.date] = campaigns.DRILLDOWN_DAYS,
) -> DataFrame:
    """Report daily totals and the top six campaigns for `days`, by default the two historical traffic peaks."""
    visits = Dataset(spark, data_dir).visits()
    return campaigns.drilldown(
        campaigns.daily_ranking(visits.where(visits.hit_date.isin(list(days)))), days
    )


def best_campaign_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign with the most conversions among each day's top six, and flag peak days."""
    return campaigns.best_campaigns(_load_daily_ranking(spark, data_dir))


def campaign_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by month the daily winners' sessions per conversion and days with a majority of conversions."""
    return campaigns.efficiency_by_month(_load_daily_ranking(spark, data_dir))


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's lifetime reach, conversions and days in the top six."""
    return campaigns.scorecard(Dataset(spark, data_dir).visits())


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily session count, conversion rate and organic share."""
    return traffic.daily_shares(traffic.daily_totals(Dataset(spark, data_dir).visits()))


def traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear trends in volume, conversion rate and organic share, and their correlation with volume."""
    return traffic.trends(Dataset(spark, data_dir).visits())


def traffic_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and dips in daily traffic, with each day's top campaign by session count."""
    return campaigns.outlier_days(Dataset(spark, data_dir).visits())


def organic_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly organic and paid conversion rates with a two-proportion z-test."""
    return traffic.compare_organic_and_paid(Dataset(spark, data_dir).visits())


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report organic and paid conversion rates by weekday and hour, for ad scheduling."""
    return traffic.conversion_by_hour(Dataset(spark, data_dir).visits())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the visits' numeric columns with each other and with conversion."""
    return segments.visit_correlations(Dataset(spark, data_dir).visits())


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, conversions and visitors by channel, device and location."""
    return segments.conversion_by_segment(Dataset(spark, data_dir).visits())


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical attribute and conversion."""
    return segments.association_with_conversion(Dataset(spark, data_dir).visits())


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a visitor sketch per campaign and day, and estimate rolling 30-day reach from the sketches alone."""
    sketch_table = Warehouse(spark, resolve_work_folder(spark, work_dir)).snapshot(
        "campaign_visitors"
    )
    sessions = Dataset(spark, data_dir).store().sessions
    return audiences.estimate_rolling_reach(
        sketch_table.replace(audiences.build_daily_campaign_sketches(sessions))
    )


def approx_medium_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor overlap for each pair of media, to show where ads reach visitors who also arrive organically."""
    return audiences.estimate_medium_overlap(Dataset(spark, data_dir).store().sessions)
