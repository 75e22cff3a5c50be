"""Analysis job: export the store for analysts and build the standard reports from the exports."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import SESSION_KEY, Feed, Tables
from clickmill.reports import campaigns, segments, traffic
from clickmill.runtime import for_both, materialize, run_concurrently
from clickmill.sources.csv_export import CsvExport
from clickmill.sources.tables import Table


def get_feed_export(spark: SparkSession, output_dir: str, feed: Feed) -> CsvExport:
    """Return a feed's CSV export under `output_dir`. Analysts can locate the current files with its `folders()`."""
    return CsvExport(spark, f"{output_dir}/exports/processing_{feed.name}", feed.clean)


def export_store(tables: Tables, output_dir: str) -> Tables:
    """Overwrite both CSV exports and return the tables read back from them."""
    return for_both(
        tables,
        lambda df, feed: get_feed_export(df.sparkSession, output_dir, feed).replace(df),
    )


def publish_visits(tables: Tables, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/visits` with hits joined to their sessions, and return that table.

    Reports can read it directly without repeating the join. Files are evenly range-partitioned by
    (date, session), so date filters benefit from data skipping and a peak day is spread over many files.
    """
    clustering_cols = ("hit_date", SESSION_KEY)
    visits_df = (
        tables.joined()
        .repartitionByRange(*clustering_cols)
        .sortWithinPartitions(*clustering_cols)
    )
    return Table(visits_df.sparkSession, f"{output_dir}/visits").replace(visits_df)


def analyse_store(
    tables: Tables,
    output_dir: str,
    drilldown_days: Sequence[datetime.date] = campaigns.DRILLDOWN_DAYS,
) -> dict[str, DataFrame]:
    """Export the store, overwrite each report under `<output_dir>/reports`, and return the reports by name.

    The exports are parsed and joined once. All reports except the correlation matrix are then derived from
    a single ranking with a few rows per day.
    """
    spark = tables.hits.sparkSession
    visits_df = (
        export_store(tables, output_dir)
        .joined()
        .select("hit_date", "utm_campaign", *segments.NUMERIC_COLUMNS)
    )
    visits_df = materialize(visits_df)
    ranking_df = materialize(campaigns.daily_ranking(visits_df))
    reports = {
        "correlation_matrix": segments.visit_correlations(visits_df),
        "daily_traffic": traffic.daily_shares(campaigns.day_totals(ranking_df)),
        "day_drilldown": campaigns.drilldown(ranking_df, drilldown_days),
        "campaign_daily_report": campaigns.daily_report(ranking_df),
        "best_campaign_series": campaigns.best_campaigns(ranking_df),
        "daily_overview": campaigns.daily_overview(ranking_df),
    }
    writes = [
        partial(Table(spark, f"{output_dir}/reports/{name}").replace, df)
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writes), strict=True))
