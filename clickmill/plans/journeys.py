"""Plans that analyse session and visitor journeys: funnels, attribution and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import HITS
from clickmill.reports import journeys, visitors
from clickmill.sources.dataset import Dataset


def session_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's raw hits: depth, entry and exit pages, and hit count before conversion."""
    return journeys.summarise_sessions(Dataset(spark, data_dir).raw(HITS))


def runaway_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions spanning several days, which are typical of bots and monitors and skew hit statistics."""
    return journeys.long_lived_sessions(Dataset(spark, data_dir).raw(HITS))


def action_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate and lift of subsequent same-session conversions for each event action."""
    return journeys.conversion_after_action(Dataset(spark, data_dir).raw(HITS))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by landing page for organic and paid sessions."""
    return journeys.conversion_by_landing_page(*Dataset(spark, data_dir).history())


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per campaign at each ordered funnel step: request opened, submitted and succeeded."""
    return journeys.funnel_by_campaign(*Dataset(spark, data_dir).history())


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually converts."""
    return journeys.conversion_probability_by_page(Dataset(spark, data_dir).raw(HITS))


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to campaigns using first-touch, last-touch and linear models."""
    return visitors.attribute_by_touch(Dataset(spark, data_dir).visits())


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to campaigns using Markov chain removal effects."""
    return visitors.attribute_by_removal_effect(Dataset(spark, data_dir).visits())


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from first visit to first conversion, by acquisition medium."""
    return visitors.conversion_delay(Dataset(spark, data_dir).visits())


def client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and conversions for visitor cohorts defined by the first session's month and organic flag."""
    return visitors.cohorts(Dataset(spark, data_dir).visits())
