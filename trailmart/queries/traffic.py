"""Traffic, audience and acquisition queries."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import acquisition, audience, traffic
from trailmart.sources.dataset import load


def daily_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most viewed topics per day."""
    hits_df = load(spark, folder, "star_hits")
    topics_df = load(spark, folder, "dim_topic")
    return traffic.daily_top_topics(hits_df, topics_df)


def daily_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily page views, unique and new visitors, distinct IPs, visits and bounces."""
    return traffic.daily_traffic_summary(load(spark, folder, "star_hits"))


def pv_uv_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and exact unique visitors over a cube of device, source and topic."""
    return traffic.pv_uv_cube(load(spark, folder, "star_hits"))


def hourly_pv_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag page-view anomalies by comparing each hour with that hour on the previous seven days."""
    return traffic.hourly_pv_anomalies(load(spark, folder, "star_hits"))


def rolling_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 30-day active visitor counts."""
    return audience.rolling_active_visitors(load(spark, folder, "star_hits"))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new visitors."""
    return audience.weekly_retention(load(spark, folder, "star_hits"))


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per visitor: activity metrics, most viewed topic and latest region."""
    return audience.visitor_profiles(load(spark, folder, "star_hits"))


def topic_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute audience overlap and lift per topic pair, for cross-linking site sections."""
    return audience.topic_affinity(load(spark, folder, "star_hits"))


def referer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate external traffic by referring host."""
    return acquisition.referer_hosts(load(spark, folder, "request_log"))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate search traffic by engine and search term."""
    return acquisition.search_terms(load(spark, folder, "request_log"))


def source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to its last-touch external source within a seven-day lookback window."""
    return acquisition.source_attribution(load(spark, folder, "request_log"))


def explain_weekly_pv_change(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the week-over-week change in page views by region, source, device and topic."""
    return traffic.explain_weekly_pv_change(load(spark, folder, "star_hits"))
