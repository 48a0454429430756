"""Queries for prediction, segmentation, recommendation and bot detection."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.learning import bounce, forecast, labels, recommend, robots, segments
from trailmart.operators.devices import parse_known_agents
from trailmart.operators.topics import parse_topic_rules
from trailmart.sources.dataset import load


def learn_device_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict device classes for user agents missing from the lookup file."""
    agents = parse_known_agents(load(spark, folder, "agent_lines"))
    return labels.learn_device_class(load(spark, folder, "request_log"), agents)


def learn_page_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Predict topics for pages that match no topic rule."""
    rules = parse_topic_rules(load(spark, folder, "topic_rule_lines"))
    return labels.learn_page_topics(load(spark, folder, "request_log"), rules)


def forecast_hourly_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly page views for the final week."""
    return forecast.forecast_hourly_pv(load(spark, folder, "star_hits"))


def predict_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the bounce probability of each visit in the final week from its first hit."""
    return bounce.predict_bounce(load(spark, folder, "star_hits"))


def segment_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster visitors into five segments by activity volume, frequency and topic diversity."""
    return segments.segment_visitors(load(spark, folder, "star_hits"))


def recommend_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three unread topics per visitor using collaborative filtering."""
    return recommend.recommend_topics(load(spark, folder, "star_hits"))


def detect_robots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a bot score for each client from its request timing, paths and errors."""
    agents = parse_known_agents(load(spark, folder, "agent_lines"))
    return robots.detect_robots(load(spark, folder, "request_log"), agents)


def filter_robot_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out requests from clients classified as bots."""
    return robots.filter_out_robots(
        load(spark, folder, "request_log"), detect_robots(spark, folder)
    )
