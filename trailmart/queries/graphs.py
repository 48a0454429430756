"""Graph queries for page links, referer chains and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.graph import (
    chains,
    communities,
    depth,
    identity,
    links,
    markov,
    similarity,
)
from trailmart.sources.dataset import load


def visitor_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cookies into visitor identities by shared IP address and user agent."""
    return identity.visitor_identity_clusters(load(spark, folder, "request_log"))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's PageRank over the links that visitors followed."""
    return links.page_importance(load(spark, folder, "request_log"))


def click_depth_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from the home page, or null if it is unreachable."""
    return depth.click_depth_from_home(load(spark, folder, "request_log"))


def page_order_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a visit reaching each page converts to an order."""
    return markov.page_order_chance(load(spark, folder, "request_log"))


def referer_chain_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each page view back to its landing page and originating referer."""
    return chains.referer_chain_origins(load(spark, folder, "request_log"))


def page_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect page communities from followed links to suggest sections and topic rules."""
    return communities.page_communities(load(spark, folder, "request_log"))


def similar_pages_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Find page pairs with high audience overlap to suggest related-page links."""
    return similarity.similar_pages_by_audience(load(spark, folder, "request_log"))
