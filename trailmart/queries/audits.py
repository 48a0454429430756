"""Data quality checks and site operations reports."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import audits, caching, operations
from trailmart.operators.devices import parse_known_agents
from trailmart.operators.regions import build_ip_blocks
from trailmart.operators.topics import parse_topic_rules
from trailmart.sources.dataset import get_dataset_store, load
from trailmart.sources.tables import read_dimensions


def reconcile_log_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile line counts per log file: malformed, failed, invalid timestamp or loadable."""
    return audits.reconcile_log_layers(load(spark, folder, "access_log"))


def log_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile out-of-order log lines to decide how long to accept late data for a day."""
    return audits.log_lateness_profile(load(spark, folder, "access_log"))


def audit_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of the star table's five foreign keys."""
    dimensions = read_dimensions(spark, get_dataset_store(folder))
    return audits.audit_star_keys(load(spark, folder, "star_hits"), dimensions)


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests for each IP, user agent and path with no match in the lookup files."""
    return audits.lookup_misses(
        load(spark, folder, "request_log"),
        build_ip_blocks(load(spark, folder, "ip_range_lines")),
        parse_known_agents(load(spark, folder, "agent_lines")),
        parse_topic_rules(load(spark, folder, "topic_rule_lines")),
    )


def audit_topic_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests each topic rule matches and labels; flag rules shadowed by later ones."""
    rules = parse_topic_rules(load(spark, folder, "topic_rule_lines"))
    return audits.audit_topic_rules(load(spark, folder, "request_log"), rules)


def suggest_topic_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest prefixes for new topic rules, with the unlabelled traffic each would cover."""
    rules = parse_topic_rules(load(spark, folder, "topic_rule_lines"))
    return audits.suggest_topic_rules(load(spark, folder, "request_log"), rules)


def source_id_per_referer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source ID and source name of each distinct referer to expose mismatches."""
    return audits.source_id_per_referer(load(spark, folder, "request_log"))


def traffic_by_address_block(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve IP ranges into disjoint blocks and count the requests from each."""
    blocks = build_ip_blocks(load(spark, folder, "ip_range_lines"))
    return operations.traffic_by_address_block(
        load(spark, folder, "request_log"), blocks
    )


def hourly_status_and_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests and bytes served by hour and status class, including failures."""
    return operations.hourly_status_and_bytes(load(spark, folder, "request_log"))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find internal links to pages that return 404."""
    return operations.broken_links(load(spark, folder, "request_log"))


def request_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses that send 20 or more requests within a minute."""
    return operations.request_bursts(load(spark, folder, "request_log"))


def concurrent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent visits per hour for capacity planning."""
    return operations.concurrent_visits(load(spark, folder, "star_hits"))


def cache_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate daily cache hits and bytes saved for TTLs of a minute, an hour and a day."""
    return caching.cache_savings(load(spark, folder, "request_log"))
