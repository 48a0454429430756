"""Visit queries: depth, duration, navigation paths and funnel conversion."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import engagement, journeys
from trailmart.jobs import end_to_end, publish
from trailmart.operators.visits import visit_fact, visit_lengths, cast_depth_to_int
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import log_files, new_scratch_table
from trailmart.sources.dataset import get_dataset_store, load, get_table_path
from trailmart.sources.layouts import REJECTED_LOG_LINES


def tag_hits_with_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visit fact table: each hit with its dimension keys and visit number."""
    return visit_fact(load(spark, folder, "star_hits"))


def publish_visit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the depth and duration of each visit."""
    store = create_scratch_folder(spark)
    publish.publish_visit_lengths(
        spark,
        star_table=get_table_path(folder, "star_hits"),
        dimensions=get_dataset_store(folder),
        report_store=store,
    )
    return cast_depth_to_int(
        publish.get_published_table(spark, store, "uv_long").read()
    )


def visit_lengths_without_last(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy visit metrics, which exclude each returning visitor's last visit."""
    hits_df = load(spark, folder, "star_hits")
    time_dim_df = load(spark, folder, "dim_time")
    return cast_depth_to_int(visit_lengths(hits_df, time_dim_df, drop_last=True))


def raw_log_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the successful page requests in the log files and return the stored visits."""
    visit_table = new_scratch_table(spark, end_to_end.PAGE_VISITS)
    end_to_end.raw_log_to_visits(
        spark,
        logs=log_files(spark, folder),
        visit_table=visit_table.folder,
        quarantine=new_scratch_table(spark, REJECTED_LOG_LINES).folder,
    )
    return cast_depth_to_int(visit_table.read().drop("day"))


def visit_metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate visit depth, duration and bounces by entry region, source, device and topic."""
    return engagement.visit_metrics_by_dimension(load(spark, folder, "star_hits"))


def visit_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of visits across depth and duration buckets."""
    return engagement.visit_length_distribution(load(spark, folder, "star_hits"))


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily visits that reach the cart, then checkout, then the order confirmation."""
    return engagement.checkout_funnel(load(spark, folder, "request_log"))


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views, entries, exits and time on page for each page."""
    return journeys.entry_exit_pages(load(spark, folder, "request_log"))


def topic_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count topic-to-topic transitions within visits."""
    return journeys.topic_transitions(load(spark, folder, "star_hits"))


def top_visit_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most common full-visit topic sequences."""
    return journeys.top_visit_routes(load(spark, folder, "star_hits"))


def frequent_topic_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets of topics viewed within the same visit."""
    return journeys.frequent_topic_sets(load(spark, folder, "star_hits"))
