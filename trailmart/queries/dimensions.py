"""Queries that build, extend, rekey and publish the dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.jobs import dimensions as jobs
from trailmart.jobs import publish
from trailmart.jobs.layers import classify_by_files
from trailmart.operators.dimensions import union_dimensions, assign_label_ids
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import copy_dimensions, copy_dataset_table
from trailmart.sources.dataset import get_dataset_store, load, get_table_path
from trailmart.sources.layouts import LABEL_DIMENSIONS, LOCATION, TIME, TOPIC
from trailmart.sources.tables import open_dimension_table, read_dimensions


def export_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five dimensions to a report store and return the exported rows."""
    store = create_scratch_folder(spark)
    publish.export_dimensions(
        spark, dimensions=get_dataset_store(folder), report_store=store
    )
    time_dim = (
        open_dimension_table(spark, store, TIME)
        .read()
        .withColumn("dimension", F.lit(TIME.name))
    )
    return union_all(
        [union_dimensions(read_dimensions(spark, store, LABEL_DIMENSIONS)), time_dim]
    )


def load_dimension_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the member files to the four label dimensions and return all members."""
    store = copy_dimensions(spark, folder, LABEL_DIMENSIONS)
    jobs.load_dimension_files(
        spark,
        member_files=get_table_path(folder, "dim_file_lines"),
        dimensions=store,
        quarantine=f"{store}/quarantine",
    )
    return union_dimensions(read_dimensions(spark, store, LABEL_DIMENSIONS))


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the time dimension from the star table's partition dates and event hours."""
    store = create_scratch_folder(spark)
    jobs.build_time_dimension(
        spark, star_table=get_table_path(folder, "star_hits"), dimensions=store
    )
    return open_dimension_table(spark, store, TIME).read()


def build_label_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build candidate topic, device and region dimensions with IDs from classified requests."""
    classified = classify_by_files(
        load(spark, folder, "request_log"),
        get_table_path(folder, "agent_lines"),
        get_table_path(folder, "topic_rule_lines"),
    )
    return assign_label_ids(classified, ["url", "useragent", "district"])


def extend_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing location and topic members and return all members with an `added` flag."""
    store = copy_dimensions(spark, folder, (LOCATION, TOPIC))
    new_members = jobs.extend_dimensions(
        spark,
        ip_ranges=get_table_path(folder, "ip_range_lines"),
        rules=get_table_path(folder, "topic_rule_lines"),
        dimensions=store,
    )
    members = union_dimensions(read_dimensions(spark, store, (LOCATION, TOPIC)))
    flagged_members = new_members.withColumn("added", F.lit(True))
    return members.join(flagged_members, members.columns, "left").fillna(
        False, ["added"]
    )


def extend_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing request hours into the time dimension and return the updated table."""
    store = copy_dimensions(spark, folder, [TIME])
    requests_path = get_table_path(folder, "request_log")
    jobs.extend_time_dimension(spark, request_table=requests_path, dimensions=store)
    return open_dimension_table(spark, store, TIME).read()


def rekey_star_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign the topic dimension's surrogate keys and return the updated star table."""
    star = copy_dataset_table(spark, folder, "star_hits")
    jobs.rekey_star_topics(
        spark,
        star_table=star.folder,
        dimensions=copy_dimensions(spark, folder, [TOPIC]),
        work_folder=create_scratch_folder(spark),
    )
    return star.read()
