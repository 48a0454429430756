"""Queries for each warehouse layer, from raw log lines to the star table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import TIME_FORMAT
from trailmart.jobs import adhoc
from trailmart.jobs import layers as jobs
from trailmart.operators.parsing import malformed_lines
from trailmart.operators.requests import drop_static_assets
from trailmart.operators.star import partition_summary
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import (
    log_files,
    create_scratch_database,
    new_scratch_table,
    copy_dataset_table,
)
from trailmart.sources import layouts
from trailmart.sources.csv_copy import read_csv_copy, write_csv_copy
from trailmart.sources.dataset import get_dataset_store, load, get_table_path
from trailmart.sources.tables import ParquetTable

_MIXED_TIME_FORMATS = (TIME_FORMAT, "yyyy-MM-dd'T'HH:mm:ss", "dd/MMM/yyyy:HH:mm:ss Z")


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the raw table by parsing each well-formed log line into eight fields."""
    return _ingest(spark, log_files(spark, folder)).read()


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return unparseable log lines with their source location so they can be repaired."""
    return malformed_lines(load(spark, folder, "access_log"))


def date_mixed_format_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each parsed request's timestamp and partition date from three time formats."""
    request_table = new_scratch_table(spark, layouts.DATED_REQUESTS)
    jobs.date_mixed_format_logs(
        spark,
        logs=get_table_path(folder, "access_log"),
        request_table=request_table.folder,
        quarantine=new_scratch_table(spark, layouts.REJECTED_LOG_LINES).folder,
        time_formats=_MIXED_TIME_FORMATS,
    )
    partition_columns = layouts.DATED_REQUESTS.partition_by
    return request_table.read().select(
        "line_id", "logged_time", "format_no", "time", *partition_columns
    )


def enrich_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail table by enriching parsed requests with district, traffic source and date."""
    detail = new_scratch_table(spark, layouts.DETAIL)
    jobs.enrich_requests(
        spark,
        raw_table=_ingest(spark, get_table_path(folder, "access_log")).folder,
        ip_ranges=get_table_path(folder, "ip_range_lines"),
        detail_table=detail.folder,
    )
    return detail.read()


def filter_static_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out requests for images, scripts, style sheets and blog-engine files."""
    return drop_static_assets(load(spark, folder, "request_log"))


def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the classified table by labelling successful requests with device class and topic."""
    classified = new_scratch_table(spark, layouts.CLASSIFIED)
    jobs.classify_requests(
        spark,
        request_table=get_table_path(folder, "request_log"),
        agents=get_table_path(folder, "agent_lines"),
        rules=get_table_path(folder, "topic_rule_lines"),
        classified_table=classified.folder,
    )
    return classified.read()


def load_star_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load requests into a new star table, export it to CSV and return its rows."""
    star = new_scratch_table(spark, layouts.STAR)
    _load_star(star, folder, csv_copy=f"{create_scratch_folder(spark)}/csv")
    return star.read()


def reload_star_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load requests, overwriting matching star partitions; return control totals per partition."""
    star = copy_dataset_table(spark, folder, "star_hits")
    _load_star(star, folder, csv_copy=None)
    return partition_summary(star.read())


def restore_star_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the star table through CSV. The result must equal the original."""
    csv_path = f"{create_scratch_folder(spark)}/csv"
    write_csv_copy(load(spark, folder, "star_hits"), csv_path, files=0)
    return read_csv_copy(spark, csv_path, layouts.STAR)


def load_external_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse into external tables and count rows per dimension and star partition."""
    database = create_scratch_database(spark)
    adhoc.load_external_warehouse(
        spark,
        tables=get_dataset_store(folder),
        database=database,
        locations=create_scratch_folder(spark),
    )
    star, *dimensions = (
        spark.table(f"{database}.{name}") for name in adhoc.STAR_SCHEMA
    )
    row_count = F.count("*").alias("row_count")
    time_bounds = F.min("time").alias("first_time"), F.max("time").alias("last_time")
    counts = [
        star.groupBy(*layouts.DATE_PARTITION_COLUMNS).agg(row_count, *time_bounds)
    ]
    counts += [dimension.agg(row_count) for dimension in dimensions]
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(adhoc.STAR_SCHEMA, counts, strict=True)
    )


def _ingest(spark: SparkSession, logs: str) -> ParquetTable:
    raw = new_scratch_table(spark, layouts.RAW)
    quarantine = new_scratch_table(spark, layouts.REJECTED_LOG_LINES)
    jobs.ingest_access_log(
        spark, logs=logs, raw_table=raw.folder, quarantine=quarantine.folder
    )
    return raw


def _load_star(star: ParquetTable, folder: str, csv_copy: str | None) -> None:
    jobs.load_star_table(
        star.spark,
        request_table=get_table_path(folder, "request_log"),
        agents=get_table_path(folder, "agent_lines"),
        rules=get_table_path(folder, "topic_rule_lines"),
        dimensions=get_dataset_store(folder),
        star_table=star.folder,
        csv_copy=csv_copy,
        csv_files=0,
    )
