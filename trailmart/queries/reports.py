"""Queries for the page-view fact table and the reports published from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.jobs import adhoc, end_to_end, publish
from trailmart.operators import reports
from trailmart.operators.star import pv_fact, with_pv_total
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import log_files
from trailmart.sources.dataset import get_dataset_store, load, get_table_path
from trailmart.sources.layouts import LABEL_DIMENSIONS
from trailmart.sources.tables import read_dimensions

# Hit and unique visitor counts by traffic source, device type and daypart.
SOURCE_BY_DEVICE_STATEMENT = """
SELECT s.referer AS source, d.pcormove AS device,
       CASE WHEN t.hour BETWEEN 8 AND 17 THEN 'office hours' ELSE 'after hours' END AS day_part,
       count(*) AS hits, count(DISTINCT h.sessionid) AS visitors
FROM star_hits h
JOIN dim_source s ON s.id = h.referer
JOIN dim_pcormove d ON d.id = h.useragent
JOIN dim_time t ON t.id = h.timeid
GROUP BY ALL
"""


def export_pv_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the page-view fact table: one row per hit with five dimension keys."""
    store = create_scratch_folder(spark)
    publish.export_pv_fact(
        spark, star_table=get_table_path(folder, "star_hits"), report_store=store
    )
    return publish.get_published_table(spark, store, "pv_fact").read()


def hits_with_topic_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row with the total page views for its topic."""
    return with_pv_total(pv_fact(load(spark, folder, "star_hits")), "columnid").drop(
        "pv"
    )


def count_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hits in the star table as a control total for load reconciliation."""
    return reports.count_requests(load(spark, folder, "star_hits"))


def count_hits_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits by device, topic, region and source. A null label indicates unmatched hits."""
    dimensions = read_dimensions(spark, get_dataset_store(folder), LABEL_DIMENSIONS)
    return reports.count_hits_by_dimension(load(spark, folder, "star_hits"), dimensions)


def publish_pv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven page-view reports and return their union."""
    store = create_scratch_folder(spark)
    publish.publish_pv_reports(
        spark,
        star_table=get_table_path(folder, "star_hits"),
        dimensions=get_dataset_store(folder),
        report_store=store,
    )
    return _read_published_reports(spark, store)


def raw_log_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on the log files and return the seven page-view reports."""
    store = create_scratch_folder(spark)
    end_to_end.raw_log_to_reports(
        spark,
        logs=log_files(spark, folder),
        ip_ranges=get_table_path(folder, "ip_range_lines"),
        agents=get_table_path(folder, "agent_lines"),
        rules=get_table_path(folder, "topic_rule_lines"),
        dimensions=get_dataset_store(folder),
        work_folder=create_scratch_folder(spark),
        report_store=store,
    )
    return _read_published_reports(spark, store)


def pv_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by device type."""
    return _build_report(spark, folder, "pv_pcormove")


def pv_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by site topic."""
    return _build_report(spark, folder, "pv_topic")


def pv_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by region."""
    return _build_report(spark, folder, "pv_location")


def pv_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by traffic source."""
    return _build_report(spark, folder, "pv_referer")


def pv_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by hour of day across all dates, sorted by hour."""
    return _build_report(spark, folder, "pv_hour").orderBy("hour")


def top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three topics by page views, with their rank."""
    return _build_report(spark, folder, "pv_topic_rank")


def top_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three hours of the day by page views, with their rank."""
    return _build_report(spark, folder, "pv_hour_rank")


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    statement: str = SOURCE_BY_DEVICE_STATEMENT,
    database: str | None = None,
) -> DataFrame:
    """Run a SQL statement on the dataset's tables. Defaults to traffic by source and device."""
    store = get_dataset_store(folder)
    return adhoc.adhoc_sql(spark, statement=statement, tables=store, database=database)


def _build_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    report = next(report for report in reports.PV_REPORTS if report.name == name)
    dimensions = read_dimensions(spark, get_dataset_store(folder), [report.dimension])
    totals_df = reports.pv_per_label(load(spark, folder, "star_hits"), dimensions)
    return reports.select_report_rows(totals_df, report)


def _read_published_reports(spark: SparkSession, store: str) -> DataFrame:
    report_dfs = [
        publish.get_published_table(spark, store, report.name)
        .read()
        .withColumn("label", F.col(report.dimension.label).cast("string"))
        .withColumn("report", F.lit(report.name))
        for report in reports.PV_REPORTS
    ]
    return union_all(report_dfs).select("report", "label", "sum_pv", "rank")
