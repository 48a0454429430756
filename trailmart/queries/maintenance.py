"""Table maintenance queries for late-arriving data, new partitions and IP range updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.jobs import housekeeping
from trailmart.jobs import maintenance as jobs
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import (
    create_scratch_database,
    new_scratch_table,
    copy_dataset_table,
)
from trailmart.sources.dataset import get_table_path
from trailmart.sources.layouts import REJECTED_LOG_LINES
from trailmart.sources.tables import ParquetTable


def merge_late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving requests, skipping existing ones, and return the request table."""
    requests = copy_dataset_table(spark, folder, "request_log")
    jobs.merge_late_log_lines(
        spark,
        logs=get_table_path(folder, "access_log"),
        ip_ranges=get_table_path(folder, "ip_range_lines"),
        request_table=requests.folder,
        quarantine=new_scratch_table(spark, REJECTED_LOG_LINES).folder,
    )
    return requests.read()


def restate_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute stored requests' districts from the current IP ranges and return the changes."""
    changes = new_scratch_table(spark, jobs.DISTRICT_CHANGES)
    jobs.restate_districts(
        spark,
        request_table=copy_dataset_table(spark, folder, "request_log").folder,
        ip_ranges=get_table_path(folder, "ip_range_lines"),
        changes_table=changes.folder,
        work_folder=create_scratch_folder(spark),
    )
    return changes.read()


def refresh_daily_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh daily page views per topic from two batches of star partitions."""
    star = copy_dataset_table(spark, folder, "star_hits")
    summary = new_scratch_table(spark, jobs.DAILY_PV)
    work_folder = create_scratch_folder(spark)
    for batch in _split_partitions_in_half(star):
        jobs.refresh_daily_pv(
            spark,
            star_table=star.folder,
            summary_table=summary.folder,
            work_folder=work_folder,
            partitions=batch,
        )
    return summary.read().select("day", "columnid", "sum_pv", "last_time")


def visitor_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each visitor's SCD Type 2 region history from two batches of star partitions."""
    star = copy_dataset_table(spark, folder, "star_hits")
    history = new_scratch_table(spark, jobs.REGION_HISTORY)
    work_folder = create_scratch_folder(spark)
    for batch in _split_partitions_in_half(star):
        jobs.update_region_history(
            spark,
            star_table=star.folder,
            history_table=history.folder,
            work_folder=work_folder,
            partitions=batch,
        )
    return history.read().drop("bucket")


def archive_old_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive partitions before March 2024 to ORC and return all requests with their `tier`."""
    live_table = copy_dataset_table(spark, folder, "request_log")
    archive_table = f"{create_scratch_database(spark)}.archive"
    housekeeping.archive_old_requests(
        spark,
        request_table=live_table.folder,
        archive_table=archive_table,
        cutoff="2024-03-01",
        work_folder=create_scratch_folder(spark),
        storage_format="orc",
    )
    tiers = {"archive": spark.table(archive_table), "live": live_table.read()}
    return union_all(
        df.select(F.lit(tier).alias("tier"), "*") for tier, df in tiers.items()
    )


def _split_partitions_in_half(star: ParquetTable) -> tuple[list[str], list[str]]:
    partitions = star.partitions_of(star.files())
    midpoint = len(partitions) // 2
    return partitions[:midpoint], partitions[midpoint:]
