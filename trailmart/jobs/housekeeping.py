"""Partition housekeeping: archival, small-file compaction and visitor data erasure.

Each job rewrites only the affected partitions and stages their new content in `work_folder`
first. An interrupted job can be restarted with the same folder without data loss or duplicates.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.requests import is_present
from trailmart.functions.times import day_of, logged_time
from trailmart.plans.combine import run_together, union_all
from trailmart.plans.snapshots import snapshot
from trailmart.session import counts_from_footers
from trailmart.sources.layouts import (
    DATE_PARTITION_COLUMNS,
    REQUESTS,
    STAR,
    TableLayout,
)
from trailmart.sources.recovery import CheckpointJournal, StagingArea, compute_digest
from trailmart.sources.tables import CatalogTable, ParquetTable, open_table

ERASURE_LIST = TableLayout("sessionid STRING")
ERASURE_REPORT = TableLayout(
    "table_name STRING, yearstr STRING, monthstr STRING, daystr STRING, erased BIGINT, kept BIGINT"
)


def archive_old_requests(
    spark: SparkSession,
    *,
    request_table: str,
    archive_table: str,
    cutoff: str,
    work_folder: str,
    storage_format: str = "parquet",
) -> None:
    """Move the date partitions before `cutoff` (e.g. 2024-03-01) to a catalog table.

    `request_table` is a folder. `archive_table` names a catalog table, which is created in
    `storage_format` if it does not exist. Rows already archived for the same date are preserved.
    Partitions whose values do not form a valid date are not moved.
    """
    source = ParquetTable(spark, request_table, REQUESTS)
    archive = CatalogTable(
        spark, archive_table, REQUESTS, storage_format=storage_format
    )
    partition_date = day_of(
        logged_time(F.format_string("%s-%s-%s 00:00:00", *DATE_PARTITION_COLUMNS))
    )
    is_before_cutoff = partition_date < date.fromisoformat(cutoff)

    def build_archive_partitions() -> DataFrame:
        rows = source.read().filter(is_before_cutoff)
        return rows.union(
            archive.create_if_absent().read_partitions(source.partitions_of(rows))
        )

    staging = StagingArea(spark, work_folder)
    staged = staging.stage(
        f"archive {request_table} in {archive_table}", build_archive_partitions
    )
    archive.replace_partitions(staged)
    _truncate_partitions(source, source.partitions_of(staged))
    staging.release()


def compact_star_files(
    spark: SparkSession,
    *,
    star_table: str,
    work_folder: str,
    rows_per_file: int = 1_000_000,
) -> None:
    """Compact the partitions in a star table folder that have too many files or an oversized file.

    A partition may have up to `ceil(2 * rows / rows_per_file)` files. The data is unchanged.
    """
    star = ParquetTable(spark, star_table, STAR)
    partition_name = star.partition_name().alias("name")

    def read_partitions_to_compact() -> DataFrame:
        row_counts = (
            star.read().groupBy(*DATE_PARTITION_COLUMNS, "_metadata.file_path").count()
        )
        partitions_to_compact = (
            union_all([row_counts, star.files()])
            .groupBy(*DATE_PARTITION_COLUMNS)
            .agg(
                F.count("path").alias("files"),
                F.sum("count").alias("rows"),
                F.max("count").alias("largest"),
            )
            .filter(
                (F.col("files") > F.ceil(2 * F.col("rows") / rows_per_file))
                | (F.col("largest") > rows_per_file)
            )
        )
        return star.read_partitions(star.partitions_of(partitions_to_compact))

    staging = StagingArea(spark, work_folder)
    staged = staging.stage(f"compact {star_table}", read_partitions_to_compact)
    # Each shard is sized to fill at least one file and writes at most one undersized file.
    num_shards = F.greatest(F.floor(F.count("*") / rows_per_file), F.lit(1)).alias(
        "shards"
    )
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("lot")
    sharded = (
        staged.select("*", partition_name, salt)
        .join(snapshot(staged.groupBy(partition_name).agg(num_shards)), "name")
        .repartition(*DATE_PARTITION_COLUMNS, F.pmod("lot", "shards"))
    )
    ParquetTable(spark, star_table, STAR, rows_per_file).replace_partitions(
        sharded, regroup=False
    )
    staging.release()


def erase_visitors(
    spark: SparkSession,
    *,
    request_table: str,
    star_table: str,
    erasure_list: str,
    work_folder: str,
) -> DataFrame:
    """Delete the rows of the listed `sessionid`s from the request and star table folders.

    Returns erased and retained row counts per partition. Null, empty and `-` ids are ignored.
    `work_folder` is specific to this erasure list and contains none of the erased rows.
    """
    tables = {
        "request_log": ParquetTable(spark, request_table, REQUESTS),
        "star_hits": ParquetTable(spark, star_table, STAR),
    }
    requested_ids = open_table(spark, erasure_list, ERASURE_LIST).read()
    ids_to_erase = snapshot(requested_ids.filter(is_present("sessionid")).distinct())
    plan = ParquetTable(spark, f"{work_folder}/plan", ERASURE_REPORT)

    def build_erasure_plan() -> DataFrame:
        rows = union_all(
            table.read().select(
                F.lit(name).alias("table_name"), *DATE_PARTITION_COLUMNS, "sessionid"
            )
            for name, table in tables.items()
        )
        return (
            rows.join(
                ids_to_erase.withColumn("listed", F.lit(True)), "sessionid", "left"
            )
            .groupBy("table_name", *DATE_PARTITION_COLUMNS)
            .agg(
                F.count("listed").alias("erased"),
                F.count_if(F.isnull("listed")).alias("kept"),
            )
        )

    def erase_from_table(name: str, table: ParquetTable) -> None:
        affected_partitions = plan.read().filter(
            (F.col("table_name") == name) & (F.col("erased") > 0)
        )

        def get_retained_rows() -> DataFrame:
            rows = table.read_partitions(table.partitions_of(affected_partitions))
            return rows.join(ids_to_erase, "sessionid", "left_anti")

        staging = StagingArea(spark, f"{work_folder}/{name}")
        table.replace_partitions(staging.stage("erase", get_retained_rows))
        _truncate_partitions(
            table, table.partitions_of(affected_partitions.filter("kept = 0"))
        )
        staging.release()

    journal = CheckpointJournal(spark, f"{work_folder}/journal")
    journal.claim(request_table, star_table, compute_digest(ids_to_erase))
    journal.once("plan", lambda: plan.replace(build_erasure_plan()))
    for name, table in tables.items():
        journal.once(name, partial(erase_from_table, name, table))
    with counts_from_footers(spark):
        retained_counts = [
            _count_retained_rows(name, table) for name, table in tables.items()
        ]
        return snapshot(
            union_all([plan.read().drop("kept"), *retained_counts])
            .groupBy("table_name", *DATE_PARTITION_COLUMNS)
            .agg(
                F.sum("erased").alias("erased"),
                F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"),
            )
        )


def _count_retained_rows(table_name: str, table: ParquetTable) -> DataFrame:
    row_counts = (
        table.read().groupBy(*DATE_PARTITION_COLUMNS).agg(F.count("*").alias("kept"))
    )
    # An empty file's Parquet footer can produce a zero count for a partition with no rows.
    return row_counts.filter("kept > 0").withColumn("table_name", F.lit(table_name))


def _truncate_partitions(table: ParquetTable, partition_names: Iterable[str]) -> None:
    run_together(
        table.spark, [partial(table.empty_partition, name) for name in partition_names]
    )
