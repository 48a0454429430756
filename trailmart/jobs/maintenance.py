"""Incremental table updates for late-arriving logs, new partitions and changed IP ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import date_parts, day_of, within_times
from trailmart.operators.history import build_region_history, get_region_observations
from trailmart.operators.parsing import (
    REQUEST_FIELDS,
    parse_timestamped_requests,
    get_rejected_lines,
)
from trailmart.operators.regions import build_ip_blocks, with_district
from trailmart.plans.combine import union_all, unseen_wide_rows
from trailmart.plans.snapshots import release, snapshot
from trailmart.sources.layouts import (
    DATE_PARTITION_COLUMNS,
    REJECTED_LOG_LINES,
    REQUESTS,
    STAR,
    TableLayout,
)
from trailmart.sources.recovery import StagingArea
from trailmart.sources.tables import ParquetTable, open_table
from trailmart.sources.text_files import read_log_lines, read_lookup_lines

DAILY_PV = TableLayout(
    "columnid BIGINT, sum_pv BIGINT, last_time TIMESTAMP_NTZ, day DATE", ("day",)
)
DISTRICT_CHANGES = TableLayout(
    "ip STRING, old_district STRING, new_district STRING, requests BIGINT"
)
REGION_HISTORY = TableLayout(
    "sessionid STRING, version BIGINT, districtid BIGINT, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ, bucket INT",
    ("bucket",),
)

_HISTORY_BUCKETS = 16
_REGION_OBSERVATIONS = TableLayout(
    "sessionid STRING, time TIMESTAMP_NTZ, district BIGINT, day DATE", ("day",)
)
_CONTRIBUTIONS = TableLayout(f"source STRING, {DAILY_PV.schema}")
_PROCESSED_PARTITIONS = TableLayout("source STRING")


def merge_late_log_lines(
    spark: SparkSession,
    *,
    logs: str,
    ip_ranges: str,
    request_table: str,
    quarantine: str,
) -> None:
    """Insert late-arriving or redelivered requests that are not yet in the request table.

    Requests are matched on their eight logged fields, regardless of partition date. Existing rows
    are never updated, so a retry or rerun inserts only the missing rows. The quarantine is
    overwritten with the lines that are malformed or have no valid timestamp.
    """
    lines = read_log_lines(spark, logs)
    table = open_table(spark, request_table, REQUESTS).create_if_absent()
    parsed = snapshot(parse_timestamped_requests(lines, keep_untimed=True))
    rejected = parsed.filter("time IS NULL").select(*lines.columns)
    open_table(spark, quarantine, REJECTED_LOG_LINES).replace(
        get_rejected_lines(rejected)
    )
    incoming = parsed.filter("time IS NOT NULL").select(*REQUEST_FIELDS)
    min_time, max_time, row_count = incoming.agg(
        F.min("time"), F.max("time"), F.count("*")
    ).first()
    existing = table.read().filter(within_times("time", min_time, max_time))
    # Spark does not push TIMESTAMP_NTZ filters down to Parquet. Scan only the time column to find
    # the date partitions that could contain a match, then read just those in full.
    existing = existing.filter(
        table.partition_name().isin(table.partitions_of(existing))
    )
    ip_blocks = build_ip_blocks(read_lookup_lines(spark, ip_ranges))
    partition_columns = dict(
        zip(DATE_PARTITION_COLUMNS, date_parts("time"), strict=True)
    )
    with unseen_wide_rows(incoming, existing, row_count) as new_requests:
        table.append(
            with_district(new_requests, ip_blocks).withColumns(partition_columns)
        )


def restate_districts(
    spark: SparkSession,
    *,
    request_table: str,
    ip_ranges: str,
    changes_table: str,
    work_folder: str,
) -> None:
    """Recompute the districts of stored requests from the current IP ranges and report the changes.

    Only date partitions with changes are rewritten. Their new rows are staged in `work_folder`, so
    an interrupted job can be restarted with the same folder without losing rows or the report.
    """
    table = open_table(spark, request_table, REQUESTS)

    def report_and_restate() -> DataFrame:
        ip_blocks = snapshot(build_ip_blocks(read_lookup_lines(spark, ip_ranges)))
        changes = snapshot(_district_changes(table.read(), ip_blocks))
        report = changes.groupBy("ip", "old_district", "new_district").agg(
            F.sum("requests").alias("requests")
        )
        open_table(spark, changes_table, DISTRICT_CHANGES).replace(report)
        return with_district(
            table.read_partitions(table.partitions_of(changes)), ip_blocks
        )

    staging = StagingArea(spark, work_folder)
    table.replace_partitions(
        staging.stage(f"restate {request_table}", report_and_restate)
    )
    staging.release()


def _district_changes(requests: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    request_counts = requests.groupBy(
        *DATE_PARTITION_COLUMNS, "ip", F.col("district").alias("old_district")
    ).agg(F.count("*").alias("requests"))
    restated = with_district(request_counts, ip_blocks, "new_district")
    return restated.filter(~F.col("old_district").eqNullSafe(F.col("new_district")))


def refresh_daily_pv(
    spark: SparkSession,
    *,
    star_table: str,
    summary_table: str,
    work_folder: str,
    partitions: Sequence[str] | None = None,
) -> None:
    """Incrementally update the daily page-view summary per topic from new star partitions.

    `partitions` are named like `2024/01/05` and default to all partitions. Hits are aggregated by
    event date, so a late partition can increase the totals of earlier days. `work_folder` tracks
    each partition's contribution and whether it was processed. A partition is counted exactly once
    across redeliveries and interrupted runs, so it must be complete when it first arrives.
    """
    star = open_table(spark, star_table, STAR)
    summary = open_table(spark, summary_table, DAILY_PV).create_if_absent()
    contributions_table = ParquetTable(
        spark, f"{work_folder}/contributions", _CONTRIBUTIONS
    )
    processed_table = ParquetTable(
        spark, f"{work_folder}/done", _PROCESSED_PARTITIONS
    ).create_if_absent()

    delivered = star.partitions_of(star.read()) if partitions is None else partitions
    pending = sorted(
        set(delivered) - {row.source for row in processed_table.read().collect()}
    )
    if not pending:
        return

    contributions_table.append(
        star.read_partitions(pending)
        .groupBy(
            *DATE_PARTITION_COLUMNS,
            day_of("time").alias("day"),
            F.col("url").alias("columnid"),
        )
        .agg(F.count("*").alias("sum_pv"), F.max("time").alias("last_time"))
        .groupBy(star.partition_name().alias("source"), "day", "columnid")
        .agg(F.sum("sum_pv").alias("sum_pv"), F.max("last_time").alias("last_time"))
    )
    contributions = contributions_table.read()
    new_rows = contributions.filter(F.col("source").isin(pending))
    summary.replace_partitions(
        _daily_totals(contributions.join(new_rows, "day", "left_semi"))
    )
    processed_table.append(new_rows.select("source").distinct())


def _daily_totals(contributions: DataFrame) -> DataFrame:
    # Deduplicate first: a run interrupted before marking partitions as processed leaves duplicates.
    return (
        contributions.groupBy("source", "day", "columnid")
        .agg(F.max("sum_pv").alias("sum_pv"), F.max("last_time").alias("last_time"))
        .groupBy("day", "columnid")
        .agg(F.sum("sum_pv").alias("sum_pv"), F.max("last_time").alias("last_time"))
    )


def update_region_history(
    spark: SparkSession,
    *,
    star_table: str,
    history_table: str,
    work_folder: str,
    partitions: Sequence[str] | None = None,
) -> None:
    """Incrementally update each visitor's region history (SCD Type 2) from new star partitions.

    `partitions` are named like `2024/01/05` and default to all partitions. A late hit can split or
    merge validity periods, so region observations are retained in `work_folder`. Each visitor's
    history is rebuilt from these, starting at their earliest new hit; older days are not read.
    Partitions may be redelivered. An interrupted run must be retried before starting the next one.
    """
    star = open_table(spark, star_table, STAR)
    history = open_table(spark, history_table, REGION_HISTORY).create_if_absent()
    observations = ParquetTable(spark, f"{work_folder}/sightings", _REGION_OBSERVATIONS)
    bucket = F.pmod(F.xxhash64("sessionid"), F.lit(_HISTORY_BUCKETS)).cast("int")

    def rebuild_affected_buckets() -> DataFrame:
        hits = star.read() if partitions is None else star.read_partitions(partitions)
        new_observations = snapshot(
            get_region_observations(hits).withColumn("day", day_of("time"))
        )
        observations.append(new_observations)
        visitors = snapshot(
            new_observations.groupBy("sessionid").agg(F.min("time").alias("since"))
        )
        release(new_observations)
        first_day = visitors.select(day_of(F.min("since"))).first()[0]
        affected_buckets = history.partitions_of(visitors.withColumn("bucket", bucket))
        existing = history.read_partitions(affected_buckets).join(
            visitors, "sessionid", "left"
        )
        # The start of a validity period represents all observations within it.
        period_starts = existing.filter("valid_from < since").selectExpr(
            "sessionid", "valid_from AS time", "districtid AS district"
        )
        recent = (
            observations.read()
            .filter(F.col("day") >= first_day)
            .join(visitors, "sessionid")
        )
        rebuilt = build_region_history(
            union_all([period_starts, recent.filter("time >= since")])
        )
        rebuilt = rebuilt.withColumn("bucket", bucket).hint("rebalance", "bucket")
        return existing.filter("since IS NULL").drop("since").unionByName(rebuilt)

    staging = StagingArea(spark, f"{work_folder}/staged")
    staged = staging.stage(f"deliver {partitions}", rebuild_affected_buckets)
    history.replace_partitions(staged, regroup=False)
    staging.release()
