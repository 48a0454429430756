"""Streaming sessionization that updates the visits table as late hits arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import day_of, seconds
from trailmart.operators.visits import (
    GAP_MINUTES,
    visit_timeout_seconds,
    merge_spans,
    filter_identified_hits,
    build_spans,
)
from trailmart.plans.combine import union_all
from trailmart.sources.layouts import STAR, TableLayout
from trailmart.sources.recovery import StagingArea
from trailmart.sources.tables import ParquetTable
from trailmart.streaming.runtime import (
    cached,
    keys_of,
    read_parquet_stream,
    run_streams,
)

LIVE_VISITS = TableLayout(
    "sessionid STRING, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, hits BIGINT, "
    "end_day DATE",
    ("end_day",),
)


def stream_visits(
    spark: SparkSession,
    *,
    source: str,
    visit_table: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Maintain a table of visits, including open ones, from hits that may arrive out of order.

    A late hit may extend a visit or merge two; superseded rows are removed. The table is
    partitioned by visit end date. A hit can only affect visits that end after it or shortly
    before, so older partitions are pruned regardless of visit duration. Only visits for cookies
    in the batch are merged again. Other visits in a changed partition are copied unchanged.
    """
    table = ParquetTable(spark, visit_table, LIVE_VISITS).create_if_absent()
    staging = StagingArea(spark, f"{checkpoint}/staged")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            keys_of(batch, ["sessionid"]) as cookies,
            cached(
                _merge_hits_into_visits(table, batch, cookies, gap_minutes)
            ) as visits,
        ):
            build_changes = partial(_build_changed_partitions, table, cookies, visits)
            staged = staging.stage(f"batch {batch_id}", build_changes)
        table.replace_partitions(
            staged.filter(F.col("hits").isNotNull()), regroup=False
        )
        visit_counts = staged.groupBy("end_day").agg(F.count("hits").alias("visits"))
        for empty_partition in visit_counts.filter(F.col("visits") == 0).collect():
            table.replace_day(empty_partition.end_day, table.no_rows())

    hits = filter_identified_hits(
        read_parquet_stream(spark, source, STAR, files_per_batch)
    )
    writer = hits.select("sessionid", "time").writeStream.foreachBatch(upsert_batch)
    run_streams({"visits": writer}, checkpoint, every_seconds)


def _merge_hits_into_visits(
    table: ParquetTable, hits: DataFrame, cookies: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge `hits` with the given cookies' stored visits that end late enough to be affected."""
    cutoff_time = F.min("time") - seconds(visit_timeout_seconds(gap_minutes))
    cutoff_day = hits.select(day_of(cutoff_time)).first()[0]
    stored_day = F.col("end_day")
    stored_visits = (
        table.read()
        .filter(stored_day >= F.lit(cutoff_day))
        .join(cookies, "sessionid", "semi")
    )
    return merge_spans(
        union_all([stored_visits, build_spans(hits, gap_minutes=gap_minutes)]),
        F.bool_or(stored_day.isNull()).alias("changed"),
        F.min(stored_day).alias("earliest_stored_day"),
        gap_minutes=gap_minutes,
    ).withColumn("end_day", day_of("visit_end"))


def _build_changed_partitions(
    table: ParquetTable, cookies: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return all visits in each changed partition, plus a marker row with only `end_day` set.

    The marker row identifies partitions left empty when their only visit moves to a later day.
    """
    affected_range = F.sequence(F.coalesce("earliest_stored_day", "end_day"), "end_day")
    partition_markers = (
        visits.filter("changed")
        .select(F.explode(affected_range).alias("end_day"))
        .distinct()
    )
    affected_dates = [row.end_day for row in partition_markers.collect()]
    unchanged_visits = table.read_days(affected_dates).join(
        cookies, "sessionid", "anti"
    )
    merged_visits = visits.filter(F.col("end_day").isin(affected_dates)).select(
        *LIVE_VISITS.columns
    )
    return union_all(
        [
            unchanged_visits,
            merged_visits.hint("rebalance", "end_day"),
            partition_markers,
        ]
    )
