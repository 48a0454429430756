"""Streaming reports: hourly traffic, top pages, error alerts and redirect follow-ups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import once
from trailmart.functions.requests import is_present, is_static_asset
from trailmart.functions.text import integer_value
from trailmart.functions.times import MINUTE, day_of, hour_start, seconds, time_bucket
from trailmart.operators.requests import page_requests
from trailmart.plans.ordered import top_n_per_group
from trailmart.sources.layouts import REQUESTS, SOURCE, STAR, TableLayout
from trailmart.sources.recovery import StagingArea
from trailmart.sources.tables import open_dimension_table, open_table
from trailmart.streaming.ledger import build_daily_report_sink
from trailmart.streaming.runtime import cached, read_parquet_stream, run_streams

HOURLY_PV_UV = TableLayout(
    "hour_start TIMESTAMP_NTZ, source STRING, pv BIGINT, uv BIGINT, day DATE", ("day",)
)
TOP_PAGES = TableLayout("position INT, page STRING, views BIGINT, day DATE", ("day",))
ERROR_ALERTS = TableLayout(
    "span_start TIMESTAMP_NTZ, requests BIGINT, errors BIGINT, alert BOOLEAN"
)
REDIRECTS = TableLayout(
    "sessionid STRING, redirect_time TIMESTAMP_NTZ, url STRING, follow_time TIMESTAMP_NTZ, "
    "slot BIGINT, day DATE",
    ("day",),
)

REDIRECT_STATUSES = (301, 302)
FOLLOW_UP_SECONDS = 10

# Redirects are matched within slots of this length. It divides a day evenly, so no slot crosses midnight.
_REDIRECT_SLOT_DURATION = 10 * MINUTE


def stream_hourly_pv_uv(
    spark: SparkSession,
    *,
    source: str,
    dimensions: str,
    report_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Incrementally update page views and exact unique visitors per hour and traffic source."""
    source_dim_df = (
        open_dimension_table(spark, dimensions, SOURCE)
        .read()
        .toDF("referer", "source")
        .dropna()
    )

    def aggregate_pv_uv(entries: DataFrame) -> DataFrame:
        return (
            entries.join(source_dim_df, "referer")
            .groupBy("day", "hour_start", "source")
            .agg(F.sum("count").alias("pv"), F.count_distinct("sessionid").alias("uv"))
        )

    hits_df = (
        read_parquet_stream(spark, source, STAR, files_per_batch)
        .filter(F.col("time").isNotNull())
        .withColumns({"day": day_of("time"), "hour_start": hour_start("time")})
        .select("day", "hour_start", "referer", "sessionid")
    )
    report = open_table(spark, report_table, HOURLY_PV_UV)
    writer = build_daily_report_sink(
        hits_df, ["hour_start"], aggregate_pv_uv, report, checkpoint
    )
    run_streams({"hours": writer}, checkpoint, every_seconds)


def stream_top_pages(
    spark: SparkSession,
    *,
    source: str,
    report_table: str,
    checkpoint: str,
    count: int = 10,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Incrementally update the ranking of each day's `count` most viewed pages.

    View counts never decrease, so only pages in the current batch can displace ranked pages.
    """

    def aggregate_page_views(entries: DataFrame) -> DataFrame:
        return entries.groupBy("day", "page").agg(F.sum("count").alias("views"))

    def select_top_pages(totals_df: DataFrame) -> DataFrame:
        return top_n_per_group(totals_df, count, ["day"], [F.desc("views"), "page"])

    requests_df = read_parquet_stream(spark, source, REQUESTS, files_per_batch)
    views_df = (
        page_requests(requests_df.filter(F.col("time").isNotNull()))
        .filter(~is_static_asset("path"))
        .select(day_of("time").alias("day"), "page")
    )
    report = open_table(spark, report_table, TOP_PAGES)
    writer = build_daily_report_sink(
        views_df, ["page"], aggregate_page_views, report, checkpoint, select_top_pages
    )
    run_streams({"pages": writer}, checkpoint, every_seconds)


def stream_error_alerts(
    spark: SparkSession,
    *,
    source: str,
    report_table: str,
    checkpoint: str,
    min_errors: int = 3,
    min_error_share: float = 0.2,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Count requests and server errors in one-hour windows sliding by 15 minutes, and flag outages.

    The counts are kept in Spark's state store, which grows by 96 rows a day regardless of traffic
    volume. After each batch, the updated windows are upserted into the report.
    """
    report = open_table(spark, report_table, ERROR_ALERTS).create_if_absent()
    staging = StagingArea(spark, f"{checkpoint}/staged")

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        def merge_with_report() -> DataFrame:
            return (
                report.read()
                .join(batch_df, "span_start", "left_anti")
                .unionByName(batch_df)
            )

        with cached(batch_df):
            # State is committed only after the batch is fully evaluated, so force that on retries too.
            batch_df.count()
            report.replace(staging.stage(f"batch {batch_id}", merge_with_report))

    errors = F.col("errors")
    requests = F.col("requests")
    should_alert = (errors >= min_errors) & (errors / requests >= min_error_share)
    windows_df = (
        read_parquet_stream(spark, source, REQUESTS, files_per_batch)
        .select("time", once(integer_value("status")).alias("code"))
        .groupBy(F.window("time", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("code").between(500, 599)).alias("errors"),
        )
        .select(
            F.col("window.start").alias("span_start"),
            requests,
            errors,
            should_alert.alias("alert"),
        )
    )
    writer = windows_df.writeStream.outputMode("update").foreachBatch(upsert)
    run_streams({"spans": writer}, checkpoint, every_seconds)


def stream_redirect_follow_ups(
    spark: SparkSession,
    *,
    source: str,
    report_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Match each redirect with the visitor's first successful request in the next ten seconds.

    `follow_time` is null until a match is found, and is updated if an earlier match arrives late.
    """
    status_code = F.col("code")
    is_redirect = status_code.isin(*REDIRECT_STATUSES) & F.col("url").isNotNull()
    events_df = (
        read_parquet_stream(spark, source, REQUESTS, files_per_batch)
        .filter(is_present("sessionid") & F.col("time").isNotNull())
        .withColumn("code", once(integer_value("status")))
        .filter(is_redirect | status_code.between(200, 299))
        .select("sessionid", "time", F.when(is_redirect, F.col("url")).alias("url"))
    )
    report = open_table(spark, report_table, REDIRECTS)
    keys = ["sessionid", "slot"]
    writer = build_daily_report_sink(
        _assign_time_slots(events_df), keys, _match_redirects, report, checkpoint
    )
    run_streams({"redirects": writer}, checkpoint, every_seconds)


def _assign_time_slots(events_df: DataFrame) -> DataFrame:
    """Assign each event to its time slot.

    Successful requests (null `url`) are also copied to the previous slot if they could match a
    redirect there.
    """
    time = F.col("time")
    lookback_start = time - seconds(FOLLOW_UP_SECONDS)
    spans_slots = time_bucket(lookback_start, _REDIRECT_SLOT_DURATION) < time_bucket(
        time, _REDIRECT_SLOT_DURATION
    )
    slot_times = F.when(
        F.col("url").isNull() & spans_slots, F.array(time, lookback_start)
    )
    return (
        events_df.withColumn("filed", F.explode(slot_times.otherwise(F.array(time))))
        .withColumns(
            {
                "slot": time_bucket("filed", _REDIRECT_SLOT_DURATION),
                "day": day_of("filed"),
            }
        )
        .drop("filed")
    )


def _match_redirects(entries: DataFrame) -> DataFrame:
    lookahead_window = Window.partitionBy("sessionid", "slot").orderBy(F.desc("time"))
    next_success_time = F.min(F.when(F.col("url").isNull(), F.col("time"))).over(
        lookahead_window
    )
    is_follow_up = F.col("next_success") <= F.col("time") + seconds(FOLLOW_UP_SECONDS)
    return (
        entries.withColumn("next_success", next_success_time)
        .filter(F.col("url").isNotNull())
        .withColumn("follow_time", F.when(is_follow_up, F.col("next_success")))
        .withColumnRenamed("time", "redirect_time")
        .select(*REDIRECTS.columns)
        .distinct()
    )
