"""Append-only streaming jobs for parsed log lines, star table rows and deduplicated requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import day_of, within_times
from trailmart.operators.devices import parse_known_agents
from trailmart.operators.parsing import (
    REQUEST_FIELDS,
    parse_timestamped_requests,
    get_rejected_lines,
)
from trailmart.operators.requests import classify_successful_requests
from trailmart.operators.star import LOOKUP_DIMENSIONS, build_star_rows
from trailmart.operators.topics import parse_topic_rules
from trailmart.plans.combine import unseen_wide_rows
from trailmart.sources.layouts import (
    LOG_LINES,
    REJECTED_LOG_LINES,
    REQUESTS,
    STAR,
    TableLayout,
)
from trailmart.sources.tables import ParquetTable, read_dimensions
from trailmart.sources.text_files import to_log_lines, read_lookup_lines
from trailmart.streaming.runtime import (
    build_file_sink,
    read_parquet_stream,
    run_streams,
    build_stream_reader,
)

UNIQUE_REQUESTS = TableLayout(
    "ip STRING, sessionid STRING, time TIMESTAMP_NTZ, url STRING, status STRING, "
    "sentbytes STRING, referer STRING, useragent STRING, day DATE",
    ("day",),
)
DATED_RAW = TableLayout(f"line_id BIGINT, {UNIQUE_REQUESTS.schema}", ("day",))


def stream_ingest_access_log(
    spark: SparkSession,
    *,
    source: str,
    raw_table: str,
    quarantine: str,
    checkpoint: str,
    archived: bool = False,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Parse incoming log files into a raw table partitioned by day, with exactly-once semantics.

    Lines that are malformed or lack a valid timestamp are quarantined. The input is plain text or,
    if `archived` is set, Parquet files of lines that already have a `line_id`.
    """
    if archived:
        lines_df = read_parquet_stream(spark, source, LOG_LINES, files_per_batch)
    else:
        lines_df = to_log_lines(
            build_stream_reader(spark, files_per_batch).text(source)
        )
    requests_df = parse_timestamped_requests(lines_df).withColumn("day", day_of("time"))
    writers = {
        "requests": build_file_sink(requests_df, raw_table, DATED_RAW),
        "quarantine": build_file_sink(
            get_rejected_lines(lines_df), quarantine, REJECTED_LOG_LINES
        ),
    }
    run_streams(writers, checkpoint, every_seconds)


def stream_load_star(
    spark: SparkSession,
    *,
    source: str,
    agents: str,
    rules: str,
    dimensions: str,
    star_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Classify incoming requests and append them to the star table, with exactly-once semantics.

    The lookup files and dimension tables must not change while the job is running.
    """
    classified_df = classify_successful_requests(
        read_parquet_stream(spark, source, REQUESTS, files_per_batch),
        parse_known_agents(read_lookup_lines(spark, agents)),
        parse_topic_rules(read_lookup_lines(spark, rules)),
    )
    hits_df = build_star_rows(
        classified_df, read_dimensions(spark, dimensions, LOOKUP_DIMENSIONS)
    )
    run_streams(
        {"hits": build_file_sink(hits_df, star_table, STAR)}, checkpoint, every_seconds
    )


def stream_drop_repeated_requests(
    spark: SparkSession,
    *,
    source: str,
    request_table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Deduplicate and append incoming requests, regardless of how late duplicates arrive.

    Each batch inserts only rows that are not already in the table, so batch retries are
    idempotent. Requests with a null timestamp are quarantined.
    """
    table = ParquetTable(spark, request_table, UNIQUE_REQUESTS).create_if_absent()

    def append_new_requests(batch_df: DataFrame, _batch_id: int) -> None:
        stats_df = batch_df.agg(
            F.collect_set("day"), F.min("time"), F.max("time"), F.count("*")
        )
        days, min_time, max_time, row_count = stats_df.first()
        existing_df = table.read_days(days).filter(
            within_times("time", min_time, max_time)
        )
        with unseen_wide_rows(batch_df, existing_df, row_count) as new_df:
            table.append(new_df)

    requests_df = read_parquet_stream(spark, source, REQUESTS, files_per_batch)
    has_timestamp = F.col("time").isNotNull()
    valid_df = requests_df.filter(has_timestamp).select(
        *REQUEST_FIELDS, day_of("time").alias("day")
    )
    writers = {
        "requests": valid_df.writeStream.foreachBatch(append_new_requests),
        "quarantine": build_file_sink(
            requests_df.filter(~has_timestamp), quarantine, REQUESTS.unpartitioned()
        ),
    }
    run_streams(writers, checkpoint, every_seconds)
