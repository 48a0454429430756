"""Queries that replay a stored table through each streaming job and return its final output."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.visits import with_depth_and_duration, cast_depth_to_int
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.queries.scratch import new_scratch_table
from trailmart.sources.dataset import get_dataset_store, load, get_table_path
from trailmart.sources.layouts import STAR
from trailmart.streaming import ingest, reports, visits
from trailmart.streaming.runtime import prepare_replay


def stream_ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all log lines and return the day-partitioned raw table."""
    sink = new_scratch_table(spark, ingest.DATED_RAW)
    ingest.stream_ingest_access_log(
        spark,
        raw_table=sink.folder,
        quarantine=create_scratch_folder(spark),
        archived=True,
        **_build_replay_args(spark, folder, "access_log"),
    )
    return sink.read()


def stream_load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all requests into a new star table and return its rows."""
    sink = new_scratch_table(spark, STAR)
    ingest.stream_load_star(
        spark,
        agents=get_table_path(folder, "agent_lines"),
        rules=get_table_path(folder, "topic_rule_lines"),
        dimensions=get_dataset_store(folder),
        star_table=sink.folder,
        **_build_replay_args(spark, folder, "request_log"),
    )
    return sink.read()


def stream_drop_repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all requests and return the deduplicated rows."""
    sink = new_scratch_table(spark, ingest.UNIQUE_REQUESTS)
    ingest.stream_drop_repeated_requests(
        spark,
        request_table=sink.folder,
        quarantine=create_scratch_folder(spark),
        **_build_replay_args(spark, folder, "request_log"),
    )
    return sink.read().drop("day")


def stream_hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all hits and return page views and unique visitors by hour and traffic source."""
    sink = new_scratch_table(spark, reports.HOURLY_PV_UV)
    reports.stream_hourly_pv_uv(
        spark,
        dimensions=get_dataset_store(folder),
        report_table=sink.folder,
        **_build_replay_args(spark, folder, "star_hits"),
    )
    return sink.read().drop("day")


def stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all hits and return the visit table, corrected for late-arriving hits."""
    sink = new_scratch_table(spark, visits.LIVE_VISITS)
    visits.stream_visits(
        spark, visit_table=sink.folder, **_build_replay_args(spark, folder, "star_hits")
    )
    visits_df = cast_depth_to_int(with_depth_and_duration(sink.read()))
    return visits_df.select("sessionid", "visit_start", "visit_end", "steplength")


def stream_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all requests and return server error counts and alerts per one-hour sliding window."""
    sink = new_scratch_table(spark, reports.ERROR_ALERTS)
    replay_args = _build_replay_args(spark, folder, "request_log")
    reports.stream_error_alerts(spark, report_table=sink.folder, **replay_args)
    return sink.read()


def stream_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all requests and return the ten most viewed pages per day."""
    sink = new_scratch_table(spark, reports.TOP_PAGES)
    replay_args = _build_replay_args(spark, folder, "request_log")
    reports.stream_top_pages(spark, report_table=sink.folder, **replay_args)
    return sink.read().select("day", "position", "page", "views")


def stream_redirect_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all requests and return each redirect with its follow-up request time, if any."""
    sink = new_scratch_table(spark, reports.REDIRECTS)
    replay_args = _build_replay_args(spark, folder, "request_log")
    reports.stream_redirect_follow_ups(spark, report_table=sink.folder, **replay_args)
    return sink.read().drop("slot", "day")


def _build_replay_args(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Stage a dataset table for micro-batch replay and return the streaming job's arguments."""
    work_dir = create_scratch_folder(spark)
    replay_source = prepare_replay(load(spark, folder, name), f"{work_dir}/arrivals")
    return {**replay_source._asdict(), "checkpoint": f"{work_dir}/checkpoint"}
