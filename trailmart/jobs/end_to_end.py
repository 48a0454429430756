"""End-to-end pipelines from raw log files to reports and visits."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmart.functions.times import TIME_FORMAT, day_of
from trailmart.jobs import layers
from trailmart.jobs.publish import append_report, get_published_table
from trailmart.operators.dimensions import time_dimension
from trailmart.operators.parsing import parse_timestamped_requests, get_rejected_lines
from trailmart.operators.reports import (
    PV_REPORTS,
    Report,
    pv_per_label,
    select_report_rows,
)
from trailmart.operators.requests import filter_successful, drop_static_assets
from trailmart.operators.star import build_star_rows
from trailmart.operators.visits import (
    GAP_MINUTES,
    sessionize_hits,
    with_depth_and_duration,
)
from trailmart.plans.combine import run_together
from trailmart.plans.snapshots import snapshot
from trailmart.sources import layouts
from trailmart.sources.layouts import LABEL_DIMENSIONS, TIME, Dimension, TableLayout
from trailmart.sources.recovery import CheckpointJournal, compute_digest
from trailmart.sources.tables import (
    ParquetTable,
    open_dimension_table,
    open_table,
    read_dimensions,
)
from trailmart.sources.text_files import read_log_lines

PAGE_VISITS = TableLayout(
    "sessionid STRING, visit_start TIMESTAMP_NTZ, steplength BIGINT, timelength STRING, day DATE",
    ("day",),
)

_LABEL_TOTALS = TableLayout("dimension STRING, label STRING, sum_pv BIGINT")


def raw_log_to_reports(
    spark: SparkSession,
    *,
    logs: str,
    ip_ranges: str,
    agents: str,
    rules: str,
    dimensions: str,
    work_folder: str,
    report_store: str,
    time_formats: Sequence[str] = (TIME_FORMAT,),
) -> None:
    """Run the full pipeline on a set of log files and publish the seven page-view reports.

    The `raw`, `quarantine`, `detail`, rebuilt `dim_time` and `star` tables go in `work_folder`.
    A restart with the same folder skips completed layers and publishes no duplicates. The folder
    is rejected if the logs, lookups, dimensions, time formats or report store have changed.
    """
    raw_path = f"{work_folder}/raw"
    detail_path = f"{work_folder}/detail"
    dim_time = open_dimension_table(spark, work_folder, TIME)
    star = ParquetTable(spark, f"{work_folder}/star", layouts.STAR)
    totals = ParquetTable(spark, f"{work_folder}/totals", _LABEL_TOTALS)

    def read_requests() -> DataFrame:
        return layers.read_requests(spark, detail_path, from_detail=True)

    def read_members() -> dict[Dimension, DataFrame]:
        return {
            **read_dimensions(spark, dimensions, LABEL_DIMENSIONS),
            TIME: dim_time.read(),
        }

    def load_raw() -> None:
        quarantine = f"{work_folder}/quarantine"
        layers.ingest_access_log(
            spark, logs=logs, raw_table=raw_path, quarantine=quarantine
        )

    def load_detail() -> None:
        layers.enrich_requests(
            spark,
            raw_table=raw_path,
            ip_ranges=ip_ranges,
            detail_table=detail_path,
            time_formats=time_formats,
        )

    def load_star() -> None:
        star.replace(
            build_star_rows(
                layers.classify_by_files(read_requests(), agents, rules), read_members()
            )
        )

    journal = CheckpointJournal(spark, f"{work_folder}/journal")
    input_digest = _fingerprint(spark, [logs, ip_ranges, agents, rules], dimensions)
    journal.claim(input_digest, report_store, *time_formats)
    journal.once("raw", load_raw)
    journal.once("detail", load_detail)
    journal.once(
        "hours",
        lambda: dim_time.replace(time_dimension(read_requests().dropna(subset="time"))),
    )
    journal.once("star", load_star)
    journal.once(
        "totals", lambda: totals.replace(pv_per_label(star.read(), read_members()))
    )
    publish = partial(_publish_once, journal, report_store, totals.read())
    run_together(spark, [partial(publish, report) for report in PV_REPORTS])


def _fingerprint(spark: SparkSession, locations: Sequence[str], dimensions: str) -> str:
    """Return a digest of the dimension rows and the files' paths, sizes and modification times."""
    files = [
        spark.read.format("binaryFile").load(path).drop("content") for path in locations
    ]
    return compute_digest(
        *files, *read_dimensions(spark, dimensions, LABEL_DIMENSIONS).values()
    )


def _publish_once(
    journal: CheckpointJournal, report_store: str, totals: DataFrame, report: Report
) -> None:
    """Append a report exactly once, even if a previous attempt left a partial write.

    Existing rows are first copied as a baseline. Any additional rows are attributed to this run.
    """
    table = get_published_table(journal.spark, report_store, report.name)
    baseline = ParquetTable(
        journal.spark, f"{journal.folder}/{report.name}", report.layout
    )

    def save_baseline() -> None:
        baseline.create_if_absent()
        if not (rows := table.create_if_absent().read()).isEmpty():
            baseline.replace(rows)

    def append_missing_rows() -> None:
        rows = select_report_rows(totals, report)
        if not journal.once(f"{report.name}-begin", save_baseline):
            already_appended = table.read().exceptAll(baseline.read())
            rows = snapshot(rows.exceptAll(already_appended))
        append_report(report_store, report, rows)

    journal.once(report.name, append_missing_rows)


def raw_log_to_visits(
    spark: SparkSession,
    *,
    logs: str,
    visit_table: str,
    quarantine: str,
    gap_minutes: int = GAP_MINUTES,
) -> None:
    """Sessionize the successful page requests in log files into a visit table.

    The table is partitioned by visit start date. Lines that are malformed or have no valid
    timestamp are quarantined. A rerun overwrites both outputs.
    """
    lines = read_log_lines(spark, logs)
    page_views = drop_static_assets(
        filter_successful(parse_timestamped_requests(lines))
    )
    visits = with_depth_and_duration(
        sessionize_hits(page_views, gap_minutes=gap_minutes)
    )
    table = open_table(spark, visit_table, PAGE_VISITS)
    quarantine_table = open_table(spark, quarantine, layouts.REJECTED_LOG_LINES)
    run_together(
        spark,
        [
            partial(table.replace, visits.withColumn("day", day_of("visit_start"))),
            partial(quarantine_table.replace, get_rejected_lines(lines)),
        ],
    )
