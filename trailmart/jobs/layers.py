"""Jobs that load each warehouse layer: raw, detail, classified and star."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import TIME_FORMAT
from trailmart.operators.devices import parse_known_agents
from trailmart.operators.parsing import (
    MALFORMED,
    malformed_lines,
    parse_access_log,
    with_request_fields,
)
from trailmart.operators.regions import build_ip_blocks
from trailmart.operators.requests import (
    classify_successful_requests,
    detail_as_requests,
    enrich,
    with_dates,
)
from trailmart.operators.star import LOOKUP_DIMENSIONS, build_star_rows
from trailmart.operators.topics import parse_topic_rules
from trailmart.plans.combine import run_together
from trailmart.sources import layouts
from trailmart.sources.csv_copy import read_csv_copy, write_csv_copy
from trailmart.sources.tables import open_table, read_dimensions
from trailmart.sources.text_files import read_log_lines, read_lookup_lines


class MalformedLogError(ValueError):
    """Raised when strict ingestion finds lines that do not match the log format."""


def ingest_access_log(
    spark: SparkSession,
    *,
    logs: str,
    raw_table: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Parse log files into the raw table and quarantine malformed lines.

    A rerun overwrites both outputs. With `strict`, a malformed line fails the job after the
    quarantine is written, leaving the raw table unchanged.
    """
    lines = read_log_lines(spark, logs)
    quarantine_table = open_table(spark, quarantine, layouts.REJECTED_LOG_LINES)

    def write_quarantine() -> None:
        quarantine_table.replace(
            malformed_lines(lines).withColumn("reason", F.lit(MALFORMED))
        )

    def write_raw() -> None:
        open_table(spark, raw_table, layouts.RAW).replace(parse_access_log(lines))

    if not strict:
        run_together(spark, [write_raw, write_quarantine])
        return
    write_quarantine()
    if count := quarantine_table.read().count():
        raise MalformedLogError(
            f"{count} malformed lines in {logs}; see the quarantine"
        )
    write_raw()


def date_mixed_format_logs(
    spark: SparkSession,
    *,
    logs: str,
    request_table: str,
    quarantine: str,
    time_formats: Sequence[str] = (TIME_FORMAT,),
) -> None:
    """Parse log files with mixed timestamp formats and write the requests partitioned by date.

    Formats look like `dd/MMM/yyyy:HH:mm:ss Z` and are tried in order. Requests without a date go to
    the null partition. Partitions present in the input are overwritten, and the quarantine is
    overwritten with the malformed lines.
    """
    lines = read_log_lines(spark, logs)
    requests = with_dates(
        with_request_fields(lines).filter("well_formed"), time_formats
    )
    malformed = malformed_lines(lines).withColumn("reason", F.lit(MALFORMED))
    table = open_table(spark, request_table, layouts.DATED_REQUESTS)
    quarantine_table = open_table(spark, quarantine, layouts.REJECTED_LOG_LINES)
    run_together(
        spark,
        [
            partial(table.replace_partitions, requests),
            partial(quarantine_table.replace, malformed),
        ],
    )


def enrich_requests(
    spark: SparkSession,
    *,
    raw_table: str,
    ip_ranges: str,
    detail_table: str,
    time_formats: Sequence[str] = (TIME_FORMAT,),
) -> None:
    """Add district, traffic source and date to the raw rows and load the detail table.

    Only the partitions for dates present in the raw table are overwritten.
    """
    raw_requests = open_table(spark, raw_table, layouts.RAW).read()
    ip_blocks = build_ip_blocks(read_lookup_lines(spark, ip_ranges))
    enriched_requests = enrich(raw_requests, ip_blocks, time_formats)
    open_table(spark, detail_table, layouts.DETAIL).replace_partitions(
        enriched_requests
    )


def classify_requests(
    spark: SparkSession,
    *,
    request_table: str,
    agents: str,
    rules: str,
    classified_table: str,
    from_detail: bool = False,
) -> None:
    """Classify successful requests by device and topic, and overwrite the classified table.

    With `from_detail`, the requests are read from a detail table written by `enrich-requests`.
    """
    requests = read_requests(spark, request_table, from_detail)
    classified = classify_by_files(requests, agents, rules)
    open_table(spark, classified_table, layouts.CLASSIFIED).replace(classified)


def load_star_table(
    spark: SparkSession,
    *,
    request_table: str,
    agents: str,
    rules: str,
    dimensions: str,
    star_table: str,
    csv_copy: str | None = None,
    csv_files: int = 1,
    from_detail: bool = False,
) -> None:
    """Classify requests, resolve their labels to dimension keys, and load the star table.

    Date partitions present in the new rows are fully overwritten and all others are untouched,
    so the load is idempotent. `csv_copy` names a folder to overwrite with the loaded rows in
    `csv_files` files; 0 means one per task. With `from_detail`, the requests are read from a
    detail table written by `enrich-requests`.
    """
    requests = read_requests(spark, request_table, from_detail)
    members = read_dimensions(spark, dimensions, LOOKUP_DIMENSIONS)
    star = open_table(spark, star_table, layouts.STAR)
    hits = build_star_rows(classify_by_files(requests, agents, rules), members)
    if csv_copy:
        write_csv_copy(star.load_partitions(hits), csv_copy, csv_files)
    else:
        star.replace_partitions(hits)


def restore_star_from_csv(
    spark: SparkSession, *, csv_copy: str, star_table: str
) -> None:
    """Restore the date partitions in a CSV copy to the star table.

    If a header or record does not match the star schema, the job fails and the table is unchanged.
    """
    rows = read_csv_copy(spark, csv_copy, layouts.STAR)
    open_table(spark, star_table, layouts.STAR).replace_partitions(rows)


def read_requests(spark: SparkSession, location: str, from_detail: bool) -> DataFrame:
    """Read a request table, or read a detail table and convert it to the request schema."""
    if from_detail:
        return detail_as_requests(open_table(spark, location, layouts.DETAIL).read())
    return open_table(spark, location, layouts.REQUESTS).read()


def classify_by_files(requests: DataFrame, agents: str, rules: str) -> DataFrame:
    """Classify successful requests using the given user-agent and topic-rule files."""
    spark = requests.sparkSession
    devices = parse_known_agents(read_lookup_lines(spark, agents))
    return classify_successful_requests(
        requests, devices, parse_topic_rules(read_lookup_lines(spark, rules))
    )
