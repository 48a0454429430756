"""Tests for streaming jobs, fed one file at a time, covering late data, restarts and failures."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import count

import pytest

from tests.datasets import time_at, hit, log_line, request, write_table
from tests.helpers import (
    row_counts,
    data_files,
    executed_plans,
    count_rows_read,
    rows_shuffled,
    stopped_after,
    write_lines,
)
from trailmart.session import setting
from trailmart.sources.dataset import get_dataset_store, get_table_path
from trailmart.sources.layouts import REJECTED_LOG_LINES, REQUESTS, STAR
from trailmart.sources.tables import ParquetTable
from trailmart.streaming import ingest, ledger, reports, visits


class StreamHarness:
    """Manage a streaming job's source, checkpoint and output, restarting it for each input file."""

    def __init__(self, spark, folder, job, output_option, **options):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.output = str(folder / "output")
        self.options = {output_option: self.output, **options}
        self.files = count()

    def deliver(self, layout, records):
        write_table(self.folder / f"source/{next(self.files)}.parquet", layout, records)
        self.run()

    def run(self):
        paths = {name: str(self.folder / name) for name in ("source", "checkpoint")}
        self.job(self.spark, **paths, **self.options)

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a failure just before its commit."""
        for commit_dir in self.folder.glob("checkpoint/*/commits"):
            last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
            for file in (
                commit_dir / str(last_batch_id),
                commit_dir / f".{last_batch_id}.crc",
            ):
                file.unlink(missing_ok=True)
        self.run()

    def result(self, layout, *columns):
        return row_counts(
            ParquetTable(self.spark, self.output, layout).read(), *columns
        )


@pytest.fixture
def stream(spark, tmp_path):
    return lambda *args, **options: StreamHarness(spark, tmp_path, *args, **options)


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, stream, tmp_path):
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "quarantine"), REJECTED_LOG_LINES
    )
    job = stream(
        ingest.stream_ingest_access_log, "raw_table", quarantine=quarantine_table.folder
    )
    # The second line is intentionally truncated.
    lines = [log_line(request()), "10.0.0.1 a ["]
    write_lines(tmp_path / "source/a.log", lines)
    job.run()
    old_file_times = (10**9, 10**9)
    os.utime(write_lines(tmp_path / "source/b.log", lines), old_file_times)
    job.run()
    job.repeat_last_batch()
    assert job.result(ingest.DATED_RAW, "time", "day") == {
        (time_at(), time_at().date()): 2
    }
    assert row_counts(quarantine_table.read(), "log_file") == Counter(
        [("a.log",), ("b.log",)]
    )


def test_running_stream_processes_new_files_until_stopped(spark, stream, tmp_path):
    job = stream(reports.stream_top_pages, "report_table", every_seconds=1)
    write_table(tmp_path / "source/first.parquet", REQUESTS, [request()])
    second_file = write_table(tmp_path / "second.parquet", REQUESTS, [request()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            os.link(second_file, tmp_path / "source/second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert job.result(reports.TOP_PAGES, "views") == {(2,): 1}


def test_rejects_mixing_streaming_and_batch_writes_to_one_table(
    spark, stream, tmp_path
):
    job = stream(
        ingest.stream_ingest_access_log, "raw_table", quarantine=str(tmp_path / "bad")
    )
    write_lines(tmp_path / "source/a.log", [log_line(request())])
    job.run()
    stream_table = ParquetTable(spark, job.output, ingest.DATED_RAW)
    with pytest.raises(ValueError, match="written by a stream"):
        stream_table.append(stream_table.read())

    batch_table = ParquetTable(spark, str(tmp_path / "loaded"), ingest.DATED_RAW)
    batch_table.append(stream_table.read())
    job.options["raw_table"] = batch_table.folder
    with pytest.raises(ValueError, match="already holds rows"):
        job.run()


def test_later_batch_appends_to_existing_star_partition(stream, awkward_dataset):
    job = stream(
        ingest.stream_load_star,
        "star_table",
        agents=get_table_path(awkward_dataset, "agent_lines"),
        rules=get_table_path(awkward_dataset, "topic_rule_lines"),
        dimensions=get_dataset_store(awkward_dataset),
    )
    for _ in range(2):
        job.deliver(
            REQUESTS, [request("/data/spark", district=None), request(status="404")]
        )
    job.repeat_last_batch()
    assert job.result(STAR, "daystr", "url") == {("09", 5): 2}


def test_deduplicates_late_requests_across_restarts(spark, stream, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    job = stream(
        ingest.stream_drop_repeated_requests,
        "request_table",
        quarantine=quarantine_path,
    )
    job.deliver(REQUESTS, [{**request(), "time": None}])
    job.deliver(
        REQUESTS, [request(ip=None), request(ip=None), request(time=time_at(days=9))]
    )
    job.deliver(REQUESTS, [request(ip=None, daystr="18"), request(ip="")])
    job.repeat_last_batch()
    assert job.result(ingest.UNIQUE_REQUESTS, "ip") == Counter(
        [(None,), ("",), ("10.0.0.1",)]
    )
    assert spark.read.parquet(quarantine_path).count() == 1


def test_unique_requests_are_shuffled_once(stream, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    job = stream(
        ingest.stream_drop_repeated_requests,
        "request_table",
        quarantine=quarantine_path,
    )
    job.deliver(REQUESTS, [request(f"/{n}") for n in range(1000)])
    # These two rows have the same hash, since hashing skips nulls.
    colliding_rows = [
        request(referer=None, useragent="x"),
        request(referer="x", useragent=None),
    ]
    with executed_plans() as plans:
        job.deliver(
            REQUESTS, [request(f"/{n}") for n in range(990, 2000)] + colliding_rows
        )
    assert 1000 <= sum(rows_shuffled(plan, "url") for plan in plans) < 1100
    actual = job.result(ingest.UNIQUE_REQUESTS, "url", "referer")
    assert len(actual) == actual.total() == 2002


def test_small_batch_scans_existing_requests_once(spark, stream, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    job = stream(
        ingest.stream_drop_repeated_requests,
        "request_table",
        quarantine=quarantine_path,
    )
    job.deliver(REQUESTS, [request(f"/{n}") for n in range(1000)])
    batch = [request("/7"), request("/new")]
    assert 1000 < count_rows_read(spark, lambda: job.deliver(REQUESTS, batch)) < 1100
    assert job.result(ingest.UNIQUE_REQUESTS).total() == 1001


def test_large_batch_does_not_reread_its_hashes(spark, stream, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    job = stream(
        ingest.stream_drop_repeated_requests,
        "request_table",
        quarantine=quarantine_path,
    )
    job.deliver(REQUESTS, [request("/7")])
    batch = [request(f"/{n}") for n in range(1000)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        # One batch scan each for quarantined rows, dates, hashes, duplicates and new requests.
        assert (
            1000 < count_rows_read(spark, lambda: job.deliver(REQUESTS, batch)) < 5100
        )
    assert job.result(ingest.UNIQUE_REQUESTS).total() == 1000


def test_counts_visitors_once_per_hour_without_rewriting_other_days(
    stream, small_dataset
):
    dimension_store = get_dataset_store(small_dataset)
    job = stream(
        reports.stream_hourly_pv_uv, "report_table", dimensions=dimension_store
    )
    job.deliver(STAR, [hit(), hit(time_at(days=5))])
    later_day_files = data_files(f"{job.output}/day=2024-03-14")
    job.deliver(STAR, [hit(), hit(sessionid="b"), hit(sessionid=None)])
    job.repeat_last_batch()
    hourly_counts = job.result(reports.HOURLY_PV_UV, "hour_start", "pv", "uv")
    assert hourly_counts == Counter([(time_at(), 4, 2), (time_at(days=5), 1, 1)])
    assert later_day_files and later_day_files <= data_files(job.output)


def test_outranked_page_is_removed_from_top_pages(stream):
    job = stream(reports.stream_top_pages, "report_table", count=1)
    job.deliver(REQUESTS, [request("/a.png")])
    job.deliver(REQUESTS, [request("/a")] * 3 + [request("/b")] * 2)
    with stopped_after(ParquetTable, "replace_partitions"):
        job.deliver(REQUESTS, [request("/b")] * 2)
    job.run()
    assert job.result(reports.TOP_PAGES, "position", "page", "views") == {
        (1, "/b", 4): 1
    }


def test_ledger_compaction_preserves_counts_after_failure(
    stream, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "_BATCHES_PER_COMPACTION", 2)
    entries_dir = tmp_path / "checkpoint/ledger/entries"
    job = stream(reports.stream_top_pages, "report_table")
    job.deliver(REQUESTS, [request()])
    with stopped_after(ParquetTable, "replace_day"):
        job.deliver(REQUESTS, [request()] * 2)
    for file in data_files(entries_dir):
        file.unlink()
    job.deliver(REQUESTS, [request()] * 4)
    assert job.result(reports.TOP_PAGES, "views") == {(7,): 1}
    assert {file.parent.name for file in data_files(entries_dir)} == {
        "batch=1",
        "batch=2",
    }


def test_late_errors_raise_an_alert(stream):
    job = stream(reports.stream_error_alerts, "report_table")
    job.deliver(REQUESTS, [request()] * 12 + [request(time=time_at(days=3))])
    job.deliver(REQUESTS, [request(status="503")] * 2)
    job.repeat_last_batch()
    job.deliver(REQUESTS, [request(status="500")])
    windows = job.result(reports.ERROR_ALERTS, "requests", "errors", "alert")
    assert windows == {(15, 3, True): 4, (1, 0, False): 4}


def test_redirect_matches_out_of_order_follow_up_across_midnight(stream):
    job = stream(reports.stream_redirect_follow_ups, "report_table")
    redirects = [
        request(time=time_at(hours=12, seconds=-s), status="302") for s in (4, 30)
    ]
    job.deliver(REQUESTS, [request(time=time_at(hours=12, seconds=6))])
    job.deliver(REQUESTS, redirects)
    follow_up_times = job.result(reports.REDIRECTS, "follow_time")
    assert follow_up_times == Counter([(time_at(hours=12, seconds=6),), (None,)])

    job.deliver(REQUESTS, [*redirects, request(time=time_at(hours=12))])
    assert job.result(reports.REDIRECTS, "follow_time") == Counter(
        [(time_at(hours=12),), (None,)]
    )


def test_late_hit_merges_two_visits_and_clears_stale_partition(stream):
    job = stream(visits.stream_visits, "visit_table")
    before, midnight, after = [
        time_at(hours=12, minutes=minutes) for minutes in (-20, 0, 20)
    ]
    job.deliver(STAR, [hit(sessionid=None)])
    job.deliver(STAR, [hit(before), hit(after), hit(time_at(days=4))])
    later_day_files = data_files(f"{job.output}/end_day=2024-03-13")
    with stopped_after(ParquetTable, "replace_partitions"):
        job.deliver(STAR, [hit(midnight)])
    job.run()
    job.repeat_last_batch()
    actual = job.result(visits.LIVE_VISITS, "visit_start", "visit_end", "hits")
    assert actual == Counter(
        [(before, after, 3), (time_at(days=4), time_at(days=4), 1)]
    )
    assert later_day_files and later_day_files <= data_files(job.output)


def redirect(**changes):
    return request(status="302", **changes)


@pytest.mark.parametrize(
    ("run", "output", "layout", "record"),
    [
        (visits.stream_visits, "visit_table", STAR, hit),
        (reports.stream_hourly_pv_uv, "report_table", STAR, hit),
        (reports.stream_top_pages, "report_table", REQUESTS, request),
        (reports.stream_redirect_follow_ups, "report_table", REQUESTS, redirect),
        (ingest.stream_drop_repeated_requests, "request_table", REQUESTS, request),
    ],
    ids=["visits", "hours", "pages", "redirects", "repeats"],
)
def test_late_rows_do_not_shuffle_the_state_of_other_keys(
    stream, tmp_path, small_dataset, run, output, layout, record
):
    options = {
        "dimensions": get_dataset_store(small_dataset),
        "quarantine": str(tmp_path / "bad"),
    }
    accepted_names = options.keys() & signature(run).parameters
    job = stream(run, output, **{name: options[name] for name in accepted_names})
    initial_rows = [
        record(time=time_at(seconds=n), sessionid=str(n)) for n in range(3000)
    ]
    if layout is REQUESTS:
        initial_rows = [
            row | {"url": f"GET /{row['sessionid']}"} for row in initial_rows
        ]
    job.deliver(layout, initial_rows)
    with executed_plans() as plans:
        job.deliver(
            layout,
            [record(time=time_at(hours=hours), sessionid="late") for hours in (-2, 2)],
        )
    assert 0 < sum(map(rows_shuffled, plans)) < 50


def test_batch_writes_one_file_per_small_date_partition(stream, tmp_path):
    job = stream(
        ingest.stream_ingest_access_log, "raw_table", quarantine=str(tmp_path / "bad")
    )
    for file_index in range(4):
        lines = [log_line(request(time=time_at(days=days))) for days in range(3)]
        write_lines(tmp_path / f"source/{file_index}.log", lines)
    job.run()
    assert len(data_files(job.output)) == 3
