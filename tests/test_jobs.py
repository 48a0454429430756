"""Test batch job output, idempotency and recovery from interrupted runs."""

from collections import Counter
from functools import partial

import pytest

from tests import datasets
from tests.datasets import time_at, hit, log_line, request
from tests.helpers import (
    row_counts,
    data_files,
    executed_plans,
    create_df,
    count_rows_read,
    stopped_after,
    write_lines,
)
from trailmart.jobs import dimensions, end_to_end, layers, maintenance, publish
from trailmart.queries.scratch import create_scratch_database
from trailmart.session import setting
from trailmart.sources import layouts
from trailmart.sources.dataset import get_dataset_store, get_table_path
from trailmart.sources.tables import ParquetTable, open_dimension_table, open_table

# Synthetic log: two valid lines (one duplicated), an invalid timestamp, and two malformed lines.
LOG = [
    log_line(request("/data")),
    log_line(request("/data")),
    log_line(request("/data/spark", time_at(days=1), ip="10.0.0.150")),
    log_line({**request("/data"), "time": "2024-02-30 00:00:00"}),
    "cut off",
    "",
]


@pytest.fixture
def logs(tmp_path):
    return write_lines(tmp_path / "logs/web1.log", LOG)


@pytest.fixture
def lookups(awkward_dataset):
    table_names = {
        "ip_ranges": "ip_range_lines",
        "agents": "agent_lines",
        "rules": "topic_rule_lines",
    }
    return {
        option: get_table_path(awkward_dataset, name)
        for option, name in table_names.items()
    }


def writes_to(table):
    return lambda target_table, _df: target_table.folder == table.folder


def test_ingest_quarantines_malformed_lines_and_strict_mode_preserves_table(
    spark, table, logs
):
    raw = table("raw", layouts.RAW)
    quarantine = table("rejected", layouts.REJECTED_LOG_LINES)
    ingest = partial(
        layers.ingest_access_log,
        spark,
        logs=logs,
        raw_table=raw.folder,
        quarantine=quarantine.folder,
    )
    ingest()
    ingest()
    assert raw.read().count() == 4
    assert row_counts(quarantine.read(), "log_file", "line") == {
        ("web1.log", line): 1 for line in LOG[4:]
    }

    original_files = data_files(raw.folder)
    with pytest.raises(layers.MalformedLogError, match="2 malformed"):
        ingest(strict=True)
    assert data_files(raw.folder) == original_files


def test_star_load_preserves_other_partitions_and_exports_batch_to_csv(
    spark, table, tmp_path, awkward_dataset, lookups
):
    star = table(
        "star", layouts.STAR, [hit(time_at(days=-1), ip="kept"), hit(ip="replaced")]
    )
    detail_row = {
        **request("/data/spark", ip="new", district="东区"),
        "referer_raw": "-",
    }
    detail_row |= {"referer": "other", "year": "2024", "month": "03", "day": "09"}
    historical_files = data_files(f"{star.folder}/yearstr=2024/monthstr=03/daystr=08")
    for _ in range(2):
        layers.load_star_table(
            spark,
            request_table=table("detail", layouts.DETAIL, [detail_row]).folder,
            from_detail=True,
            agents=lookups["agents"],
            rules=lookups["rules"],
            dimensions=get_dataset_store(awkward_dataset),
            star_table=star.folder,
            csv_copy=str(tmp_path / "csv"),
        )
    assert row_counts(star.read(), "ip", "url", "referer") == Counter(
        [("kept", 1, 1), ("new", 5, 1)]
    )
    assert historical_files and historical_files <= data_files(star.folder)
    assert len(list(tmp_path.glob("csv/*.csv"))) == 1

    restored_table = table("restored", layouts.STAR)
    layers.restore_star_from_csv(
        spark, csv_copy=str(tmp_path / "csv"), star_table=restored_table.folder
    )
    assert row_counts(restored_table.read()) == row_counts(
        star.read().filter("ip = 'new'")
    )


def test_publishes_reports_over_jdbc_with_hours_in_order(spark, small_dataset):
    jdbc_url = "jdbc:derby:memory:reports;create=true"
    for _ in range(2):
        publish.publish_pv_reports(
            spark,
            star_table=get_table_path(small_dataset, "star_hits"),
            dimensions=get_dataset_store(small_dataset),
            report_store=jdbc_url,
        )
    hourly_rows = (
        publish.get_published_table(spark, jdbc_url, "pv_hour").read().collect()
    )
    assert [row.hour for row in hourly_rows] == list(range(24)) * 2
    assert (
        publish.get_published_table(spark, jdbc_url, "pv_topic_rank").read().count()
        == 6
    )


def test_restarted_pipeline_reuses_layers_and_publishes_once(
    spark, tmp_path, logs, lookups, awkward_dataset, small_dataset
):
    report_store = str(tmp_path / "reports")
    topic_report = publish.get_published_table(spark, report_store, "pv_topic")
    topic_report.append(
        create_df(spark, topic_report.layout, [{"topic": "spark", "sum_pv": 2}])
    )
    run_pipeline = partial(
        end_to_end.raw_log_to_reports,
        spark,
        **lookups | {"rules": write_lines(tmp_path / "rules.txt", datasets.RULE_LINES)},
        dimensions=get_dataset_store(awkward_dataset),
        work_folder=str(tmp_path / "work"),
        report_store=report_store,
    )
    with stopped_after(ParquetTable, "append", writes_to(topic_report)):
        run_pipeline(logs=logs)
    star_files = data_files(tmp_path / "work/star")
    run_pipeline(logs=logs)
    run_pipeline(logs=logs)

    # North, South and data each appear twice in the dimensions, so the joins fan out their hits.
    assert row_counts(topic_report.read()) == {("spark", 2): 2, ("data", 24): 1}
    assert data_files(tmp_path / "work/star") == star_files
    for overrides in (
        {"report_store": str(tmp_path / "elsewhere")},
        {"rules": write_lines(tmp_path / "other-rules.txt", ["news /"])},
        {"dimensions": get_dataset_store(small_dataset)},
    ):
        with pytest.raises(ValueError, match="other inputs"):
            run_pipeline(logs=logs, **overrides)
    with pytest.raises(ValueError, match="other inputs"):
        run_pipeline(logs=write_lines(tmp_path / "logs/web1.log", LOG[:1]))


def test_merge_inserts_new_requests_once(spark, table, logs, lookups):
    request_table = table(
        "requests", layouts.REQUESTS, [request("/data", daystr="11")] * 2
    )
    quarantine = table("rejected", layouts.REJECTED_LOG_LINES)
    old_files = data_files(request_table.folder)
    for _ in range(2):
        maintenance.merge_late_log_lines(
            spark,
            logs=logs,
            ip_ranges=lookups["ip_ranges"],
            request_table=request_table.folder,
            quarantine=quarantine.folder,
        )
    assert row_counts(request_table.read(), "daystr", "district") == {
        ("11", "North"): 2,
        ("10", "South"): 1,
    }
    assert len(
        data_files(request_table.folder) - old_files
    ) == 1 and old_files <= data_files(request_table.folder)
    assert row_counts(quarantine.read(), "reason") == {
        ("malformed",): 2,
        ("invalid time",): 1,
    }


@pytest.fixture
def merge(spark, tmp_path, logs, lookups):
    return partial(
        maintenance.merge_late_log_lines,
        spark,
        logs=logs,
        ip_ranges=lookups["ip_ranges"],
        quarantine=str(tmp_path / "rejected"),
    )


def test_merge_scans_historical_partitions_once(spark, table, merge):
    request_table = table(
        "requests", layouts.REQUESTS, [request(time=time_at(days=-5))] * 2000
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            2000
            < count_rows_read(spark, lambda: merge(request_table=request_table.folder))
            < 2200
        )
    assert request_table.read().count() == 2002


@pytest.mark.parametrize("kind", ["folder", "catalog", "unpartitioned"])
def test_merge_matches_existing_requests_with_invalid_partition_values(
    spark, tmp_path, merge, kind
):
    records = [
        request("/data", yearstr=None, daystr=""),
        request(
            "/data/spark",
            time_at(days=1),
            ip="10.0.0.150",
            yearstr="1999",
            daystr="a/b %",
        ),
        {**request(), "time": None},
    ]
    location = (
        str(tmp_path / "log")
        if kind == "folder"
        else f"table:{create_scratch_database(spark)}.log"
    )
    layout = (
        layouts.REQUESTS.unpartitioned()
        if kind == "unpartitioned"
        else layouts.REQUESTS
    )
    request_table = open_table(spark, location, layout)
    request_table.append(create_df(spark, layout, records * 2))
    original_rows = row_counts(request_table.read())
    merge(request_table=location)
    merge(request_table=location, logs=write_lines(tmp_path / "empty.log", []))
    assert row_counts(request_table.read()) == original_rows


def test_merge_scans_log_once(table, merge):
    with executed_plans() as plans:
        merge(request_table=table("requests", layouts.REQUESTS).folder)
    assert sum("FileScan text" in str(plan) for plan in plans) == 1


def test_merge_quarantines_invalid_lines_unchanged(table, merge):
    lines = [*LOG, None]
    records = [
        {"line_id": n // 2 or None, "log_file": "a", "line": line}
        for n, line in enumerate(lines)
    ]
    request_table = table("requests", layouts.REQUESTS)
    archive = table("lines.parquet", layouts.LOG_LINES, records * 2)
    merge(request_table=request_table.folder, logs=archive.folder)
    assert row_counts(request_table.read(), "daystr", "district") == {
        ("09", "North"): 1,
        ("10", "South"): 1,
    }
    assert row_counts(table("rejected", layouts.REJECTED_LOG_LINES).read()) == {
        (1, "a", LOG[3], "invalid time"): 2,
        (2, "a", "cut off", "malformed"): 2,
        (2, "a", "", "malformed"): 2,
        (3, "a", None, "malformed"): 2,
    }


def test_interrupted_restatement_recovers_from_partition_loss(
    spark, table, tmp_path, lookups
):
    records = [
        request(district="Old"),
        request(district="Old"),
        request(),
        request(daystr="01"),
    ]
    request_table = table("requests", layouts.REQUESTS, records)
    changes_table = table("changes", maintenance.DISTRICT_CHANGES)
    unchanged_files = data_files(
        f"{request_table.folder}/yearstr=2024/monthstr=03/daystr=01"
    )
    restate = partial(
        maintenance.restate_districts,
        spark,
        request_table=request_table.folder,
        ip_ranges=lookups["ip_ranges"],
        changes_table=changes_table.folder,
        work_folder=str(tmp_path / "work"),
    )
    with stopped_after(ParquetTable, "replace_partitions"):
        restate()
    for file in data_files(request_table.folder) - unchanged_files:
        file.unlink()
    restate()
    assert row_counts(request_table.read(), "daystr", "district") == {
        ("09", "North"): 3,
        ("01", "North"): 1,
    }
    assert row_counts(changes_table.read()) == {("10.0.0.1", "Old", "North", 2): 1}
    assert unchanged_files and unchanged_files <= data_files(request_table.folder)

    restate()
    assert (changes_table.read().count(), request_table.read().count()) == (0, 4)


def test_daily_summary_counts_each_partition_once(spark, table, tmp_path):
    star = table(
        "star",
        layouts.STAR,
        [hit(), hit(time_at(days=1)), hit(time_at(hours=1), daystr="10")],
    )
    summary = table("summary", maintenance.DAILY_PV)
    refresh = partial(
        maintenance.refresh_daily_pv,
        spark,
        star_table=star.folder,
        summary_table=summary.folder,
        work_folder=str(tmp_path / "work"),
    )
    refresh(partitions=["2024/03/09", "2024/03/31"])
    assert row_counts(summary.read(), "last_time", "sum_pv") == {(time_at(), 1): 1}

    with stopped_after(ParquetTable, "replace_partitions"):
        refresh(partitions=["2024/03/09", "2024/03/10"])
    refresh()
    summary_files = data_files(summary.folder)
    refresh()
    totals = dict(summary.read().select("last_time", "sum_pv").collect())
    assert totals == {time_at(hours=1): 2, time_at(days=1): 1}
    assert data_files(summary.folder) == summary_files


def test_restarted_rekeying_remaps_each_hit_once(spark, table, tmp_path):
    star = table("star", layouts.STAR, [hit(ip="zoo", url=1), hit(ip="art", url=2)])
    members = [{"id": 1, "topic": "zoo"}, {"id": 2, "topic": "art"}]
    dim_topic = table("dim_topic", layouts.TOPIC.layout, members)
    rekey = partial(
        dimensions.rekey_star_topics,
        spark,
        star_table=star.folder,
        dimensions=str(tmp_path),
        work_folder=str(tmp_path / "work"),
    )
    with stopped_after(ParquetTable, "replace_partitions"):
        rekey()
    rekey()
    rekey()
    expected = Counter([("art", 1), ("zoo", 2)])
    assert (
        row_counts(star.read(), "ip", "url")
        == row_counts(dim_topic.read(), "topic", "id")
        == expected
    )


def test_extend_dimensions_is_idempotent(spark, tmp_path, lookups):
    extend = partial(
        dimensions.extend_dimensions,
        spark,
        ip_ranges=lookups["ip_ranges"],
        rules=lookups["rules"],
        dimensions=str(tmp_path),
    )
    assert extend().count() == 17
    assert extend().count() == 0
    locations_df = open_dimension_table(spark, str(tmp_path), layouts.LOCATION).read()
    assert sorted(row.id for row in locations_df.collect()) == [1, 2, 3, 4, 5, 6]


def test_time_dimension_assigns_new_ids_after_existing_max(spark, table, tmp_path):
    noon_row = {"id": 40, "year": "2024", "month": "03", "day": "09", "hour": 12}
    dim_time = table("dim_time", layouts.TIME.layout, [noon_row])
    records = [request(time=time_at(hours=hour)) for hour in (13, 0, 1, 1)] + [
        request(daystr=None)
    ]
    requests_path = table("requests", layouts.REQUESTS, records).folder
    for _ in range(2):
        dimensions.extend_time_dimension(
            spark, request_table=requests_path, dimensions=str(tmp_path)
        )
    expected = [(40, "09", 12), (41, "09", 13), (42, "10", 1)]
    assert row_counts(dim_time.read(), "id", "day", "hour") == Counter(expected)
