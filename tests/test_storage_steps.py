"""Hand-computed tests of each job's write mode: append, table overwrite or partition overwrite."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from tests.datasets import time_at, hit, log_line, request
from tests.helpers import row_counts, stopped_after, write_lines
from trailmart.jobs import adhoc, dimensions, layers, maintenance, publish
from trailmart.queries.scratch import create_scratch_database
from trailmart.sources import layouts
from trailmart.sources.dataset import get_dataset_store, load
from trailmart.sources.tables import ParquetTable, open_dimension_table, open_table


def test_enrich_overwrites_only_date_partitions_in_input(spark, table, tmp_path):
    detail_table = table("detail", layouts.DETAIL)
    enrich = partial(
        layers.enrich_requests,
        spark,
        ip_ranges=write_lines(tmp_path / "ranges.txt", ["10.0.0.0 10.0.0.9 North"]),
        detail_table=detail_table.folder,
    )
    first_rows = [
        {"ip": "10.0.0.1", "time": f"2024-03-0{day} 12:00:00"} for day in (8, 9)
    ]
    enrich(raw_table=table("first", layouts.RAW, first_rows).folder)
    second_table = table(
        "second", layouts.RAW, [{"ip": "10.0.1.1", "time": "09.03.2024 13:00:00"}]
    )
    enrich(raw_table=second_table.folder, time_formats=["dd.MM.yyyy HH:mm:ss"])
    assert row_counts(detail_table.read(), "day", "district") == Counter(
        [("08", "North"), ("09", "10.0.1.1")]
    )


def test_classify_overwrites_table_in_configured_format_and_location(
    spark, table, tmp_path
):
    location = (
        f"table:{create_scratch_database(spark)}.classified:orc@{tmp_path}/external"
    )
    for page in ("/old", "/news/1"):
        layers.classify_requests(
            spark,
            request_table=table("requests", layouts.REQUESTS, [request(page)]).folder,
            agents=write_lines(tmp_path / "agents.txt", ["Other/1"]),
            rules=write_lines(tmp_path / "rules.txt", ["news /news"]),
            classified_table=location,
        )
    assert row_counts(
        open_table(spark, location, layouts.CLASSIFIED).read(), "url"
    ) == {("news",): 1}
    assert list(tmp_path.glob("external/*.orc"))


def test_export_overwrites_dimensions_and_appends_facts(spark, tmp_path, table):
    store = str(tmp_path / "store")
    star_table = table("star", layouts.STAR, [hit()])
    for ids in ([1, 2], [3]):
        for dimension in layouts.DIMENSIONS:
            table(
                dimension.name,
                dimension.layout,
                [{"id": member_id} for member_id in ids],
            )
        publish.export_dimensions(spark, dimensions=str(tmp_path), report_store=store)
        publish.export_pv_fact(spark, star_table=star_table.folder, report_store=store)
    for dimension in layouts.DIMENSIONS:
        assert row_counts(
            publish.get_published_table(spark, store, dimension.name).read(), "id"
        ) == {(3,): 1}
    assert row_counts(
        publish.get_published_table(spark, store, "pv_fact").read(), "pv"
    ) == {(1,): 2}


def test_dimension_load_appends_members_and_quarantines_invalid_lines(
    spark, tmp_path, table
):
    write_lines(tmp_path / "members/topic.dat", ["id topic", "7 news"])
    write_lines(tmp_path / "members/location.dat", ["1 东区"])
    write_lines(tmp_path / "members/other.dat", ["2 stray"])
    topic_table = table("dim_topic", layouts.TOPIC.layout, [{"id": 7, "topic": "old"}])
    quarantine_table = table("rejected", layouts.REJECTED_MEMBER_LINES)
    for _ in range(2):
        dimensions.load_dimension_files(
            spark,
            member_files=str(tmp_path / "members"),
            dimensions=str(tmp_path),
            quarantine=quarantine_table.folder,
        )
    assert row_counts(topic_table.read()) == {(7, "old"): 1, (7, "news"): 2}
    assert row_counts(
        open_dimension_table(spark, str(tmp_path), layouts.LOCATION).read()
    ) == {(1, "东区"): 2}
    assert row_counts(quarantine_table.read()) == {
        ("topic.dat", "id topic"): 2,
        ("other.dat", "2 stray"): 2,
    }


def test_build_time_dimension_overwrites_table(spark, tmp_path, table):
    time_table = table("dim_time", layouts.TIME.layout, [{"id": 9, "year": "1999"}])
    star_table = table(
        "star", layouts.STAR, [hit(), hit(), hit(time_at(days=1, hours=-1))]
    )
    dimensions.build_time_dimension(
        spark, star_table=star_table.folder, dimensions=str(tmp_path)
    )
    assert row_counts(time_table.read()) == Counter(
        [(1, "2024", "03", "10", 11), (2, "2024", "03", "09", 12)]
    )


def test_parses_mixed_time_formats_and_overwrites_only_input_dates(
    spark, tmp_path, table
):
    dated_table = table("dated", layouts.DATED_REQUESTS)
    quarantine_table = table("bad", layouts.REJECTED_LOG_LINES)

    def run_job(timestamps, **options):
        lines = [
            *(log_line({**request(), "time": time}) for time in timestamps),
            "cut off",
        ]
        log_path = write_lines(tmp_path / "a.log", lines)
        layers.date_mixed_format_logs(
            spark,
            logs=log_path,
            request_table=dated_table.folder,
            quarantine=quarantine_table.folder,
            **options,
        )

    run_job(["2024-03-05 01:02:03", "2024-03-06 01:02:03"])
    timestamps = [
        "06/Mar/2024:23:00:00 -0900",
        "06/mar/2024:23:00:00 +0000",
        "2024-03-07T01:02:60",
    ]
    run_job(
        timestamps, time_formats=["yyyy-MM-dd'T'HH:mm:ss", "dd/MMM/yyyy:HH:mm:ss Z"]
    )
    assert set(row_counts(dated_table.read(), "format_no", "time", "day")) == {
        (1, datetime(2024, 3, 5, 1, 2, 3), "05"),
        (2, datetime(2024, 3, 6, 23), "06"),
        (None, None, None),
        (None, None, "07"),
    }
    assert row_counts(quarantine_table.read(), "line") == {("cut off",): 1}
    with pytest.raises(ValueError, match="not a supported time format"):
        run_job(timestamps, time_formats=["yyyy-MM-dd hh:mm:ss"])


def test_external_table_load_is_idempotent_and_data_survives_drop(
    spark, tmp_path, awkward_dataset
):
    database = create_scratch_database(spark)
    source = get_dataset_store(awkward_dataset)
    for _ in range(2):
        adhoc.load_external_warehouse(
            spark, tables=source, database=database, locations=str(tmp_path)
        )
    for name in adhoc.STAR_SCHEMA:
        spark.sql(f"DROP TABLE {database}.{name}")
    adhoc.register_tables(spark, tables=str(tmp_path), database=database)
    for name in adhoc.STAR_SCHEMA:
        source_df = load(spark, awkward_dataset, name)
        assert spark.table(f"{database}.{name}").count() == source_df.count()


def test_late_hits_split_and_merge_region_history_intervals(spark, tmp_path, table):
    events = [
        ("a", 0, 1, "09"),
        ("a", 2, 1, "09"),
        ("a", 1, 5, "10"),
        ("c", 0, 3, "09"),
    ]
    events += [
        ("b", 0, 1, "09"),
        ("b", 1, 5, "09"),
        ("b", 2, 1, "09"),
        ("b", 1, 1, "10"),
    ]
    hits = [
        hit(time_at(hours=h), sessionid=s, district=d, daystr=day)
        for s, h, d, day in events
    ]
    history_table = table("history", maintenance.REGION_HISTORY)
    update_history = partial(
        maintenance.update_region_history,
        spark,
        star_table=table("star", layouts.STAR, hits).folder,
        history_table=history_table.folder,
        work_folder=str(tmp_path / "work"),
    )
    update_history(partitions=["2024/03/09"])
    assert row_counts(history_table.read(), "sessionid") == {
        ("a",): 1,
        ("b",): 3,
        ("c",): 1,
    }
    with stopped_after(ParquetTable, "append"):
        update_history(partitions=["2024/03/10"])
    update_history(partitions=["2024/03/10"])
    assert row_counts(history_table.read().drop("bucket")) == {
        ("a", 1, 1, time_at(), time_at(hours=1)): 1,
        ("a", 2, 5, time_at(hours=1), time_at(hours=2)): 1,
        ("a", 3, 1, time_at(hours=2), None): 1,
        ("b", 1, 1, time_at(), None): 1,
        ("c", 1, 3, time_at(), None): 1,
    }
