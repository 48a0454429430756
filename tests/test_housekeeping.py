"""Test archival, compaction and erasure jobs, including recovery from interrupted runs."""

from collections import Counter
from functools import partial

import pytest

from tests.datasets import time_at, hit, write_table
from tests.datasets import request as logged
from tests.helpers import (
    row_counts,
    data_files,
    create_df,
    count_rows_read,
    stopped_after,
)
from trailmart.jobs import housekeeping
from trailmart.queries.scratch import create_scratch_database
from trailmart.sources.layouts import REQUESTS, STAR
from trailmart.sources.tables import CatalogTable, ParquetTable


def day_files(table, day):
    return data_files(f"{table.folder}/yearstr=2024/monthstr=03/daystr={day}")


@pytest.mark.parametrize(
    "stop", [(CatalogTable, "replace_partitions"), (ParquetTable, "empty_partition")]
)
def test_archiving_moves_each_old_request_once(spark, table, tmp_path, stop):
    old_row = logged("/old", time_at(days=-1))
    late_row = logged("/late", time_at(days=-1))
    retained_rows = [
        logged("/new"),
        logged("/no-day", daystr=None),
        logged("/short", daystr="1"),
    ]
    live = table("live", REQUESTS, [old_row, old_row, *retained_rows])
    archive = f"{create_scratch_database(spark)}.old"
    unchanged_files = day_files(live, "09")
    run_job = partial(
        housekeeping.archive_old_requests,
        spark,
        request_table=live.folder,
        archive_table=archive,
        cutoff="2024-03-09",
        work_folder=str(tmp_path / "work"),
        storage_format="orc",
    )
    with stopped_after(*stop):
        run_job()
    run_job()
    run_job()
    live.append(create_df(spark, REQUESTS, [late_row]))
    run_job()

    assert row_counts(spark.table(archive), "url") == {
        (old_row["url"],): 2,
        (late_row["url"],): 1,
    }
    assert row_counts(live.read(), "url") == Counter(
        (row["url"],) for row in retained_rows
    )
    assert all(path.endswith(".orc") for path in spark.table(archive).inputFiles())
    assert day_files(live, "09") == unchanged_files


def test_compaction_skips_well_sized_partitions_and_recovers_from_file_loss(
    spark, table, tmp_path
):
    star = table(
        "star", STAR, [hit(time_at(days=1))] * 35 + [hit(time_at(days=2))] * 10
    )
    for i in range(4):
        star.append(create_df(spark, STAR, [hit(ip=str(i)), hit(daystr=None)]))
    expected_rows = row_counts(star.read())
    unchanged_files = day_files(star, "11")
    run_job = partial(
        housekeeping.compact_star_files,
        spark,
        star_table=star.folder,
        work_folder=str(tmp_path / "work"),
        rows_per_file=10,
    )
    with stopped_after(ParquetTable, "replace_partitions"):
        run_job()
    for file in day_files(star, "09"):
        file.unlink()
    run_job()

    assert row_counts(star.read()) == expected_rows
    file_counts = row_counts(star.files(), "daystr")
    assert (
        file_counts["09",] == file_counts[None,] == 1 and 4 <= file_counts["10",] <= 7
    )
    assert max(row_counts(star.read(), "_metadata.file_path").values()) <= 10
    assert day_files(star, "11") == unchanged_files
    compacted_files = data_files(star.folder)
    run_job()
    assert data_files(star.folder) == compacted_files


def test_erasure_purges_listed_visitors_from_all_data_files(spark, table, tmp_path):
    visits = [
        ("gone", "09"),
        ("Gone", "09"),
        ("-", "10"),
        (None, "10"),
        ("gone", "a/b %"),
    ]
    requests = table(
        "requests", REQUESTS, [logged(sessionid=s, daystr=day) for s, day in visits]
    )
    star = table("star", STAR, [hit(sessionid="gone", daystr=None)] * 2)
    erasure_rows = [
        {"sessionid": session_id} for session_id in ("gone", "gone", "-", "", None)
    ]
    unchanged_files = day_files(requests, "10")
    run_job = partial(
        housekeeping.erase_visitors,
        spark,
        request_table=requests.folder,
        star_table=star.folder,
        erasure_list=table("list", housekeeping.ERASURE_LIST, erasure_rows).folder,
    )
    with stopped_after(ParquetTable, "empty_partition"):
        run_job(work_folder=str(tmp_path / "work"))

    assert set(
        row_counts(
            run_job(work_folder=str(tmp_path / "work")).drop("yearstr", "monthstr")
        )
    ) == {
        ("request_log", "09", 1, 1),
        ("request_log", "10", 0, 2),
        ("request_log", "a/b %", 1, 0),
        ("star_hits", None, 2, 0),
    }
    remaining_files = data_files(tmp_path) - data_files(tmp_path / "list")
    assert not any(b"gone" in file.read_bytes() for file in remaining_files)
    assert day_files(requests, "10") == unchanged_files
    assert set(row_counts(run_job(work_folder=str(tmp_path / "again")), "erased")) == {
        (0,)
    }


@pytest.fixture
def erase(spark, table, tmp_path):
    def run_job(requests, star, *session_ids):
        erasure_rows = [{"sessionid": session_id} for session_id in session_ids]
        report_df = housekeeping.erase_visitors(
            spark,
            request_table=requests.create_if_absent().folder,
            star_table=star.create_if_absent().folder,
            erasure_list=table("list", housekeeping.ERASURE_LIST, erasure_rows).folder,
            work_folder=str(tmp_path / "work"),
        )
        return row_counts(report_df.drop("yearstr", "monthstr"))

    return run_job


def test_erasure_counts_retained_rows_without_rescanning(spark, table, erase):
    requests = table(
        "requests", REQUESTS, [logged()] * 500 + [logged(sessionid="b", daystr="10")]
    )
    star = table("star", STAR, [hit()] * 500)
    original_conf = spark.conf.getAll
    assert 1000 < count_rows_read(spark, lambda: erase(requests, star, "b")) < 1100
    assert spark.conf.getAll == original_conf


def test_retained_counts_include_nulls_and_duplicates_but_skip_empty_partitions(
    spark, table, erase
):
    edge_case_rows = [
        logged(sessionid=s, daystr=day) for s in (None, "", "b") for day in (None, "09")
    ]
    requests = table("requests", REQUESTS, edge_case_rows)
    requests.append(create_df(spark, REQUESTS, edge_case_rows))
    requests.empty_partition("2024/03/01")
    month_dir = f"{requests.folder}/yearstr=2024/monthstr=03"
    write_table(f"{month_dir}/daystr=02/empty.parquet", housekeeping.ERASURE_LIST, [])
    assert erase(requests, table("star", STAR), "b", None) == {
        ("request_log", None, 2, 4): 1,
        ("request_log", "09", 2, 4): 1,
    }


def test_erasure_on_empty_tables_returns_empty_report(table, erase):
    assert not erase(table("requests", REQUESTS), table("star", STAR), "b")
