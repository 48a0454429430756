"""Tests for path-based, catalog and JDBC tables, and for CSV copies."""

from collections import Counter
from datetime import datetime
from uuid import uuid4

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.datasets import time_at, hit, write_table
from tests.helpers import row_counts, data_files, create_df, write_lines
from trailmart.jobs import adhoc
from trailmart.sources.csv_copy import read_csv_copy, write_csv_copy
from trailmart.sources.layouts import STAR, TOPIC
from trailmart.sources.tables import ParquetTable, get_table_location, open_table

# Synthetic cookie values that break naive CSV handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    '"',
    '""',
    " a ",
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "#",
    "a\nb",
    "\r",
    "\r\n",
]
EDGE_CASE_TEXTS += [
    "\n\n",
    "null",
    "007",
    "春",
    "\x00",
    "\t",
    "\N{ZERO WIDTH NO-BREAK SPACE}a",
]


@pytest.fixture
def stores(spark, tmp_path):
    """Return a fresh store of each kind. The JDBC store uses Derby, embedded in the test JVM."""
    name = f"store_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return {
        "folder": str(tmp_path),
        "catalog": f"table:{name}",
        "database": f"jdbc:derby:memory:{name};create=true",
    }


@pytest.mark.parametrize("kind", ["folder", "catalog", "database"])
def test_append_adds_rows_and_replace_overwrites_table(spark, stores, kind):
    table = open_table(
        spark, get_table_location(stores[kind], TOPIC.name), TOPIC.layout
    )
    df = create_df(spark, TOPIC.layout, [{"id": 1, "topic": " 专题"}, {}]).select(
        "topic", "id"
    )
    assert row_counts(table.create_if_absent().read()) == {}

    table.append(df)
    table.append(df)
    assert row_counts(table.create_if_absent().read()) == {
        (1, " 专题"): 2,
        (None, None): 2,
    }

    table.replace(df)
    assert row_counts(table.read()) == {(1, " 专题"): 1, (None, None): 1}


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_replace_partitions_overwrites_only_partitions_in_input(spark, stores, kind):
    table = open_table(spark, get_table_location(stores[kind], "star"), STAR)
    table.replace_partitions(
        create_df(spark, STAR, [hit(daystr=d, url=1) for d in ("01", "02", None)])
    )
    table.replace_partitions(
        create_df(spark, STAR, [hit(daystr=d, url=2) for d in ("02", "2", "")])
    )
    actual = row_counts(table.read(), "daystr", "url")
    assert actual == Counter([("01", 1), ("02", 2), ("2", 2), (None, 2)])

    table.replace(create_df(spark, STAR, [hit(daystr="03")]))
    assert row_counts(table.read(), "daystr") == {("03",): 1}
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_load_partitions_returns_only_written_rows(spark, stores, kind):
    table = open_table(spark, get_table_location(stores[kind], "loaded"), STAR)
    for days in (["01", "02"], ["02", None], []):
        loaded_df = table.load_partitions(
            create_df(spark, STAR, [hit(daystr=day) for day in days])
        )
        assert row_counts(loaded_df, "daystr") == Counter((day,) for day in days)
    assert table.read().count() == 3


def test_read_partitions_scans_only_requested_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), STAR)
    table.replace(
        create_df(spark, STAR, [hit(daystr=day) for day in ("01", "a/b", None)])
    )
    assert table.partitions_of(table.read()) == [
        "2024/03/",
        "2024/03/01",
        "2024/03/a%2Fb",
    ]

    for file in data_files(tmp_path / "yearstr=2024/monthstr=03/daystr=01"):
        file.write_text("corrupted on purpose")
    result_df = table.read_partitions(["2024/03/", "2024/03/a%2Fb"])
    assert row_counts(result_df, "daystr", "url") == Counter([(None, 1), ("a/b", 1)])


def test_writes_multiple_files_for_large_partition_and_one_for_small(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10000")
    hits = [hit(url=n, daystr="09" if n % 500 else "01") for n in range(8000)]
    ParquetTable(session, str(tmp_path), STAR).replace(create_df(session, STAR, hits))
    file_counts = Counter(file.parent.name for file in data_files(tmp_path))
    assert file_counts["daystr=09"] > file_counts["daystr=01"] == 1


def test_append_does_not_commit_orphaned_files_from_aborted_write(spark, tmp_path):
    orphaned_file = (
        tmp_path / "_temporary/0/task_202403091200_0001_m_000000/part-0.parquet"
    )
    write_table(orphaned_file, TOPIC.layout, [{"id": 1}])
    table = ParquetTable(spark, str(tmp_path), TOPIC.layout)
    table.append(create_df(spark, TOPIC.layout, [{"id": 1}]))
    assert table.read().count() == 1


def test_reads_and_writes_legacy_tables_with_string_keys(spark, stores):
    location = get_table_location(stores["catalog"], "old_topics")
    spark.sql("SELECT '7' AS ID, 'news' AS Topic").write.saveAsTable(
        location.split(":")[1]
    )
    table = open_table(spark, location, TOPIC.layout)
    table.append(create_df(spark, TOPIC.layout, [{"id": 8, "topic": "data"}]))
    assert dict(table.read().collect()) == {7: "news", 8: "data"}


def test_adhoc_sql_resolves_tables_from_path_or_database(spark, tmp_path):
    ParquetTable(spark, f"{tmp_path}/star_hits", STAR).replace(
        create_df(spark, STAR, [hit(), hit()])
    )
    adhoc.register_tables(spark, tables=str(tmp_path), database="web")
    spark.range(5).createOrReplaceTempView("star_hits")
    statement = "SELECT daystr, count(*) FROM star_hits GROUP BY daystr"

    assert row_counts(
        adhoc.adhoc_sql(spark, statement=statement, tables=str(tmp_path))
    ) == {("09", 2): 1}
    assert spark.table("star_hits").count() == 5
    spark.catalog.dropTempView("star_hits")
    assert row_counts(adhoc.adhoc_sql(spark, statement=statement, database="web")) == {
        ("09", 2): 1
    }
    assert spark.catalog.currentDatabase() == "default"


@example(texts=EDGE_CASE_TEXTS, time=time_at(microseconds=1))
@given(
    texts=st.lists(st.text('a ,"\\\r\n#é', max_size=5), min_size=100, max_size=100),
    time=st.datetimes(datetime(1970, 1, 2), datetime(2200, 1, 1)),
)
def test_csv_round_trip_is_lossless(spark, tmp_path, texts, time):
    df = create_df(
        spark, STAR, [{}, *[hit(time, ip=t, sessionid=t, daystr=t) for t in texts]]
    )
    write_csv_copy(df, str(tmp_path), files=2)
    assert len(list(tmp_path.glob("*.csv"))) == 2
    assert row_counts(read_csv_copy(spark, str(tmp_path), STAR)) == row_counts(df)


@pytest.mark.parametrize(
    "lines",
    [
        ["topic,id", "1,2"],
        ["id,topic", "x,news"],
        ["id,topic", "1"],
        ["id,topic", "1,a,b"],
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, lines):
    write_lines(tmp_path / "copy.csv", lines)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_copy(spark, str(tmp_path), TOPIC.layout).collect()
