"""Tests for the shared plan utilities and the query plan properties that matter at scale."""

import re
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.datasets import time_at, hit
from tests.helpers import row_counts, executed_plans, create_df
from trailmart.jobs.layers import classify_by_files
from trailmart.operators import parsing
from trailmart.operators.visits import build_spans
from trailmart.plans.combine import run_together, unseen_wide_rows
from trailmart.plans.cooccurrence import count_cooccurrences
from trailmart.plans.ordered import (
    sample_by_hash,
    with_preceding_aggregate,
    with_row_number,
)
from trailmart.plans.snapshots import (
    IterationState,
    release,
    create_scratch_folder,
    self_contained,
    snapshot,
)
from trailmart.queries.index import QUERIES
from trailmart.sources.dataset import load, get_table_path
from trailmart.sources.layouts import STAR


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_running_sums_carry_across_chunks(spark):
    values = Random(2).choices(range(-9, 10), k=200)
    rows = [
        (group, position, value)
        for group in ("a", None)
        for position, value in enumerate(values)
    ]
    result_df = with_preceding_aggregate(
        spark.createDataFrame(rows, "group STRING, place INT, value INT"),
        "before",
        F.sum,
        "value",
        order=["place"],
        chunk=F.floor(F.col("place") / 7),
        groups=["group"],
    )
    expected = [None, *accumulate(values)]
    assert row_counts(result_df) == Counter((*row, expected[row[1]]) for row in rows)


def test_row_numbers_follow_code_point_order_with_nulls_first(spark):
    labels = [
        None,
        *sorted(["", "Z", "a", "\uffff", "\U0001f600", *map(str, range(300))]),
    ]
    df = spark.createDataFrame([(label,) for label in labels[::-1]], "label STRING")
    row_numbers = dict(with_row_number(df, "number", ["label"]).collect())
    assert row_numbers == {label: number for number, label in enumerate(labels, 1)}


@pytest.mark.parametrize("tile", [4, 512])
def test_cooccurrences_match_brute_force_pair_counts(spark, tile):
    rng = Random(4)
    itemsets = [
        rng.sample(range(-5, 2**62, 2**58), rng.randrange(6)) for _ in range(200)
    ]
    expected = Counter(
        pair
        for ids in itemsets
        for pair in combinations_with_replacement(sorted(ids), 2)
    )
    df = spark.createDataFrame([(ids,) for ids in itemsets], "ids ARRAY<BIGINT>")
    assert {
        (a, b): count for a, b, count in count_cooccurrences(df, "ids", tile).collect()
    } == expected


def test_hash_sample_has_requested_size_regardless_of_partitioning(spark):
    samples = [
        sample_by_hash(spark.range(9000, numPartitions=n), 50, "id").collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert sample_by_hash(spark.range(3), 50, "id").count() == 3


def test_snapshots_are_written_to_checkpoint_dir_and_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    snapshot_df = snapshot(session.range(3))
    assert all(str(tmp_path) in path for path in snapshot_df.inputFiles())
    release(snapshot_df)
    assert not list(tmp_path.iterdir())

    state = IterationState(session.range(1))
    for _ in range(4):
        state.advance(state.rows.selectExpr("id + 1 AS id"))
    assert state.rows.first().id == 4
    assert len(list(tmp_path.iterdir())) == 1

    snapshot_twice = self_contained(lambda df: snapshot(snapshot(df)))
    assert snapshot_twice(state.rows).first().id == 4
    assert len(list(tmp_path.iterdir())) == 2


def test_scratch_folder_falls_back_to_warehouse_unless_unreachable_from_cluster(
    spark, tmp_path
):
    def create_stub_session(master):
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": str(tmp_path)},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
            _jvm=spark._jvm,
            _jsc=spark._jsc,
        )

    assert create_scratch_folder(create_stub_session("local[2]")).startswith(
        f"file:{tmp_path}/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(create_stub_session("yarn"))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_high_volume_cookie_is_aggregated_to_few_spans_per_day(spark):
    hits_df = create_df(
        spark, STAR, [hit(time_at(seconds=second)) for second in range(0, 86400, 20)]
    )
    assert build_spans(hits_df).count() <= 48


@pytest.mark.parametrize("name", ["tag_hits_with_visits", "hits_with_topic_total"])
def test_duplicate_hits_trigger_skew_join(spark, tmp_path, plan_of, name):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }.items():
        session.conf.set(key, value)
    create_df(session, STAR, [hit()] * 2000).write.parquet(
        get_table_path(str(tmp_path), "star_hits")
    )

    result_df = QUERIES[name](session, str(tmp_path))
    assert len(result_df.collect()) == 2000
    assert "skew=true" in plan_of(result_df)


def test_log_regexes_are_evaluated_once_per_line(spark, small_dataset, plan_of):
    plan = plan_of(parsing.parse_access_log(load(spark, small_dataset, "access_log")))
    assert (
        plan.count(parsing._SIMPLE_LINE_PATTERN)
        == plan.count(parsing._REVERSED_TAIL_PATTERN)
        == 1
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_unseen_wide_rows_handles_nulls_duplicates_and_hash_collisions(spark, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Rows that differ only in the position of a null have the same hash.
    incoming = [
        ("x", None),
        (None, "x"),
        ("y", None),
        (None, None),
        ("", ""),
        ("new", "once"),
    ]
    incoming += [("new", "often"), ("old", "often")] * 50
    existing = [(None, "y"), (None, None), ("old", "often"), ("old", "only")] * 2
    for new, old in (
        (incoming, existing),
        (incoming, []),
        ([], existing),
        (incoming, incoming),
    ):
        dfs = [
            session.createDataFrame(rows, "a STRING, b STRING") for rows in (new, old)
        ]
        with unseen_wide_rows(*dfs) as unseen_df:
            assert row_counts(unseen_df) == Counter(set(new) - set(old))


def test_unseen_wide_rows_skips_sort_when_target_is_empty(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    incoming_df = session.range(100)
    with executed_plans() as plans, unseen_wide_rows(
        incoming_df, incoming_df.limit(0)
    ) as unseen_df:
        assert unseen_df.count() == 100
    assert plans and not any("Sort" in str(plan) for plan in plans)


def test_lookups_use_equi_joins_when_broadcast_is_disabled(
    spark, small_dataset, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(QUERIES["lookup_misses"](session, small_dataset))
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_small_lookups_use_broadcast_hash_joins(spark, small_dataset, plan_of):
    lookup_paths = [
        get_table_path(small_dataset, name)
        for name in ("agent_lines", "topic_rule_lines")
    ]
    plan = plan_of(
        classify_by_files(load(spark, small_dataset, "request_log"), *lookup_paths)
    )
    assert set(re.findall(r"\w+Join\b", plan)) == {"BroadcastHashJoin"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dataset, plan_of):
    plan = plan_of(QUERIES["broken_links"](spark, small_dataset))
    assert "StringContains(status,404)" in plan
    assert "useragent" not in plan


def test_daily_rankings_apply_partial_limit_before_shuffle(
    spark, small_dataset, plan_of
):
    assert "3, Partial" in plan_of(QUERIES["daily_top_topics"](spark, small_dataset))


def test_daily_summary_refresh_uses_partition_pruning(spark, small_dataset):
    with executed_plans() as plans:
        QUERIES["refresh_daily_pv"](spark, small_dataset)
    scans = [
        plan for plan in map(str, plans) if "last_time" in plan and "yearstr" in plan
    ]
    assert len(scans) == 2
    assert all(re.search(r"PartitionFilters: \[[^]]*yearstr", scan) for scan in scans)
