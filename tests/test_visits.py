"""Hand-computed tests for sessionization, visit routes and the checkout funnel."""

from collections import Counter

import pytest

from tests.datasets import time_at, hit, request
from tests.helpers import row_counts, create_df
from trailmart.analytics import engagement, journeys
from trailmart.jobs.end_to_end import PAGE_VISITS
from trailmart.jobs.publish import PUBLISHED_LAYOUTS
from trailmart.operators.visits import (
    visit_lengths,
    with_depth_and_duration,
    cast_depth_to_int,
)
from trailmart.sources.dataset import load
from trailmart.sources.layouts import REQUESTS, STAR, TIME

# Hit times for each visitor, in seconds after noon.
HIT_SECONDS = {
    "single": [0],
    "twice": [0, 0],
    "just continues": [0, 1859.999999],
    "just breaks": [0, 1860],
    "long": [0, 1500, 3000, 4505],
    None: [0, 300, 3600, 4200, 10800],
}


def collect_visit_lengths(spark, **options):
    hits = [
        hit(time_at(seconds=s), sessionid=visitor)
        for visitor, offsets in HIT_SECONDS.items()
        for s in offsets
    ]
    hits += [
        hit(sessionid="unknown hour", timeid=9),
        {**hit(sessionid="no time"), "time": None},
    ]
    time_dim_df = create_df(spark, TIME.layout, [{"id": 1}])
    return row_counts(
        visit_lengths(create_df(spark, STAR, hits), time_dim_df, **options)
    )


def test_visit_ends_after_31_minutes_of_inactivity(spark):
    assert collect_visit_lengths(spark) == {
        ("single", 1, "0m0s"): 1,
        ("twice", 2, "0m0s"): 1,
        ("just continues", 2, "30m59s"): 1,
        ("just breaks", 1, "0m0s"): 2,
        ("long", 4, "75m5s"): 1,
        (None, 2, "5m0s"): 1,
        (None, 2, "10m0s"): 1,
        (None, 1, "0m0s"): 1,
    }


def test_drop_last_omits_final_visit_of_returning_visitors(spark):
    dropped_visits = Counter({("just breaks", 1, "0m0s"): 1, (None, 1, "0m0s"): 1})
    assert collect_visit_lengths(
        spark, drop_last=True
    ) + dropped_visits == collect_visit_lengths(spark)


def test_inactivity_gap_is_configurable(spark):
    visits = collect_visit_lengths(spark, gap_minutes=9)
    assert (visits[None, 2, "5m0s"], visits[None, 1, "0m0s"]) == (1, 3)


@pytest.mark.parametrize("layout", [PUBLISHED_LAYOUTS["uv_long"], PAGE_VISITS])
def test_hit_count_above_int32_max_is_preserved(spark, table, layout):
    large_visit_df = spark.createDataFrame(
        [("gateway", time_at(), time_at(days=1), time_at().date(), 3 * 10**9)],
        "sessionid STRING, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, day DATE, hits LONG",
    )
    visit_table = table("visits", layout)
    visit_table.append(with_depth_and_duration(large_visit_df))
    assert visit_table.read().first().steplength == 3 * 10**9
    with pytest.raises(Exception, match="3000000000 hits needs 64 bits"):
        cast_depth_to_int(visit_table.read()).collect()


def test_funnel_steps_must_come_in_order(spark):
    pages_by_visitor = {
        "complete": ["done", "cart", "checkout", "cart", "done"],
        "checkout first": ["checkout", "cart", "done"],
        "done too early": ["checkout", "cart", "done", "checkout"],
        "no cart": ["checkout", "done"],
    }
    rows = [
        request(f"/shop/{page}", time_at(minutes=25 * step), sessionid=visitor)
        for visitor, pages in pages_by_visitor.items()
        for step, page in enumerate(pages)
    ]
    rows += [
        request(f"/shop/{page}", sessionid="at once")
        for page in ("done", "checkout", "cart")
    ]
    funnel_df = engagement.checkout_funnel(create_df(spark, REQUESTS, rows))
    assert row_counts(funnel_df) == {(time_at().date(), 5, 4, 3, 2): 1}


@pytest.mark.parametrize("count", [2, 1000])
def test_top_routes_are_independent_of_short_route_threshold(
    spark, awkward_dataset, count
):
    long_route_hits = [
        hit(time_at(minutes=20 * step), sessionid=f"tourist {number}", url=step % 3)
        for number in range(9)
        for step in range(7)
    ]
    star_df = load(spark, awkward_dataset, "star_hits").union(
        create_df(spark, STAR, long_route_hits)
    )
    routes = journeys.top_visit_routes(star_df, count, short=3).collect()
    assert tuple(routes[0]) == ("0>1>2>0>1>2>0", 7, 9)
    assert routes == journeys.top_visit_routes(star_df, count).collect()


def test_long_route_that_loses_tiebreak_is_not_materialized(spark, monkeypatch):
    hits = [
        hit(time_at(seconds=n), sessionid="gateway", url=3 + n % 2) for n in range(50)
    ]
    hits += [hit(time_at(seconds=n), sessionid="reader", url=n) for n in (1, 2)]
    materialized_session_ids = []
    count_routes = journeys._count_routes

    def count_routes_spy(steps_df, count):
        materialized_session_ids.extend(row.sessionid for row in steps_df.collect())
        return count_routes(steps_df, count)

    monkeypatch.setattr(journeys, "_count_routes", count_routes_spy)
    assert (
        journeys.top_visit_routes(create_df(spark, STAR, hits), 1, short=5)
        .first()
        .route
        == "1>2"
    )
    assert set(materialized_session_ids) == {"reader"}


def test_itemset_exactly_at_min_support_is_frequent(spark):
    hits = [hit(sessionid=str(number), url=1) for number in range(100)]
    hits += [
        hit(sessionid=str(n), url=url)
        for url, visit_count in ((2, 7), (3, 6))
        for n in range(visit_count)
    ]
    star_df = create_df(spark, STAR, hits)
    itemsets = row_counts(journeys.frequent_topic_sets(star_df, min_share=0.07))
    assert set(itemsets) == {("1", 1, 100), ("2", 1, 7), ("1,2", 2, 7)}
    assert journeys.frequent_topic_sets(star_df, min_visits=101).collect() == []
