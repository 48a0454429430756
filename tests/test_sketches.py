"""Tests that compare approximate aggregates and samples against exact counts."""

import math
from itertools import combinations

import pytest

from tests.comparison import connect
from tests.helpers import row_counts
from trailmart.analytics.audience import sample_visitors
from trailmart.queries import estimates, estimates_sql
from trailmart.sources.dataset import load


@pytest.fixture(params=["awkward_dataset", "large_dataset"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(folder, statement):
    """Run a SQL statement and return its rows keyed by their first two columns."""
    return {row[:2]: row[2:] for row in connect(folder).sql(statement).fetchall()}


def test_unique_visitors_are_within_five_percent(spark, folder):
    expected = query_exact_results(folder, estimates_sql.VISITORS_PER_PERIOD)
    rows = estimates.approx_unique_visitors(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        pv, uv = expected[row[:2]]
        assert (row.pv, row.uv) == (pv, pytest.approx(uv, rel=0.05))


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    expected = query_exact_results(folder, estimates_sql.VISIT_MEASURES)
    rows = estimates.approx_visit_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        (values,) = expected[row[:2]]
        assert row.visits == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(spark, folder):
    expected = query_exact_results(folder, estimates_sql.VALUE_COUNTS)
    rows = estimates.approx_heavy_hitters(spark, folder).collect()
    frequent_keys = {
        key for key, (count, total) in expected.items() if count >= 0.005 * total
    }
    assert frequent_keys <= {row[:2] for row in rows}
    for row in rows:
        count, total = expected[row[:2]]
        assert count >= 0.004 * total
        assert abs(row.requests - count) <= 0.0005 * total


def test_audience_overlap_is_within_five_percent_of_the_union(spark, folder):
    audiences = dict(connect(folder).sql(estimates_sql.SOURCE_AUDIENCES).fetchall())
    rows = estimates.approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for row in rows:
        a = set(audiences[row.source_a])
        b = set(audiences[row.source_b])
        assert row[2:] == pytest.approx((len(a | b), len(a & b)), abs=0.05 * len(a | b))


def test_sample_keeps_deterministic_ten_percent_of_visitors_with_all_their_hits(
    spark, small_dataset
):
    star_df = load(spark, small_dataset, "star_hits")
    sample_df = estimates.sample_visitors(spark, small_dataset)
    sampled_visitors = {visitor for (visitor,) in row_counts(sample_df, "sessionid")}
    visitor_count = len(set(row_counts(star_df, "sessionid")) - {(None,)})

    assert abs(len(sampled_visitors) - visitor_count / 10) <= 1 + 1.2 * math.sqrt(
        visitor_count
    )
    assert row_counts(sample_df) == row_counts(
        star_df.filter(star_df.sessionid.isin(sampled_visitors))
    )
    assert row_counts(sample_visitors(star_df.filter("daystr = '20'"))) == row_counts(
        sample_df.filter("daystr = '20'")
    )
