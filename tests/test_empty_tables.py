"""Tests that jobs which iterate, train models or collect metrics complete on empty input."""

import pytest

from trailmart.queries.index import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "load_star_table",
        "merge_late_log_lines",
        "refresh_daily_pv",
        "date_mixed_format_logs",
        "archive_old_requests",
        "visitor_region_history",
        "cache_savings",
        "stream_ingest_access_log",
        "visitor_identity_clusters",
        "click_depth_from_home",
        "page_importance",
        "page_communities",
        "frequent_topic_sets",
        "approx_unique_visitors",
        "learn_page_topics",
        "forecast_hourly_pv",
        "recommend_topics",
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).collect() == []


def test_audit_counts_are_zero_for_empty_star_schema(spark, empty_dataset):
    assert QUERIES["count_requests"](spark, empty_dataset).first().cnt == 0
    audit_rows = QUERIES["audit_star_keys"](spark, empty_dataset).collect()
    assert [row[1:] for row in audit_rows] == [(0, 0, 0, 0, 0)] * 5
