"""Tests that graph queries split skewed join keys (page, client or cluster) across tasks."""

import re

import pytest

from tests.datasets import SITE, time_at, request
from tests.helpers import executed_plans, create_df
from trailmart.graph import communities, identity, links, markov, similarity
from trailmart.plans.snapshots import snapshot
from trailmart.sources.layouts import REQUESTS

VISITOR_IDS = range(1500)


@pytest.fixture
def split_keys(spark):
    """Provide a query runner that uses low skew thresholds and returns the skew join keys."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
        # A shuffle partition can only be split at map task boundaries.
        "spark.sql.files.maxRecordsPerFile": "300",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(key, value)

    def get_skew_join_keys(query, requests, **options):
        with executed_plans() as plans:
            snapshot(query(create_df(session, REQUESTS, requests), **options))
        return set(re.findall(r"Join\(skew=true\) \[(\w+)", "\n".join(map(str, plans))))

    return get_skew_join_keys


def generate_visits_from_home():
    steps = [(0, "/", "-"), (1, "/{}", f"{SITE}/")]
    return [
        request(
            page.format(n), time_at(seconds=second), sessionid=str(n), referer=referer
        )
        for n in VISITOR_IDS
        for second, page, referer in steps
    ]


def test_page_similarity_splits_skewed_page_and_session_keys(split_keys):
    requests = [request("/", sessionid=str(n)) for n in VISITOR_IDS]
    requests += [
        request(f"/{n}", sessionid=visitor)
        for n in VISITOR_IDS
        for visitor in ("gateway", str(n))
    ]
    query = similarity.similar_pages_by_audience
    assert split_keys(query, requests, min_similarity=0.9, min_audience=2) >= {
        "page",
        "sessionid",
    }


def test_identity_clustering_splits_skewed_ip_and_component_keys(split_keys):
    requests = [request(sessionid=str(n)) for n in VISITOR_IDS]
    assert split_keys(identity.visitor_identity_clusters, requests) >= {
        "ip",
        "component",
    }


def test_page_importance_splits_skewed_source_key(split_keys, monkeypatch):
    monkeypatch.setattr(
        links, "solve_fixed_point", lambda _, teleport_df, __: snapshot(teleport_df)
    )
    assert "source" in split_keys(links.page_importance, generate_visits_from_home())


def test_page_order_chance_splits_skewed_origin_key(split_keys):
    assert "origin" in split_keys(markov.page_order_chance, generate_visits_from_home())


def test_community_detection_splits_skewed_choice_and_group_keys(split_keys):
    assert split_keys(communities.page_communities, generate_visits_from_home()) >= {
        "choice",
        "group",
    }
