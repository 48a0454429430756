"""Test graph algorithms against dense linear algebra and on worst-case topologies."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest

from tests.comparison import connect
from tests.datasets import SITE, time_at, request
from tests.helpers import row_counts, executed_plans, create_df, rows_shuffled
from trailmart.graph import (
    chains,
    communities,
    depth,
    identity,
    linear,
    links,
    markov,
    similarity,
)
from trailmart.plans.snapshots import snapshot
from trailmart.queries import graphs_sql
from trailmart.sources.dataset import load
from trailmart.sources.layouts import REQUESTS


def link_request(source, target, **overrides):
    return request(target, referer=SITE + source, **overrides)


def build_transition_matrix(dataset_dir, statement):
    """Return the pages and their transition count matrix, with null as the last row and column."""
    transitions = connect(dataset_dir).sql(statement).fetchall()
    pages = sorted({page for transition in transitions for page in transition} - {None})
    page_to_index = {page: index for index, page in enumerate([*pages, None])}
    counts = np.zeros((len(page_to_index), len(page_to_index)))
    for source, target in transitions:
        counts[page_to_index[source], page_to_index[target]] += 1
    return pages, counts


def test_page_importance_matches_stationary_distribution(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(linear, "_LINKS_PER_SHARD", 3)
    pages, counts = build_transition_matrix(awkward_dataset, graphs_sql.FOLLOWED_LINKS)
    weights = counts[:-1, :-1] * (1 - np.eye(len(pages)))
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(pages)
    expected = dict(
        zip(pages, np.linalg.matrix_power(transition_matrix, 1000)[0], strict=True)
    )

    scores_df = links.page_importance(load(spark, awkward_dataset, "request_log"))
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-8)


def test_order_probability_matches_markov_chain_solution(spark, small_dataset):
    pages, counts = build_transition_matrix(small_dataset, graphs_sql.PAGE_TRANSITIONS)
    views = counts[:-1].sum(axis=1)
    is_goal = np.array(pages) == "/shop/done"
    transition_matrix = counts[:-1, :-1] / views[:, None] * ~is_goal[:, None]
    probabilities = np.linalg.solve(np.eye(len(pages)) - transition_matrix, is_goal)

    result = markov.page_order_chance(
        load(spark, small_dataset, "request_log")
    ).collect()
    assert {row.page: row.views for row in result} == dict(
        zip(pages, views, strict=True)
    )
    expected = dict(zip(pages, probabilities, strict=True))
    assert {row.page: row.chance for row in result} == pytest.approx(expected, rel=1e-7)
    assert {row.chance for row in result if expected[row.page] < 1e-12} == {0}


def test_solver_converges_quickly_on_cycle_with_low_exit_probability(spark):
    edges = [
        ("b", "a", 1.0),
        ("a", "b", 0.9999),
        ("goal", "b", 0.00005),
        ("c", "c", 0.5),
    ]
    matrix_df = spark.createDataFrame(
        edges, "source STRING, target STRING, weight DOUBLE"
    )
    nodes = [("a", 0.0), ("b", 0.0), ("c", 0.0), ("goal", 1.0)]
    constants_df = spark.createDataFrame(nodes, "node STRING, value DOUBLE")
    solution_df = linear.solve_fixed_point(
        matrix_df, constants_df, tolerance=1e-12, max_cycles=3
    )
    assert dict(solution_df.collect()) == pytest.approx({"a": 0.5, "b": 0.5, "goal": 1})


def test_order_probability_propagates_back_along_long_path(spark):
    rows = [request(f"/{i}", time_at(seconds=i)) for i in range(500)]
    rows += [
        request("/499", sessionid="b"),
        request("/shop/done", time_at(seconds=1), sessionid="b"),
    ]
    probabilities_df = markov.page_order_chance(create_df(spark, REQUESTS, rows))
    assert row_counts(probabilities_df, "chance") == {(0.5,): 500, (1.0,): 1}


def test_click_depth_is_exact_on_long_path_with_rare_shortcuts(spark, monkeypatch):
    monkeypatch.setattr(depth, "_LEVELS_PER_LEAP", 3)
    monkeypatch.setattr(depth, "_MOST_RECENT_TABLES", 2)
    edges = [(n, n + 1) for n in range(500)] * 2 + [(n + 1, n) for n in range(500)]
    edges += [(2, 4), (497, 499), ("x", "y"), ("y", "x")]
    rows = [
        link_request("/", "/0"),
        *[link_request(f"/{a}", f"/{b}") for a, b in edges],
    ]
    expected = {f"/{n}": n + 1 - (n >= 4) - (n >= 499) for n in range(501)}

    depths_df = depth.click_depth_from_home(create_df(spark, REQUESTS, rows))
    assert dict(depths_df.collect()) == {"/": 0, "/x": None, "/y": None, **expected}


def test_long_cookie_chain_resolves_to_one_visitor(spark):
    cookies = [f"{i:03}" for i in Random(8).sample(range(60), 60)]
    rows = [
        request(sessionid=cookie, ip=f"10.0.0.{i}")
        for i, pair in enumerate(pairwise(cookies))
        for cookie in pair
    ]
    rows += [request(sessionid=cookie, ip="-") for cookie in ("000", "alone")]
    clusters_df = identity.visitor_identity_clusters(create_df(spark, REQUESTS, rows))
    assert row_counts(clusters_df, "visitor", "cluster_size") == {
        ("000", 60): 60,
        ("alone", 1): 1,
    }


def test_long_referer_chain_resolves_to_origin(spark):
    rows = [request("/0", referer="http://a.example/")]
    rows += [
        link_request(f"/{n % 3}", f"/{(n + 1) % 3}", time=time_at(hours=n + 1))
        for n in range(100)
    ]
    origins_df = chains.referer_chain_origins(create_df(spark, REQUESTS, rows))
    expected = Counter(("/0", "http://a.example/", hops) for hops in range(101))
    assert row_counts(origins_df, "landing_page", "origin_referer", "hops") == expected


def test_referer_chains_use_one_shuffle_without_skew(spark):
    rows = [
        link_request(
            f"/{n}", f"/{n + 1}", time=time_at(seconds=n), sessionid=str(visitor)
        )
        for visitor in range(20)
        for n in range(50)
    ]
    with executed_plans() as plans:
        origins_df = snapshot(
            chains.referer_chain_origins(create_df(spark, REQUESTS, rows))
        )
    assert row_counts(origins_df, "landing_page", "hops") == {
        ("/1", hops): 20 for hops in range(50)
    }
    assert sum(map(rows_shuffled, plans)) < 1.1 * len(rows)


def test_skew_handling_does_not_change_referer_chains(spark, monkeypatch):
    randrange = Random(10).randrange
    rows = [
        link_request(
            f"/{randrange(6)}",
            f"/{randrange(5)}",
            time=time_at(hours=randrange(90)),
            sessionid=visitor,
        )
        for visitor in "a" * 200 + "b" * 30
    ]
    requests_df = create_df(spark, REQUESTS, rows)
    expected = row_counts(chains.referer_chain_origins(requests_df))
    monkeypatch.setattr(chains, "_MOST_REQUESTS_TOGETHER", 100)
    assert row_counts(chains.referer_chain_origins(requests_df)) == expected


@pytest.mark.parametrize(("threshold", "min_audience"), [(0.3, 3), (0.5, 1)])
def test_similar_pages_match_brute_force(spark, monkeypatch, threshold, min_audience):
    monkeypatch.setattr(similarity, "_PAGES_PER_SHARD", 7)
    rng = Random(9)
    audiences = {
        f"/{i:03}": {
            "gateway",
            *map(str, rng.sample(range(pool_size), rng.randrange(pool_size))),
        }
        for i, pool_size in enumerate([6, 14, 50] * 40)
    }
    jaccard_scores = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(audiences, 2)
        if min(len(audiences[a]), len(audiences[b])) >= min_audience
    }
    rows = [
        request(page, sessionid=visitor)
        for page, visitors in audiences.items()
        for visitor in visitors
    ]
    pairs_df = similarity.similar_pages_by_audience(
        create_df(spark, REQUESTS, rows), threshold, min_audience
    )
    assert row_counts(pairs_df) == Counter(
        (*pair, s) for pair, s in jaccard_scores.items() if s >= threshold
    )


def test_communities_recover_sections_linked_from_home_page(spark):
    sections = {name: [f"/{name}/{i}" for i in range(6)] for name in "abcd"}
    rows = [
        link_request(*pair)
        for pages in sections.values()
        for pair in permutations(pages, 2)
    ]
    rows += [
        link_request("/", page)
        for pages in sections.values()
        for page in [*pages, pages[3]]
    ]
    rows += [request("/lonely"), link_request("/a/0", "/logo.png")]

    result_df = communities.page_communities(create_df(spark, REQUESTS, rows)).filter(
        "page != '/'"
    )
    expected = [
        (page, f"/{name}/3", f"/{name}") for name in sections for page in sections[name]
    ]
    assert row_counts(result_df, "page", "community", "section") == Counter(
        [*expected, ("/lonely",) * 3]
    )


def test_communities_merge_until_modularity_stops_improving(spark):
    # On a ring graph, communities grow only about 3x per level, and the optimal size is about 55 pages.
    num_pages = 3000
    ring_rows = [
        link_request(f"/{i}", f"/{(i + 1) % num_pages}") for i in range(num_pages)
    ]
    sizes = row_counts(
        communities.page_communities(create_df(spark, REQUESTS, ring_rows)), "community"
    ).values()
    assert (
        1 - len(sizes) / num_pages - sum((size / num_pages) ** 2 for size in sizes)
        > 0.955
    )
