"""Evaluate models on held-out data."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, connect
from tests.datasets import AGENT_LINES, SITE, time_at, hit, numbered_lines, request
from tests.helpers import row_counts, create_df
from trailmart.learning import bounce, forecast, labels, recommend, robots, segments
from trailmart.operators.devices import parse_known_agents
from trailmart.queries import models, models_sql
from trailmart.sources.dataset import load
from trailmart.sources.layouts import LOOKUP_LINES, REQUESTS, STAR


@pytest.mark.parametrize(
    ("query", "statement", "allowed_errors"),
    [
        (models.learn_device_class, models_sql.AGENTS_TO_PREDICT, 0.5),
        (models.learn_page_topics, models_sql.PAGES_TO_PREDICT, 0.75),
    ],
    ids=["devices", "topics"],
)
def test_classifiers_beat_majority_class_baseline(
    spark, small_dataset, query, statement, allowed_errors
):
    result_df = query(spark, small_dataset)
    assert_matches_sql(result_df.drop("predicted"), statement, small_dataset)
    test_rows = [row[2:] for row in result_df.filter("split = 'test'").collect()]
    baseline_errors = len(test_rows) - max(
        Counter(label for label, _ in test_rows).values()
    )
    assert (
        sum(label != prediction for label, prediction in test_rows)
        <= allowed_errors * baseline_errors
    )


def predicted_devices(spark, labeled_agents, unlabeled_agents):
    agents_df = spark.createDataFrame(labeled_agents, "agent STRING, device STRING")
    requests_df = create_df(
        spark, REQUESTS, [request(useragent=agent) for agent in unlabeled_agents]
    )
    predictions_df = labels.learn_device_class(requests_df, agents_df)
    return dict(predictions_df.select("useragent", "predicted").collect())


def test_held_out_labels_do_not_affect_predictions(spark):
    # User agents whose length is a multiple of five are held out.
    training = [("phone a", "mobile"), ("desk b", "desktop")]
    held_out = ["phone", "phone xyzw"]
    results = [
        predicted_devices(
            spark, training + [(agent, label) for agent in held_out], ["phone c"]
        )
        for label in ("mobile", "desktop", "monitor")
    ]
    assert results == [dict.fromkeys([*held_out, "phone c"], "mobile")] * 3


def test_rare_token_is_retained_in_large_vocabulary(spark):
    common_tokens = " ".join(map("".join, product("abcdefghijklmnopq", repeat=4)))
    labeled_agents = [(f"{common_tokens} {i}", "desktop") for i in range(2)] + [
        ("rarest", "mobile")
    ]
    assert predicted_devices(spark, labeled_agents, ["the rarest"]) == {
        "the rarest": "mobile"
    }


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, large_dataset):
    hourly_pv = connect(large_dataset).sql(models_sql.HOURLY_PV).fetchall()
    pv_by_day_hour = np.array([pv for _, pv in hourly_pv]).reshape(-1, 24)
    rows = sorted(models.forecast_hourly_pv(spark, large_dataset).collect())

    assert [row[:2] for row in rows] == hourly_pv[-168:]
    mae = np.mean([abs(row.pv - row.forecast) for row in rows])
    assert mae <= np.abs(pv_by_day_hour[-7:] - pv_by_day_hour[:-7].mean(axis=0)).mean()


def test_forecast_covers_full_week_without_data_leakage(spark):
    def get_forecasts(hits):
        return row_counts(
            forecast.forecast_hourly_pv(create_df(spark, STAR, hits)),
            "hour_start",
            "forecast",
        )

    history = [hit(time_at(days=-day)) for day in range(20)]
    assert get_forecasts(history) == get_forecasts(
        history + [hit(time_at(days=-6))] * 50
    )
    assert len(get_forecasts([hit()])) == 168


def test_bounce_probabilities_beat_training_base_rate(spark, large_dataset):
    visits = connect(large_dataset).sql(models_sql.BOUNCES).fetchall()
    base_rate = np.mean(
        [bounced for _, _, bounced, is_held_out in visits if not is_held_out]
    )
    rows = models.predict_bounce(spark, large_dataset).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        visit[:3] for visit in visits if visit[3]
    )
    brier_score = np.mean([(row.bounced - row.chance) ** 2 for row in rows])
    assert brier_score < np.mean([(row.bounced - base_rate) ** 2 for row in rows])


@pytest.mark.parametrize(("earlier_hits", "chance"), [(0, 0.5), (1, 1.0), (2, 0.0)])
def test_bounce_probability_with_empty_or_single_class_training_set(
    spark, earlier_hits, chance
):
    star_df = create_df(
        spark, STAR, [hit(url=None)] + [hit(time_at(days=-7))] * earlier_hits
    )
    assert row_counts(bounce.predict_bounce(star_df), "chance") == {(chance,): 1}


def test_segments_are_compact_and_ordered_by_centroid(spark, small_dataset):
    result_df = models.segment_visitors(spark, small_dataset)
    assert_matches_sql(
        result_df.drop("segment"), models_sql.VISITOR_MEASURES, small_dataset
    )
    matrix = np.array([row[1:] for row in result_df.collect()])
    features = np.log1p(matrix[:, :3])
    segment_ids = matrix[:, 3]
    centroids = np.array([features[segment_ids == i].mean(axis=0) for i in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == segment_ids) >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.3 * (
        (features - features.mean(0)) ** 2
    ).sum()
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


@pytest.mark.parametrize("kinds", [2, 6])
def test_few_distinct_visitor_profiles_populate_max_possible_segments(spark, kinds):
    hits = [hit(sessionid=str(n)) for n in range(30) for _ in range(n % kinds + 1)]
    assignments = row_counts(
        segments.segment_visitors(create_df(spark, STAR, hits)), "hits", "segment"
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


def test_segmentation_raises_if_every_fit_has_empty_segment(spark, monkeypatch):
    monkeypatch.setattr(segments, "run_together", lambda _, runs: [None for _ in runs])
    hits = [
        hit(sessionid=str(num_hits))
        for num_hits in range(1, 9)
        for _ in range(num_hits)
    ]
    with pytest.raises(RuntimeError, match="segments empty"):
        segments.segment_visitors(create_df(spark, STAR, hits))


def test_matrix_and_join_based_recommendations_match(spark, small_dataset):
    star_df = load(spark, small_dataset, "star_hits")
    join_based_df = recommend.recommend_topics(star_df, max_matrix_topics=0)
    assert row_counts(recommend.recommend_topics(star_df)) == row_counts(join_based_df)


def test_recommendations_are_unread_and_comparable_to_popularity_baseline(
    spark, large_dataset
):
    train_topics = defaultdict(set)
    test_topics = defaultdict(set)
    for visitor, topic, is_held_out in (
        connect(large_dataset).sql(models_sql.TOPICS_READ).fetchall()
    ):
        (test_topics if is_held_out else train_topics)[visitor].add(topic)
    reader_counts = Counter(
        topic for topics in train_topics.values() for topic in topics
    )
    topics_by_popularity = sorted(
        reader_counts, key=lambda topic: (-reader_counts[topic], topic)
    )
    recommendations = defaultdict(dict)
    for visitor, position, topic in models.recommend_topics(
        spark, large_dataset
    ).collect():
        recommendations[visitor][position] = topic

    model_hits = baseline_hits = 0
    for visitor, topics in train_topics.items():
        unread = [topic for topic in topics_by_popularity if topic not in topics]
        recommended = set(recommendations[visitor].values())
        assert sorted(recommendations[visitor]) == [1, 2, 3][: len(unread)]
        assert recommended <= set(unread) and len(recommended) == len(unread[:3])
        model_hits += len(test_topics[visitor] & recommended)
        baseline_hits += len(test_topics[visitor].intersection(unread[:3]))
    assert model_hits >= 0.9 * baseline_hits


def test_recommendations_use_similar_visitors_and_ignore_held_out_week(spark):
    histories = [(1, 2)] * 300 + [(3,)] * 500 + [(1,)]
    hits = [
        hit(sessionid=str(n), url=topic_id)
        for n, history in enumerate(histories)
        for topic_id in history
    ]
    hits.append(hit(time_at(days=7), sessionid="800", url=4))
    recommendations_df = recommend.recommend_topics(
        create_df(spark, STAR, hits)
    ).filter("sessionid = '800'")
    assert row_counts(recommendations_df, "position", "columnid") == Counter(
        [(1, 2), (2, 3)]
    )


def test_robot_detection_flags_scanners_and_monitors_but_not_high_traffic_gateway(
    spark,
):
    no_cookie = {"sessionid": "-"}
    internal_referer = {"referer": f"{SITE}/"}
    rows = [
        request(f"/{n}.php", time_at(seconds=n), ip=None, status="404", **no_cookie)
        for n in range(40)
    ]
    rows += [
        request("/", time_at(hours=n), ip="monitor", useragent="DNSWatch/1")
        for n in range(24)
    ]
    rows += [
        request(page, time_at(hours=hour), ip="gateway", **internal_referer)
        for hour in range(24)
        for page in ["/news", "/a.png"] * 20
    ]
    rows.append(
        request("/gone", ip="unlucky", status="404", useragent="New/9", **no_cookie)
    )
    requests_df = create_df(spark, REQUESTS, rows)
    agents_df = parse_known_agents(
        create_df(spark, LOOKUP_LINES, numbered_lines(AGENT_LINES))
    )
    clients_df = robots.detect_robots(requests_df, agents_df)

    reasons = {row.ip: row.reasons for row in clients_df.collect() if row.is_robot}
    assert set(reasons) == {None, "monitor"}
    assert reasons[None] == "errors, no cookie, no referer, no assets, bursts"
    human_request_counts = row_counts(
        robots.filter_out_robots(requests_df, clients_df), "ip"
    )
    assert human_request_counts == {("gateway",): 960, ("unlucky",): 1}


def test_robot_detection_avoids_false_positives_from_agent_or_path_substrings(spark):
    internal_referer = {"referer": f"{SITE}/"}
    phone_agent = "Mozilla/5.0 (Linux; Android 10; CUBOT X30)"
    article_path = "/administration-news"
    rows = [request(ip="phone", useragent=phone_agent, **internal_referer)] * 20
    rows += [
        request(article_path, time_at(hours=n), ip="reader", **internal_referer)
        for n in range(90)
    ]
    rows += [
        request(ip="declared", useragent="Mozilla/5.0 (compatible; Examplebot/2.1)")
    ]
    rows += [request(ip="behaving", useragent="my crawler", sessionid="-")] * 20
    rows += [request("/admin/", ip="prober", sessionid="-")] * 20
    agents_df = parse_known_agents(
        create_df(spark, LOOKUP_LINES, numbered_lines(AGENT_LINES))
    )
    clients_df = robots.detect_robots(create_df(spark, REQUESTS, rows), agents_df)
    assert set(row_counts(clients_df.filter("is_robot"), "ip")) == {
        ("declared",),
        ("behaving",),
        ("prober",),
    }
