"""Tests for the isolation forest and its threshold. Rule statistics are checked against SQL elsewhere."""

import random

import numpy as np
import pytest

from tests.helpers import row_counts
from tests.llm.corpora import create_documents, generate_text
from trailmart.llm.isolation_forest import IsolationForest
from trailmart.llm.quality import fit_quality, with_quality, with_rule_statistics
from trailmart.llm.queries import held_out, read
from trailmart.plans.snapshots import snapshot


def test_outliers_have_highest_anomaly_scores():
    inliers = np.random.default_rng(1).normal(size=(2000, 3))
    points = np.vstack([inliers, [[9, 9, 0], [0, -8, 8], [7, 7, 7]]])
    scores = IsolationForest(points, np.ones(3), 200, 256, seed=1).anomaly(points)
    assert np.median(scores) < 0.5 and scores[-3:].min() > np.quantile(scores, 0.995)


@pytest.mark.parametrize("size", [0, 1, 300])
def test_forest_fit_on_identical_points_returns_constant_score(size):
    forest = IsolationForest(np.ones((size, 2)), np.ones(2), 10, 256, seed=1)
    assert len(set(forest.anomaly(np.array([[1, 1], [5, -5]])))) == 1


def test_held_out_accuracy_on_large_dataset(spark, large_dataset):
    stats_df = snapshot(with_rule_statistics(read(spark, large_dataset)).drop("text"))
    labels_df = read(spark, large_dataset, "labels")
    scored_df = with_quality(
        stats_df, fit_quality(stats_df, labels_df.filter(~held_out()))
    )
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels_df.filter(held_out()), "doc_id"
    )
    confusion_matrix = row_counts(held_out_df, "quality", "kept")
    assert confusion_matrix[1, True] >= 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(20 * confusion_matrix[0, True], 20)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (2, 5), (99, 0)]]
)
def test_only_base_rules_reject_without_low_quality_examples(spark, labels):
    rng = random.Random(1)
    texts = [generate_text(rng, size) for size in (49, 50, 80)] + [
        "# ".join(map(str, range(60)))
    ]
    stats_df = with_rule_statistics(create_documents(spark, texts))
    model = fit_quality(
        stats_df, spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    )
    assert set(
        row_counts(with_quality(stats_df, model).filter("NOT kept"), "doc_id")
    ) == {(0,)}
