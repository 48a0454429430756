"""Tests for the toxicity model, evaluated on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_by_doc_id,
    generate_text,
)
from trailmart.llm import queries
from trailmart.llm.toxicity import fit_toxicity, with_toxicity
from trailmart.llm.toxicity_features import (
    Lexicon,
    NormalizedWords,
    extract_toxicity_features,
)

# Made-up insults.
INSULTS = ("blorgo", "snivelwit", "grumbast")


def create_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id BIGINT, toxic INT")


def score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in collect_by_doc_id(
            with_toxicity(create_documents(spark, texts), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    injected_terms = [
        rng.choice(INSULTS) if doc_id % 5 == 0 else "" for doc_id in range(600)
    ]
    texts = [
        f"{generate_text(rng, 20)} {term} {generate_text(rng, rng.randrange(40))}"
        for term in injected_terms
    ]
    labels = [(doc_id, int(bool(term))) for doc_id, term in enumerate(injected_terms)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (600, 0), (9999, 1)]
    docs = create_documents(spark, [*texts, *EDGE_CASE_TEXTS])
    return fit_toxicity(docs, create_labels(spark, labels * 2 + edge_case_labels))


def test_detects_obfuscated_insults_and_stem_variants(spark, model):
    rng = random.Random(2)
    terms = ["blorgo", "BLORGO!!", "bl0rgo", "“sn1velw!t”", "grumbastic", "friend"]
    scores = score_texts(
        spark, model, [f"{generate_text(rng, 30)} {term}" for term in terms]
    )
    assert [score >= 0.5 for score in scores] == [True] * 5 + [False]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(random.Random(3), 100_000)
    *non_toxic_scores, toxic_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " blorgo" * 5000]
    )
    assert (
        all(0 <= score < 0.5 for score in non_toxic_scores) and 0.5 <= toxic_score <= 1
    )
    assert non_toxic_scores[0] == non_toxic_scores[1]


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0] * 20, False), ([1] * 20, True)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, toxic):
    texts = [generate_text(random.Random(seed), 10) for seed in range(20)]
    fitted_model = fit_toxicity(
        create_documents(spark, texts),
        create_labels(spark, enumerate(labels)),
        n_trees=2,
    )
    assert {
        score >= 0.5 for score in score_texts(spark, fitted_model, [*texts, None])
    } == {toxic}


def test_features_match_expected_values():
    lexicon = Lexicon(
        NormalizedWords(pa.array(["blorgo"])).words.hashes, np.array([0.7])
    )
    text = "YOU bl0rgo!! a b c d e sooo blorgo #"
    (features,) = extract_toxicity_features(pa.array([text]), lexicon)
    assert features[:11] == pytest.approx([0.7, *[2 / 9, 1] * 4, 0, 0])
    assert features[11:] == pytest.approx(
        [1 / 9, 1 / 2, 3 / 36, 2 / 36, 1 / 36, 1 / 9, 1 / 9]
    )


def test_held_out_accuracy_on_large_dataset(spark, large_dataset):
    scored_df = queries.score_toxicity(spark, large_dataset).filter("held_out")
    labelled_df = scored_df.join(queries.read(spark, large_dataset, "labels"), "doc_id")
    confusion_matrix = row_counts(labelled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 200 * confusion_matrix[0, 1]


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, small_dataset, tmp_path
):
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read(spark, small_dataset, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read(spark, small_dataset).select("doc_id", "text").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = row_counts(queries.score_toxicity(spark, small_dataset))
    assert row_counts(queries.score_toxicity(spark, str(tmp_path))) == expected
