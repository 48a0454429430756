"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import row_counts
from tests.llm.corpora import apply_random_edits, generate_text, write_corpus
from trailmart.llm.queries import read
from trailmart.plans.snapshots import snapshot

TOXIC = set(range(0, 300, 5))
COPIES = {300, 301}
CONTAMINATED = {302}
WITH_SECRET = 303


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    # The insult and the password are made up.
    corpus = [
        generate_text(rng, 100) + " blorgo" * (doc_id in TOXIC) for doc_id in range(300)
    ]
    corpus += [corpus[1], apply_random_edits(rng, corpus[2], 1), generate_text(rng, 90)]
    return [
        *corpus,
        "é password = hunter22 end",
        None,
        "",
        "",
        generate_text(rng, 100_000),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(300)]
    benchmark_items = [" ".join(texts[302].split()[30:60])]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), texts, labels, benchmark_items
    )


def test_each_stage_takes_effect_and_preserves_input_columns(spark, folder, texts):
    source_df = read(spark, folder)
    duplicate_df = source_df.filter("doc_id = 3")
    null_id_df = source_df.limit(2).withColumn("doc_id", F.lit(None))
    conflicting_columns = dict.fromkeys(
        ["toxicity", "secrets", "document", "component_id"], F.lit("own")
    )
    docs = input_df = (
        source_df.union(duplicate_df).union(null_id_df).withColumns(conflicting_columns)
    )
    remaining_ids = set(range(len(texts)))
    dropped_ids_by_stage = (TOXIC, COPIES, CONTAMINATED, set())
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs = snapshot(stage(spark, docs, folder))
        remaining_ids -= dropped_ids
        assert {row.doc_id for row in docs.collect()} - {None} == remaining_ids
        assert docs.dtypes == input_df.dtypes

    expected = dict(enumerate(texts)) | {WITH_SECRET: "é password = [SECRET] end"}
    assert row_counts(docs, "doc_id", "text", "n_chars", *conflicting_columns) == {
        (doc_id, expected[doc_id], len(expected[doc_id] or ""), *["own"] * 4): 1
        for doc_id in remaining_ids
    }


def test_full_pipeline_tokenizes_remaining_documents(spark, folder, texts, vocabulary):
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == set(range(len(texts))) - TOXIC - COPIES - CONTAMINATED
    for doc_id, row in rows.items():
        ids = reference_tokenizer.encode(
            (texts[doc_id] or "").replace("hunter22", "[SECRET]")
        ).ids
        assert (row.n_tokens, row.token_ids, row.decoded) == (
            len(ids),
            ids,
            reference_tokenizer.decode(ids),
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
