"""Tests for corpus queries against their SQL definitions, and for operators on edge-case and empty tables."""

import random
import re
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, executed_plans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from trailmart.llm import queries, queries_sql
from trailmart.llm.bpe import with_token_ids
from trailmart.llm.decontamination import find_contamination
from trailmart.llm.jaccard import jaccard_join
from trailmart.llm.licenses import with_licenses
from trailmart.llm.passages import remove_repeated_passages
from trailmart.llm.quality import fit_quality, with_quality, with_rule_statistics
from trailmart.llm.secrets import with_secrets
from trailmart.llm.suffix_dedup import remove_repeated_bytes
from trailmart.llm.toxicity import fit_toxicity, with_toxicity
from trailmart.plans.snapshots import snapshot

QUERIES = [
    queries.scan_secrets,
    queries.repeated_passages,
    queries.encode_and_decode,
    queries.scan_licenses,
    queries.score_toxicity,
    queries.judge_quality,
    queries.repeated_bytes,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
]


def labels(docs):
    return docs.sparkSession.range(9).selectExpr(
        "id AS doc_id", "id % 2 AS toxic", "1 AS quality"
    )


def judge(docs):
    stats_df = with_rule_statistics(docs)
    return with_quality(stats_df, fit_quality(stats_df, labels(docs)))


def search_for_own_texts(docs):
    return find_contamination(docs, docs.withColumn("item_id", F.length("text")))


PER_DOCUMENT_OPERATORS = {
    "secrets": with_secrets,
    "licenses": with_licenses,
    "tokens": lambda docs: with_token_ids(docs, queries.load_word_vocabulary()),
    "toxicity": lambda docs: with_toxicity(
        docs, fit_toxicity(docs, labels(docs), n_trees=2)
    ),
    "quality": judge,
}
CROSS_DOCUMENT_OPERATORS = {
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "jaccard": jaccard_join,
    "benchmark": search_for_own_texts,
}
ONE, OTHER = (f"{prefix} {generate_text(random.Random(prefix), 60)}" for prefix in "ab")
CLEAN_ROWS = [
    (-(2**63), ONE),
    (1, OTHER),
    (2, ONE),
    (3, None),
    (4, ""),
    (2**63 - 1, OTHER),
]
EDGE_CASE_ROWS = [*CLEAN_ROWS, (2, ONE), (1, ONE), (1, None), (None, ONE), (None, None)]
CONFLICTING_COLUMNS = "block bucket shard start item width words features prediction vote document a.b".split()


def create_docs_from_rows(spark, rows, extra_columns=()):
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    return docs.select(
        "*", *[F.lit("x").alias(name) for name in {*extra_columns} - {*docs.columns}]
    )


def collect_as_strings(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", PER_DOCUMENT_OPERATORS)
def test_per_document_operators_preserve_rows_and_extra_columns(spark, name):
    baseline_df = PER_DOCUMENT_OPERATORS[name](
        create_docs_from_rows(spark, EDGE_CASE_ROWS)
    )
    actual_df = PER_DOCUMENT_OPERATORS[name](
        create_docs_from_rows(
            spark, EDGE_CASE_ROWS, baseline_df.columns + CONFLICTING_COLUMNS
        )
    )
    assert collect_as_strings(
        actual_df.select(*baseline_df.columns)
    ) == collect_as_strings(baseline_df)
    assert row_counts(actual_df, *map("`{}`".format, CONFLICTING_COLUMNS)) == {
        ("x",) * len(CONFLICTING_COLUMNS): len(EDGE_CASE_ROWS)
    }


@pytest.mark.parametrize("name", CROSS_DOCUMENT_OPERATORS)
def test_cross_document_operators_deduplicate_ids_and_ignore_extra_columns(spark, name):
    baseline_df = CROSS_DOCUMENT_OPERATORS[name](
        create_docs_from_rows(spark, CLEAN_ROWS)
    )
    actual_df = CROSS_DOCUMENT_OPERATORS[name](
        create_docs_from_rows(
            spark, EDGE_CASE_ROWS, baseline_df.columns + CONFLICTING_COLUMNS
        )
    )
    assert collect_as_strings(actual_df) == collect_as_strings(baseline_df) != []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_tables_and_empty_texts(spark, tmp_path, query, texts):
    folder = write_corpus(tmp_path, texts, labels=[(0, 0, 1), (1, 1, 0)][: len(texts)])
    assert len(query(spark, folder).collect()) == len(texts)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    texts += [apply_random_edits(rng, ONE, rng.randrange(3)) for _ in range(30)]
    texts += [
        "".join(rng.choices("aAé#|   \n\n\r\v", k=size)) for size in range(0, 400, 5)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts)


@pytest.mark.parametrize("dataset", ["odd_corpus", "small_dataset"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.judge_quality, queries_sql.RULE_STATISTICS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["quality", "jaccard"],
)
def test_query_matches_sql_definition(spark, request, dataset, query, statement):
    folder = request.getfixturevalue(dataset)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(statement)
        actual_df = query(spark, folder).select(*expected.columns)
        assert list(map(tuple, collect_by_doc_id(actual_df))) == sorted(
            expected.fetchall()
        )


def test_digests_match_expected_values(spark, tmp_path):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    def get_last_row(query):
        return tuple(collect_by_doc_id(query(spark, folder))[-1])

    # The token is fake.
    line = f"token: {'ab' * 22}"
    folder = write_corpus(tmp_path, [line, f"é {line}!"])
    spans = "assign:2:53,hex:9:53"
    assert get_last_row(queries.scan_secrets) == (1, 1, 0, 1, hash_text(spans), spans)
    assert get_last_row(queries.repeated_bytes) == (1, 55, 51, 1, hash_text("é !"))
    write_corpus(tmp_path, ["A  cat"])
    assert get_last_row(queries.encode_and_decode) == (
        0,
        2,
        hash_text("320 2368"),
        hash_text("a</w> cat</w>"),
    )


def test_assignment_span_starts_at_key_and_detection_depends_on_value(spark, tmp_path):
    # The credentials are fake test values.
    expected = {
        '😀 Token = "hunter22"': "assign:2:19",
        "password = short": "",
        f"{'0' * 23}api_key=AKIA{'Q' * 16}": "hex:0:24,assign:23:51,access:31:51",
    }
    rows = collect_by_doc_id(
        queries.scan_secrets(spark, write_corpus(tmp_path, list(expected)))
    )
    for row, spans in zip(rows, expected.values(), strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            sha256(spans.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


@pytest.mark.parametrize(
    "query", [queries.scan_secrets, queries.benchmark_contamination]
)
def test_plans_have_no_python_operators_or_nested_loop_joins(
    spark, small_dataset, query
):
    with executed_plans() as plans:
        snapshot(query(spark, small_dataset))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", "".join(map(str, plans))
    )
