"""Tests for secret scanning against a brute-force Python regex and entropy implementation."""

import random
import re
import string
from collections import Counter
from itertools import groupby
from math import log2

import pytest
from pyspark.sql import functions as F

from tests.helpers import evaluate_column_function
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_by_doc_id,
    generate_text,
)
from trailmart.llm import secrets
from trailmart.llm.queries import read

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zt4LpX0vB9mWc2Ke8RjY5nHs"
TEXT_FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "ſecret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
    ),
    *("AKIA", "AKIA0123ZYXW", "QWERTYUI", "0f3a9c", "9b1e4d7a02c85f36", RANDOM_KEY),
    *("short", " ", " ", "\n", "é😀", "\ufeff", "/", "-"),
)


def entropy(value, window):
    window_counts = [
        Counter(value[i : i + window]).values() for i in range(len(value) - window + 1)
    ]
    return max(
        -sum(n / window * log2(n / window) for n in counts) for counts in window_counts
    )


def brute_force(text):
    spans = [
        (rule.kind, *match.span(rule.group))
        for rule in secrets.SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    spans += [
        (rule.kind, *match.span())
        for rule in secrets.CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(rule.alphabet)}]+", text or "")
        if len(match[0]) >= rule.window
        and entropy(match[0], rule.window) >= rule.min_bits
        if not any(re.search(pattern, match[0]) for pattern in secrets.ALLOW_LIST)
    ]
    return sorted(spans, key=lambda span: span[1])


def redact(text, spans):
    secret_offsets = {i for _, start, end in spans for i in range(start, end)}
    runs = groupby(range(len(text)), secret_offsets.__contains__)
    return "".join(
        "█" if is_secret else "".join(text[i] for i in run) for is_secret, run in runs
    )


def assert_equals_brute_force(docs):
    redacted_col = secrets.redact_spans(F.col("text"), F.col("secrets"), "█")
    for row in secrets.with_secrets(docs).withColumn("cleaned", redacted_col).collect():
        spans = brute_force(row.text)
        assert list(map(tuple, row.secrets)) == spans
        if row.text is None:
            assert row.cleaned is None
        else:
            assert re.sub("█+", "█", row.cleaned) == redact(row.text, spans)


def test_matches_brute_force_on_random_fragments(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    assert_equals_brute_force(create_documents(spark, [*EDGE_CASE_TEXTS, *texts]))


def test_matches_brute_force_on_very_long_texts(spark):
    rng = random.Random(2)
    assignments = " é ".join(f"token={rng.getrandbits(128):x}" for _ in range(5000))
    blob = "".join(rng.choices(string.ascii_letters + string.digits, k=50_000))
    texts = [
        assignments,
        blob,
        "some-slug/" * 5000,
        "someName" * 5000,
        generate_text(rng, 100_000),
    ]
    assert_equals_brute_force(create_documents(spark, texts))


def test_matches_brute_force_on_small_dataset(spark, small_dataset):
    assert_equals_brute_force(read(spark, small_dataset))


def test_known_inputs_return_expected_spans(spark):
    expected = {
        '😀 Token = "hunter22"': [("assign", 11, 19)],
        "token: token: hunter22": [],
        f"key {RANDOM_KEY}.": [("entropy_base64", 4, 30)],
        f"EXAMPLE{RANDOM_KEY} 123e4567-e89b-12d3-a456-426614174000": [],
        "/usr/lib/python3/dist-packages/why_query parseQuickJsonBlockWithFlag": [],
        "password=changeme": [("assign", 9, 17)],
    }
    rows = collect_by_doc_id(secrets.with_secrets(create_documents(spark, expected)))
    assert {row.text: list(map(tuple, row.secrets)) for row in rows} == expected


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(3)
    rule = secrets.CharacterClass("test", "abcde", 6, 0.0)
    values = ["".join(rng.choices("abcde", [9, 4, 2, 1, 1], k=n)) for n in range(6, 60)]
    actual = evaluate_column_function(
        spark, lambda value: secrets.max_window_entropy(value, rule), values
    )
    assert actual == pytest.approx(
        {value: entropy(value, 6) for value in values}, abs=1e-9
    )
