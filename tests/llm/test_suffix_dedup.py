"""Tests for byte-level substring deduplication against a brute-force sliding-window implementation."""

import random
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
)
from trailmart.llm.queries import read
from trailmart.llm.suffix_dedup import remove_repeated_bytes


def brute_force(texts, window_size):
    seen_windows, results = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        seen_windows.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def removed(docs, **options):
    rows = collect_by_doc_id(remove_repeated_bytes(docs, **options))
    return [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


def generate_repetitive_texts(seed):
    rng = random.Random(seed)
    sources = [generate_text(rng, 60) for _ in range(8)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *sources]
    for _ in range(150):
        source = rng.choice(sources)
        offset = rng.randrange(300)
        fragment = source[offset : offset + rng.randint(45, 56)]
        embedded = f"{generate_text(rng, 3)}{fragment}{generate_text(rng, 3)}"
        texts.append(rng.choice([fragment, embedded]))
    texts += [apply_random_edits(rng, rng.choice(sources), 3) for _ in range(40)]
    texts += ["".join(rng.choices("a\0", [12, 1], k=150)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [8, 13, 50, 51])
def test_matches_brute_force(spark, window):
    texts = generate_repetitive_texts(window)
    assert removed(create_documents(spark, texts), window=window) == brute_force(
        texts, window
    )


def test_matches_brute_force_with_small_shards_and_blocks(spark):
    texts = generate_repetitive_texts(1)
    actual = removed(create_documents(spark, texts), shard_phrases=40, block_bytes=4000)
    assert actual == brute_force(texts, 50)


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    source = generate_text(random.Random(2), 40).encode("ascii", "ignore").decode()
    actual = removed(
        create_documents(spark, [source, f"<{source[5:54]}>", f"<{source[80:130]}>"])
    )
    assert [spans for _, spans, _ in actual] == [[], [], [(1, 51)]]


def test_matches_brute_force_on_very_long_texts(spark):
    long_text = generate_text(random.Random(3), 100_000)
    texts = [
        "x" * 300_000,
        long_text,
        f"{long_text[::-1]} {long_text[1000:]}",
        "x" * 400_000,
    ]
    assert removed(create_documents(spark, texts)) == brute_force(texts, 50)


def test_matches_brute_force_on_small_dataset(spark, small_dataset):
    docs = read(spark, small_dataset)
    assert removed(docs) == brute_force(
        [row.text for row in collect_by_doc_id(docs)], 50
    )
