"""Test SimHash and its index against brute force, and detection of injected benchmark items."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import row_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
    words,
)
from trailmart.llm.decontamination import (
    find_contamination,
    simhash_windows,
    join_within_hamming_radius,
)
from trailmart.llm.queries import benchmark_contamination, read


def create_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id BIGINT, text STRING")


def find_contaminated_pairs(spark, texts, items, **options):
    matches_df = find_contamination(
        create_documents(spark, texts), create_benchmark(spark, items), **options
    )
    return set(row_counts(matches_df, "doc_id", "item_id"))


def test_simhash_bits_match_majority_vote(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(80)]
    windows = [
        (hashes, width, start) for width in range(1, 64, 2) for start in (0, 5, 17)
    ]
    windows_df = spark.createDataFrame(
        windows, "hashes ARRAY<BIGINT>, width INT, start INT"
    )
    for width, start, fingerprint in simhash_windows(windows_df).collect():
        votes = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * n > width for n in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_join_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, radius + 2)) for _ in range(1500)
    ]
    probes = [
        rng.choice(targets) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]

    def create_fingerprint_df(id_column, values):
        rows = [(i, 7, value - 2**63) for i, value in enumerate(values)]
        return spark.createDataFrame(
            rows, f"{id_column} INT, width INT, fingerprint BIGINT"
        )

    pairs_df = join_within_hamming_radius(
        create_fingerprint_df("probe", probes),
        create_fingerprint_df("target", targets),
        radius,
    )
    assert set(row_counts(pairs_df, "probe", "target")) == {
        (probe_id, target_id)
        for probe_id, probe in enumerate(probes)
        for target_id, target in enumerate(targets)
        if (probe ^ target).bit_count() <= radius
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_detects_quoted_items_at_any_length_and_offset(spark, max_broadcast_rows):
    rng = random.Random(2)
    items = [generate_text(rng, num_words) for num_words in (*range(5, 85), 300)]
    texts = [
        f"{generate_text(rng, doc_id % 17)} {item.upper().replace(' ', '!! ')} {generate_text(rng, doc_id % 2)}"
        for doc_id, item in enumerate(items * 4)
    ]
    corpus = [*texts, *(item[: len(item) // 2] for item in items), *EDGE_CASE_TEXTS]
    actual = find_contaminated_pairs(
        spark, corpus, enumerate(items), max_broadcast_rows=max_broadcast_rows
    )
    assert actual == {(doc_id, doc_id % len(items)) for doc_id in range(len(texts))}


def test_detects_lightly_edited_items_with_high_recall(spark):
    rng = random.Random(3)
    items = [generate_text(rng, rng.randint(30, 70)) for _ in range(200)]
    texts = [
        f"{generate_text(rng, 40)} {apply_random_edits(rng, item, 1)} {generate_text(rng, 9)}"
        for item in items
    ]
    actual = find_contaminated_pairs(spark, texts, enumerate(items))
    assert actual <= {(i, i) for i in range(200)}
    assert len(actual) >= 180


def test_edited_item_detection_matches_brute_force(spark):
    rng = random.Random(6)
    instruction = words(rng, 8)
    items = [instruction * (n % 2) + words(rng, rng.randint(15, 59)) for n in range(80)]
    texts = []
    for num_deleted, num_inserted in ((1, 1), (3, 3), (0, 3), (0, 5), (0, 8), (0, 25)):
        for item in items:
            midpoint = len(item) // 2
            edited_item = (
                item[:midpoint]
                + words(rng, num_inserted)
                + item[midpoint + num_deleted :]
            )
            texts.append(words(rng, rng.randrange(200)) + edited_item + words(rng, 9))

    def get_shingles(tokens):
        return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}

    def sum_idf(shingles):
        return sum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingles
        )

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        item = items[doc_id % 80]
        item_shingles, window_size = get_shingles(item), len(item) + 2 * (
            len(item) // 4
        )
        max_overlap = max(
            sum_idf(item_shingles & get_shingles(text[start : start + window_size]))
            for start in range(len(text))
        )
        if max_overlap / sum_idf(item_shingles) >= 0.8 - 1e-12:
            expected[doc_id, doc_id % 80] = max_overlap / sum_idf(item_shingles)

    matches_df = find_contamination(
        create_documents(spark, map(" ".join, texts)),
        create_benchmark(spark, enumerate(map(" ".join, items))),
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches_df.collect()}
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)


def test_shared_instruction_alone_is_not_contamination(spark):
    rng = random.Random(4)
    instruction = generate_text(rng, 40)
    items = [f"{instruction} {generate_text(rng, 6)}" for _ in range(30)]
    texts = [f"{instruction} {generate_text(rng, 6)}", items[7]]
    assert find_contaminated_pairs(spark, texts, enumerate(items)) == {(1, 7)}


def test_items_shorter_than_a_shingle_require_full_match(spark):
    items = ["alpha", "beta gamma", "red green blue", "north east south west"]
    non_matching_texts = [
        "alphabet gamma beta",
        "red green",
        "north east by south west",
    ]
    texts = [
        *items,
        *(f"Some words, {item.upper()}! And more" for item in items),
        *non_matching_texts,
    ]
    assert find_contaminated_pairs(spark, texts, enumerate(items)) == {
        (doc_id, doc_id % 4) for doc_id in range(8)
    }


def test_handles_edge_case_items_and_long_text(spark):
    rng = random.Random(5)
    item_a, item_b, item_c = (generate_text(rng, 20) for _ in range(3))
    items = [
        (1, item_a),
        (1, item_a),
        (1, item_b),
        (2, item_b),
        (None, item_c),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    texts = [f"{generate_text(rng, 100_000)} {item_a}", item_b, item_c, "one"]
    assert find_contaminated_pairs(spark, texts, items) == {
        (0, 1),
        (1, 1),
        (1, 2),
        (3, 5),
    }
    assert find_contaminated_pairs(spark, texts, []) == set()


def test_detects_contamination_in_small_dataset(spark, small_dataset):
    items = read(spark, small_dataset, "benchmark").collect()
    texts = dict(read(spark, small_dataset).select("doc_id", "text").collect())
    for row in benchmark_contamination(spark, small_dataset).collect():
        exact_match_ids = [
            item.item_id for item in items if item.text in texts[row.doc_id]
        ]
        assert set(exact_match_ids) <= set(row.item_ids)
        assert row.contaminated == bool(row.item_ids) == (row.similarity >= 0.8)
