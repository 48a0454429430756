"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
    words,
)
from trailmart.llm.jaccard import jaccard_join


def brute_force(texts, size, threshold):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
            if tokens
        }
        for tokens in tokenized_texts
    ]
    min_similarity = Fraction(str(threshold))
    adjacency = [
        [
            i
            for i, b in enumerate(shingle_sets)
            if a and len(a & b) >= min_similarity * len(a | b)
        ]
        for a in shingle_sets
    ]
    component_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        component_ids = [
            min(component_ids[i] for i in [doc_id, *neighbors])
            for doc_id, neighbors in enumerate(adjacency)
        ]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    degrees = [max(len(neighbors) - 1, 0) for neighbors in adjacency]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids,
            class_ids,
            degrees,
            strict=True,
        )
    )


def run_jaccard_join(spark, texts, **options):
    return list(
        map(
            tuple,
            collect_by_doc_id(jaccard_join(create_documents(spark, texts), **options)),
        )
    )


def generate_near_duplicates(seed):
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO\twords", "two words two"]
    footer = generate_text(rng, 30)
    for num_words, cluster_size in ((20, 10), (60, 25), (150, 70), (400, 6)):
        base_text = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 3))
            for _ in range(cluster_size)
        ]
    texts += [f"{generate_text(rng, rng.randint(0, 6))} {footer}" for _ in range(40)]
    edited_text = generate_text(rng, 90)
    for _ in range(30):
        texts.append(edited_text := apply_random_edits(rng, edited_text, 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_matches_brute_force(spark, size, threshold):
    texts = generate_near_duplicates(size)
    actual = run_jaccard_join(spark, texts, shingle_words=size, threshold=threshold)
    assert actual == brute_force(texts, size, threshold)


def test_tiling_does_not_drop_or_duplicate_edges(spark):
    texts = generate_near_duplicates(7)
    assert run_jaccard_join(spark, texts, tile_sets=6, block_bytes=9000) == brute_force(
        texts, 5, 0.8
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(part)
        for part in (tokens[:100], tokens[:85], tokens[100:], tokens[100:184])
    ]
    actual = run_jaccard_join(spark, texts, shingle_words=1, threshold=0.85)
    assert [component_id for _, _, component_id, _, _ in actual] == [0, 0, 2, 3]


def test_matches_brute_force_on_long_texts(spark):
    tokens = words(random.Random(1), 150_000)
    texts = [" ".join(part) for part in (tokens, tokens[9000:], tokens[:100_000])]
    assert run_jaccard_join(spark, texts) == brute_force(texts, 5, 0.8)
