"""Tests for passage deduplication, with quadratic reference implementations of chaining and alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
    words,
)
from trailmart.llm import holders as holder_search
from trailmart.llm import passages as passage_search
from trailmart.llm.blocks import Block
from trailmart.llm.chaining import (
    Match,
    AlignmentConfig,
    align_chain,
    collinear_chains,
    edit_distance,
)
from trailmart.llm.passages import remove_repeated_passages
from trailmart.llm.queries import read
from trailmart.llm.texts import Texts


def levenshtein(left, right, anywhere=False):
    row = [0 if anywhere else j for j in range(len(right) + 1)]
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def gaps(before, after):
    return (
        after.own - before.own - before.length,
        after.other - before.other - before.length,
    )


@pytest.mark.parametrize("seed", range(10))
def test_first_chain_has_highest_score(seed):
    randint = random.Random(seed).randint
    matches = sorted(
        Match(randint(0, 90), randint(0, 90), randint(1, 9)) for _ in range(60)
    )
    best_scores = []
    for match in matches:
        transitions = [
            (score, gaps(before, match))
            for before, score in zip(matches, best_scores, strict=False)
        ]
        gains = [score - sum(gap) / 4 for score, gap in transitions if min(gap) >= 0]
        best_scores.append(match.length + max([0, *gains]))
    chains = list(collinear_chains(matches))
    first_chain = [matches[i] for i in chains[0]]
    total_gap = sum(map(sum, map(gaps, first_chain, first_chain[1:])))
    assert sum(match.length for match in first_chain) - total_gap / 4 == max(
        best_scores
    )
    assert sorted(sum(chains, [])) == list(range(len(matches)))


def test_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(2000):
        left, right = (rng.choices([1, 2, 3], k=rng.randint(0, 9)) for _ in "ab")
        distance = levenshtein(left, right)
        assert edit_distance(left, right, 5) == (distance if distance <= 5 else None)


def test_edit_distance_matches_reference_on_long_gaps():
    rng = random.Random(12)
    for _ in range(100):
        left, right = (rng.choices([1, 2], k=rng.randint(60, 80)) for _ in "ab")
        distance = levenshtein(left, right)
        assert edit_distance(left, right, 22) == (distance if distance <= 22 else None)


def ngrams(tokens, size):
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


@pytest.mark.parametrize("min_identity", [0.4, 0.75, 0.8, 0.9, 1.0])
def test_accepted_alignments_are_within_alignable_spans(min_identity):
    rng = random.Random(13)
    config = AlignmentConfig(12, min_identity, 5, 4)
    n_accepted = 0

    def find_alignable_spans(tokens, other_tokens, min_words):
        sizes = 1, config.end_words
        shared_masks = [
            [ngram in ngrams(other_tokens, size) for ngram in ngrams(tokens, size)]
            for size in sizes
        ]
        return np.column_stack(
            config.alignable(*map(np.array, shared_masks), min_words)
        ).tolist()

    for _ in range(100):
        target = [
            word for word in rng.choices(range(20), k=25) for _ in range(word % 4 + 1)
        ]
        source = list(target)
        for tokens in (target, source) * 5:
            pos, size = rng.randrange(len(tokens)), rng.randrange(3)
            tokens[pos : pos + size] = rng.choices(range(99), k=rng.randrange(3))
        target_spans = find_alignable_spans(target, source, config.min_words)
        source_spans = find_alignable_spans(source, target, config.shortest_source)
        source_positions = {ngram: pos for pos, ngram in enumerate(ngrams(source, 5))}
        target_ngrams = enumerate(ngrams(target, 5))
        matches = [
            Match(pos, source_positions[ngram], 5)
            for pos, ngram in target_ngrams
            if ngram in source_positions
        ]
        for match_indices in collinear_chains(matches, 4):
            chain = [matches[i] for i in match_indices]
            for alignment in filter(
                config.accepts, align_chain(chain, target, source, min_identity)
            ):
                n_accepted += 1
                for (start, end), spans in (
                    (alignment[:2], target_spans),
                    (alignment[2:4], source_spans),
                ):
                    assert any(low <= start and end <= high for low, high in spans)
    assert n_accepted > 50


@pytest.mark.parametrize(
    ("text", "source", "removed"),
    [
        ("la " * 49 + "di " * 20 + "la " * 20, "la " * 400, 0),
        ("la " * 200, ("la " * 20 + "di " * 20) * 10, 0),
        (
            "la " * 30 + "di " * 10 + "la " * 30,
            "la " * 30 + "da " * 10 + "la " * 30,
            70,
        ),
    ],
    ids=["unlike text", "unlike source", "alike"],
)
def test_repetitive_texts_are_aligned_only_if_a_match_is_possible(
    monkeypatch, text, source, removed
):
    chains = []

    def spy_align_chain(chain, *args):
        chains.append(chain)
        return align_chain(chain, *args)

    monkeypatch.setattr(passage_search, "align_chain", spy_align_chain)
    null_match_columns = dict.fromkeys(
        ["first_word", "n_words", "identity"], pa.nulls(1, pa.int32())
    )
    excerpt = Texts(pa.array([source])).words().hashes.tobytes()
    candidate = {
        "doc_id": [1],
        "doc_ids": [[1]],
        "source_id": [0],
        "section": [0],
        "excerpt": [excerpt],
    }
    block = Block(np.array([1]), pa.array([text]))
    result = passage_search._remove_passages(
        block, pa.table(candidate | null_match_columns), AlignmentConfig(50, 0.8, 5, 4)
    )
    assert result["n_removed_words"].tolist() == [removed]
    assert bool(chains) == bool(removed)


def run_passage_dedup(spark, texts):
    return collect_by_doc_id(remove_repeated_passages(create_documents(spark, texts)))


def test_removes_exact_duplicates_of_at_least_fifty_words(spark):
    rng = random.Random(2)
    source = words(rng, 400)
    texts = [
        " ".join(source),
        *(f"Début {' '.join(source[n : 2 * n])} fin" for n in (49, 50, 120)),
    ]
    rows = run_passage_dedup(spark, [*texts, *EDGE_CASE_TEXTS])
    assert [row.kept_text for row in rows[:4]] == [
        *texts[:2],
        "Début  fin",
        "Début  fin",
    ]
    assert [tuple(match)[2:] for match in rows[2].passages] == [(50, 0, 1.0)]
    assert [row.kept_text for row in rows[4:]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_detects_edited_passages_without_overstating_identity(spark):
    rng = random.Random(3)
    passages = [generate_text(rng, 100) for _ in range(40)]
    near_duplicates = [apply_random_edits(rng, passage, 8) for passage in passages]
    texts = [
        f"{generate_text(rng, 60)} {passage} {generate_text(rng, 60)}"
        for passage in passages + near_duplicates
    ]
    rows = run_passage_dedup(spark, texts)
    assert not any(row.passages for row in rows[:40])
    for source_id, row in enumerate(rows[40:]):
        assert 75 <= row.n_removed_words <= 108
        for match in row.passages:
            passage = (
                texts[row.doc_id].encode()[match.start : match.end].decode().split()
            )
            distance = levenshtein(passage, texts[source_id].split(), anywhere=True)
            assert (match.source_id, match.n_words) == (source_id, len(passage))
            assert distance <= (1 - match.identity) * (len(passage) + 8) + 1e-9


def test_passage_of_common_lines_is_attributed_to_first_full_occurrence(spark):
    rng = random.Random(4)
    lines = [generate_text(rng, 10) for _ in range(7)]
    rows = run_passage_dedup(
        spark, [*lines, "\n".join(lines), " ".join(lines).replace("a", "A")]
    )
    assert [row.n_removed_words for row in rows[:8]] == [0] * 8
    assert [match.source_id for match in rows[8].passages] == [7]


def test_detects_duplicate_when_first_occurrence_is_too_short(spark):
    rng = random.Random(6)
    passages = [words(rng, 57) for _ in range(20)]
    rows = run_passage_dedup(
        spark,
        [" ".join(passage[:size]) for size in (49, 57, 57) for passage in passages],
    )
    assert [row.n_removed_words for row in rows] == [0] * 40 + [57] * 20


def test_detects_all_duplicates_at_or_just_above_minimum_length(spark):
    rng = random.Random(7)
    passages = [words(rng, size) for size in range(50, 57) for _ in range(20)]
    rows = run_passage_dedup(
        spark,
        [" ".join(passage[:size]) for size in (49, None, None) for passage in passages],
    )
    assert not any(row.passages for row in rows[:280])
    assert sum(row.n_removed_words == row.n_words for row in rows[280:]) == 140


def test_removes_overlapping_duplicates_of_sources_offset_by_one_word(spark):
    passage = words(random.Random(8), 61)
    rows = run_passage_dedup(spark, map(" ".join, [passage[:60], passage[1:], passage]))
    assert [row.n_removed_words for row in rows] == [0, 59, 61]


def test_partial_matches_do_not_mask_source_of_edited_passage(spark):
    rng, texts, duplicate_ids = random.Random(9), [], []
    for size, docs_per_fragment in ((45, 1), (45, 12), (10, 3)):
        passage = words(rng, 90)
        # Overlap the fragments so that every seed n-gram of the passage first occurs in one of them.
        fragments = [
            passage[i : i + size + 4] for i in range(0, 90, size)
        ] * docs_per_fragment
        texts += [fragment + words(rng, 20) for fragment in fragments]
        texts += [passage, [*passage[:45], "changed", *passage[46:]]]
        duplicate_ids.append(len(texts) - 1)
    rows = run_passage_dedup(spark, map(" ".join, texts))
    assert [rows[doc_id].n_removed_words for doc_id in duplicate_ids] == [90] * 3
    sources = {row.doc_id: [match.source_id for match in row.passages] for row in rows}
    assert sources == {
        doc_id: [doc_id - 1] * (doc_id in duplicate_ids) for doc_id in range(len(texts))
    }


def test_documents_sharing_boilerplate_are_not_compared_pairwise(spark, monkeypatch):
    rng = random.Random(10)
    pair_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count_pairs(writer, path):
        write_parquet(writer, path)
        if "doc_ids" in (written_df := spark.read.parquet(path)).columns:
            pair_counts.append(sum(len(row.doc_ids) for row in written_df.collect()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_pairs)
    boilerplate = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 60)} {boilerplate} {generate_text(rng, 60)}"
        for _ in range(300)
    ]
    assert not any(row.passages for row in run_passage_dedup(spark, texts))
    assert max(pair_counts) < len(texts)


@pytest.mark.parametrize("tile", [7, 4096])
def test_finds_source_when_earlier_documents_share_its_seeds(spark, monkeypatch, tile):
    monkeypatch.setattr(holder_search, "_HOLDERS_PER_TILE", tile)
    rng = random.Random(11)
    prefix = words(rng, 25)
    source_body = words(rng, 21)
    suffix = words(rng, 25)
    edited_body = [word if i % 5 else "changed" for i, word in enumerate(source_body)]
    bodies = [*(words(rng, 21) for _ in range(40)), source_body, edited_body]
    rows = run_passage_dedup(
        spark, [" ".join(prefix + body + suffix) for body in bodies]
    )
    assert [row.n_removed_words for row in rows] == [0] * 41 + [71]
    assert [match.source_id for match in rows[-1].passages] == [40]


def test_finds_sources_when_queries_exceed_lookup_batch_size(spark):
    rng, count = random.Random(14), 300
    prefix, suffix = words(rng, 25), words(rng, 25)
    source_bodies = [words(rng, 21) for _ in range(count)]
    edited_bodies = [
        [word if i % 5 else "changed" for i, word in enumerate(body)]
        for body in source_bodies
    ]
    unrelated_bodies = [words(rng, 21) for _ in range(count)]
    rows = run_passage_dedup(
        spark,
        [
            " ".join(prefix + body + suffix)
            for body in source_bodies + unrelated_bodies + edited_bodies[::60]
        ],
    )
    assert not any(row.passages for row in rows[: 2 * count])
    source_ids = [
        [passage.source_id for passage in row.passages] for row in rows[2 * count :]
    ]
    assert source_ids == [[source_id] for source_id in range(0, count, 60)]


def test_deduplicates_very_long_and_periodic_texts(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 100_000)
    periodic_texts = ["tick tock " * 2000, "tick tock " * 3000]
    rows = run_passage_dedup(
        spark, [long_text, apply_random_edits(rng, long_text, 500), *periodic_texts]
    )
    assert [round(row.n_removed_words / row.n_words, 2) for row in rows] == [0, 1, 0, 1]


def test_removes_all_exact_duplicate_passages_in_small_dataset(spark, small_dataset):
    docs = read(spark, small_dataset)
    seen_ngrams = set()
    for doc, row in zip(
        collect_by_doc_id(docs),
        collect_by_doc_id(remove_repeated_passages(docs)),
        strict=True,
    ):
        doc_words, kept_words = (
            doc.text.encode().lower().split(),
            row.kept_text.encode().lower().split(),
        )
        assert not any(
            tuple(kept_words[i : i + 50]) in seen_ngrams
            for i in range(len(kept_words) - 49)
        )
        assert len(doc_words) - len(kept_words) == row.n_removed_words
        seen_ngrams.update(
            tuple(doc_words[i : i + 50]) for i in range(len(doc_words) - 49)
        )
