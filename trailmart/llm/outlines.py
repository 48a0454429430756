"""Fingerprint the text that documents share, and find the first occurrence of each seed.

A fingerprint stores an eight-byte hash and a one-byte marker per word. Words that no alignment can
cover get the hash 0, so they compress to almost nothing on disk or in a shuffle.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trailmart.llm.arrays import (
    span_mask,
    distinct,
    from_binaries,
    mix64,
    sizes_to_offsets,
    parent_indices,
    rolling_hashes,
    run_starts,
    sliding_extreme,
    argsort_hashes,
    to_binaries,
)
from trailmart.llm.blocks import Block, Blocks
from trailmart.llm.chaining import AlignmentConfig
from trailmart.llm.texts import Columns, Texts, make_batch_builder

# Markers for the n-gram starting at a word: it occurs in another document (SHARED), is a seed
# (SEED), or is a seed that occurs in an earlier document (REPEATED). Each implies the lower levels.
SHARED, SEED, REPEATED = 1, 2, 3

FINGERPRINT_SCHEMA = "doc_id BIGINT, hashes BINARY, marks BINARY"
_OCCURRENCES_SCHEMA = "block BIGINT, bucket BIGINT, doc_ids BINARY, words BINARY"


class Fingerprints:
    """Fingerprints concatenated in `doc_id` order. Positions are word offsets into the batch."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, rules: AlignmentConfig):
        self.rows = pa.table(batch).sort_by("doc_id")
        self._rules = rules
        self.ids = self.rows["doc_id"].to_numpy()
        self.marks, sizes = from_binaries(self.rows["marks"], np.uint8)
        self.offsets = sizes_to_offsets(sizes)
        self.owners = parent_indices(sizes)
        self.hashes, _ = from_binaries(self.rows["hashes"], np.uint64)
        self.runs = rolling_hashes(self.hashes, rules.seed_words)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document id and word offset within that document."""
        doc_indices = self.owners[positions]
        return self.ids[doc_indices], positions - self.offsets[doc_indices]

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, lengths and hashes of short seeds and fully shared long seeds."""
        long_len = self._rules.min_words
        short_len = self._rules.seed_words
        short_pos = np.flatnonzero(self.marks >= SEED)
        long_pos = np.flatnonzero(
            sliding_extreme(np.minimum, self.marks, long_len - short_len + 1)
        )
        long_pos = long_pos[
            self.owners[long_pos] == self.owners[long_pos + long_len - 1]
        ]
        hashes = self.runs[long_pos + long_len - short_len]
        for offset in range(0, long_len - short_len, short_len):
            hashes = mix64(hashes) + self.runs[long_pos + offset]
        lengths = np.repeat([short_len, long_len], [len(short_pos), len(long_pos)])
        return (
            np.append(short_pos, long_pos),
            lengths,
            np.append(self.runs[short_pos], hashes),
        )


def build_fingerprints(blocks: Blocks, rules: AlignmentConfig) -> DataFrame:
    """Fingerprint each document that shares an n-gram of `seed_words` words with another."""
    extract_ngrams = partial(_SeedNgrams, rules=rules)
    fingerprint = partial(_fingerprint_block, rules=rules)
    return blocks.map_with_frequencies(extract_ngrams, fingerprint, FINGERPRINT_SCHEMA)


def find_shared_spans(
    marks: np.ndarray, doc_indices: np.ndarray, rules: AlignmentConfig
) -> tuple[np.ndarray, ...]:
    """Return the document index, start and end of each span that one alignment could cover."""
    positions = np.flatnonzero(marks)
    # Pack the document index into the high 32 bits so that spans never merge across documents.
    starts, ends = rules.stretches(doc_indices[positions] << 32 | positions)
    return starts >> 32, starts % 2**32, ends % 2**32


def group_by_block(df: DataFrame, blocks: Blocks) -> GroupedData:
    """Group rows by the block that contains their `doc_id`."""
    return df.withColumn("block", blocks.number).groupBy("block")


def excerpt() -> Column:
    """Return a column with the fingerprint's word hashes in the range [`low`, `high`)."""
    return F.expr("substring(hashes, 8 * low + 1, 8 * (high - low))").alias("excerpt")


def map_with_anchors(
    fingerprints_df: DataFrame,
    blocks: Blocks,
    rules: AlignmentConfig,
    func: Callable[[Fingerprints, Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block's fingerprints and anchors (seeds found in an earlier document).

    An anchor has a `position`, `doc_id`, word offset (`own`) and `length`, plus the `source_id` and
    word offset (`word`) of the seed's first occurrence. Seeds are deduplicated per block and
    shuffled as packed arrays.
    """
    seed_schema = f"{_OCCURRENCES_SCHEMA}, seeds BINARY"
    n_buckets = blocks.count
    build_seed_batch = make_batch_builder(seed_schema)
    build_result = make_batch_builder(schema)

    def emit_seeds(table: pa.Table) -> pa.Table:
        fingerprints = Fingerprints(table, rules)
        positions, _, hashes = fingerprints.seeds()
        order = argsort_hashes(hashes)
        first_indices = order[run_starts(hashes[order])]
        seeds = hashes[first_indices]
        # Range-partition by hash so that results sorted by bucket match the order of `seeds`.
        buckets, sizes = np.unique(
            (seeds >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
        )
        doc_ids, word_offsets = fingerprints.locate(positions[first_indices])
        columns = {
            "block": np.full(len(buckets), table["block"][0].as_py()),
            "bucket": buckets,
            "doc_ids": to_binaries(doc_ids, sizes),
            "words": to_binaries(word_offsets.astype(np.int32), sizes),
            "seeds": to_binaries(seeds, sizes),
        }
        return pa.table(build_seed_batch(columns))

    def process_block(table: pa.Table, sources: pa.Table) -> pa.Table:
        fingerprints = Fingerprints(table, rules)
        sources = sources.sort_by("bucket")
        positions, lengths, hashes = fingerprints.seeds()
        _, seed_indices = distinct(hashes)
        doc_ids, word_offsets = fingerprints.locate(positions)
        seeds = {
            "position": positions,
            "doc_id": doc_ids,
            "own": word_offsets,
            "length": lengths,
            "source_id": from_binaries(sources["doc_ids"], np.int64)[0][seed_indices],
            "word": from_binaries(sources["words"], np.int32)[0][seed_indices],
        }
        is_repeated = seeds["source_id"] < doc_ids
        anchors = {name: values[is_repeated] for name, values in seeds.items()}
        return pa.table(build_result(func(fingerprints, anchors)))

    grouped = group_by_block(fingerprints_df, blocks)
    sources = (
        grouped.applyInArrow(emit_seeds, seed_schema)
        .groupBy("bucket")
        .applyInArrow(_find_first_occurrences, _OCCURRENCES_SCHEMA)
    )
    return grouped.cogroup(sources.groupBy("block")).applyInArrow(process_block, schema)


class _SeedNgrams:
    """The start position, hash and document index of every seed-length n-gram in a block."""

    def __init__(self, block: Block, rules: AlignmentConfig):
        self.words = Texts(block.texts).lower_ascii().words()
        self.firsts, self.hashes = self.words.shingles(rules.seed_words)
        self.owners = self.words.owners[self.firsts]

    def minimizers(self, window_size: int) -> np.ndarray:
        """Return a mask of the n-grams with the minimum hash in at least one sliding window."""
        minima = sliding_extreme(np.minimum, self.hashes, window_size)
        minima = minima * (self.owners[: len(minima)] == self.owners[window_size - 1 :])
        padded = np.pad(minima, (window_size - 1, len(self.hashes) - len(minima)))
        return self.hashes == sliding_extreme(np.maximum, padded, window_size)


def _fingerprint_block(
    block: Block, runs: _SeedNgrams, frequencies: np.ndarray, rules: AlignmentConfig
) -> Columns:
    is_shared, words = frequencies > 1, runs.words
    positions = runs.firsts[is_shared]
    marks = np.zeros(len(words.hashes), np.uint8)
    marks[positions] = np.where(
        runs.minimizers(rules.seed_spacing)[is_shared], SEED, SHARED
    )
    doc_indices, starts, ends = find_shared_spans(marks, words.owners, rules)
    if not rules.ends_with_matches:
        starts = np.maximum(starts - rules.min_words, words.offsets[doc_indices])
        ends = np.minimum(ends + rules.min_words, words.offsets[doc_indices + 1])
    hashes = words.hashes * span_mask(starts, ends, len(marks))
    has_shared_text = words.count(positions) > 0
    return {
        "doc_id": block.ids[has_shared_text],
        "hashes": to_binaries(hashes, words.counts).filter(has_shared_text),
        "marks": to_binaries(marks, words.counts).filter(has_shared_text),
    }


def _find_first_occurrences(offers: pa.Table) -> pa.Table:
    """Return the first occurrence, across all blocks, of each seed in one bucket."""
    seeds, sizes = from_binaries(offers["seeds"], np.uint64)
    doc_ids, _ = from_binaries(offers["doc_ids"], np.int64)
    word_offsets, _ = from_binaries(offers["words"], np.int32)
    order = argsort_hashes(seeds)
    is_group_start = run_starts(seeds[order])
    group_ids = np.cumsum(is_group_start) - 1
    # A document emits each seed at most once, so there are no ties for the minimum document id.
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    first_indices = np.empty_like(order)
    first_indices[order] = order[doc_ids[order] == min_doc_ids[group_ids]][group_ids]
    return (
        offers.select(["block", "bucket"])
        .append_column("doc_ids", to_binaries(doc_ids[first_indices], sizes))
        .append_column("words", to_binaries(word_offsets[first_indices], sizes))
    )
