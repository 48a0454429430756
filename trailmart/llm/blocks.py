"""Hash partitioning of a corpus into blocks of a few megabytes, with corpus-wide frequency counts.

There are hundreds of shingles per document, so shuffling one row per shingle would move many times
the size of the text. Instead, shingles are deduplicated within each block and shuffled as arrays of
four-byte keys. A document's block depends only on its id, so a retried task receives the same block
and produces the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import (
    distinct,
    from_binaries,
    run_starts,
    argsort_hashes,
    to_binaries,
)
from trailmart.llm.texts import Columns, make_batch_builder

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32
_MAX_DOCUMENTS = np.iinfo(np.int32).max


@dataclass
class Block:
    """The documents of one block, sorted by id."""

    ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block, deduplicating by id and keeping the lexicographically greatest text."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "descending")])
        table = table.filter(run_starts(table["doc_id"].to_numpy()))
        return cls(table["doc_id"].to_numpy(), table["text"].combine_chunks())


class Occurrences(Protocol):
    """Items extracted from a block: each item's hash and its document's index in the block."""

    hashes: np.ndarray
    owners: np.ndarray


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null text with empty strings."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).filter("doc_id IS NOT NULL")


class Blocks:
    """Documents hash-partitioned by id into blocks with a target size of `block_bytes`."""

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts_df = select_texts_with_id(docs_df)
        total_bytes = (
            texts_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        self.count = max(ceil(total_bytes / block_bytes), parallelism)
        self._grouped = texts_df.withColumn("block", self.number).groupBy("block")

    @property
    def number(self) -> Column:
        """The expression that maps a row's `doc_id` to its block number."""
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.count))

    def map_with(
        self, df: DataFrame, map_fn: Callable[[Block, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Apply `map_fn` to each block and the rows of `df` whose `doc_id` hashes to that block."""
        return self._cogroup(df.withColumn("block", self.number), map_fn, schema)

    def map_with_frequencies[Found: Occurrences](
        self,
        extract_fn: Callable[[Block], Found],
        map_fn: Callable[[Block, Found, np.ndarray], Columns],
        schema: str,
        once_per_document: bool = True,
    ) -> DataFrame:
        """Apply `map_fn` to each block, its occurrences from `extract_fn` and their frequencies.

        A hash's frequency is its corpus-wide document frequency if `once_per_document` is set, and
        its total occurrence count otherwise. Hashes are truncated for the shuffle, so about one in
        5,000 collides with another. Frequencies are therefore never underestimated, and are the
        same for every occurrence of a hash.
        """
        num_buckets = self.count
        counts_schema = "block BIGINT, bucket BIGINT, keys BINARY, counts BINARY"
        make_counts_batch = make_batch_builder(counts_schema)

        def count_block_keys(table: pa.Table) -> pa.Table:
            columns = _count_keys_by_bucket(
                extract_fn(Block.of(table)), num_buckets, once_per_document
            )
            block_ids = np.full(len(columns["bucket"]), table["block"][0].as_py())
            return pa.table(make_counts_batch({"block": block_ids, **columns}))

        def map_block(block: Block, totals: pa.Table) -> Columns:
            occurrences = extract_fn(block)
            _, key_indices = distinct(
                _to_bucketed_keys(occurrences.hashes, num_buckets)
            )
            frequencies, _ = from_binaries(totals.sort_by("bucket")["counts"], np.int32)
            return map_fn(block, occurrences, frequencies[key_indices])

        totals_df = (
            self._grouped.applyInArrow(count_block_keys, counts_schema)
            .groupBy("bucket")
            .applyInArrow(
                _merge_bucket_counts, "block BIGINT, bucket BIGINT, counts BINARY"
            )
        )
        return self._cogroup(totals_df, map_block, schema)

    def _cogroup(
        self, df: DataFrame, map_fn: Callable[[Block, pa.Table], Columns], schema: str
    ) -> DataFrame:
        make_batch = make_batch_builder(schema)

        def process_cogroup(docs_table: pa.Table, other_table: pa.Table) -> pa.Table:
            return pa.table(make_batch(map_fn(Block.of(docs_table), other_table)))

        return self._grouped.cogroup(df.groupBy("block")).applyInArrow(
            process_cogroup, schema
        )


def _to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to a bucket id (high 32 bits) and a key within that bucket (low 32 bits)."""
    return hashes % np.uint64(num_buckets << 32)


def _count_keys_by_bucket(
    occurrences: Occurrences, num_buckets: int, once_per_document: bool
) -> Columns:
    """Return a block's sorted distinct keys and their counts, grouped by bucket."""
    keys = _to_bucketed_keys(occurrences.hashes, num_buckets)
    order = argsort_hashes(keys)
    keys = keys[order]
    is_run_start = run_starts(keys)
    keys = keys[is_run_start]
    key_indices = is_run_start.cumsum() - 1
    if once_per_document:
        # The stable sort needs only one pass when the document indices are already ascending.
        key_doc_pairs = np.sort(
            key_indices << 32 | occurrences.owners[order], kind="stable"
        )
        key_indices = key_indices[run_starts(key_doc_pairs)]
    bucket_starts = np.flatnonzero(run_starts(keys >> 32))
    bucket_sizes = np.diff(bucket_starts, append=len(keys))
    return {
        "bucket": keys[bucket_starts] >> 32,
        "keys": to_binaries(keys.astype(np.uint32), bucket_sizes),
        "counts": to_binaries(np.bincount(key_indices).astype(np.int32), bucket_sizes),
    }


def _merge_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the corpus-wide totals for each block's keys."""
    keys, sizes = from_binaries(tallies["keys"], np.uint32)
    _, key_indices = distinct(keys)
    totals = np.bincount(key_indices, from_binaries(tallies["counts"], np.int32)[0])
    counts = np.minimum(totals, _MAX_DOCUMENTS).astype(np.int32)[key_indices]
    return tallies.select(["block", "bucket"]).append_column(
        "counts", to_binaries(counts, sizes)
    )
