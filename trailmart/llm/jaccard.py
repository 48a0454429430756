"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

Shingles are sorted by ascending document frequency. Two sets can reach a Jaccard similarity of t
only if their prefixes (roughly the first 1 - t of each set) share a shingle. Most documents have
only unique shingles in their prefix and are pruned immediately.

The rest are deduplicated by shingle set and joined on their prefix shingles. To limit replication
in the shuffle, shingles with the same minimum document id are joined in one group. Large groups are
hash-partitioned into strips, and each pair of strips forms a tile that fits in a task. Each tile
filters and verifies its candidate pairs, and emits one row per document rather than one per pair.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.graph.forest import connected_components
from trailmart.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
    to_lists,
)
from trailmart.llm.blocks import BLOCK_BYTES, Block, Blocks
from trailmart.llm.texts import Columns, Texts
from trailmart.plans.snapshots import self_contained, snapshot

# `shared` lists a set's shingles that also occur in other documents, rarest first. The first
# `n_probes` of them are in the set's prefix. The list is empty when `n_probes` is 0.
_PROFILE_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, n_probes INT, shared ARRAY<BIGINT>"
_LINK_SCHEMA = "class_id BIGINT, linked_to BIGINT, n_links BIGINT"

# A set with more shingles than this is weighted as multiple sets when sizing tiles.
_SHINGLES_PER_SET = 1024
_MIN_STRIP_WIDTH = 32
_SUFFIX_RANGES = 16
_MAX_CELLS_PER_BATCH = 1 << 20


@self_contained
def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link and cluster documents with a Jaccard similarity of at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words`
    yields one shingle, and a text with no words matches nothing. Shingles are compared by hash.

    Returns one row per `doc_id` with its set size (`n_shingles`), the minimum id with an identical
    set (`class_id`), the minimum id in its connected component (`component_id`) and the number of
    other documents it matches (`n_links`). `tile_sets` and `block_bytes` only affect task size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    profiles = snapshot(
        Blocks(docs, block_bytes).map_with_frequencies(
            partial(_build_shingle_sets, size=shingle_words),
            partial(_build_set_profiles, least=min_similarity),
            _PROFILE_SCHEMA,
        )
    )
    candidates = profiles.filter("n_probes > 0")
    classes = snapshot(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
        )
    )
    sets = candidates.withColumnRenamed("doc_id", "class_id").join(
        classes.drop("digest"), "class_id"
    )
    links = _prefix_join(sets, min_similarity, tile_sets)
    edges = links.filter("class_id != linked_to").select("class_id", "linked_to")
    clusters = snapshot(
        classes.join(
            connected_components(edges).toDF("class_id", "component"),
            "class_id",
            "left",
        )
        .join(
            links.groupBy("class_id").agg(F.sum("n_links").alias("outside")),
            "class_id",
            "left",
        )
        .filter("copies > 1 OR outside > 0")
    )
    return profiles.join(clusters, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, class_id, doc_id) AS component_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(outside, 0) AS n_links",
    )


@self_contained
def _prefix_join(sets: DataFrame, least: Fraction, tile_sets: int) -> DataFrame:
    """Self-join distinct sets on prefix shingles, returning one row per matched set and tile."""
    weight = F.greatest(F.size("shared") / _SHINGLES_PER_SET, F.lit(1.0)).alias("bulk")
    prefix = F.posexplode(F.slice("shared", 1, "n_probes")).alias("probe", "shingle")
    postings = sets.select("class_id", weight, prefix)
    leaders = snapshot(
        postings.groupBy("shingle")
        .agg(F.min("class_id").alias("leader"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    members = snapshot(
        postings.join(leaders, "shingle")
        .groupBy("leader", "class_id", "bulk")
        .agg(F.collect_list("probe").alias("joined_here"))
    )
    large_groups = _count_strips_per_large_group(members, tile_sets)
    n_strips = F.coalesce("strips", F.lit(1))

    def join_tile(key: tuple, table: pa.Table) -> pa.Table:
        return _Tile(table, least, within_strip=key[1] == key[2]).links()

    return (
        members.join(large_groups, "leader", "left")
        .join(sets.drop("digest"), "class_id")
        .withColumn("strip", F.pmod(F.xxhash64("class_id"), n_strips))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_strips - 1)))
        .withColumns(
            {"low": F.least("strip", "other"), "high": F.greatest("strip", "other")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(join_tile, _LINK_SCHEMA)
    )


@self_contained
def _count_strips_per_large_group(members: DataFrame, tile_sets: int) -> DataFrame:
    """Return the number of `strips` for each group that needs splitting. Strip pairs form tiles.

    The strip width drops below `tile_sets` when skewed groups would leave most tasks idle.
    """
    group_sizes = snapshot(
        members.groupBy("leader").agg(
            F.sum("bulk").alias("bulk"), F.count("*").alias("sets")
        )
    )
    weighted_pairs = group_sizes.selectExpr("sum(bulk * bulk / 2)").first()[0] or 0
    target_tiles = 2 * int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    strip_width = min(
        max(sqrt(weighted_pairs / target_tiles), _MIN_STRIP_WIDTH), tile_sets
    )
    n_strips = F.least(F.ceil(F.col("bulk") / strip_width), "sets").alias("strips")
    return group_sizes.select("leader", n_strips).filter("strips > 1")


@dataclass
class _ShingleSets:
    """The distinct shingle hashes of each document in a block."""

    hashes: np.ndarray
    owners: np.ndarray


def _build_shingle_sets(block: Block, size: int) -> _ShingleSets:
    words = Texts(block.texts).lower_ascii().words()
    shingles = rolling_hashes(words.hashes, size)

    def get_doc_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= size:
            return np.sort(shingles[start : end - size + 1])
        return rolling_hashes(words.hashes[start:end], max(end - start, 1))

    sets = [
        get_doc_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
    ]
    hashes, doc_indices = np.concatenate(sets), parent_indices(
        [len(hashes) for hashes in sets]
    )
    is_first = run_starts(hashes, doc_indices)
    return _ShingleSets(hashes[is_first], doc_indices[is_first])


def _build_set_profiles(
    block: Block, sets: _ShingleSets, frequencies: np.ndarray, least: Fraction
) -> Columns:
    n_docs = len(block.ids)
    sizes = np.bincount(sets.owners, minlength=n_docs)
    n_unshared = np.bincount(sets.owners[frequencies == 1], minlength=n_docs)
    n_probes = np.maximum(sizes - _ceil_fraction(sizes, least) + 1 - n_unshared, 0)

    # Pack the log-scaled document frequency into the top byte so that rare shingles sort first.
    keep_mask = (frequencies > 1) & (n_probes[sets.owners] > 0)
    log_frequencies = (4 * np.log2(frequencies[keep_mask])).astype(np.int64)
    shared = log_frequencies << 56 | (sets.hashes[keep_mask] >> 8).astype(np.int64)
    n_shared = np.bincount(sets.owners[keep_mask], minlength=n_docs)
    for start, end in pairwise(sizes_to_offsets(n_shared[n_shared > 0]).tolist()):
        shared[start:end].sort()

    # Empty sets must not match each other, so they use the document id as their digest.
    digests = np.zeros((n_docs, 2), np.uint64)
    digests[:, 0] = block.ids
    hash_pairs = np.column_stack([sets.hashes, mix64(sets.hashes)])
    digests[sizes > 0] = np.add.reduceat(
        hash_pairs, sizes_to_offsets(sizes[sizes > 0])[:-1]
    )
    return {
        "doc_id": block.ids,
        "n_shingles": sizes,
        "digest": [digest.tobytes() for digest in digests],
        "n_probes": n_probes,
        "shared": to_lists(shared, n_shared),
    }


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return `ceil(sizes * fraction)` using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


class _Tile:
    """One partition of a group's join: a strip joined with itself or with a second strip."""

    def __init__(self, table: pa.Table, least: Fraction, within_strip: bool):
        table = table.sort_by("class_id")
        self._least = least
        self._within_strip = within_strip
        self._ids, self._sizes, self._copies, self._strips, n_probes = (
            table[name].to_numpy()
            for name in ("class_id", "n_shingles", "copies", "strip", "n_probes")
        )
        shingles, lengths = from_lists(table["shared"])
        self._offsets = sizes_to_offsets(lengths)
        self._owners = parent_indices(lengths)
        _, self._ranks, self._holders = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._probes = concat_ranges(self._offsets[:-1], n_probes)
        positions, counts = from_lists(table["joined_here"])
        self._joined_here = np.zeros(len(self._holders), bool)
        self._joined_here[
            self._ranks[np.repeat(self._offsets[:-1], counts) + positions]
        ] = True

    def links(self) -> pa.Table:
        """Return each matched set's link count and the minimum id in its tile-local component."""
        matches = self._first_matches()
        pairs = self._owners[matches]
        sizes = self._sizes[pairs]
        min_overlap = _ceil_fraction(sizes.sum(axis=0), self._least / (1 + self._least))
        length_filter = sizes.min(axis=0) >= _ceil_fraction(
            sizes.max(axis=0), self._least
        )
        positional_filter = (self._offsets[pairs + 1] - matches).min(
            axis=0
        ) >= min_overlap
        indices = np.flatnonzero(length_filter & positional_filter)
        if len(indices):
            indices = indices[
                self._suffix_bounds(matches[:, indices]) >= min_overlap[indices]
            ]
        if len(indices):
            indices = indices[self._overlaps(pairs[:, indices]) >= min_overlap[indices]]
        return self._summary(*pairs[:, indices])

    def _first_matches(self) -> np.ndarray:
        """Return the positions of each pair's first common prefix shingle, one column per pair.

        A pair is skipped if that shingle belongs to another group, so it is verified only once.
        """
        pending_pairs = np.triu(
            self._within_strip | (self._strips[:, None] != self._strips), 1
        )
        probes = self._probes[np.argsort(self._ranks[self._probes], kind="stable")]
        bounds = [
            *np.flatnonzero(run_starts(self._ranks[probes])).tolist(),
            len(probes),
        ]
        set_indices = self._owners[probes]
        seen = set()
        matches = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(bounds):
            postings = set_indices[start:end]
            if end - start == 1 or postings.tobytes() in seen:
                continue
            seen.add(postings.tobytes())
            cells = postings[:, None], postings
            if self._joined_here[self._ranks[probes[start]]]:
                matches.append(
                    probes[start + np.array(np.nonzero(pending_pairs[cells]))]
                )
            pending_pairs[cells] = False
        return np.concatenate(matches, axis=1)

    def _suffix_bounds(self, matches: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's overlap, starting from its first match.

        Pivots split the shingle ranks into ranges. The bound sums the smaller count in each range.
        """
        vocab_size = len(self._holders)
        pivots = np.arange(_SUFFIX_RANGES + 1) * vocab_size // _SUFFIX_RANGES
        splits = np.searchsorted(
            self._owners * vocab_size + self._ranks,
            np.arange(len(self._ids))[:, None] * vocab_size + pivots,
        )
        bounds = [
            np.diff(np.maximum(splits[self._owners[batch]], batch[:, :, None]))
            .min(axis=0)
            .sum(axis=1)
            for batch in _split_into_batches(matches, len(pivots))
        ]
        return np.concatenate(bounds)

    def _overlaps(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size, using bitsets of the tile's repeated shingles."""
        is_repeated = self._holders > 1
        keep_mask = is_repeated[self._ranks]
        bits = (np.cumsum(is_repeated) - 1)[self._ranks[keep_mask]].astype(np.uint64)
        bitsets = np.zeros((len(self._ids), is_repeated.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets, (self._owners[keep_mask], bits >> 6), 1 << (bits & 63)
        )
        overlaps = [
            np.bitwise_count(bitsets[left] & bitsets[right]).sum(axis=1, dtype=np.int64)
            for left, right in _split_into_batches(pairs, bitsets.shape[1])
        ]
        return np.concatenate(overlaps)

    def _summary(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        roots = np.arange(len(self._ids))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        n_links = np.bincount(src, self._copies[dst], len(roots)).astype(np.int64)
        has_links = n_links > 0
        return pa.table(
            {
                "class_id": self._ids[has_links],
                "linked_to": self._ids[roots[has_links]],
                "n_links": n_links[has_links],
            }
        )


def _split_into_batches(pairs: np.ndarray, cells_per_pair: int) -> list[np.ndarray]:
    return np.array_split(
        pairs, pairs.size * cells_per_pair // _MAX_CELLS_PER_BATCH + 1, axis=1
    )
