"""Select alignment candidates among the earlier documents (sources) that contain a seed.

A frequent line has as many sources as probes, so joining all pairs would be quadratic. Instead, the
words around the seed go into an inverted index, one tile of sources at a time. A single lookup
prunes every source in a tile whose matches cannot span a passage, and sources that add nothing over
an already selected candidate are skipped.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
    sliding_extreme,
    argsort_hashes,
)
from trailmart.llm.chaining import AlignmentConfig
from trailmart.llm.outlines import SEED, Fingerprints, excerpt, find_shared_spans
from trailmart.llm.texts import Columns, make_batch_builder, limit_arrow_batch_size
from trailmart.plans.snapshots import self_contained, snapshot

# A seed, its word offset, and the context window [low, high) used to evaluate its passage.
SEED_OCCURRENCE_SCHEMA = "seed BIGINT, doc_id BIGINT, word INT, low INT, high INT"
_CANDIDATE_SCHEMA = "doc_id BIGINT, source_id BIGINT, word INT"
_HOLDERS_PER_TILE = 4096
_PROBES_PER_LOOKUP = 512
# With at most this many sources, aligning them all is faster than building an index.
_FEW_HOLDERS_THRESHOLD = 3


class _TileMember(NamedTuple):
    """A source in a tile, or a probe if `asks` is set, with its excerpt starting at word `low`."""

    seed: int
    tile: int
    asks: bool
    doc_id: int
    word: int
    low: int
    excerpt: bytes


def places(
    own: Fingerprints, seeds: np.ndarray, min_words: int, rules: AlignmentConfig
) -> Columns:
    """Return the seed occurrences at these positions whose shared span has at least `min_words`.

    The columns follow `SEED_OCCURRENCE_SCHEMA`. Where a seed repeatedly overlaps itself, any
    passage includes its first or last occurrence, or one of those spaced `min_words` apart, so the
    other occurrences are dropped.
    """
    seeds = seeds[argsort_hashes(own.runs[seeds])]
    is_start = run_starts(own.runs[seeds], own.owners[seeds])
    is_start[1:] |= np.diff(seeds) > rules.seed_words
    buckets = (seeds - seeds[is_start][np.cumsum(is_start) - 1]) // (
        rules.min_words - rules.seed_words
    )
    seeds = seeds[is_start | np.roll(is_start, -1) | run_starts(buckets)]
    _, starts, ends = find_shared_spans(own.marks, own.owners, rules)
    span_indices = starts.searchsorted(seeds, "right") - 1
    n_before = seeds - starts[span_indices]
    n_after = ends[span_indices] - seeds
    doc_ids, word_offsets = own.locate(seeds)
    columns = {
        "seed": own.runs[seeds].view(np.int64),
        "doc_id": doc_ids,
        "word": word_offsets,
        "low": word_offsets - np.minimum(n_before, rules.reach),
        "high": word_offsets + np.minimum(n_after, rules.reach + rules.seed_words),
    }
    return {
        name: values[n_before + n_after >= min_words]
        for name, values in columns.items()
    }


@self_contained
def promising_holders(
    asking: DataFrame, outlines: DataFrame, rules: AlignmentConfig
) -> DataFrame:
    """Return each candidate `source_id` and its seed offset `word` for the probes in `asking`.

    `asking` must follow `SEED_OCCURRENCE_SCHEMA`.
    """
    make_occurrences = make_batch_builder(SEED_OCCURRENCE_SCHEMA)
    make_candidates = make_batch_builder(_CANDIDATE_SCHEMA)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in map(partial(Fingerprints, rules=rules), batches):
            seeds = np.flatnonzero(fingerprints.marks >= SEED)
            yield make_occurrences(
                places(fingerprints, seeds, rules.shortest_source, rules)
            )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            make_candidates, _find_candidates(_iter_tile_members(batches), rules)
        )

    limit_arrow_batch_size(outlines)
    probe_seeds = snapshot(asking.groupBy("seed").agg(F.max("doc_id").alias("last_id")))
    sources = snapshot(
        outlines.mapInArrow(extract_occurrences, SEED_OCCURRENCE_SCHEMA)
        .join(probe_seeds, "seed")
        .where("doc_id < last_id")
        .drop("last_id")
    )
    n_tiles = F.ceil(F.count("*") / _HOLDERS_PER_TILE).alias("tiles")
    counts = sources.groupBy("seed").agg(F.count("*").alias("holders"), n_tiles)
    hot_seeds = snapshot(
        counts.where(F.col("holders") > _FEW_HOLDERS_THRESHOLD).drop("holders")
    )
    rare_sources = sources.join(hot_seeds, "seed", "left_anti").selectExpr(
        "seed", "doc_id AS source_id", "word"
    )
    direct_pairs = (
        asking.select("seed", "doc_id")
        .join(rare_sources, "seed")
        .where("source_id < doc_id")
    )
    source_tile = F.array(F.pmod(F.xxhash64("doc_id", "word"), "tiles"))
    tile_ids = F.when(F.col("asks"), F.expr("sequence(0, tiles - 1)")).otherwise(
        source_tile
    )
    indexed_pairs = (
        sources.withColumn("asks", F.lit(False))
        .unionByName(asking.withColumn("asks", F.lit(True)))
        .join(hot_seeds, "seed")
        .join(outlines.hint("merge"), "doc_id")
        .select(
            "seed", "asks", "doc_id", "word", "low", excerpt(), tile_ids.alias("tile")
        )
        .withColumn("tile", F.explode("tile"))
        .repartition("seed", "tile")
        .sortWithinPartitions("seed", "tile", "asks", "doc_id", "word")
        .mapInArrow(search_tiles, _CANDIDATE_SCHEMA)
    )
    return indexed_pairs.unionByName(direct_pairs.drop("seed"))


def _iter_tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
    for batch in batches:
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in _TileMember._fields
        )
        yield from map(_TileMember, *columns)


def _find_candidates(
    rows: Iterator[_TileMember], rules: AlignmentConfig
) -> Iterator[Columns]:
    """Yield candidates for each tile's probes, which must be sorted after the tile's sources."""
    for _, members in groupby(rows, attrgetter("seed", "tile")):
        sources = {}
        for is_probe, group in groupby(members, attrgetter("asks")):
            if not is_probe:
                for row in group:
                    sources.setdefault((row.word - row.low, row.excerpt), row)
            elif sources:
                tile = _Tile(list(sources.values()), rules)
                for probes in batched(group, _PROBES_PER_LOOKUP):
                    if pairs := list(tile.answer(probes)):
                        doc_ids, source_indices = np.array(pairs).T
                        yield {
                            "doc_id": doc_ids,
                            "source_id": tile.ids[source_indices],
                            "word": tile.seed_words[source_indices],
                        }


def _meets_min_identity(
    mask: np.ndarray, word: int, min_words: int, rules: AlignmentConfig
) -> np.ndarray:
    """Check each row for a span of at least `min_words` covering `word` that meets `min_identity`."""
    passes = mask.sum(axis=1, dtype=np.int32) + 1 > min_words * rules.min_identity
    mask, size = mask[passes], mask.shape[1] + 1
    if not len(mask):
        return passes
    scores = np.zeros((len(mask), size), np.float32)
    scores[:, 1:] = mask.cumsum(axis=1, dtype=np.int32)
    scores -= np.arange(size, dtype=np.float32) * rules.min_identity
    prefix_min = np.fmin.accumulate(scores[:, : word + 1], axis=1)
    first_end = max(word + 1, min_words)
    starts = np.minimum(np.arange(first_end, size) - min_words, word)
    passes[passes] = (
        scores[:, first_end:] - prefix_min.take(starts, axis=1) > -1e-2
    ).any(axis=1)
    return passes


class _InvertedIndex:
    """An index from each distinct value of a matrix to the rows that contain it.

    Values get integer codes in order of first appearance. The code -1 denotes a missing value.
    """

    def __init__(self, matrix: np.ndarray):
        codes, values = pd.factorize(matrix.ravel())
        self.numbers = codes.astype(np.int32).reshape(matrix.shape)
        self._values = pd.Index(values)
        self._seen_before = np.append(
            0, np.maximum.accumulate(self.numbers.max(axis=1)) + 1
        )

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The concatenated posting lists, with the offset and length of each value's list."""
        rows = np.arange(len(self.numbers))[:, None]
        pairs = np.sort(self.numbers.astype(np.int64) << 32 | rows, axis=None)
        pairs = pairs[run_starts(pairs)]
        counts = np.bincount(pairs >> 32, minlength=len(self._values) + 1)
        return pairs & 0xFFFFFFFF, sizes_to_offsets(counts), counts

    def find(self, values: np.ndarray, row_limits: np.ndarray) -> np.ndarray:
        """Return each value's code, or -1 if it does not occur before its row limit."""
        codes = self._values.get_indexer(values)
        return np.where(codes < self._seen_before[row_limits], codes, -1)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of rows that contain each of `codes`."""
        return self._postings[2][codes]

    def holders_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the rows that contain any of `codes`."""
        rows, offsets, counts = self._postings
        codes = np.sort(codes)
        codes = codes[run_starts(codes)]
        return np.flatnonzero(
            np.bincount(rows[concat_ranges(offsets[codes], counts[codes])])
        )

    def places_among(self, codes: np.ndarray) -> np.ndarray:
        """Build a lookup from each code to one of its 1-based positions in `codes` (0 if absent)."""
        lookup = np.zeros(len(self._values) + 1, np.min_scalar_type(len(codes)))
        lookup[codes] = np.arange(1, len(codes) + 1)
        return lookup


def _membership_mask(own: np.ndarray, source_hits: np.ndarray) -> np.ndarray:
    """Return a mask of the entries of `own` that occur in each row of `source_hits`.

    Both arguments hold positions from `_InvertedIndex.places_among`.
    """
    mask = np.zeros((len(source_hits), len(own) + 1), bool)
    mask.ravel()[source_hits + np.arange(0, mask.size, len(own) + 1)[:, None]] = True
    return mask.take(own, axis=1)


class _Tile:
    """A batch of sources for one seed, sorted by id, each a row of words centred on the seed."""

    def __init__(self, sources: list[_TileMember], rules: AlignmentConfig):
        self._rules = rules
        self.ids = np.array([row.doc_id for row in sources])
        self.seed_words = np.array([row.word for row in sources])
        width = 2 * rules.reach + rules.seed_words
        shifted = (
            bytes(8 * (rules.reach - row.word + row.low)) + row.excerpt
            for row in sources
        )
        padded = b"".join(words.ljust(8 * width, b"\0") for words in shifted)
        self._words = np.frombuffer(padded, np.uint64).reshape(-1, width)
        ngrams = rolling_hashes(
            np.frombuffer(padded + bytes(8 * width), np.uint64), rules.seed_words
        )
        ngrams = ngrams[: self._words.size].reshape(-1, width)
        self._runs = _InvertedIndex(ngrams[:, : width - rules.seed_words + 1])

    @cached_property
    def _vocabulary(self) -> _InvertedIndex:
        return _InvertedIndex(self._words)

    def answer(self, probes: Sequence[_TileMember]) -> Iterator[tuple[int, int]]:
        """Yield a (probe document id, source index) pair for each alignment candidate."""
        rules = self._rules
        sizes = np.array([len(row.excerpt) // 8 for row in probes])
        offsets = sizes_to_offsets(sizes)
        parents = parent_indices(sizes)
        seeds = offsets[:-1] + [row.word - row.low for row in probes]
        n_earlier = self.ids.searchsorted([row.doc_id for row in probes])
        words = np.frombuffer(b"".join(row.excerpt for row in probes), np.uint64)
        ngrams = rolling_hashes(words, rules.seed_words)
        ngrams = self._runs.find(ngrams, n_earlier[parents[: len(ngrams)]])
        positions = np.flatnonzero(ngrams >= 0)
        positions = positions[
            parents[positions] == parents[positions + rules.seed_words - 1]
        ]
        # Pack the probe index into the high 32 bits so that spans never cross between probes.
        starts, ends = rules.stretches(parents[positions] << 32 | positions)
        indices = starts >> 32
        seeds = indices << 32 | seeds[indices]
        indices = indices[
            (starts <= seeds) & (seeds < ends) & (ends - starts >= rules.min_words)
        ]
        if not len(indices):
            return
        selected = concat_ranges(offsets[indices], sizes[indices])
        codes = np.empty(len(words), np.int64)
        codes[selected] = self._vocabulary.find(
            words[selected], n_earlier[parents[selected]]
        )
        for idx in indices.tolist():
            probe = probes[idx]
            start = offsets[idx]
            end = offsets[idx + 1]
            encoded = codes[start:end], ngrams[start : end - rules.seed_words + 1]
            for source_idx in self._worth_trying(
                *encoded, probe.word - probe.low, n_earlier[idx]
            ):
                yield probe.doc_id, source_idx

    def _worth_trying(
        self, words: np.ndarray, ngrams: np.ndarray, seed: int, n_earlier: int
    ) -> Iterator[int]:
        """Yield each of the first `n_earlier` sources that could add a passage prior ones miss.

        The probe's `words` and `ngrams` are given as their codes in the inverted indexes.
        """
        sources, word_mask = self._with_enough_words(words, seed, n_earlier)
        if not len(sources):
            return
        lookup = self._runs.places_among(ngrams)
        source_hits = lookup.take(self._runs.numbers[sources])
        matched = _membership_mask(lookup[ngrams], source_hits)
        pending = np.arange(len(sources))
        texts = self._vocabulary.numbers[sources]
        weights = None
        while len(pending):
            current, pending = pending[0], pending[1:]
            if not self._rules.could_span(np.flatnonzero(matched[current]), seed):
                pending = pending[(matched[pending] > matched[current]).any(axis=1)]
                continue
            yield sources[current]
            if len(pending):
                weights = (
                    self._weights(source_hits > 0, word_mask)
                    if weights is None
                    else weights
                )
                # A word between matches adds nothing where the current source already has a match.
                can_improve = weights[pending] > weights[current] // 2
                pending = pending[
                    (can_improve & (texts[pending] != texts[current])).any(axis=1)
                ]

    def _with_enough_words(
        self, words: np.ndarray, seed: int, n_earlier: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the first `n_earlier` sources by word overlap with the probe.

        Each side must have a span made up mostly of the other's words. Returns the source indices
        and a mask of their words that also occur in the probe.
        """
        rules, index = self._rules, self._vocabulary
        counts = index.counts(words)
        # If the words at or above a frequency cutoff are not enough, a source must have a rarer one.
        cutoffs = 2 ** np.arange(len(self.ids).bit_length())
        passes = _meets_min_identity(
            counts >= cutoffs[:, None], seed, rules.min_words, rules
        )
        if not passes[0]:
            return words[:0], passes[:0]
        sources = index.holders_of(words[counts < 2 * cutoffs[passes].max()])
        sources = sources[sources < n_earlier]
        lookup = index.places_among(words)
        source_hits = lookup.take(index.numbers[sources])
        passes = _meets_min_identity(
            source_hits > 0, rules.reach, rules.shortest_source, rules
        )
        sources = sources[passes]
        source_hits = source_hits[passes]
        passes = _meets_min_identity(
            _membership_mask(lookup[words], source_hits), seed, rules.min_words, rules
        )
        return sources[passes], source_hits[passes] > 0

    def _weights(self, matches: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
        """Weight source words: 2 in a match, 1 if between matches and also in the probe, else 0."""
        size = self._rules.seed_words
        padded = np.zeros((len(matches), matches.shape[1] + 2 * (size - 1)), bool)
        padded[:, size - 1 :][:, : matches.shape[1]] = matches
        covered = sliding_extreme(np.logical_or, padded.T, size).T
        pos = np.arange(covered.shape[1], dtype=np.int32)
        first = pos[covered.argmax(axis=1)]
        last = pos[::-1][covered[:, ::-1].argmax(axis=1)]
        between_matches = word_mask & (first[:, None] <= pos) & (pos <= last[:, None])
        return covered.view(np.uint8) + (covered | between_matches)
