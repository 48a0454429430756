"""Remove passages that are exact or near duplicates of text in an earlier document.

Word n-grams shared by several documents serve as seeds. Each occurrence of a seed is joined to the
seed's first occurrence in the corpus, so the join yields at most one row per occurrence, however
frequent the seed is. A document's matches with each source are chained, the source words around
each candidate chain are fetched, and an alignment verifies the candidate.

First occurrences may contain only fragments of a passage. For seeds not covered by any passage, all
earlier documents containing them are therefore searched for matches that could span a passage.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import (
    span_mask,
    distinct,
    from_lists,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
    to_binaries,
    to_lists,
)
from trailmart.llm.blocks import BLOCK_BYTES, Block, Blocks
from trailmart.llm.chaining import (
    Alignment,
    Match,
    AlignmentConfig,
    align_chain,
    collinear_chains,
)
from trailmart.llm.holders import SEED_OCCURRENCE_SCHEMA, places, promising_holders
from trailmart.llm.outlines import (
    FINGERPRINT_SCHEMA,
    REPEATED,
    Fingerprints,
    group_by_block,
    excerpt,
    map_with_anchors,
    build_fingerprints,
)
from trailmart.llm.texts import Columns, Texts, Words, make_batch_builder
from trailmart.plans.snapshots import release, snapshot

# A long source is aligned in sections, since repetitive text produces many self-matches.
_MARGINS_PER_SECTION = 5

# A bundle groups the chains that need the same source excerpt. `sizes` holds the match count per
# chain and `matches` the flattened matches, with source word offsets relative to `low`.
_BUNDLE_SCHEMA = (
    "source_id BIGINT, low INT, high INT, sizes ARRAY<INT>, matches ARRAY<INT>"
)
_CHAINED_SCHEMA = f"{FINGERPRINT_SCHEMA}, chains ARRAY<STRUCT<{_BUNDLE_SCHEMA}>>"
_REPEATS_SCHEMA = (
    "doc_id BIGINT, source_id BIGINT, first_word INT, n_words INT, identity DOUBLE"
)
_ALIGNED_SCHEMA = f"repeats ARRAY<STRUCT<{_REPEATS_SCHEMA}>>, left_over ARRAY<STRUCT<{SEED_OCCURRENCE_SCHEMA}>>"
_RESULT_SCHEMA = """
    doc_id BIGINT, n_words BIGINT, n_removed_words BIGINT, kept_text STRING,
    passages ARRAY<STRUCT<start: INT, end: INT, n_words: INT, source_id: BIGINT, identity: DOUBLE>>
"""


class _Chain(NamedTuple):
    """Collinear matches with one source, as word offsets from the start of each text."""

    doc_id: int
    source_id: int
    matches: list[Match]

    @property
    def span(self) -> int:
        """The number of document words from the start of the first match to the end of the last."""
        return self.matches[-1].own + self.matches[-1].length - self.matches[0].own


class _Repeat(NamedTuple):
    """An accepted alignment, with its offset and length in words."""

    doc_id: int
    source_id: int
    first_word: int
    n_words: int
    identity: float

    @classmethod
    def of(cls, doc_id: int, source_id: int, alignment: Alignment) -> "_Repeat":
        """Create a repeat from the document span that an alignment covers."""
        n_words = alignment.own_end - alignment.own_start
        return cls(doc_id, source_id, alignment.own_start, n_words, alignment.identity)


class _Passage(NamedTuple):
    start: int
    end: int
    n_words: int
    source_id: int
    identity: float


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 5,
    seed_spacing: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages of at least `min_words` words that duplicate text from a smaller `doc_id`.

    Words are split on ASCII whitespace and ASCII-lowercased. A passage's `identity` is the fraction
    of its words that match the source without edits. Returns one row per `doc_id` with `n_words`,
    `n_removed_words`, `kept_text`, and the removed `passages` as UTF-8 byte spans, which may
    overlap.

    Seeds are minimizers: of every `seed_spacing` consecutive n-grams of `seed_words` words, the one
    with the smallest hash. Every n-gram of `min_words` words is also a seed, so exact duplicates
    are always found. A near duplicate must share two nearby seeds with its source that together
    span a third of `min_words`, regardless of which other documents contain them.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words")
    rules = AlignmentConfig(min_words, min_identity, seed_words, seed_spacing)
    blocks = Blocks(docs, block_bytes)
    fingerprints_df = snapshot(build_fingerprints(blocks, rules))
    add_chains = partial(_add_chains, rules=rules)
    chained_df = snapshot(
        map_with_anchors(fingerprints_df, blocks, rules, add_chains, _CHAINED_SCHEMA)
    )
    release(fingerprints_df)
    aligned_df = _align_with_earliest_sources(chained_df, blocks, rules)
    uncovered_seeds_df = aligned_df.select(F.inline("left_over"))
    extra_sources_df = _find_additional_sources(
        uncovered_seeds_df, chained_df.drop("chains"), blocks, rules
    )
    release(chained_df)
    candidates_df = aligned_df.select(F.inline("repeats")).unionByName(
        extra_sources_df, allowMissingColumns=True
    )
    return blocks.map_with(
        candidates_df, partial(_remove_passages, rules=rules), _RESULT_SCHEMA
    )


def _add_chains(own: Fingerprints, anchors: Columns, rules: AlignmentConfig) -> Columns:
    """Add each document's chains to its fingerprint and mark the repeated seeds."""
    marks = own.marks.copy()
    marks[anchors["position"][anchors["length"] == rules.seed_words]] = REPEATED
    bundles: dict[int, dict] = {doc_id: {} for doc_id in own.ids.tolist()}
    if len(anchors["position"]):
        for doc_id, source_id, matches in _drop_redundant_chains(
            _build_chains(anchors, rules), rules
        ):
            low = max(matches[0].other - rules.min_words, 0)
            high = matches[-1].other + matches[-1].length + rules.min_words
            sizes, flat_matches = bundles[doc_id].setdefault(
                (source_id, low, high), ([], [])
            )
            sizes.append(len(matches))
            for doc_pos, source_pos, length in matches:
                flat_matches += doc_pos, source_pos - low, length
    return {
        "doc_id": own.ids,
        "hashes": own.rows["hashes"].combine_chunks(),
        "marks": to_binaries(marks, np.diff(own.offsets)),
        "chains": [
            [key + values for key, values in doc_bundles.items()]
            for doc_bundles in bundles.values()
        ],
    }


def _build_chains(anchors: Columns, rules: AlignmentConfig) -> Iterator[_Chain]:
    """Yield the chains that span at least a third of `min_words`, ordered by document."""
    matches = _merge_diagonals(anchors, rules.seed_spacing - rules.seed_words)
    pair_starts = np.flatnonzero(run_starts(matches["doc_id"], matches["source_id"]))
    max_ends = np.maximum.reduceat(matches["own"] + matches["length"], pair_starts)
    is_candidate = (
        max_ends - np.minimum.reduceat(matches["own"], pair_starts)
        >= rules.min_words // 3
    )
    sizes = np.diff(pair_starts, append=len(matches["own"]))[is_candidate]
    pair_starts = pair_starts[is_candidate]
    selected = concat_ranges(pair_starts, sizes)
    match_iter = map(
        Match, *(matches[name][selected].tolist() for name in ("own", "word", "length"))
    )
    pair_ids = (
        matches["doc_id"][pair_starts].tolist(),
        matches["source_id"][pair_starts].tolist(),
    )
    for doc_id, source_id, size in zip(*pair_ids, sizes.tolist(), strict=True):
        pair_matches = list(islice(match_iter, size))
        for indices in collinear_chains(pair_matches, rules.seed_words - 1):
            chain = _Chain(doc_id, source_id, [pair_matches[i] for i in indices])
            if chain.span >= rules.min_words // 3:
                yield chain


def _drop_redundant_chains(
    chains: Iterator[_Chain], rules: AlignmentConfig
) -> Iterator[_Chain]:
    """Drop chains that cover at most `seed_words` words beyond a document's higher-ranked chains.

    A chain with an exact match of at least `min_words` words is always kept.
    """

    def has_exact_passage(chain: _Chain) -> bool:
        return any(match.length >= rules.min_words for match in chain.matches)

    for _, doc_chains in groupby(chains, lambda chain: chain.doc_id):
        scored_chains = [
            ((has_exact_passage(chain), chain.span), chain) for chain in doc_chains
        ]
        covered = bytearray(
            max(chain.matches[0].own + span for (_, span), chain in scored_chains)
        )
        for (is_exact, _), chain in sorted(
            scored_chains, key=itemgetter(0), reverse=True
        ):
            n_new_words = prev_end = 0
            for doc_pos, _, length in chain.matches:
                n_new_words += covered.count(
                    0, max(doc_pos, prev_end), doc_pos + length
                )
                prev_end = doc_pos + length
            if is_exact or n_new_words > rules.seed_words:
                for doc_pos, _, length in chain.matches:
                    covered[doc_pos : doc_pos + length] = b"\1" * length
                yield chain


def _merge_diagonals(anchors: Columns, max_gap: int) -> dict[str, np.ndarray]:
    """Merge anchors on the same diagonal that overlap or are at most `max_gap` words apart."""
    diagonals = anchors["word"] - anchors["own"]
    order = np.lexsort(
        [anchors["own"], diagonals, anchors["source_id"], anchors["doc_id"]]
    )
    columns = {name: values[order] for name, values in anchors.items()}
    diagonal_keys = (
        np.cumsum(run_starts(columns["doc_id"], columns["source_id"], diagonals[order]))
        << 32
    )
    starts = diagonal_keys + columns["own"]
    ends = np.maximum.accumulate(starts + columns["length"])
    group_starts = np.flatnonzero(starts > np.append(0, ends[:-1]) + max(max_gap, 0))
    merged = {name: values[group_starts] for name, values in columns.items()}
    merged["length"] = np.maximum.reduceat(ends, group_starts) - starts[group_starts]
    return merged


def _align_with_earliest_sources(
    chained_df: DataFrame, blocks: Blocks, rules: AlignmentConfig
) -> DataFrame:
    """Align the chains and materialize each document's `repeats` and uncovered seeds (`left_over`)."""
    fingerprints_df = chained_df.drop("chains")
    make_batch = make_batch_builder(_ALIGNED_SCHEMA)

    def align_block(fingerprints: pa.Table, chains: pa.Table) -> pa.Table:
        return pa.table(
            make_batch(_align_chains(Fingerprints(fingerprints, rules), chains, rules))
        )

    excerpts_df = _with_source_excerpts(
        chained_df.select("doc_id", F.inline("chains")), fingerprints_df
    )
    cogrouped = group_by_block(fingerprints_df, blocks).cogroup(
        group_by_block(excerpts_df, blocks)
    )
    aligned_df = snapshot(cogrouped.applyInArrow(align_block, _ALIGNED_SCHEMA))
    release(excerpts_df)
    return aligned_df


def _find_additional_sources(
    left_over: DataFrame,
    fingerprints_df: DataFrame,
    blocks: Blocks,
    rules: AlignmentConfig,
) -> DataFrame:
    """Return, per block, source excerpts that could align with uncovered seeds of its `doc_ids`."""
    candidates_df = promising_holders(left_over, fingerprints_df, rules)
    margin = rules.margin
    section = F.floor(F.col("word") / (_MARGINS_PER_SECTION * margin)).alias("section")
    sources_df = candidates_df.groupBy(
        blocks.number.alias("block"), "source_id", section
    ).agg(
        F.min("doc_id").alias("doc_id"),
        F.collect_set("doc_id").alias("doc_ids"),
        F.greatest(F.min("word") - margin, F.lit(0)).alias("low"),
        (F.max("word") + rules.seed_words + margin).alias("high"),
    )
    excerpts_df = _with_source_excerpts(sources_df.drop("block"), fingerprints_df)
    release(candidates_df)
    return excerpts_df


def _with_source_excerpts(df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Join each row to its source excerpt and materialize the result.

    Materializing both join inputs lets Spark split partitions skewed by a frequent source.
    """
    df = snapshot(df)
    sources_df = fingerprints_df.selectExpr("doc_id AS source_id", "hashes")
    # Fingerprints are far larger in memory than on disk, so they are never broadcast.
    joined_df = df.join(sources_df.hint("merge"), "source_id")
    excerpts_df = snapshot(joined_df.select(*df.columns, excerpt()).drop("low", "high"))
    release(df)
    return excerpts_df


def _get_word_hashes(words: Words | Fingerprints, doc_index: int) -> np.ndarray:
    return words.hashes[words.offsets[doc_index] : words.offsets[doc_index + 1]]


def _iter_records(table: pa.Table, *names: str) -> Iterator[tuple]:
    """Iterate over the named columns as row tuples. The columns must not contain nulls."""
    return zip(*(table[name].to_numpy().tolist() for name in names), strict=True)


def _iter_bundles(
    bundles: pa.Table,
) -> Iterator[tuple[int, int, list[int], list[list[Match]]]]:
    """Yield (doc_id, source_id, excerpt word hashes, chains) per bundle, ordered by document."""
    bundles = bundles.sort_by("doc_id")
    (sizes, chain_counts), (flat_matches, _) = from_lists(bundles["sizes"]), from_lists(
        bundles["matches"]
    )
    matches = map(Match, *flat_matches.reshape(-1, 3).T.tolist())
    chains = (list(islice(matches, size)) for size in sizes.tolist())
    sources = _iter_records(bundles, "doc_id", "source_id", "excerpt")
    for (*ids, excerpt_bytes), n_chains in zip(
        sources, chain_counts.tolist(), strict=True
    ):
        yield *ids, np.frombuffer(excerpt_bytes, np.uint64).tolist(), list(
            islice(chains, n_chains)
        )


def _align_chains(
    own: Fingerprints, bundles: pa.Table, rules: AlignmentConfig
) -> Columns:
    repeats: list[list[_Repeat]] = [[] for _ in own.ids]
    is_uncovered = own.marks == REPEATED
    for doc_id, doc_bundles in groupby(_iter_bundles(bundles), itemgetter(0)):
        doc_index = own.ids.searchsorted(doc_id)
        # Words that are zeroed out in both fingerprints must not match each other.
        doc_hashes = np.maximum(_get_word_hashes(own, doc_index), 1).tolist()
        repeats[doc_index] += _drop_nested_repeats(
            _Repeat.of(doc_id, source_id, alignment)
            for _, source_id, source_hashes, chains in doc_bundles
            for chain in chains
            for alignment in align_chain(
                chain, doc_hashes, source_hashes, rules.min_identity
            )
            if rules.accepts(alignment)
        )
        for repeat in repeats[doc_index]:
            start = own.offsets[doc_index] + repeat.first_word
            is_uncovered[start : start + repeat.n_words - rules.seed_words + 1] = False
    seeds = _filter_chainable_seeds(own, np.flatnonzero(is_uncovered), rules)
    occurrences = places(own, seeds, rules.min_words, rules)
    sizes = np.bincount(
        own.ids.searchsorted(occurrences["doc_id"]), minlength=len(own.ids)
    )
    structs = pa.record_batch(occurrences).to_struct_array()
    return {"repeats": repeats, "left_over": to_lists(structs, sizes)}


def _filter_chainable_seeds(
    own: Fingerprints, seeds: np.ndarray, rules: AlignmentConfig
) -> np.ndarray:
    """Keep the seed positions that span a minimum-length chain with a nearby repeated seed."""
    repeated = np.flatnonzero(own.marks == REPEATED)
    doc_indices = own.owners[seeds]
    margin = rules.margin
    first = repeated.searchsorted(np.maximum(seeds - margin, own.offsets[doc_indices]))
    last = (
        repeated.searchsorted(np.minimum(seeds + margin, own.offsets[doc_indices + 1]))
        - 1
    )
    max_distances = np.maximum(seeds - repeated[first], repeated[last] - seeds)
    return seeds[max_distances + rules.seed_words >= rules.min_words // 3]


class _NgramIndex:
    """An index of one text's `width`-word n-grams, sorted once for comparison with many sources."""

    def __init__(self, hashes: np.ndarray, width: int):
        self._width = width
        self._values, self._numbers = distinct(self._runs(hashes))

    def _runs(self, hashes: np.ndarray) -> np.ndarray:
        return rolling_hashes(hashes, self._width) if self._width > 1 else hashes

    def shared_with(self, source_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the shared n-grams, one for the indexed text and one for the source."""
        source_ngrams = self._runs(source_hashes)
        indices = self._values[:-1].searchsorted(source_ngrams)
        source_mask = self._values[indices] == source_ngrams
        is_shared = np.zeros(len(self._values), bool)
        is_shared[indices[source_mask]] = True
        return is_shared[self._numbers], source_mask


class _WordCoverage:
    """Tracks which of a document's words are not yet covered by a duplicate passage."""

    def __init__(self, hashes: np.ndarray, rules: AlignmentConfig):
        self._hashes, self._rules = hashes, rules
        self._kept = np.ones(len(hashes), bool)
        self._runs = rolling_hashes(hashes, rules.seed_words)
        self._open = np.ones(len(self._runs), bool)
        self._words = _NgramIndex(hashes, 1)
        self._ends = _NgramIndex(hashes, rules.end_words)

    def remove(self, start: int, end: int) -> None:
        """Mark the words in `[start, end)` as removed."""
        self._kept[start:end] = False
        self._open[start : end - self._rules.seed_words + 1] = False

    def align(self, source_hashes: np.ndarray) -> Iterator[Alignment]:
        """Yield accepted alignments with a source that cover new words, marking them as removed."""
        rules = self._rules
        doc_end_mask, source_end_mask = self._ends.shared_with(source_hashes)
        if not self._open[doc_end_mask[: len(self._open)]].any():
            return
        doc_word_mask, source_word_mask = self._words.shared_with(source_hashes)
        if not len(
            rules.alignable(source_word_mask, source_end_mask, rules.shortest_source)[0]
        ):
            return
        spans = rules.alignable(doc_word_mask, doc_end_mask, rules.min_words)
        if not (candidate_mask := self._with_kept_words(*spans)):
            return
        if not (matches := self._matches(source_hashes)):
            return
        doc_words = self._hashes.tolist()
        source_words = source_hashes.tolist()
        # An alignment begins and ends with a match.
        removable = self._kept[
            min(matches).own : max(doc_pos + length for doc_pos, _, length in matches)
        ]
        for indices in collinear_chains(matches, rules.seed_words - 1):
            chain = [matches[i] for i in indices]
            if (
                candidate_mask.find(
                    True, chain[0].own, chain[-1].own + chain[-1].length
                )
                < 0
            ):
                continue
            for alignment in align_chain(
                chain, doc_words, source_words, rules.min_identity
            ):
                if (
                    rules.accepts(alignment)
                    and self._kept[alignment.own_start : alignment.own_end].any()
                ):
                    self.remove(alignment.own_start, alignment.own_end)
                    yield alignment
                    if not removable.any() or not (
                        candidate_mask := self._with_kept_words(*spans)
                    ):
                        return

    def _with_kept_words(self, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Return a word mask of the spans containing an uncovered word, or empty bytes if none do."""
        if not len(starts):
            return b""
        kept_prefix_sums = sizes_to_offsets(self._kept)
        has_kept = kept_prefix_sums[ends] > kept_prefix_sums[starts]
        return (
            span_mask(starts[has_kept], ends[has_kept], len(self._kept)).tobytes()
            if has_kept.any()
            else b""
        )

    def _matches(self, source_hashes: np.ndarray) -> list[Match]:
        """Find exact matches of at least `seed_words` words near possible new passages."""
        rules, size = self._rules, len(self._hashes)
        source_ngrams = rolling_hashes(source_hashes, rules.seed_words)
        order = np.argsort(source_ngrams)
        lower_bounds = source_ngrams[order].searchsorted(self._runs)
        counts = source_ngrams[order].searchsorted(self._runs, "right") - lower_bounds
        shared = np.flatnonzero(counts)
        if (
            not self._open[shared].any()
            or np.ptp(shared) + rules.seed_words < rules.min_words
        ):
            return []
        starts, ends = rules.stretches(shared)
        is_long_enough = ends - starts >= rules.min_words
        candidate_mask = span_mask(starts[is_long_enough], ends[is_long_enough], size)
        # At least `min_identity` of a passage's words must occur in the source.
        prefix_scores = np.append(
            0, np.cumsum(np.isin(self._hashes, source_hashes) - rules.min_identity)
        )
        suffix_max = np.maximum.accumulate(prefix_scores[::-1])
        starts = np.arange(size + 1)
        ends = size - suffix_max.searchsorted(prefix_scores - 1e-6)
        is_long_enough = ends - starts >= rules.min_words
        candidate_mask &= span_mask(starts[is_long_enough], ends[is_long_enough], size)
        uncovered = np.flatnonzero(candidate_mask & self._kept)
        margin = rules.margin
        candidate_mask &= span_mask(
            np.maximum(uncovered - margin, 0),
            np.minimum(uncovered + margin, size),
            size,
        )
        counts *= candidate_mask[: len(counts)]
        doc_pos = parent_indices(counts)
        source_pos = order[concat_ranges(lower_bounds, counts)]
        order = np.lexsort([doc_pos, source_pos - doc_pos])
        doc_pos = doc_pos[order]
        source_pos = source_pos[order]
        match_starts = np.flatnonzero(
            run_starts(source_pos - doc_pos, doc_pos - np.arange(len(doc_pos)))
        )
        lengths = np.diff(match_starts, append=len(doc_pos)) + rules.seed_words - 1
        match_rows = np.column_stack(
            [doc_pos[match_starts], source_pos[match_starts], lengths]
        )
        return [Match(*row) for row in match_rows.tolist()]


def _find_all_repeats(
    block: Block, leads: pa.Table, rules: AlignmentConfig
) -> Iterator[_Repeat]:
    """Yield the known repeats, then those found in additional sources, earliest source first."""
    extra_sources = leads.filter(leads["n_words"].is_null())
    extra_sources = extra_sources.sort_by(
        [("source_id", "ascending"), ("section", "ascending")]
    )
    doc_ids = np.unique(from_lists(extra_sources["doc_ids"])[0])
    words = (
        Texts(block.texts.take(block.ids.searchsorted(doc_ids))).lower_ascii().words()
    )
    coverage_by_doc = {
        doc_id: _WordCoverage(_get_word_hashes(words, doc_index), rules)
        for doc_index, doc_id in enumerate(doc_ids.tolist())
    }
    known_repeats = leads.filter(leads["n_words"].is_valid())
    for repeat in map(_Repeat._make, _iter_records(known_repeats, *_Repeat._fields)):
        if coverage := coverage_by_doc.get(repeat.doc_id):
            coverage.remove(repeat.first_word, repeat.first_word + repeat.n_words)
        yield repeat
    for batch in extra_sources.select(["source_id", "doc_ids", "excerpt"]).to_batches(
        1000
    ):
        for row in batch.to_pylist():
            source_hashes = np.frombuffer(row["excerpt"], np.uint64)
            for doc_id in row["doc_ids"]:
                for alignment in coverage_by_doc[doc_id].align(source_hashes):
                    yield _Repeat.of(doc_id, row["source_id"], alignment)


def _remove_passages(block: Block, leads: pa.Table, rules: AlignmentConfig) -> Columns:
    texts = Texts(block.texts)
    word_starts, word_ends = texts.spans()
    word_offsets = word_starts.searchsorted(texts.offsets)
    repeats: dict[int, list[_Repeat]] = defaultdict(list)
    for repeat in _find_all_repeats(block, leads, rules):
        repeats[repeat.doc_id].append(repeat)

    passages: list[list[_Passage]] = [[] for _ in block.ids]
    n_removed_words = np.zeros(len(block.ids), np.int64)
    kept_texts = []
    for doc_index, (doc_id, byte_offset) in enumerate(
        zip(block.ids.tolist(), texts.offsets, strict=False)
    ):
        text = texts.data[byte_offset:][: texts.sizes[doc_index]].tobytes()
        segments = []
        prev_end_byte = prev_end_word = 0
        for _, source_id, first_word, n_words, identity in _drop_nested_repeats(
            repeats[doc_id]
        ):
            first_word += word_offsets[doc_index]
            start = word_starts[first_word] - byte_offset
            end = word_ends[first_word + n_words - 1] - byte_offset
            passages[doc_index].append(
                _Passage(start, end, n_words, source_id, identity)
            )
            segments.append(text[prev_end_byte:start])
            n_removed_words[doc_index] += (
                first_word + n_words - max(first_word, prev_end_word)
            )
            prev_end_byte = end
            prev_end_word = first_word + n_words
        kept_texts.append(b"".join([*segments, text[prev_end_byte:]]))
    return {
        "doc_id": block.ids,
        "n_words": np.diff(word_offsets),
        "n_removed_words": n_removed_words,
        "kept_text": kept_texts,
        "passages": passages,
    }


def _drop_nested_repeats(repeats: Iterable[_Repeat]) -> Iterator[_Repeat]:
    """Yield a document's repeats by start position, skipping any contained in another."""
    prev_end = 0
    for repeat in sorted(
        repeats, key=lambda r: (r.first_word, -r.n_words, -r.identity, r)
    ):
        if repeat.first_word + repeat.n_words > prev_end:
            prev_end = repeat.first_word + repeat.n_words
            yield repeat
