"""Collinear chaining of matches between two word sequences, and alignment along each chain."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from operator import ne
from typing import NamedTuple

import numpy as np

_GAP_COST = 0.25
_MAX_EDITS_IN_GAP = 20
_MAX_EDITS_WITHOUT_GAIN = 6


class Match(NamedTuple):
    """A match of `length` words, starting at `own` in the query and `other` in the target."""

    own: int
    other: int
    length: int


class Alignment(NamedTuple):
    """Two spans of words, and the number of word edits that turn one into the other."""

    own_start: int
    own_end: int
    other_start: int
    other_end: int
    edits: int

    @property
    def identity(self) -> float:
        """The fraction of the longer span that needs no edits."""
        max_length = max(
            self.own_end - self.own_start, self.other_end - self.other_start
        )
        return (max_length - self.edits) / max_length


@dataclass(frozen=True)
class AlignmentConfig:
    """Passage thresholds, seed settings and the alignment gap limits derived from them."""

    min_words: int
    min_identity: float
    seed_words: int
    seed_spacing: int

    @property
    def shortest_source(self) -> int:
        """The minimum number of source words that a passage can align with."""
        return int(self.min_words * self.min_identity)

    @property
    def longest_gap(self) -> int:
        """The maximum number of words aligned between two seed-length matches."""
        return _MAX_EDITS_IN_GAP * self.seed_words

    @property
    def longest_extended_gap(self) -> int:
        """The maximum number of words aligned between two unchained seed-length matches."""
        if not self.ends_with_matches:
            return self.longest_gap
        return (_MAX_EDITS_WITHOUT_GAIN - 1) * self.seed_words + 1

    @property
    def reach(self) -> int:
        """The word radius around any match within which a passage's matches span `min_words`."""
        return self.min_words + self.longest_gap

    @property
    def margin(self) -> int:
        """The number of words on each side of an unresolved seed to align with another source."""
        return max(self.reach + self.min_words, 5 * self.min_words)

    @property
    def ends_with_matches(self) -> bool:
        """Whether a seed-length match is needed to offset an edit at the end of an alignment."""
        return self.seed_words * (1 - self.min_identity) <= 1

    @property
    def end_words(self) -> int:
        """The number of matching words at each end of an alignment; fewer cannot offset an edit."""
        if self.min_identity >= 1:
            return self.seed_words
        return min(max(int(1 / (1 - self.min_identity)) - 1, 1), self.seed_words)

    def accepts(self, alignment: Alignment) -> bool:
        """Return whether an alignment meets the length and identity thresholds for a passage."""
        n_words = alignment.own_end - alignment.own_start
        return n_words >= self.min_words and alignment.identity >= self.min_identity

    def stretches(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return spans that bound any alignment, given all seed-length match start `positions`.

        A gap can be crossed by a chain whose score covers the gap penalty, or by an extension.
        """
        ends = positions + self.seed_words
        gaps = positions[1:] - ends[:-1]
        max_extension = self.longest_extended_gap
        if gaps.max(initial=0) <= max_extension:
            return positions[:1], ends[-1:]
        starts, ends = _merge_consecutive_spans(positions, ends, gaps > 0)
        sizes = ends - starts
        gaps = starts[1:] - ends[:-1]
        prefix_scores = sizes.cumsum() * (1 + _GAP_COST) - _GAP_COST * ends
        scores = prefix_scores - np.minimum.accumulate(prefix_scores - sizes)
        can_chain = scores[:-1] > _GAP_COST * (2 * gaps - _MAX_EDITS_IN_GAP)
        return _merge_consecutive_spans(
            starts, ends, gaps > np.where(can_chain, self.longest_gap, max_extension)
        )

    def could_span(self, positions: np.ndarray, anchor: int) -> bool:
        """Return whether matches at the sorted `positions` allow a passage covering `anchor`."""
        if (
            not len(positions)
            or positions[-1] + self.seed_words - positions[0] < self.min_words
        ):
            return False
        starts, ends = self.stretches(positions)
        return (
            (starts <= anchor) & (anchor < ends) & (ends - starts >= self.min_words)
        ).any()

    def alignable(
        self, word_mask: np.ndarray, ngram_mask: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return spans such that each accepted alignment of at least `min_words` lies within one.

        The masks mark the words and the n-grams of length `end_words` found in the other text.
        """
        starts = np.flatnonzero(ngram_mask)
        ends = starts[::-1] + self.end_words
        scores = np.append(0, (word_mask - self.min_identity).cumsum())
        ends = ends[
            np.maximum.accumulate(scores[ends]).searchsorted(scores[starts] - 1e-6)
        ]
        long_enough = ends - starts >= min_words
        return starts[long_enough], ends[long_enough]


def _merge_consecutive_spans(
    starts: np.ndarray, ends: np.ndarray, split_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans, except across the gaps marked in `split_mask`."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = split_mask
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


class FenwickMaximum:
    """A Fenwick tree for prefix-maximum queries on (score, item) entries over `size` positions."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the tree with `entry` at the 1-based `index`."""
        nodes = self._nodes
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        """Return the maximum entry at or before `index`."""
        max_entry = self._nodes[0]
        while index:
            if self._nodes[index] > max_entry:
                max_entry = self._nodes[index]
            index -= index & -index
        return max_entry


def collinear_chains(matches: Sequence[Match], overlap: int = 0) -> Iterator[list[int]]:
    """Partition the matches into collinear chains of match indices, highest score first.

    A chain scores the lengths of its matches, minus a penalty per word skipped in either text.
    The penalty splits into one term per end of a gap, so a single prefix-maximum query finds the
    best predecessor. Adjacent matches may share `overlap` words, which must be less than the length
    of every match.
    """
    if len(matches) == 1:
        yield [0]
        return
    ends = [
        (q_pos + size - overlap, t_pos + size - overlap)
        for q_pos, t_pos, size in matches
    ]
    coordinates = sorted(
        {match.other for match in matches} | {t_pos for _, t_pos in ends}
    )
    ranks = {coordinate: rank for rank, coordinate in enumerate(coordinates, 1)}
    events = [(q_pos, False, idx) for idx, (q_pos, _) in enumerate(ends)]
    events += [(match.own, True, idx) for idx, match in enumerate(matches)]

    tree = FenwickMaximum(len(ranks))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for _, is_start, idx in sorted(events):
        q_pos, t_pos, length = matches[idx]
        if is_start:
            value, predecessor = tree.best(ranks[t_pos])
            gain = value - _GAP_COST * (q_pos + t_pos)
            scores[idx] = length - overlap + max(gain, 0)
            predecessors[idx] = predecessor if gain > 0 else -1
        else:
            value = scores[idx] + _GAP_COST * (q_pos + t_pos + 2 * length)
            tree.offer(ranks[ends[idx][1]], (value + overlap, idx))

    visited = {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(idx)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match], query: list[int], target: list[int], min_identity: float
) -> Iterator[Alignment]:
    """Align a chain in segments that maintain `min_identity`, extending each at both ends."""
    last_end = -1
    for seg in _bridge_gaps(chain, query, target, min_identity):
        if seg.own_end <= last_end:
            continue
        left = _extend(
            query, target, seg.own_start - 1, seg.other_start - 1, -1, min_identity
        )
        right = _extend(query, target, seg.own_end, seg.other_end, 1, min_identity)
        last_end = seg.own_end + right[0]
        yield Alignment(
            seg.own_start - left[0],
            last_end,
            seg.other_start - left[1],
            seg.other_end + right[1],
            seg.edits + left[2] + right[2],
        )


def edit_distance(query: list[int], target: list[int], limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `limit`.

    Uses Myers' bit-parallel algorithm: each column of the DP table is stored as two bit vectors
    that mark the rows where the distance increases or decreases.
    """
    if abs(len(query) - len(target)) > limit:
        return None
    match_masks: dict[int, int] = {}
    for i, word in enumerate(query):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(query)) - 1
    v_plus, v_minus = full_mask, 0
    for word in target:
        diag_zero = match_masks.get(word, 0) | v_minus
        diag_zero |= ((diag_zero & v_plus) + v_plus) ^ v_plus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = h_plus & diag_zero & full_mask
    distance = len(target) + v_plus.bit_count() - v_minus.bit_count()
    return distance if distance <= limit else None


def _bridge_gaps(
    chain: Sequence[Match], query: list[int], target: list[int], min_identity: float
) -> Iterator[Alignment]:
    """Merge a chain's matches across gaps, splitting wherever a gap needs too many edits."""

    def align_ungapped(q_pos: int, t_pos: int, length: int) -> Alignment:
        q_words = query[q_pos : q_pos + length]
        t_words = target[t_pos : t_pos + length]
        edits = 0 if q_words == t_words else sum(map(ne, q_words, t_words))
        return Alignment(q_pos, q_pos + length, t_pos, t_pos + length, edits)

    seg = align_ungapped(*chain[0])
    for q_pos, t_pos, length in chain[1:]:
        overlap = max(seg.own_end - q_pos, seg.other_end - t_pos, 0)
        match = align_ungapped(q_pos + overlap, t_pos + overlap, length - overlap)
        gap = (
            query[seg.own_end : match.own_start],
            target[seg.other_end : match.other_start],
        )
        edits = edit_distance(*gap, _MAX_EDITS_IN_GAP)
        merged = edits is not None and seg._replace(
            own_end=match.own_end,
            other_end=match.other_end,
            edits=seg.edits + edits + match.edits,
        )
        if merged and merged.identity >= min_identity:
            seg = merged
        else:
            yield seg
            seg = match
    yield seg


def _extend(
    query: list[int],
    target: list[int],
    q_pos: int,
    t_pos: int,
    step: int,
    min_identity: float,
) -> tuple[int, int, int]:
    """Return the query word, target word and edit counts of the best extension along `step`."""
    max_pairs = (
        min(len(query) - q_pos, len(target) - t_pos)
        if step > 0
        else min(q_pos, t_pos) + 1
    )
    n_equal = 0
    while (
        n_equal < max_pairs
        and query[q_pos + step * n_equal] == target[t_pos + step * n_equal]
    ):
        n_equal += 1
    best = (n_equal, n_equal, 0)
    best_gain = n_equal * (1 - min_identity)
    max_gain = max_pairs * (1 - min_identity)
    next_pos = (q_pos + step * n_equal, t_pos + step * n_equal)
    if max_gain - 1 <= best_gain or not _can_improve_alignment(
        query, target, *next_pos, step, min_identity
    ):
        return best
    for edits, front in enumerate(_wavefronts(query, target, q_pos, t_pos, step)):
        diag = max(front, key=lambda diag: (front[diag] + min(diag, 0), -abs(diag)))
        gain = (front[diag] + min(diag, 0)) * (1 - min_identity) - edits
        if gain > best_gain:
            best = (front[diag], front[diag] + diag, edits)
            best_gain = gain
        if (
            max_gain - (edits + 1) <= best_gain
            or edits - best[2] >= _MAX_EDITS_WITHOUT_GAIN
        ):
            break
    return best


def _can_improve_alignment(
    query: list[int],
    target: list[int],
    q_pos: int,
    t_pos: int,
    step: int,
    min_identity: float,
) -> bool:
    """Return whether the lookahead windows share an n-gram long enough to offset an edit."""
    size = max(int(1 / (1 - min_identity)), 1)
    lookahead = step * _MAX_EDITS_WITHOUT_GAIN * (size + 1)
    q_words = query[
        q_pos : q_pos + lookahead if q_pos + lookahead >= 0 else None : step
    ]
    t_words = target[
        t_pos : t_pos + lookahead if t_pos + lookahead >= 0 else None : step
    ]
    if not (
        _has_sufficient_overlap(q_words, t_words, size)
        and _has_sufficient_overlap(t_words, q_words, size)
    ):
        return False

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*[words[shift:] for shift in range(size)], strict=False)

    return not set(iter_ngrams(q_words)).isdisjoint(iter_ngrams(t_words))


def _has_sufficient_overlap(
    words: list[int], other_words: list[int], size: int
) -> bool:
    """Return whether some prefix of `words` has at most one in `size` missing from `other_words`.

    An extension cannot improve the score otherwise.
    """
    vocabulary, n_missing = set(other_words), 0
    for prefix_length, word in enumerate(words, 1):
        if word not in vocabulary:
            n_missing += 1
            if n_missing > _MAX_EDITS_WITHOUT_GAIN:
                return False
        if prefix_length >= size and prefix_length >= size * n_missing:
            return True
    return False


def _wavefronts(
    query: list[int], target: list[int], q_pos: int, t_pos: int, step: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest query offset reached on each diagonal, for 0, 1, 2 ... edits.

    A diagonal is the target offset minus the query offset.
    """
    q_remaining, t_remaining = (
        (len(query) - q_pos, len(target) - t_pos)
        if step > 0
        else (q_pos + 1, t_pos + 1)
    )
    front: dict[int, int] = {}
    for edits in count():
        get_prev, front = front.get, {}
        for diag in range(-min(edits, q_remaining), min(edits, t_remaining) + 1):
            offset = max(
                get_prev(diag - 1, 0),
                get_prev(diag, -1) + 1,
                get_prev(diag + 1, -1) + 1,
            )
            limit = min(q_remaining, t_remaining - diag)
            while (
                offset < limit
                and query[q_pos + step * offset]
                == target[t_pos + step * (offset + diag)]
            ):
                offset += 1
            front[diag] = offset if offset < limit else limit
        yield front
