"""Exact substring deduplication by suffix sorting over a prefix-free parse.

A *trigger* is a fixed-width string whose minimum rolling hash is at either end. This depends only
on the string itself, and every window of about twice that width contains a trigger. A *phrase* runs
from one trigger to the end of the next, so no phrase suffix longer than a trigger is a proper
prefix of another. Corpus suffixes therefore sort first by the remainder of their phrase, as ranked
in the suffix array of the dictionary, and then by the parse suffix that follows
(Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Identical windows have the same first trigger, so the sort is sharded by trigger, compares at most
one window of bytes, and skips triggers that occur in only one document. A phrase repeated with the
same continuation is sorted once, regardless of how often it occurs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import (
    span_mask,
    merge_spans,
    mix64,
    reduce_over_runs,
    run_starts,
    sliding_extreme,
    to_lists,
)
from trailmart.llm.blocks import BLOCK_BYTES, Block, Blocks
from trailmart.llm.texts import (
    Columns,
    Texts,
    make_batch_builder,
    limit_arrow_batch_size,
    iter_slices,
)
from trailmart.plans.combine import with_group_totals
from trailmart.plans.snapshots import release, snapshot

_HASHED_BYTES = 4
_SEGMENTS_SCHEMA = (
    "doc_id BIGINT, start INT, bytes BINARY, n_phrases INT, common_triggers ARRAY<INT>"
)
_PACKETS_SCHEMA = "shard BIGINT, phrases BINARY, settled BINARY"
# A span is marked for removal unless `undecided` holds its bytes for further comparison.
_SPANS_SCHEMA = "doc_id BIGINT, start INT, end INT, undecided BINARY"
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_phrases: int = 200_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns one row per `doc_id` with its UTF-8 size (`n_bytes`), the maximal `removed` spans, and
    the `kept` bytes, which may start or end mid-character. Duplicates are detected on the original
    input, and repeats within a single document are retained. Hashes are only used to partition the
    work; matches are confirmed by comparing bytes.

    `shard_phrases` and `block_bytes` only affect task size. To avoid skew, the phrases of a trigger
    that would fill much of a shard are spread across all shards, and the distinct ones are then
    compared window by window.
    """
    if window < 2 * _HASHED_BYTES:
        raise ValueError(f"window must be at least {2 * _HASHED_BYTES} bytes")
    layout = _PhraseLayout(window)
    blocks = Blocks(docs, block_bytes)
    segments = snapshot(
        blocks.map_with_frequencies(
            lambda block: _PrefixFreeParse(Texts(block.texts), layout),
            partial(_find_shared_segments, common=shard_phrases // 8),
            _SEGMENTS_SCHEMA,
            once_per_document=False,
        )
    )
    n_phrases = segments.agg(F.sum("n_phrases")).first()[0] or 0
    n_shards = (
        n_phrases // shard_phrases + docs.sparkSession.sparkContext.defaultParallelism
    )
    make_packets = make_batch_builder(_PACKETS_SCHEMA)
    make_spans = make_batch_builder(_SPANS_SCHEMA)

    def partition_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["bytes"]):
                for phrases in _iter_phrase_batches(
                    batch[row_slice], layout, shard_phrases
                ):
                    yield make_packets(_build_packets(phrases, layout, n_shards))

    def find_duplicate_spans(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(make_spans, _find_duplicates_in_shard(packets, layout))

    limit_arrow_batch_size(docs)
    packets = segments.mapInArrow(partition_phrases, _PACKETS_SCHEMA)
    spans = snapshot(
        packets.groupBy("shard").applyInArrow(find_duplicate_spans, _SPANS_SCHEMA)
    )
    release(segments)
    return blocks.map_with(_resolve_spans(spans, window), _remove_spans, _RESULT_SCHEMA)


def _resolve_spans(spans: DataFrame, window: int) -> DataFrame:
    """Return the spans to remove, replacing each undecided span with its duplicate windows."""
    windows = (
        spans.filter("undecided IS NOT NULL")
        .withColumn(
            "skipped", F.explode(F.expr(f"sequence(0, end - start - {window})"))
        )
        .select(
            "doc_id",
            (F.col("start") + F.col("skipped")).alias("start"),
            F.substring("undecided", F.col("skipped") + 1, window).alias("bytes"),
        )
    )
    return (
        with_group_totals(windows, ["bytes"], F.min("doc_id").alias("earliest"))
        .filter("doc_id > earliest")
        .selectExpr("doc_id", "start", f"start + {window} AS end")
        .union(spans.filter("undecided IS NULL").drop("undecided"))
    )


class _PhraseLayout:
    """Sizes derived from the window size, and the record dtype for one phrase occurrence.

    A record's `context` holds the phrase without its first byte, right-aligned so that its closing
    trigger starts at `reach`, followed by the subsequent bytes. `start` is that trigger's offset in
    the document. The record represents the windows starting `nearest` to `farthest` bytes before
    that offset. Bytes outside these windows are zeroed.
    """

    def __init__(self, window: int):
        self.window = window
        self.trigger = (window + _HASHED_BYTES + 1) // 2
        self.reach = window - self.trigger
        self.width = -(-(self.reach + window) // 8) * 8
        fields = [("context", "u1", self.width), ("doc_id", "i8"), ("start", "i4")]
        fields += [("nearest", "i2"), ("farthest", "i2"), ("common", "?")]
        self.record = np.dtype(fields, align=True)

    def blank_outside(self, phrases: np.ndarray) -> np.ndarray:
        """Zero the bytes outside each record's windows, in place."""
        offsets = np.arange(self.width) - self.reach
        lookback = np.arange(self.reach + 1)[:, None]
        phrases["context"] *= (offsets >= -lookback).take(phrases["farthest"], axis=0)
        phrases["context"] *= (offsets < self.window - lookback).take(
            phrases["nearest"], axis=0
        )
        return phrases

    def spans(self, phrases: np.ndarray) -> np.ndarray:
        """Return the byte span covered by each record's windows."""
        spans = np.empty(len(phrases), _SPAN_DTYPE)
        spans["doc_id"] = phrases["doc_id"]
        spans["start"] = phrases["start"] - phrases["farthest"]
        spans["end"] = phrases["start"] - phrases["nearest"] + self.window
        return spans

    def covered_bytes(self, phrases: np.ndarray) -> list[bytes]:
        """Return the bytes in each record's span."""
        starts = self.reach - phrases["farthest"]
        slices = map(slice, starts, self.reach - phrases["nearest"] + self.window)
        return [
            row[span].tobytes()
            for row, span in zip(phrases["context"], slices, strict=True)
        ]


class _PrefixFreeParse:
    """Trigger positions in a batch of texts.

    For each trigger, `first` and `last` bound the starts of the windows in which it comes first.
    """

    def __init__(self, texts: Texts, layout: _PhraseLayout):
        hashes = texts.numbers(np.uint32) * np.uint32(0x9E3779B1)
        tail_offset = layout.trigger - _HASHED_BYTES
        minima = sliding_extreme(np.minimum, hashes, tail_offset + 1)
        triggers = np.flatnonzero(
            np.minimum(hashes[: len(minima)], hashes[tail_offset:]) == minima
        )
        text_idx = texts.owners(triggers)
        first = np.maximum(
            triggers - np.diff(triggers, prepend=-1) + 1, texts.offsets[text_idx]
        )
        last = np.minimum(triggers, texts.offsets[text_idx + 1] - 1 - layout.window)
        has_window = first <= last
        self.texts, self.shape = texts, layout
        self.triggers = triggers[has_window]
        self.owners = text_idx[has_window]
        self.first = first[has_window]
        self.last = last[has_window]

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each trigger."""
        return self.texts.hashes(self.triggers, self.triggers + self.shape.trigger)


def _find_shared_segments(
    block: Block, parse: _PrefixFreeParse, frequencies: np.ndarray, common: int
) -> Columns:
    """Return the text segments whose triggers also occur in other documents."""
    is_shared, texts = frequencies > 1, parse.texts
    starts, ends = merge_spans(
        parse.first[is_shared], parse.last[is_shared] + parse.shape.window
    )
    text_idx = texts.owners(starts)
    common_triggers = parse.triggers[is_shared & (frequencies > common)]
    n_common = np.diff(np.searchsorted(common_triggers, ends), prepend=0)
    return {
        "doc_id": block.ids[text_idx],
        "start": starts - texts.offsets[text_idx],
        "bytes": [
            texts.data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ],
        "n_phrases": np.diff(
            np.searchsorted(parse.triggers[is_shared], ends), prepend=0
        ),
        "common_triggers": to_lists(
            common_triggers - np.repeat(starts, n_common), n_common
        ),
    }


def _iter_phrase_batches(
    segments: pa.RecordBatch, layout: _PhraseLayout, batch_size: int
) -> Iterator[np.ndarray]:
    texts = Texts(segments["bytes"])
    parse = _PrefixFreeParse(texts, layout)
    contexts = sliding_window_view(
        np.pad(texts.data, (layout.reach, layout.width)), layout.width
    )
    shifts = segments["start"].to_numpy() - texts.offsets[:-1]
    common_triggers = segments["common_triggers"]
    is_common = np.zeros(len(texts.data), bool)
    is_common[
        np.repeat(texts.offsets[:-1], common_triggers.value_lengths())
        + common_triggers.flatten().to_numpy()
    ] = 1
    for offset in range(0, len(parse.triggers), batch_size):
        batch_slice = slice(offset, offset + batch_size)
        triggers = parse.triggers[batch_slice]
        text_idx = parse.owners[batch_slice]
        phrases = np.zeros(len(triggers), layout.record)
        phrases["context"], phrases["common"] = contexts[triggers], is_common[triggers]
        phrases["doc_id"] = segments["doc_id"].to_numpy()[text_idx]
        phrases["start"] = triggers + shifts[text_idx]
        phrases["nearest"] = triggers - parse.last[batch_slice]
        phrases["farthest"] = triggers - parse.first[batch_slice]
        yield layout.blank_outside(phrases)


def _build_packets(
    phrases: np.ndarray, layout: _PhraseLayout, n_shards: int
) -> Columns:
    """Pack records by shard. Duplicates within the batch are resolved here and forwarded as spans."""
    phrases, duplicates = _split_first_occurrences(phrases)
    triggers = phrases["context"][:, layout.reach : layout.window]
    shard_keys = np.where(
        phrases["common"], _hash_rows(phrases["context"]), _hash_rows(triggers)
    )
    packed_phrases = _pack_records(phrases, shard_keys % n_shards)
    spans = layout.spans(duplicates)
    packed_spans = _pack_records(spans, mix64(spans["doc_id"]) % n_shards)
    nonempty_shards = sorted({*packed_phrases, *packed_spans})
    return {
        "shard": nonempty_shards,
        "phrases": [packed_phrases.get(shard) for shard in nonempty_shards],
        "settled": [packed_spans.get(shard) for shard in nonempty_shards],
    }


def _pack_records(records: np.ndarray, shard_ids: np.ndarray) -> dict[int, bytes]:
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress
    groups = np.split(records.take(order), starts)[1:]
    return {
        shard: compress(group)
        for shard, group in zip(unique_ids.tolist(), groups, strict=True)
    }


def _unpack_records(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, packed.drop_null().to_pylist())), dtype
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64).T:
        hashes = mix64(hashes + column)
    return hashes


def _split_first_occurrences(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split records into occurrences in their earliest document and duplicates in later ones."""
    phrases = phrases.take(np.argsort(_hash_rows(phrases["context"])))
    group_starts = run_starts(
        phrases["context"].view(np.uint64), phrases["nearest"], phrases["farthest"]
    )
    is_duplicate = phrases["doc_id"] > reduce_over_runs(
        np.minimum, phrases["doc_id"], group_starts
    )
    return phrases.compress(~is_duplicate), phrases.compress(is_duplicate)


def _find_duplicates_in_shard(
    packets: Iterator[pa.RecordBatch], layout: _PhraseLayout
) -> Iterator[Columns]:
    """Yield a shard's spans, keeping only first occurrences in memory while streaming packets."""
    phrases = np.empty(0, layout.record)
    for batch in packets:
        incoming = _unpack_records(batch["phrases"], layout.record)
        phrases, duplicates = _split_first_occurrences(
            np.concatenate([phrases, incoming], dtype=layout.record)
        )
        yield _span_columns(_unpack_records(batch["settled"], _SPAN_DTYPE))
        yield _span_columns(layout.spans(duplicates))
    common = phrases.compress(phrases["common"])
    uncommon = phrases.compress(~phrases["common"])
    yield _span_columns(layout.spans(_find_duplicate_windows(uncommon, layout)))
    yield _span_columns(layout.spans(common)) | {
        "undecided": layout.covered_bytes(common)
    }


def _span_columns(spans: np.ndarray) -> Columns:
    return {name: spans[name] for name in _SPAN_DTYPE.names} | {
        "undecided": pa.nulls(len(spans))
    }


def _find_duplicate_windows(phrases: np.ndarray, layout: _PhraseLayout) -> np.ndarray:
    """Narrow each record to the windows found in an earlier document, dropping records with none."""
    order, lcp = _build_parse_suffix_array(phrases, layout)
    shares_trigger = lcp >= layout.trigger
    shares_trigger |= np.roll(shares_trigger, -1)
    phrases, lcp = phrases.take(order[shares_trigger]), lcp[shares_trigger]
    dictionary, phrase_ids = np.unique(
        _as_strings(phrases["context"][:, : layout.window]), return_inverse=True
    )
    doc_ids, nearest, farthest = (
        phrases[name].copy() for name in ("doc_id", "nearest", "farthest")
    )
    phrases["nearest"], phrases["farthest"] = layout.reach, -1
    for lookback, ranks in enumerate(_dictionary_suffix_ranks(dictionary, layout)):
        # Records are already in parse suffix order, which breaks ties in dictionary rank.
        in_range = np.flatnonzero((nearest <= lookback) & (lookback <= farthest))
        suffixes = in_range[
            np.argsort(ranks[phrase_ids[in_range]] * len(phrases) + in_range)
        ]
        continuation_ids = np.cumsum(lcp < layout.window - lookback)
        group_starts = run_starts(
            ranks[phrase_ids[suffixes]], continuation_ids[suffixes]
        )
        duplicates = suffixes[
            doc_ids[suffixes]
            > reduce_over_runs(np.minimum, doc_ids[suffixes], group_starts)
        ]
        phrases["nearest"][duplicates] = np.minimum(
            phrases["nearest"][duplicates], lookback
        )
        phrases["farthest"][duplicates] = lookback
    return phrases.compress(phrases["farthest"] >= 0)


def _build_parse_suffix_array(
    phrases: np.ndarray, layout: _PhraseLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array over the trigger positions."""
    suffixes = phrases["context"][:, layout.reach : layout.reach + layout.window]
    order = np.argsort(_as_strings(suffixes))
    sorted_suffixes = suffixes[order]
    lcp = np.zeros(len(order), np.int64)
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), layout.window)
    return order, lcp


def _dictionary_suffix_ranks(
    dictionary: np.ndarray, layout: _PhraseLayout
) -> Iterator[np.ndarray]:
    """Yield the phrase suffix ranks for each suffix length, from the trigger length upwards."""
    rows = dictionary.view(np.uint8).reshape(-1, layout.window)
    _, ranks = np.unique(_as_strings(rows[:, layout.reach :]), return_inverse=True)
    yield ranks
    for column in rows[:, : layout.reach].T[::-1]:
        _, ranks = np.unique(
            column.astype(np.int64) * len(rows) + ranks, return_inverse=True
        )
        yield ranks


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _remove_spans(block: Block, spans: pa.Table) -> Columns:
    texts = Texts(block.texts)
    doc_offsets = texts.offsets[np.searchsorted(block.ids, spans["doc_id"].to_numpy())]
    starts, ends = merge_spans(
        spans["start"].to_numpy() + doc_offsets, spans["end"].to_numpy() + doc_offsets
    )
    text_idx = texts.owners(starts)
    keep_mask = ~span_mask(starts, ends, len(texts.data))
    removed = pa.StructArray.from_arrays(
        [starts - texts.offsets[text_idx], ends - texts.offsets[text_idx]],
        ["start", "end"],
    )
    doc_slices = map(slice, texts.offsets[:-1], texts.offsets[1:] - 1)
    return {
        "doc_id": block.ids,
        "n_bytes": texts.sizes,
        "removed": to_lists(removed, np.bincount(text_idx, minlength=len(texts))),
        "kept": [
            texts.data[doc_slice][keep_mask[doc_slice]].tobytes()
            for doc_slice in doc_slices
        ],
    }
