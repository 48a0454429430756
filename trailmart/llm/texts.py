"""NumPy-backed text batches and helpers for computing DataFrame columns from them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmart.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
)

Columns = dict[str, np.ndarray | pa.Array | list]

# Tasks process their input in slices of about this many bytes.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass
class Words:
    """The words in a batch of texts, with each word's byte span, hash and text index."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every `size`-word shingle within a text."""
        hashes = rolling_hashes(self.hashes, size)
        start_idx = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[size - 1 :]
        )
        return start_idx, hashes[start_idx]

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words per text selected by a boolean mask or index array."""
        return np.bincount(self.owners[selection], minlength=len(self.offsets) - 1)


class Texts:
    """A batch of texts as one array of UTF-8 bytes, with a line feed after each text."""

    def __init__(self, texts: pa.Array):
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        joined = pc.binary_join_element_wise(filled, empty, line_feed)
        self.sizes = pc.binary_length(filled).to_numpy()
        self.offsets = sizes_to_offsets(self.sizes + 1)
        unpadded = np.frombuffer(joined.buffers()[2] or b"", np.uint8, self.offsets[-1])
        # Pad so that an 8-byte read at any position stays in bounds.
        self.data = np.pad(unpadded, (0, 8), constant_values=ord("\n"))

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. `positions` must be sorted."""
        return parent_indices(np.diff(np.searchsorted(positions, self.offsets)))

    def among(self, characters: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `characters`."""
        table = bytes(value in characters for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes per text selected by `mask`."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def lower_ascii(self) -> "Texts":
        """Lowercase ASCII letters in place."""
        self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        return self

    def numbers(self, dtype: type) -> np.ndarray:
        """Return a view of overlapping `dtype` integers, one starting at each byte."""
        return np.ndarray(self.offsets[-1], dtype, self.data, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        longs = self.numbers(np.uint64)
        sizes = ends - starts
        hashes = mix64(
            longs[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        multi_chunk_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[multi_chunk_idx] - 1) // 8
        span_idx = np.repeat(multi_chunk_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            longs[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.astype(np.uint64))
        hashes[multi_chunk_idx] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def spans(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, as defined by `words`."""
        if word_mask is None:
            word_mask = ~self.among(b" \t\n\v\f\r")
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes in `word_mask`. By default, split on ASCII whitespace."""
        starts, ends = self.spans(word_mask)
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            starts,
            ends,
            self.hashes(starts, ends),
            parent_indices(np.diff(offsets)),
            offsets,
        )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list column into row slices of about `SLICE_BYTES` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    bounds = [*np.flatnonzero(run_starts(offsets // SLICE_BYTES)), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to an Arrow batch matching the Spark DDL `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size at a few slices, unless a limit is already configured.

    Spark's default suits narrow rows. With documents, it uses most of a small executor's memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_col`."""
    make_batch = make_batch_builder(schema)

    @F.arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        batches = [
            make_batch(compute(values[row_slice])) for row_slice in iter_slices(values)
        ]
        return pa.concat_batches(batches).to_struct_array()

    limit_arrow_batch_size(df)
    struct_col = compute_udf(input_col)
    return df.withColumns(
        {name: struct_col[name] for name in compute_udf.returnType.names}
    )
