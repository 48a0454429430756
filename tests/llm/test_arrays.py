"""Tests for hash sorting and ragged array serialization, with plain NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from trailmart.llm.arrays import distinct, from_binaries, argsort_hashes, to_binaries


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("shift", [0, 30, 62])
def test_hash_sort_and_distinct_use_all_bits(size, shift):
    high_bits, low_bits = np.random.default_rng(1).integers(
        4, size=(2, size), dtype=np.uint64
    )
    hashes = high_bits << shift | low_bits
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
    expected = np.unique(hashes, return_inverse=True)
    assert [array.tolist() for array in distinct(hashes)] == [
        array.tolist() for array in expected
    ]


@pytest.mark.parametrize("rows", [slice(None), slice(2, 4), slice(1, 2), slice(0, 0)])
def test_lists_round_trip_through_sliced_binary_column(rows):
    lists = [[1, -2], [], [3], [4, 5, 6]]
    column = to_binaries(
        np.array(sum(lists, []), np.int32), np.array(list(map(len, lists)))
    )
    values, sizes = from_binaries(pa.chunked_array([column[rows]]), np.int32)
    assert values.tolist() == sum(lists[rows], [])
    assert sizes.tolist() == list(map(len, lists[rows]))
