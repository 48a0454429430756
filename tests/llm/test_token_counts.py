"""Tests for separator-based token counting, using files with known document lengths."""

import random

import numpy as np
import pytest

from trailmart.llm.token_counts import count_tokens, list_token_files

SEPARATOR = 0x0107


def write(path, lengths, dtype="<u2", tail=0):
    # A read misaligned by one byte would mistake these token IDs for separators.
    tokens = [token for length in lengths for token in [0x0701] * length + [SEPARATOR]]
    path.write_bytes(np.array(tokens + [0x0701] * tail, dtype).tobytes())
    start_offsets = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    rows = [
        (path.name, i, start_offsets[i], length, True)
        for i, length in enumerate(lengths)
    ]
    return rows + [(path.name, len(lengths), start_offsets[-1], tail, False)] * bool(
        tail
    )


def collect_token_counts(files_df, **options):
    rows = count_tokens(files_df, SEPARATOR, **options).collect()
    return sorted((row.file.rsplit("/", 1)[1], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 3), ("<u4", 16), (">u2", 1 << 22)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    lengths = random.Random(1).choices([0, 1, 2, 3, 15, 16, 70], k=40)
    expected = write(tmp_path / "a 100%.bin", lengths, dtype)
    expected += write(tmp_path / "b.bin", [0, 0, 5], dtype, tail=40)
    expected += write(tmp_path / "c.bin", [], dtype, tail=7)
    files_df = list_token_files(spark, str(tmp_path))
    assert (
        collect_token_counts(files_df, dtype=dtype, block_tokens=block_tokens)
        == expected
    )


def test_counts_tokens_in_very_long_document(spark, tmp_path):
    expected = write(tmp_path / "a.bin", [3, 2_000_000, 4])
    assert (
        collect_token_counts(
            list_token_files(spark, str(tmp_path)), block_tokens=50_000
        )
        == expected
    )


def test_handles_edge_case_files_and_listings(spark, tmp_path):
    expected = write(tmp_path / "cut.bin", [2, 1])
    with (tmp_path / "cut.bin").open("ab") as file:
        file.write(b"\7")
    (tmp_path / "empty.bin").touch()
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 4), ("file:/nowhere", None)], "path STRING, length LONG"
    )
    assert (
        collect_token_counts(
            files_df.union(files_df).union(nulls_df).selectExpr("*", "1 AS block")
        )
        == expected
    )
    assert collect_token_counts(files_df.limit(0)) == []
