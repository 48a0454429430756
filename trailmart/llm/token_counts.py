"""Count tokens per document in flat, unindexed token files.

Each file is a single array of token ids with a separator after each document. Files are read in
parallel as blocks, and each block is scanned independently for separators. A prefix scan then gives
each block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm.arrays import to_lists
from trailmart.llm.texts import make_batch_builder
from trailmart.plans.ordered import with_preceding_aggregate
from trailmart.plans.snapshots import snapshot

_SCAN_SCHEMA = (
    "file STRING, block BIGINT, file_tokens BIGINT, n_ends INT, ends ARRAY<BIGINT>"
)
_BLOCKS_PER_TASK = 16
_BLOCKS_PER_CHUNK = 4096


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `length` of each file at a path, which may be a directory or glob."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, *, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in `files`, as listed by `list_token_files`.

    Token ids have the NumPy type `dtype`. Each row has the `file`, the zero-based `document` index
    within it, the `first_token` offset, `n_tokens` excluding the separator, and whether the
    document is `terminated` by a separator.

    Adjacent separators produce an empty document, tokens after the last separator form an
    unterminated document, and trailing bytes shorter than a token are ignored. Empty files have no
    documents. Duplicate file entries are read once, and rows with a null path or length are skipped.
    """
    token_dtype = np.dtype(dtype)
    file_sizes = (
        files.select(
            "path", F.expr(f"length DIV {token_dtype.itemsize} AS file_tokens")
        )
        .filter("path IS NOT NULL AND file_tokens > 0")
        .distinct()
    )
    block_ids = F.expr(f"sequence(0, (file_tokens - 1) DIV {block_tokens})")
    blocks = file_sizes.withColumn("block", F.explode(block_ids))
    n_partitions = (
        blocks.count() // _BLOCKS_PER_TASK
        + files.sparkSession.sparkContext.defaultParallelism
    )
    make_batch = make_batch_builder(_SCAN_SCHEMA)

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_tokens, block in zip(
                *batch.to_pydict().values(), strict=True
            ):
                offset = block * block_tokens
                tokens = _read_tokens(
                    path, token_dtype, offset, min(block_tokens, file_tokens - offset)
                )
                ends = offset + np.flatnonzero(tokens == separator)
                if offset + len(tokens) == file_tokens and tokens[-1] != separator:
                    ends = np.append(ends, file_tokens)
                block_columns = {
                    "file": [path],
                    "block": [block],
                    "file_tokens": [file_tokens],
                }
                end_columns = {
                    "n_ends": [len(ends)],
                    "ends": to_lists(ends, [len(ends)]),
                }
                yield make_batch(block_columns | end_columns)

    scanned = blocks.repartition(n_partitions, "path", "block").mapInArrow(
        find_document_ends, _SCAN_SCHEMA
    )
    scanned = scanned.filter("n_ends > 0").withColumn("last_end", F.array_max("ends"))
    return _assemble_documents(snapshot(scanned))


def _read_tokens(path: str, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
    """Read a token range with PyArrow, since Spark's reader cannot split binary files."""
    filesystem, fs_path = FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    with filesystem.open_input_file(fs_path) as file:
        data = file.read_at(count * dtype.itemsize, offset * dtype.itemsize)
    return np.frombuffer(data, dtype, count)


def _assemble_documents(scanned: DataFrame) -> DataFrame:
    """Build document rows from each block's end offsets. A document may span multiple blocks."""
    chunk = F.expr(f"block DIV {_BLOCKS_PER_CHUNK}")
    scan_kwargs = {"order": ["block"], "chunk": chunk, "groups": ["file"]}
    block_stats = scanned.select("file", "block", "n_ends", "last_end")
    block_stats = with_preceding_aggregate(
        block_stats, "documents_before", F.sum, "n_ends", **scan_kwargs
    )
    block_stats = with_preceding_aggregate(
        block_stats, "end_before", F.max, "last_end", **scan_kwargs
    )
    previous_end = "coalesce(get(ends, number - 1), end_before, -1)"
    return (
        scanned.select("file", "block", "file_tokens", "ends")
        .join(block_stats, ["file", "block"])
        .select("*", F.posexplode("ends").alias("number", "own_end"))
        .selectExpr(
            "file",
            "coalesce(documents_before, 0) + number AS document",
            f"{previous_end} + 1 AS first_token",
            f"own_end - {previous_end} - 1 AS n_tokens",
            "own_end < file_tokens AS terminated",
        )
    )
