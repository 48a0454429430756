"""Count id co-occurrences without exploding each set into pairs."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_cooccurrences(
    sets_df: DataFrame, ids_col: str, tile_size: int = 512
) -> DataFrame:
    """Return each co-occurring id pair (`low`, `high`) with the number of `sets` containing both.

    `ids_col` must contain arrays of distinct, non-null longs. Rows where `low` equals `high` count
    the sets containing that id. Each Arrow batch is encoded as a binary incidence matrix X, and
    X.T @ X gives its counts, so a batch emits each pair only once. The matrix is built `tile_size`
    ids at a time, which bounds memory regardless of the number of ids.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_indices = batch.column(0).value_parent_indices().to_numpy()
        ids, id_indices = np.unique(
            batch.column(0).flatten().to_numpy(), return_inverse=True
        )

        def build_tile(start: int) -> np.ndarray:
            in_tile = (start <= id_indices) & (id_indices < start + tile_size)
            incidence = np.zeros((batch.num_rows, min(tile_size, len(ids) - start)))
            incidence[row_indices[in_tile], id_indices[in_tile] - start] = 1
            return incidence

        for left, right in combinations_with_replacement(
            range(0, len(ids), tile_size), 2
        ):
            counts = np.triu(
                build_tile(left).T @ build_tile(right), left - right
            ).astype(np.int64)
            low_idx, high_idx = np.nonzero(counts)
            columns = [
                ids[left + low_idx],
                ids[right + high_idx],
                counts[low_idx, high_idx],
            ]
            yield pa.record_batch(columns, names=["low", "high", "sets"])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch)

    return (
        sets_df.select(ids_col)
        .mapInArrow(count_batches, "low BIGINT, high BIGINT, sets BIGINT")
        .groupBy("low", "high")
        .agg(F.sum("sets").alias("sets"))
    )
