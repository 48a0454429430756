"""Utilities for reading, writing and running file-based streams."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from trailmart.plans.snapshots import release, snapshot
from trailmart.sources.layouts import TableLayout
from trailmart.sources.tables import ParquetTable

_POLL_INTERVAL_SECONDS = 1
# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class ReplaySource(NamedTuple):
    """A source directory to replay and the number of files per micro-batch."""

    source: str
    files_per_batch: int


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader limited to `files_per_batch` files per micro-batch, if set."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, path: str, layout: TableLayout, files_per_batch: int | None
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    return (
        build_stream_reader(spark, files_per_batch).schema(layout.schema).parquet(path)
    )


def build_file_sink(
    rows: DataFrame, path: str, layout: TableLayout
) -> DataStreamWriter:
    """Build an exactly-once Parquet append sink. It must be the table's only writer."""
    table = ParquetTable(rows.sparkSession, path, layout)
    if table.exists() and not table.is_streamed() and not table.read().isEmpty():
        raise ValueError(
            f"{path} already holds rows, which a stream would hide from readers"
        )
    rows = rows.select(*layout.columns)
    if layout.partition_by:
        # Rebalance so a date with a few late rows gets one file and a skewed date spans tasks.
        rows = rows.hint("rebalance", *layout.partition_by)
    writer = rows.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(list(layout.partition_by))


def run_streams(
    writers: Mapping[str, DataStreamWriter],
    checkpoint: str,
    trigger_seconds: int | None,
) -> None:
    """Run named streaming queries concurrently until they finish. If one fails, stop the rest."""
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else None
    )
    with ExitStack() as cleanup:
        active_queries = []
        for name, writer in writers.items():
            writer = writer.trigger(**(trigger or {"availableNow": True}))
            active_queries.append(
                writer.start(checkpointLocation=f"{checkpoint}/{name}")
            )
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost cache blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def keys_of(batch: DataFrame, names: Sequence[str]) -> Iterator[DataFrame]:
    """Materialize a batch's distinct keys for the duration of a `with` block.

    With their size known, Spark can broadcast a small key set and avoid shuffling the stored
    state.
    """
    keys = snapshot(batch.select(*names).distinct())
    try:
        yield keys
    finally:
        release(keys)


def prepare_replay(rows: DataFrame, path: str, num_batches: int = 3) -> ReplaySource:
    """Write a table to a new directory for a streaming backfill in about `num_batches` batches."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(math.ceil(rows.count() / (num_batches * parallelism)), 1)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    files = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    return ReplaySource(path, math.ceil(len(files) / num_batches))
