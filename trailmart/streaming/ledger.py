"""Incremental report updates based on persisted counts of a stream's rows."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmart.plans.combine import union_all
from trailmart.sources.layouts import TableLayout
from trailmart.sources.recovery import StagingArea
from trailmart.sources.tables import ParquetTable, Table
from trailmart.streaming.runtime import cached, keys_of

_BATCHES_PER_COMPACTION = 20

Transform = Callable[[DataFrame], DataFrame]


def build_daily_report_sink(
    stream_df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Transform,
    report: Table,
    checkpoint: str,
    finalize_fn: Transform = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that recomputes the rows of `report` matching each micro-batch's `keys`.

    Each row of `stream_df` belongs to one `day`. `aggregate_fn` receives the stored entries for the
    batch's keys (stream rows with a `count`, possibly repeated across batches) and returns their
    report rows. Other report rows for the same days are copied without recomputation.
    `finalize_fn` receives the union of both and returns the rows to write.
    """
    report.create_if_absent()
    count_store = _RowCountStore(stream_df, f"{checkpoint}/ledger")
    staging = StagingArea(stream_df.sparkSession, f"{checkpoint}/staged")
    join_keys = ["day", *keys]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy(*stream_df.columns).count()) as counts, keys_of(
            counts, join_keys
        ) as keys_df:
            days = [row.day for row in keys_df.select("day").distinct().collect()]
            count_store.enter(counts, days, batch_id)

            def build_updated_partitions() -> DataFrame:
                updated_df = aggregate_fn(
                    count_store.entries.read_days(days).join(
                        keys_df, join_keys, "left_semi"
                    )
                )
                unchanged_df = report.read_days(days).join(
                    keys_df, join_keys, "left_anti"
                )
                return finalize_fn(
                    union_all([unchanged_df, updated_df.hint("rebalance", "day")])
                )

            staged_df = staging.stage(f"batch {batch_id}", build_updated_partitions)
        report.replace_partitions(staged_df, regroup=False)

    return stream_df.writeStream.foreachBatch(process_batch)


class _RowCountStore:
    """Stores the count of each distinct row in a stream, partitioned by day and batch."""

    def __init__(self, stream_df: DataFrame, folder: str):
        columns = [
            f"{name} {dtype}" for name, dtype in stream_df.dtypes if name != "day"
        ]
        schema = ", ".join([*columns, "count BIGINT, day DATE, batch BIGINT"])
        layout = TableLayout(schema, ("day", "batch"))
        self.entries = ParquetTable(stream_df.sparkSession, f"{folder}/entries", layout)
        self._staging = StagingArea(stream_df.sparkSession, f"{folder}/staged")
        self._keys = stream_df.columns

    def enter(self, counts: DataFrame, days: Sequence[date], batch_id: int) -> None:
        """Write the counts for a batch. A retried batch overwrites its own partitions."""
        self.entries.replace_partitions(counts.withColumn("batch", F.lit(batch_id)))
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self._compact(days, batch_id)

    def _compact(self, days: Sequence[date], batch_id: int) -> None:
        """Compact each day's counts into the partition for `batch_id`, the latest batch."""

        def sum_counts() -> DataFrame:
            grouped = self.entries.read_days(days).groupBy(*self._keys)
            return grouped.agg(
                F.sum("count").alias("count"), F.lit(batch_id).alias("batch")
            )

        staged_df = self._staging.stage(f"batch {batch_id}", sum_counts)
        for day in days:
            self.entries.replace_day(day, staged_df)
