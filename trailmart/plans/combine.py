"""Helpers for combining DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.plans.snapshots import release, snapshot, snapshot_size_bytes
from trailmart.session import get_broadcast_threshold

_HASH_BYTES = 8
# About four million hashes.
_MAX_BROADCAST_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_new_rows(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of `arrived` not in `stored`, compared on the columns of `arrived`.

    Unlike `subtract`, this needs only one shuffle, and both sides are deduplicated map-side first.
    """
    existing_df = stored.select(*arrived.columns, F.lit(True).alias("_stored"))
    return (
        existing_df.union(arrived.withColumn("_stored", F.lit(False)))
        .groupBy(*arrived.columns)
        .agg(F.bool_or("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


@contextmanager
def unseen_wide_rows(
    arrived: DataFrame, stored: DataFrame, count: int | None = None
) -> Iterator[DataFrame]:
    """Yield the same result as `find_new_rows`, optimized for wide rows with few duplicates.

    The result is valid only inside the `with` block. Hashes are shuffled instead of full rows. A
    row with a unique hash is new and needs no shuffle; only the rest are compared in full. Column
    types must match between the two inputs.

    `arrived` is scanned several times, and is counted unless `count` is provided. `stored` is
    scanned once if the incoming hashes are small enough to broadcast, and twice otherwise.
    """
    spark = arrived.sparkSession
    count = arrived.count() if count is None else count
    row_hash = F.xxhash64(*arrived.columns)
    hash_col = row_hash.alias("_hash")
    same_hash = row_hash == F.col("_hash")
    with ExitStack() as cleanup:
        if count * _HASH_BYTES <= get_broadcast_threshold(spark):
            matched_df = stored.join(
                F.broadcast(arrived.select(hash_col)), same_hash, "left_semi"
            )
            stored = snapshot(matched_df.select(*arrived.columns))
            cleanup.callback(release, stored)
            stored_hashes_df = stored.select(hash_col).distinct()
        else:
            # Hashes take many times their shuffle size in memory, so prevent Spark from coalescing
            # partitions or choosing a broadcast join based on that size.
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            stored_hashes_df = (
                stored.select(hash_col)
                .repartition(num_partitions, "_hash")
                .hint("merge")
            )
        is_duplicate = F.col("count") > 1
        if _may_have_rows(stored):
            is_duplicate |= F.col("_hash").isin(stored_hashes_df)
        duplicate_hashes_df = snapshot(
            arrived.groupBy(hash_col).count().filter(is_duplicate).drop("count")
        )
        cleanup.callback(release, duplicate_hashes_df)
        if snapshot_size_bytes(duplicate_hashes_df) <= _MAX_BROADCAST_BYTES:
            duplicate_hashes_df = F.broadcast(duplicate_hashes_df)
        candidate_dfs = [
            df.join(duplicate_hashes_df, same_hash, "left_semi")
            for df in (arrived, stored)
        ]
        yield arrived.join(duplicate_hashes_df, same_hash, "left_anti").union(
            find_new_rows(*candidate_dfs)
        )


def _may_have_rows(df: DataFrame) -> bool:
    """Return False if the optimized plan proves that `df` is empty. Does not trigger a job."""
    return not df._jdf.queryExecution().optimizedPlan().maxRows().contains(0)


def remap_values(df: DataFrame, col_name: str, mapping_df: DataFrame) -> DataFrame:
    """Map `col_name` through a lookup table of (old, new) values. Unmatched values become null."""
    return (
        df.join(
            mapping_df.toDF("_old", "_new"), F.col(col_name) == F.col("_old"), "left"
        )
        .withColumn(col_name, F.col("_new"))
        .drop("_old", "_new")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped.

    The aggregates are materialized first because Spark cannot apply skew join optimization to a
    join with an inline aggregate.
    """
    return df.join(snapshot(df.groupBy(*keys).agg(*agg_exprs)), list(keys))


def share_of_total(df: DataFrame, col_name: str) -> Column:
    """Return `col_name` divided by its sum over `df`, avoiding a single-partition window."""
    return F.col(col_name) / df.select(F.sum(col_name)).scalar()


def run_together(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    If any action fails, the others still finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
