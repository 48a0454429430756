"""Running aggregates, row numbering and ranking that avoid sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column
from trailmart.plans.snapshots import snapshot


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value_col: ColumnOrName,
    *,
    order: Sequence[ColumnOrName],
    chunk: Column,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with `agg_func` of `value_col` over the preceding rows in each group.

    Equivalent to a window over `groups` whose frame ends one row before the current row, so the
    first row gets null. However, each task sorts only one chunk of a group. Chunk totals are
    accumulated separately, and each chunk starts with a seed row holding the total of all
    preceding chunks.

    `agg_func` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`, and
    `chunk` must be non-decreasing in `order`. `df` is scanned twice.
    """
    chunked_df = df.withColumns({"_chunk": chunk, "_value": as_column(value_col)})
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_chunk_window = (
        Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(*preceding_frame)
    )
    seed_df = (
        chunked_df.groupBy(*groups, "_chunk")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(cross_chunk_window),
                "_own": F.lit(False),
            }
        )
        .filter(F.col("_value").isNotNull())
    )
    within_chunk_window = (
        Window.partitionBy(*groups, "_chunk")
        .orderBy("_own", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        chunked_df.withColumn("_own", F.lit(True))
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(within_chunk_window))
        .filter("_own")
        .drop("_chunk", "_value", "_own")
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per group as `name`, sorted by `order`, nulls first.

    Rows are range-partitioned, then sorted and numbered within each partition. The numbers are
    then offset by the group's row count in the preceding partitions.
    """
    # Each job resamples the range partition bounds, so materialize the numbered rows first.
    partitioned_df = snapshot(
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_part", F.struct(F.spark_partition_id().alias("_range"), *groups))
        .withColumn(name, F.monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*[f"_part.{group}" for group in groups]).orderBy(
        "_part._range"
    )
    offsets_df = (
        partitioned_df.groupBy("_part")
        .agg(F.count("*").alias("size"), F.max(name).alias("last"))
        .select(
            "_part", (F.sum("size").over(group_window) - F.col("last")).alias("_shift")
        )
    )
    row_number = (F.col(name) + F.col("_shift")).alias(name)
    return partitioned_df.join(offsets_df, "_part", "left").select(
        *df.columns, row_number
    )


def top_n_per_group(
    df: DataFrame, n: int, groups: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `position`.

    Spark also pushes this window group limit below the shuffle, so each task sends at most `n`
    rows even for a large group.
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def sample_by_hash(df: DataFrame, n: int, *key_cols: ColumnOrName) -> DataFrame:
    """Return a deterministic sample of at most `n` rows, selected by a hash of `key_cols`.

    A pre-filter passes only about `2 * n` rows to the final task. `df` is scanned twice.
    """
    normalized_hash = F.pmod(F.xxhash64(*key_cols), F.lit(2**53)) / 2**53
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(n)
