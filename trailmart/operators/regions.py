"""Look up the area of an IP address in a file of overlapping IP ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.addresses import address_number
from trailmart.functions.columns import once
from trailmart.functions.text import extract_field
from trailmart.plans.ordered import with_preceding_aggregate

# Blocks are joined on buckets of 2^14 addresses, so bucketing adds at most 2^18 rows.
_BUCKET_BITS = 14
# Window operations partition the address space into 2^12 chunks of 2^20 addresses.
_CHUNK_BITS = 20


def parse_ip_ranges(range_lines_df: DataFrame) -> DataFrame:
    """Return `line_no`, `start_ip`, `end_ip` and `area` for lines with two IPs and an area."""
    ip_range = F.struct(
        address_number("first").alias("start_ip"),
        address_number("last").alias("end_ip"),
        "area",
    )
    return (
        range_lines_df.select(
            "line_no",
            extract_field("line", 1).alias("first"),
            extract_field("line", 2).alias("last"),
            extract_field("line", 3).alias("area"),
        )
        .select("line_no", once(ip_range).alias("range"))
        .select("line_no", "range.*")
        .dropna()
    )


def build_ip_blocks(range_lines_df: DataFrame) -> DataFrame:
    """Resolve IP ranges into disjoint blocks (`start_ip`, `end_ip`, `area`) with inclusive bounds.

    Overlapping ranges take precedence by lowest start, then lowest line number. In that order,
    each range is trimmed to the part after the maximum preceding end. Each chunk of the address
    space is processed independently with all ranges that overlap it, so blocks are also split at
    chunk boundaries.
    """
    preceding_window = (
        Window.partitionBy("chunk")
        .orderBy("start_ip", "line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_start = F.shiftleft("chunk", _CHUNK_BITS)
    block_start = F.greatest(
        "start_ip", chunk_start, F.max("end_ip").over(preceding_window) + 1
    )
    block_end = F.least("end_ip", chunk_start + (2**_CHUNK_BITS - 1))
    blocks_df = (
        parse_ip_ranges(range_lines_df)
        .filter(F.col("start_ip") <= F.col("end_ip"))
        .withColumn("chunk", _explode_buckets(_CHUNK_BITS))
        .select(block_start.alias("start_ip"), block_end.alias("end_ip"), "area")
    )
    return blocks_df.filter(F.col("start_ip") <= F.col("end_ip"))


def merge_adjacent_blocks(blocks_df: DataFrame) -> DataFrame:
    """Merge disjoint blocks with the same area into maximal contiguous ranges."""
    # Gaps and islands: `start_ip` minus the area's preceding address count is constant per island.
    cumulative_df = with_preceding_aggregate(
        blocks_df,
        "addresses_before",
        F.sum,
        F.col("end_ip") - F.col("start_ip") + 1,
        order=["start_ip"],
        chunk=F.shiftright("start_ip", _CHUNK_BITS),
        groups=["area"],
    )
    island_key = F.col("start_ip") - F.coalesce("addresses_before", F.lit(0))
    return (
        cumulative_df.groupBy("area", island_key)
        .agg(F.min("start_ip").alias("start_ip"), F.max("end_ip").alias("end_ip"))
        .select("start_ip", "end_ip", "area")
    )


def with_ip_block(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add `start_ip`, `end_ip` and `area` from the block containing `ip`, or null if unmatched.

    Bucketing turns the range join into an equi-join. Blocks are disjoint, so no row is duplicated.
    """
    same_bucket = F.shiftright("_address", _BUCKET_BITS) == F.col("_bucket")
    in_range = F.col("_address").between(F.col("start_ip"), F.col("end_ip"))
    return (
        df.withColumn("_address", address_number("ip"))
        .join(
            blocks_df.withColumn("_bucket", _explode_buckets(_BUCKET_BITS)),
            same_bucket & in_range,
            "left",
        )
        .drop("_address", "_bucket")
    )


def with_district(
    df: DataFrame, blocks_df: DataFrame, output_col: str = "district"
) -> DataFrame:
    """Set `output_col` to the area of `ip`, falling back to `ip` itself if no block matches."""
    return (
        with_ip_block(df, blocks_df)
        .withColumn(output_col, F.coalesce("area", "ip"))
        .drop("start_ip", "end_ip", "area")
    )


def _explode_buckets(bits: int) -> Column:
    """Explode an IP range into the ids of the buckets it overlaps, each of 2^bits addresses."""
    return F.explode(
        F.sequence(F.shiftright("start_ip", bits), F.shiftright("end_ip", bits))
    )
