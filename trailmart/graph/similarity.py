"""Find pairs of pages with similar audiences (sets of visitors).

This is an exact set-similarity join with prefix, length and position filters (Bayardo et al.
2007; Xiao et al. 2008). Each audience is sorted by ascending visitor activity. Similar audiences
must have overlapping prefixes, so candidates are generated by joining on prefixes only.
A gateway or crawler that has visited every page sorts last and generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.requests import is_present
from trailmart.operators.requests import page_requests
from trailmart.plans.ordered import with_row_number
from trailmart.plans.snapshots import self_contained, snapshot

# To limit join skew, a visitor in the prefixes of many pages is split into shards of this size.
_PAGES_PER_SHARD = 2000
# Tolerance on the filter bounds, so that floating-point error cannot drop a valid pair.
_EPSILON = 1e-6


def similar_pages_by_audience(
    requests: DataFrame, min_similarity: float = 0.3, min_audience: int = 3
) -> DataFrame:
    """Return all page pairs whose audiences have a Jaccard `similarity` >= `min_similarity`.

    Pages with fewer than `min_audience` visitors are excluded.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    members = _rank_audience_members(requests, min_audience)
    candidates = _candidate_pairs(members, min_similarity, min_audience)

    # The overlap is known up to the last prefix match, so only the remaining suffix is checked.
    small_members = members.selectExpr("page AS small", "sessionid", "place")
    large_members = members.selectExpr("page AS large", "sessionid", "true AS in_large")
    overlap = F.col("seen") + F.col("further")
    return (
        candidates.join(small_members, "small")
        .filter(F.col("place") >= F.col("last_seen"))
        .join(large_members, ["large", "sessionid"], "left_semi")
        .groupBy("small", "large", "sizes", "seen")
        .agg((F.count("*") - 1).alias("further"))
        .select(
            F.least("small", "large").alias("page_a"),
            F.greatest("small", "large").alias("page_b"),
            (overlap / (F.col("sizes") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


@self_contained
def _rank_audience_members(requests: DataFrame, min_audience: int) -> DataFrame:
    """Return each page's visitors with the audience `size`, their `activity` and rank (`place`)."""
    tracked_requests = requests.filter(is_present("sessionid"))
    page_visitors = snapshot(
        page_requests(tracked_requests).select("page", "sessionid").distinct()
    )
    # Materialize the counts so Spark can split skewed join keys (home page, gateways) across tasks.
    sizes = page_visitors.groupBy("page").agg(F.count("*").alias("size"))
    sizes = snapshot(sizes.filter(F.col("size") >= min_audience))
    activity = snapshot(
        page_visitors.groupBy("sessionid").agg(F.count("*").alias("activity"))
    )
    members = page_visitors.join(sizes, "page").join(activity, "sessionid")
    return with_row_number(members, "place", ["activity", "sessionid"], ["page"])


def _candidate_pairs(
    members: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Return the (`small`, `large`) audience pairs that could meet the similarity threshold."""

    def min_overlap(size_sum: Column) -> Column:
        return F.greatest(
            F.ceil(size_sum * (threshold / (1 + threshold)) - _EPSILON), F.lit(1)
        )

    def select_prefix(min_partner_size: Column) -> DataFrame:
        # A longer prefix than required adds a few join matches but prunes far more pairs below.
        required = min_overlap(F.col("size") + min_partner_size)
        return members.filter(
            F.col("size") - F.col("place") >= required - 1 - F.floor(required / 4)
        )

    num_shards = F.ceil(F.col("activity") / _PAGES_PER_SHARD)
    small_prefix = select_prefix(F.col("size")).select(
        "sessionid",
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        F.struct("size", "page").alias("small"),
        F.col("place").alias("small_place"),
    )
    large_prefix = select_prefix(
        F.greatest(F.col("size") * threshold, F.lit(min_audience))
    ).select(
        "sessionid",
        F.pmod(F.xxhash64("page"), num_shards).alias("shard"),
        F.struct("size", "page").alias("large"),
        F.col("place").alias("large_place"),
    )
    size_sum = F.col("small.size") + F.col("large.size")
    max_suffix_overlap = F.least(
        F.col("small.size") - F.col("last_seen"), F.col("large.size") - F.col("last")
    )
    return (
        small_prefix.join(large_prefix, ["sessionid", "shard"])
        .filter(
            (F.col("small") < F.col("large"))
            & (F.col("small.size") >= min_overlap(size_sum))
        )
        .groupBy("small", "large")
        .agg(
            F.count("*").alias("seen"),
            F.max("small_place").alias("last_seen"),
            F.max("large_place").alias("last"),
        )
        .filter(F.col("seen") + max_suffix_overlap >= min_overlap(size_sum))
        .select(
            F.col("small.page").alias("small"),
            F.col("large.page").alias("large"),
            size_sum.alias("sizes"),
            "seen",
            "last_seen",
        )
    )
