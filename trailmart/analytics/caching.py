"""Simulation of an HTTP cache in front of the site, for choosing its TTL."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where
from trailmart.functions.text import extract_field, first_match, integer_value
from trailmart.functions.times import DAY, HOUR, MINUTE, day_of
from trailmart.operators.requests import with_path

_MICROSECONDS = 1_000_000


def cache_savings(
    requests: DataFrame, ttls: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Compute total and cached requests and bytes per `ttl_seconds` and `day`.

    Only GET requests with status 200 count. A cache miss occurs on a path's first request and
    whenever the TTL has expired since its last miss. Among simultaneous requests, the one with
    the largest response counts as the miss.

    Each miss depends on the previous one, so each path is scanned in time order. Requests are
    pre-aggregated before the shuffle, which limits even a hot path to one row per log timestamp,
    and the scan holds only one Arrow batch in memory at a time.
    """
    miss_cols = [f"fetches_{ttl}" for ttl in ttls]
    previous_time = F.lag("time").over(Window.partitionBy("path").orderBy("time"))
    elapsed_micros = (F.col("time") - previous_time).cast(
        "decimal(18, 6)"
    ) * _MICROSECONDS
    gap_micros = F.coalesce(
        elapsed_micros.cast("long"), F.lit(max(ttls) * _MICROSECONDS)
    )
    request_groups = _aggregate_cacheable_requests(requests).select(
        day_of("time").alias("day"),
        "requests",
        "bytes",
        "largest",
        gap_micros.alias("pause"),
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_misses(
        gaps: np.ndarray, ttl: int, ttl_left: int
    ) -> tuple[np.ndarray, int]:
        elapsed = np.minimum(gaps, ttl).cumsum()
        next_miss = np.searchsorted(elapsed, elapsed + ttl).tolist()
        misses = np.zeros(len(elapsed), bool)
        i = np.searchsorted(elapsed, ttl_left)
        expiry = ttl_left
        while i < len(elapsed):
            misses[i], expiry, i = True, elapsed[i] + ttl, next_miss[i]
        return misses, expiry - elapsed[-1]

    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ttl_left = dict.fromkeys(miss_cols, 0)
        for batch in batches:
            gaps = batch["pause"].to_numpy()
            for name, ttl in zip(miss_cols, ttls, strict=True):
                misses, ttl_left[name] = find_misses(
                    gaps, ttl * _MICROSECONDS, ttl_left[name]
                )
                batch = batch.append_column(name, pa.array(misses))
            yield batch

    schema = ", ".join(
        [request_groups.schema.toDDL(), *(f"{name} BOOLEAN" for name in miss_cols)]
    )
    ttl_structs = [
        F.struct(F.lit(ttl).alias("ttl_seconds"), F.col(name).alias("fetches"))
        for name, ttl in zip(miss_cols, ttls, strict=True)
    ]
    return (
        request_groups.mapInArrow(simulate_cache, schema)
        .select("*", F.inline(F.array(*ttl_structs)))
        .groupBy("ttl_seconds", "day")
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") - F.count_if("fetches")).alias("cached_requests"),
            F.sum("bytes").alias("total_bytes"),
            (F.sum("bytes") - sum_where(F.col("fetches"), "largest")).alias(
                "cached_bytes"
            ),
        )
    )


def _aggregate_cacheable_requests(requests: DataFrame) -> DataFrame:
    """Aggregate cacheable `requests`, total `bytes` and `largest` size per `path` and `time`."""
    size_digits = first_match("sentbytes", r"\A\s*+(\d{1,12})\s*+\z")
    is_cacheable = (integer_value("status") == 200) & (extract_field("url", 1) == "GET")
    return (
        with_path(requests.filter(is_cacheable & F.col("time").isNotNull()))
        .filter(F.col("path").isNotNull())
        .withColumn("size", F.coalesce(size_digits.cast("long"), F.lit(0)))
        .groupBy("path", "time")
        .agg(
            F.count("*").alias("requests"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
        )
    )
