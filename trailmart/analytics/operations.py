"""Operational reports: load, errors, broken links and request bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import deterministic_max_by
from trailmart.functions.referers import referring_page
from trailmart.functions.requests import page_of
from trailmart.functions.text import first_match, integer_value
from trailmart.functions.times import (
    HOUR,
    MINUTE,
    hour_start,
    time_buckets_spanned,
    time_bucket,
)
from trailmart.operators.regions import merge_adjacent_blocks, with_ip_block
from trailmart.operators.requests import count_requests_by, traffic_measures, with_path
from trailmart.operators.visits import filter_identified_hits, sessionize_hits
from trailmart.plans.ordered import with_preceding_aggregate
from trailmart.plans.snapshots import snapshot
from trailmart.site import DEFAULT_SITE, Site

_NOT_FOUND = 404


def hourly_status_and_bytes(requests: DataFrame) -> DataFrame:
    """Aggregate requests and bytes served per hour and status class (`1xx` to `5xx` or `invalid`).

    Only sizes of one to twelve digits are summed; `sized_requests` counts those.
    """
    status_code = F.col("code")
    class_label = F.concat(F.floor(status_code / 100).cast("string"), F.lit("xx"))
    status_class = F.when(status_code.between(100, 599), class_label).otherwise(
        "invalid"
    )
    return (
        requests.filter(F.col("time").isNotNull())
        .select(
            hour_start("time").alias("hour_start"),
            integer_value("status").alias("code"),
            first_match("sentbytes", r"\A\s*+(\d{1,12})\s*+\z")
            .cast("long")
            .alias("size"),
        )
        .groupBy("hour_start", status_class.alias("status_class"))
        .agg(
            F.count("*").alias("requests"),
            F.count("size").alias("sized_requests"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("total_bytes"),
        )
    )


def broken_links(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find internal links that returned 404, with their traffic metrics."""
    # The string predicate is pushed down to the Parquet scan, so most rows skip parsing.
    is_404 = F.col("status").contains(str(_NOT_FOUND)) & (
        integer_value("status") == _NOT_FOUND
    )
    link_cols = {
        "from_page": referring_page("referer", site.origin),
        "to_page": page_of("path"),
    }
    return (
        with_path(requests.filter(is_404))
        .withColumns(link_cols)
        .dropna(subset=list(link_cols))
        .groupBy(*link_cols)
        .agg(
            *traffic_measures(),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


def request_bursts(
    requests: DataFrame, min_load: int = 20, window_secs: int = MINUTE
) -> DataFrame:
    """Find IPs that sent at least `min_load` requests in a sliding window of `window_secs`.

    Each row has the IP's peak load, the earliest time it was reached, and its total request count.
    Rows are partitioned by IP and time bucket, and those near the end of a bucket are replicated
    into the next so that windows can cross the boundary.
    """
    bucket_secs = 10 * window_secs
    counts = count_requests_by(requests.dropna(subset=["ip", "time"]), "ip", "time")
    # Subtracting two cumulative sums takes linear time; Spark recomputes a sliding frame per row.
    cumsum_sql = """sum(requests) OVER (PARTITION BY ip, slot ORDER BY time
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {:d} SECONDS PRECEDING)"""
    load = F.expr(cumsum_sql.format(0)) - F.coalesce(
        F.expr(cumsum_sql.format(window_secs)), F.lit(0)
    )
    return (
        counts.withColumn(
            "slot", F.explode(time_buckets_spanned("time", bucket_secs, window_secs))
        )
        .withColumn("load", load)
        .filter(F.col("slot") == time_bucket("time", bucket_secs))
        .groupBy("ip")
        .agg(
            F.max("load").alias("peak_load"),
            deterministic_max_by("load", "time").alias("peak_time"),
            F.sum("requests").alias("requests"),
        )
        .filter(F.col("peak_load") >= min_load)
    )


def traffic_by_address_block(requests: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Merge adjacent IP blocks with the same area and count the requests per merged block."""
    merged_blocks = snapshot(merge_adjacent_blocks(ip_blocks))
    block_counts = (
        with_ip_block(count_requests_by(requests, "ip"), merged_blocks)
        .groupBy("start_ip")
        .agg(F.sum("requests").alias("requests"))
    )
    return merged_blocks.join(block_counts, "start_ip", "left").fillna(0, ["requests"])


def concurrent_visits(star: DataFrame) -> DataFrame:
    """Count the visits `started` each hour and the peak concurrency at their start times.

    A visit is open from its first through its last hit. Concurrency is a running sum over start
    and end events, which avoids a self-join on visits.
    """
    events = F.expr(
        "stack(2, visit_start, 1, 0, visit_end, 0, 1) AS (time, started, ended)"
    )
    event_counts = (
        sessionize_hits(filter_identified_hits(star))
        .select(events)
        .groupBy("time")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    with_running_sum = with_preceding_aggregate(
        event_counts,
        "open_before",
        F.sum,
        F.col("started") - F.col("ended"),
        order=["time"],
        chunk=time_bucket("time", HOUR),
    )
    return (
        with_running_sum.filter(F.col("started") > 0)
        .withColumn("open", F.coalesce("open_before", F.lit(0)) + F.col("started"))
        .groupBy(hour_start("time").alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            deterministic_max_by("open", "time").alias("peak_time"),
        )
    )
