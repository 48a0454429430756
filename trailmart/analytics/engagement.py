"""Engagement reports: visit depth, visit duration and the checkout funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.times import MINUTE, day_of, seconds_between
from trailmart.operators.requests import tracked_page_requests
from trailmart.operators.visits import (
    ENTRY_KEYS,
    filter_identified_hits,
    assign_spans_to_visits,
    build_spans,
    sessionize_hits,
    visits_with_entry_keys,
    with_time_slot,
)
from trailmart.site import DEFAULT_SITE, Site


def visit_metrics_by_dimension(star: DataFrame) -> DataFrame:
    """Compute visits, bounces, mean depth and mean duration by each dimension's entry key."""
    return (
        visits_with_entry_keys(star)
        .withColumn("seconds", seconds_between("visit_start", "visit_end"))
        .unpivot(["hits", "seconds"], list(ENTRY_KEYS), "dimension", "id")
        .groupBy("dimension", "id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("hits") == 1).alias("bounces"),
            F.avg("hits").alias("avg_steps"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )


def visit_length_distribution(star: DataFrame) -> DataFrame:
    """Build a histogram of visits by depth and duration, using power-of-two buckets."""
    minutes = F.floor(seconds_between("visit_start", "visit_end") / MINUTE)
    buckets = (
        sessionize_hits(filter_identified_hits(star))
        .groupBy(
            _power_of_two_bucket(F.col("hits")).alias("steps_from"),
            _power_of_two_bucket(minutes).alias("minutes_from"),
        )
        .agg(F.count("*").alias("visits"), F.sum("hits").alias("hits"))
    )
    # There are at most 64 x 64 buckets, so an unpartitioned window is safe.
    return buckets.withColumn(
        "share", F.col("visits") / F.sum("visits").over(Window.partitionBy())
    )


def _power_of_two_bucket(value: Column) -> Column:
    """Round `value` down to a power of two, or return 0 if it is 0."""
    highest_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(value)) - 1
    )
    return F.least(highest_bit, value)


def checkout_funnel(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count the visits started each day and those that reach cart, checkout and order in sequence.

    Other pages may occur between stages. A visit converts if one of its checkouts falls between
    its first cart view and its last order confirmation, so its requests do not need to be sorted.
    """
    page, time = F.col("page"), F.col("time")
    spans = build_spans(
        tracked_page_requests(requests),
        F.min(F.when(page == site.cart_page, time)).alias("first_cart"),
        F.max(F.when(page == site.order_page, time)).alias("last_order"),
    )
    visit_window = Window.partitionBy("sessionid", "visit_no")
    spans_with_bounds = assign_spans_to_visits(spans).withColumns(
        {
            "first_cart": F.min("first_cart").over(visit_window),
            "last_order": F.max("last_order").over(visit_window),
        }
    )
    checkouts = (
        tracked_page_requests(
            requests.filter(F.col("url").contains(site.checkout_page))
        )
        .filter(page == site.checkout_page)
        .select("sessionid", "time")
        .distinct()
    )
    is_after_cart = time >= F.col("first_cart")
    return (
        spans_with_bounds.join(with_time_slot(checkouts), ["sessionid", "slot"], "left")
        .groupBy("sessionid", "visit_no")
        .agg(
            day_of(F.min("visit_start")).alias("day"),
            F.bool_or(F.col("first_cart").isNotNull()).alias("carted"),
            F.bool_or(is_after_cart).alias("checked_out"),
            F.bool_or(is_after_cart & (time <= F.col("last_order"))).alias("ordered"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("visits"),
            F.count_if("carted").alias("carts"),
            F.count_if("checked_out").alias("checkouts"),
            F.count_if("ordered").alias("orders"),
        )
    )
