"""Path analysis of visits across pages and topics."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trailmart.functions.requests import is_static_asset
from trailmart.functions.times import seconds_between
from trailmart.operators.requests import tracked_page_requests
from trailmart.operators.visits import (
    filter_identified_hits,
    assign_spans_to_visits,
    build_spans,
    visit_steps,
)
from trailmart.plans.combine import with_group_totals
from trailmart.plans.ordered import top_n_per_group
from trailmart.plans.snapshots import snapshot

_VISIT_KEYS = ["sessionid", "visit_no"]


def entry_exit_pages(requests: DataFrame) -> DataFrame:
    """Compute views, entries, exits and mean time on page per page, excluding static assets.

    Time on page is measured up to the next view, so it is undefined for the last view of a visit.
    """
    pages = tracked_page_requests(requests).filter(~is_static_asset("path"))
    # Each step emits two rows: a view of its own page and the time spent on the previous page.
    page_events = F.expr(
        """stack(2, page, previous IS NULL, NULL, previous.page, NULL, stay)
        AS (page, entry, stay)"""
    )
    return (
        visit_steps(pages, "page")
        .withColumn("stay", seconds_between("previous.time", "time"))
        .select(page_events)
        .filter(F.col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.count("entry").alias("views"),
            F.count_if("entry").alias("entries"),
            (F.count("entry") - F.count("stay")).alias("exits"),
            F.avg("stay").alias("avg_seconds"),
        )
    )


def topic_transitions(star: DataFrame) -> DataFrame:
    """Count topic transitions (`moves`) within visits, with their `share` per origin topic."""
    # Each step is one transition from the previous topic; its remaining hits are self-transitions.
    transitions = F.expr(
        "stack(2, previous.url, url, 1L, url, url, hits - 1) AS (from_columnid, to_columnid, moves)"
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_columnid"))
    return (
        visit_steps(filter_identified_hits(star), "url")
        .select(transitions)
        .filter(F.col("from_columnid").isNotNull() & (F.col("moves") > 0))
        .groupBy("from_columnid", "to_columnid")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("share", F.col("moves") / outgoing_total)
    )


def top_visit_routes(star: DataFrame, count: int = 100, short: int = 1000) -> DataFrame:
    """Return the `count` most common full routes through two or more topics, such as `3>12>3`.

    A gateway's visit never times out, and its route would not fit in a task's memory. Routes of up
    to `short` topics are therefore counted first to establish the top-N cutoff. A longer route is
    materialized only if the number of visits with the same length and prefix exceeds the cutoff,
    or equals it and the prefix wins the tie-break. The result is exact for any value of `short`.
    """
    turns = snapshot(
        visit_steps(filter_identified_hits(star), "url")
        .filter(~F.col("url").eqNullSafe(F.col("previous.url")))
        .select(*_VISIT_KEYS, "time", "url")
    )
    route_lengths = turns.groupBy(*_VISIT_KEYS).agg(F.count("*").alias("topics"))
    long_visits = snapshot(route_lengths.filter(F.col("topics") > short))

    top_short = _count_routes(turns.join(long_visits, _VISIT_KEYS, "left_anti"), count)
    if long_visits.isEmpty():
        return top_short
    top_short = snapshot(top_short)
    cutoff = (
        top_short.orderBy("visits", F.desc("route")).first()
        if top_short.count() == count
        else None
    )
    candidates = (
        _find_candidate_visits(turns, long_visits, cutoff) if cutoff else long_visits
    )
    top_long = _count_routes(turns.join(candidates, _VISIT_KEYS, "left_semi"), count)
    return _top_routes(top_short.unionByName(top_long), count)


def _find_candidate_visits(
    turns: DataFrame, long_visits: DataFrame, cutoff: Row
) -> DataFrame:
    """Return the long visits whose route could outrank `cutoff`, the last of the current top N."""
    long_turns = turns.join(long_visits, _VISIT_KEYS)
    prefixes = (
        top_n_per_group(long_turns, cutoff.topics + 1, _VISIT_KEYS, ["time", "url"])
        .groupBy(*_VISIT_KEYS, "topics")
        .agg(_route().alias("opening"))
    )
    prefix_counts = with_group_totals(
        snapshot(prefixes), ["topics", "opening"], F.count("*").alias("visits")
    )
    wins_tie = (F.col("visits") == cutoff.visits) & (F.col("opening") < cutoff.route)
    return snapshot(prefix_counts.filter((F.col("visits") > cutoff.visits) | wins_tie))


def _route() -> Column:
    topic_ids = F.sort_array(F.collect_list(F.struct("time", "url"))).url
    return F.array_join(topic_ids.cast("array<string>"), ">")


def _count_routes(turns: DataFrame, count: int) -> DataFrame:
    routes = (
        turns.groupBy(*_VISIT_KEYS)
        .agg(_route().alias("route"), F.count("*").alias("topics"))
        .filter(F.col("topics") >= 2)
        .groupBy("route", "topics")
        .agg(F.count("*").alias("visits"))
    )
    return _top_routes(routes, count)


def _top_routes(routes: DataFrame, count: int) -> DataFrame:
    return routes.orderBy(F.desc("visits"), "route").limit(count)


def frequent_topic_sets(
    star: DataFrame, min_visits: int = 5, min_share: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of topics viewed in the same visit, using FP-growth.

    An itemset must occur in at least `min_visits` visits and `min_share` of visits with a topic.
    """
    spans = build_spans(
        filter_identified_hits(star), F.collect_set("url").alias("topics")
    )
    baskets = snapshot(
        assign_spans_to_visits(spans)
        .select(*_VISIT_KEYS, F.explode("topics").alias("url"))
        .groupBy(*_VISIT_KEYS)
        .agg(F.collect_set("url").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_visits, math.ceil(Fraction(str(min_share)) * basket_count), 1)
    if min_count > basket_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # Spark computes ceil(minSupport * count); subtracting 0.5 absorbs floating-point error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "columnids"
        ),
        F.size("items").alias("topics"),
        F.col("freq").alias("visits"),
    )
