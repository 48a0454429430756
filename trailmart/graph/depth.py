"""How many clicks each page lies from the home page."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import deterministic_max_by
from trailmart.graph.forest import find_roots
from trailmart.graph.links import build_link_graph, get_distinct_pages
from trailmart.operators.requests import page_requests
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import release, snapshot, snapshot_size_bytes
from trailmart.site import DEFAULT_SITE, Site

_LEVELS_PER_LEAP = 12
_MOST_RECENT_TABLES = 32
# Starting a job costs about as much as reading this.
_JOB_BYTES = 8 << 20


def click_depth_from_home(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """The fewest links (`depth`) from the home page to every page; null if none leads there.

    Pages whose depth changed pass it on, one link per pass, until none changes. A run of "next
    page" links would cost a pass per page, so a search that lasts also leaps along such runs.

    A pass writes only the pages that it changes. From time to time the pages whose depth is final
    are set aside, and the links into them dropped.
    """
    all_links = snapshot(build_link_graph(page_requests(requests), site))
    pages = get_distinct_pages(all_links)
    changed = snapshot(
        pages.filter(F.col("page") == site.home_page).withColumn("depth", F.lit(0))
    )
    links, settled, recent = all_links, [], [changed]
    recent_bytes = reread_bytes = 0
    for level in count(1):
        offers = links.join(changed.toDF("source", "depth"), "source")
        offers = offers.selectExpr("target AS page", "depth + 1 AS offer")
        if level % _LEVELS_PER_LEAP == 0:
            offers = offers.union(
                _estimate_depth_upper_bounds(_min_depths(recent), links, level)
            )
        changed = snapshot(_find_improved_depths(union_all(recent), offers))
        if changed.isEmpty():
            return _min_depths([pages, *settled, *recent])
        recent.append(changed)
        recent_bytes += snapshot_size_bytes(changed)
        reread_bytes += recent_bytes
        # Rewriting the links pays once the passes have reread as much of the known pages.
        if (
            reread_bytes > snapshot_size_bytes(links) + _JOB_BYTES
            or len(recent) > _MOST_RECENT_TABLES
        ):
            known = snapshot(_min_depths(recent))
            settled.append(known.filter(F.col("depth") <= level))
            into_settled = F.col("target") == F.col("page")
            before = links
            links = snapshot(links.join(settled[-1], into_settled, "left_anti"))
            if before is not all_links:
                release(before)
            recent = [snapshot(known.filter(F.col("depth") >= level))]
            recent_bytes = snapshot_size_bytes(recent[0])
            reread_bytes = 0


def _min_depths(parts: Sequence[DataFrame]) -> DataFrame:
    return union_all(parts).groupBy("page").agg(F.min("depth").alias("depth"))


def _find_improved_depths(known: DataFrame, offers: DataFrame) -> DataFrame:
    """The pages whose best `offer` is below their known `depth`, with that offer as their depth."""
    return (
        union_all([known, offers])
        .groupBy("page")
        .agg(F.min("depth").alias("known"), F.min("offer").alias("depth"))
        .filter("known IS NULL OR depth < known")
        .drop("known")
    )


def _estimate_depth_upper_bounds(
    pages: DataFrame, links: DataFrame, level: int
) -> DataFrame:
    """An `offer` of depth for each page beyond `level`, by going back along its busiest links.

    These are real routes but perhaps not the shortest. The ordinary passes correct them.
    """
    settled = pages.filter(F.col("depth") < level).selectExpr("page AS root", "depth")
    parents = (
        links.filter(F.col("source") != F.col("target"))
        .join(settled, F.col("target") == F.col("root"), "left_anti")
        .groupBy(F.col("target").alias("node"))
        .agg(deterministic_max_by("weight", "source").alias("parent"))
    )
    roots = find_roots(union_all([parents, settled.selectExpr("root AS node")]))
    return roots.join(settled, "root").selectExpr(
        "node AS page", "depth + hops AS offer"
    )
