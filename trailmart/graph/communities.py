"""Community detection on the graph of page links that visitors follow.

Uses a parallel variant of the Louvain method (Blondel et al. 2008): nodes move to the neighbouring
community with the highest modularity gain, then communities become the nodes of the next level.
Modularity adjusts for node degree, so the home page does not pull the site into one community.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where, deterministic_max_by
from trailmart.functions.requests import is_static_asset, page_section
from trailmart.graph.links import build_link_graph, get_distinct_pages
from trailmart.operators.requests import page_requests
from trailmart.plans.combine import remap_values
from trailmart.plans.snapshots import release, self_contained, snapshot
from trailmart.site import DEFAULT_SITE, Site

# Cap the fraction of nodes moved per iteration, so that neighbours rarely just swap communities.
_MAX_MOVE_FRACTION = 0.75
# End a level when this fraction of its initial possible gain remains; the next level recovers it.
_NEXT_LEVEL_THRESHOLD = 0.005


class _CommunityAssignment(NamedTuple):
    """Each node's current (`group`) and best (`wish`) community, with modularity statistics.

    `keenest` is the node with the highest modularity gain.
    """

    nodes: DataFrame
    modularity: float
    possible_gain: float
    keenest: str


def page_communities(
    requests: DataFrame, site: Site = DEFAULT_SITE, tolerance: float = 1e-6
) -> DataFrame:
    """Assign each page, excluding static assets, a `community` and a suggested site section.

    A community is named after its most requested page. `section` is its most common first path
    segment, and `section_share` is the fraction of its `community_size` pages in that section.
    A page with no links to other pages forms its own community. The algorithm stops when the
    total modularity gain of all remaining merges is at most `tolerance`.
    """
    links = snapshot(
        build_link_graph(page_requests(requests).filter(~is_static_asset("page")), site)
    )
    groups = modularity_groups(
        links.filter(F.col("source") != F.col("target")), tolerance
    )
    view_counts = links.groupBy(F.col("target").alias("page")).agg(
        F.sum("weight").alias("requests")
    )
    pages = snapshot(
        get_distinct_pages(links)
        .join(view_counts, "page", "left")
        .join(groups.withColumnRenamed("node", "page"), "page", "left")
        .withColumn("group", F.coalesce("group", "page"))
        .fillna(0, ["requests"])
    )
    communities = snapshot(
        pages.groupBy("group", page_section("page").alias("section"))
        .agg(
            F.count("*").alias("pages"),
            F.max("requests").alias("requests"),
            deterministic_max_by("requests", "page").alias("page"),
        )
        .groupBy("group")
        .agg(
            deterministic_max_by("requests", "page").alias("community"),
            F.sum("pages").alias("community_size"),
            deterministic_max_by("pages", "section").alias("section"),
            (F.max("pages") / F.sum("pages")).alias("section_share"),
        )
    )
    return pages.join(communities, "group").drop("group")


@self_contained
def modularity_groups(links: DataFrame, tolerance: float) -> DataFrame:
    """Assign each `node` a `group`, treating (`source`, `target`, `weight`) links as undirected."""
    edges = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    groups = edges.select("node", F.col("node").alias("group")).distinct()
    while True:
        edges = snapshot(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        )
        assignments = _move_nodes(edges, tolerance)
        if assignments.filter(F.col("node") != F.col("group")).isEmpty():
            return groups
        groups = remap_values(groups, "group", assignments)
        edges = remap_values(
            remap_values(edges, "node", assignments), "other", assignments
        )


def _move_nodes(edges: DataFrame, tolerance: float) -> DataFrame:
    """Run the Louvain local moving phase from singleton communities until little gain remains.

    Simultaneous moves can cancel out, in which case the iteration is retried with half the move
    fraction. The node with the highest gain always moves, and moving it alone is guaranteed to
    improve modularity.
    """
    degrees = snapshot(edges.groupBy("node").agg(F.sum("weight").alias("degree")))
    total_degree = degrees.select(F.sum("degree")).first()[0] or 1
    best = _evaluate_moves(
        edges, degrees.withColumn("group", F.col("node")), total_degree
    )
    gain_threshold = max(best.possible_gain * _NEXT_LEVEL_THRESHOLD, tolerance)
    move_fraction, iteration = _MAX_MOVE_FRACTION, 0
    while best.possible_gain > gain_threshold:
        iteration += 1
        random_value = (
            F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(2**53)) / 2**53
        )
        should_move = (random_value < move_fraction) | (F.col("node") == best.keenest)
        group = (
            F.when(should_move, F.col("wish")).otherwise(F.col("group")).alias("group")
        )
        candidate = _evaluate_moves(
            edges, best.nodes.select("node", "degree", group), total_degree
        )
        if candidate.modularity > best.modularity:
            best, candidate, move_fraction = (
                candidate,
                best,
                min(2 * move_fraction, _MAX_MOVE_FRACTION),
            )
        else:
            move_fraction /= 2
        release(candidate.nodes)
    return best.nodes.select("node", "group")


def _evaluate_moves(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Find each node's best community. The returned modularity omits a constant term."""
    volumes = snapshot(nodes.groupBy("group").sum("degree").toDF("choice", "volume"))
    is_current_group = F.col("choice") == F.col("group")
    volume_without_node = F.col("volume") - F.when(
        is_current_group, F.col("degree")
    ).otherwise(0)
    score = (
        F.col("weight") - F.col("degree") / total_degree * volume_without_node
    ) / total_degree
    scored_nodes = snapshot(
        edges.filter(F.col("node") != F.col("other"))
        .join(nodes.selectExpr("node AS other", "group AS choice"), "other")
        .select("node", "choice", "weight")
        .union(nodes.select("node", "group", F.lit(0)))
        .groupBy("node", "choice")
        .agg(F.sum("weight").alias("weight"))
        .join(volumes, "choice")
        .join(nodes, "node")
        .groupBy("node", "degree", "group")
        .agg(
            F.min(F.struct(-score, ~is_current_group, "choice")).choice.alias("wish"),
            sum_where(is_current_group, score).alias("worth"),
            (2 * (F.max(score) - sum_where(is_current_group, score))).alias("gain"),
        )
    )
    release(volumes)
    agg_exprs = "sum(worth)", "coalesce(sum(gain), 0)", "max(struct(gain, node)).node"
    return _CommunityAssignment(
        scored_nodes, *scored_nodes.selectExpr(*agg_exprs).first()
    )
