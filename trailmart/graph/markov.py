"""Estimate conversion probability per page by modeling visits as a first-order Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where
from trailmart.graph.forest import find_roots
from trailmart.graph.linear import solve_fixed_point
from trailmart.operators.requests import tracked_page_requests
from trailmart.operators.visits import visit_steps
from trailmart.plans.combine import remap_values
from trailmart.plans.snapshots import release, snapshot
from trailmart.site import DEFAULT_SITE, Site


def page_order_chance(
    requests: DataFrame, site: Site = DEFAULT_SITE, tolerance: float = 1e-8
) -> DataFrame:
    """Return each page's `views` and the probability (`chance`) of reaching an order from it.

    Transition probabilities come from observed page views. Ordering and ending the visit are the
    absorbing states.
    """
    steps = visit_steps(tracked_page_requests(requests), "page")
    transitions = snapshot(
        steps.groupBy(F.col("previous.page").alias("origin"), "page").count()
    )
    origin, page = F.col("origin"), F.col("page")
    # Reloads are self-loops that don't affect the outcome, so consecutive views count as one stay.
    stay_count = sum_where(~origin.eqNullSafe(page), "count").alias("stays")
    pages = snapshot(
        transitions.groupBy("page").agg(F.sum("count").alias("views"), stay_count)
    )
    # Reverse the edges, because a page's probability depends on those of its successors.
    links = snapshot(
        transitions.filter((origin != page) & (origin != site.order_page))
        .join(pages.withColumnRenamed("page", "origin"), "origin")
        .selectExpr("page AS source", "origin AS target", "count / stays AS weight")
    )
    page_to_node = _collapse_deterministic_chains(pages, links)
    branching_links = snapshot(
        remap_values(links.filter("weight < 1"), "source", page_to_node)
    )
    order_flags = pages.select(page, (page == site.order_page).cast("double")).toDF(
        "node", "value"
    )
    probs = page_to_node.join(
        solve_fixed_point(branching_links, order_flags, tolerance), "node"
    )
    release(transitions, links, branching_links)
    clamped_prob = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    return pages.join(probs, "page", "left").select(
        "page", "views", clamped_prob.alias("chance")
    )


def _collapse_deterministic_chains(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Map each `page` to the `node` that ends its chain of probability-1 transitions, or to itself.

    Both have the same conversion probability. Without this, a crawler's path through thousands of
    pages would take thousands of iterations to converge.
    """
    deterministic_links = links.filter("weight = 1").selectExpr(
        "target AS node", "source AS parent"
    )
    forest = pages.selectExpr("page AS node").join(deterministic_links, "node", "left")
    return find_roots(forest).selectExpr("node AS page", "root AS node")
