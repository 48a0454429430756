"""Build the site's link graph from visitor traffic and compute its PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.referers import referring_page
from trailmart.graph.linear import solve_fixed_point
from trailmart.operators.requests import page_requests
from trailmart.plans.combine import share_of_total, with_group_totals
from trailmart.plans.snapshots import release, snapshot
from trailmart.site import DEFAULT_SITE, Site


def build_link_graph(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Aggregate page requests into `source` to `target` edges, with the request count as `weight`.

    Requests without an internal referring page have a null source.
    """
    source = referring_page("referer", site.origin).alias("source")
    return requests.groupBy(source, F.col("page").alias("target")).agg(
        F.count("*").alias("weight")
    )


def get_distinct_pages(links: DataFrame) -> DataFrame:
    """Return each distinct `page` that is the source or target of a link."""
    return (
        links.select(F.explode(F.array("source", "target")).alias("page"))
        .dropna()
        .distinct()
    )


def page_importance(
    requests: DataFrame,
    site: Site = DEFAULT_SITE,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute the PageRank `score` of each page, weighting links by request count.

    Teleportation and dangling nodes both distribute rank uniformly, adding the same constant to
    every page. The iteration uses 1 for this constant, then normalizes the scores to sum to 1.
    """
    links = snapshot(build_link_graph(page_requests(requests), site))
    cross_page_links = links.filter(F.col("source") != F.col("target"))
    transition_probs = snapshot(
        with_group_totals(
            cross_page_links, ["source"], F.sum("weight").alias("leaving")
        ).select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("leaving")).alias("weight"),
        )
    )
    teleport_vector = (
        get_distinct_pages(links).select("page", F.lit(1.0)).toDF("node", "value")
    )
    ranks = solve_fixed_point(transition_probs, teleport_vector, tolerance)
    release(links, transition_probs)
    return ranks.select(
        F.col("node").alias("page"), share_of_total(ranks, "value").alias("score")
    )
