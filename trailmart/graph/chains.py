"""Trace page views back through their referer chains to the landing page."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.referers import referring_page
from trailmart.functions.times import HOUR, time_bucket
from trailmart.graph.forest import find_roots
from trailmart.operators.requests import tracked_page_requests
from trailmart.plans.ordered import with_preceding_aggregate
from trailmart.plans.snapshots import snapshot
from trailmart.site import DEFAULT_SITE, Site

# Visitors with more requests than this are treated as skewed keys and split across tasks.
_MOST_REQUESTS_TOGETHER = 20_000
_REQUESTS_PER_TASK = 250_000


def referer_chain_origins(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each page view with its `landing_page`, `origin_referer` and `hops` from that page.

    A page view is a distinct (visitor, time, page). Its parent is the same visitor's latest earlier
    view of the referring page. Chains never span visitors, so all but the skewed visitors are
    resolved with a single shuffle.
    """
    tracked = tracked_page_requests(requests).select(
        "sessionid", "time", "page", "referer"
    )
    counts = requests.groupBy("sessionid").count()
    skewed_keys = snapshot(
        counts.filter(F.col("count") > _MOST_REQUESTS_TOGETHER).drop("count")
    )
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(requests.count() / _REQUESTS_PER_TASK), parallelism)
    non_skewed = tracked.join(skewed_keys, "sessionid", "left_anti").repartition(
        num_partitions, "sessionid"
    )
    skewed = tracked.join(skewed_keys, "sessionid", "left_semi")
    return _resolve_chains_by_visitor(
        _distinct_page_views(non_skewed), site
    ).unionByName(_resolve_chains_with_joins(_distinct_page_views(skewed), site))


def _distinct_page_views(requests: DataFrame) -> DataFrame:
    return requests.groupBy("sessionid", "time", "page").agg(
        F.min("referer").alias("referer")
    )


def _resolve_chains_by_visitor(views: DataFrame, site: Site) -> DataFrame:
    """Resolve chains by pointer jumping in a per-visitor array of views, indexed by `node`."""
    node = (
        F.row_number().over(Window.partitionBy("sessionid").orderBy("time", "page")) - 1
    )
    view_and_lookup_keys = F.array(
        F.struct(F.col("page").alias("key"), F.lit(True).alias("is_view")),
        F.struct(
            referring_page("referer", site.origin).alias("key"),
            F.lit(False).alias("is_view"),
        ),
    )
    # As in `_find_parent_views`, lookup rows sort before views with the same timestamp.
    as_of_window = Window.partitionBy("sessionid", "key").orderBy("time", "is_view")
    view = F.struct("node", "parent", "time", "page", "referer")
    views_by_visitor = (
        views.withColumn("node", node)
        .select("*", F.inline(view_and_lookup_keys))
        .withColumn(
            "parent", F.max(F.when(F.col("is_view"), F.col("node"))).over(as_of_window)
        )
        .filter("NOT is_view")
        .groupBy("sessionid")
        .agg(F.sort_array(F.collect_list(view)).alias("trail"))
    )

    def make_pointer(root: Column, hops: Column) -> Column:
        return F.struct(root.alias("root"), hops.alias("hops"))

    def to_parent_pointer(page_view: Column) -> Column:
        return make_pointer(
            F.coalesce(page_view.parent, page_view.node),
            page_view.parent.isNotNull().cast("int"),
        )

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(
            pointers,
            lambda p: make_pointer(
                pointers[p.root].root, p.hops + pointers[p.root].hops
            ),
        )

    def with_origin(page_view: Column, root_pointer: Column) -> Column:
        origin = F.col("trail")[root_pointer.root]
        return F.struct(
            page_view.time.alias("time"),
            page_view.page.alias("page"),
            origin.page.alias("landing_page"),
            origin.referer.alias("origin_referer"),
            root_pointer.hops.alias("hops"),
        )

    iterations = F.sequence(F.lit(0), F.log2(F.size("trail")).cast("int"))
    roots = F.aggregate(
        iterations, F.transform("trail", to_parent_pointer), jump_pointers
    )
    return views_by_visitor.select(
        "sessionid", F.inline(F.zip_with("trail", roots, with_origin))
    )


def _resolve_chains_with_joins(views: DataFrame, site: Site) -> DataFrame:
    """Resolve chains with joins, without collecting a visitor's views into a single partition."""
    # Materialize the generated IDs so that a task retry cannot change them.
    views = snapshot(views.withColumn("node", F.monotonically_increasing_id()))
    origins = views.selectExpr(
        "node AS root", "page AS landing_page", "referer AS origin_referer"
    )
    return (
        views.join(find_roots(_find_parent_views(views, site)), "node")
        .join(origins, "root")
        .select("sessionid", "time", "page", "landing_page", "origin_referer", "hops")
    )


def _find_parent_views(views: DataFrame, site: Site) -> DataFrame:
    """Find each view's parent with an as-of join on visitor and referring page.

    Lookup rows sort before views with the same timestamp, so a parent is always strictly earlier.
    """
    candidates = views.select(
        "sessionid", "time", "node", "page", F.lit(True).alias("is_view")
    )
    lookups = views.select(
        "sessionid",
        "time",
        "node",
        referring_page("referer", site.origin),
        F.lit(False),
    )
    with_latest_view = with_preceding_aggregate(
        candidates.union(lookups),
        "latest",
        F.max,
        F.when(F.col("is_view"), F.struct("time", "node")),
        order=["time", "is_view"],
        chunk=time_bucket("time", HOUR),
        groups=["sessionid", "page"],
    )
    return with_latest_view.filter("NOT is_view").select(
        "node", F.col("latest.node").alias("parent")
    )
