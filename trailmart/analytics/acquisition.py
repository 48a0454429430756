"""Acquisition reports: referring hosts, search terms and order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions import referers
from trailmart.functions.columns import once
from trailmart.functions.times import DAY, HOUR, seconds, time_bucket
from trailmart.operators.requests import (
    filter_successful,
    tracked_page_requests,
    traffic_measures,
)
from trailmart.plans.combine import share_of_total
from trailmart.plans.ordered import with_preceding_aggregate
from trailmart.plans.snapshots import snapshot
from trailmart.site import DEFAULT_SITE, Site


def referer_hosts(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return successful requests, visitors and `share` of external traffic per referring `host`."""
    host_traffic = snapshot(
        filter_successful(requests.filter(referers.is_external("referer", site.origin)))
        .withColumn("host", once(referers.referer_host("referer")))
        .filter(F.col("host") != site.host)
        .groupBy("host")
        .agg(*traffic_measures())
    )
    return host_traffic.withColumn("share", share_of_total(host_traffic, "requests"))


def search_terms(requests: DataFrame) -> DataFrame:
    """Count requests and visitors per search `engine` and `term`, skipping undecodable terms."""
    engine = F.col("engine")
    phrase_exprs = [
        F.when(engine == name, referers.query_parameter("referer", parameter))
        for name, parameter in referers.SEARCH_PARAMETERS.items()
    ]
    return (
        requests.withColumn(
            "engine", referers.first_keyword("referer", referers.SEARCH_ENGINES)
        )
        .filter(engine.isNotNull())
        .withColumn("phrase", once(F.coalesce(*phrase_exprs)))
        .withColumn("term", once(referers.search_term("phrase")))
        .filter(F.col("term").isNotNull())
        .groupBy("engine", "term")
        .agg(*traffic_measures())
    )


def source_attribution(
    requests: DataFrame, site: Site = DEFAULT_SITE, lookback_days: int = 7
) -> DataFrame:
    """Attribute each order to its last-touch external source, or to `direct` if there is none.

    A touch is a page request with an external referer; it expires after `lookback_days`. The
    latest touch is forward-filled per visitor, which avoids joining orders to touches.
    """
    is_order = F.col("page") == site.order_page
    is_touch = referers.is_external("referer", site.origin)
    events = snapshot(
        tracked_page_requests(
            requests.filter(is_touch | F.col("url").contains(site.order_page))
        )
        .filter(is_order | is_touch)
        .groupBy("sessionid", "time")
        .agg(
            F.bool_or(is_order).alias("ordered"),
            F.min(F.when(is_touch, F.col("referer"))).alias("referer"),
        )
    )
    buyers = events.filter("ordered").select("sessionid").distinct()
    current_touch = F.when(F.col("referer").isNotNull(), F.struct("time", "referer"))
    with_prior_touch = with_preceding_aggregate(
        events.join(buyers, "sessionid", "left_semi"),
        "earlier_touch",
        F.max,
        current_touch,
        order=["time"],
        chunk=time_bucket("time", HOUR),
        groups=["sessionid"],
    )
    last_touch = F.coalesce(current_touch, "earlier_touch")
    within_lookback = last_touch.time >= F.col("time") - seconds(lookback_days * DAY)
    source = F.coalesce(
        referers.first_keyword(last_touch.referer), F.lit(referers.OTHER_SOURCE)
    )
    return with_prior_touch.filter("ordered").select(
        "sessionid",
        F.col("time").alias("order_time"),
        F.when(within_lookback, source)
        .otherwise(referers.DIRECT_SOURCE)
        .alias("source"),
        F.when(within_lookback, last_touch.time).alias("touch_time"),
    )
