"""Identity resolution: cluster the cookies that belong to the same visitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.requests import is_present
from trailmart.graph.forest import connected_components
from trailmart.plans.combine import with_group_totals
from trailmart.plans.snapshots import release, snapshot

_CLIENT_KEYS = ["ip", "useragent"]


def visitor_identity_clusters(requests: DataFrame) -> DataFrame:
    """Return each cookie with its cluster's smallest cookie (`visitor`) and `cluster_size`.

    Cookies are linked when they share a client (IP address and user agent), and clusters are the
    connected components of those links. Each cookie is linked only to its client's smallest
    cookie, which gives the same clusters with one edge per cookie.
    """
    with_cookie = requests.filter(is_present("sessionid"))
    cookie_clients = snapshot(with_cookie.select("sessionid", *_CLIENT_KEYS).distinct())
    linkable_cookies = cookie_clients.filter(is_present("ip") & is_present("useragent"))
    shared_clients = snapshot(
        linkable_cookies.groupBy(*_CLIENT_KEYS)
        .agg(F.min("sessionid").alias("smallest"), F.count("*").alias("cookies"))
        .filter(F.col("cookies") > 1)
    )
    clusters = connected_components(
        linkable_cookies.join(shared_clients, _CLIENT_KEYS).select(
            "sessionid", "smallest"
        )
    )
    release(shared_clients)
    clusters_with_size = with_group_totals(
        clusters, ["component"], F.count("*").alias("count")
    )
    return (
        cookie_clients.select("sessionid")
        .distinct()
        .join(
            clusters_with_size.withColumnRenamed("node", "sessionid"),
            "sessionid",
            "left",
        )
        .select(
            "sessionid",
            F.coalesce("component", "sessionid").alias("visitor"),
            F.coalesce("count", F.lit(1)).alias("cluster_size"),
        )
    )
