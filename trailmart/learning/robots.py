"""Robot detection based on client behavior."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.requests import (
    is_present,
    is_static_asset,
    is_success,
    page_of,
)
from trailmart.functions.times import MINUTE, time_bucket
from trailmart.operators.devices import DOMAIN_MONITOR, with_device
from trailmart.operators.requests import with_path
from trailmart.plans.snapshots import snapshot

CLIENT_KEYS = ["ip", "useragent"]

# User agents that identify an automated tool by product and version, owner URL or library name.
_TOOL_AGENT_PATTERN = (
    r"(?i)(?:bot|crawler|spider|monitor|scanner)/\d|\+https?://|headlesschrome/"
    r"|\A(?:curl|wget|python-\w++)/"
)
# Keywords that suggest an automated tool but also appear in phone and app names.
_TOOL_WORD_PATTERN = r"(?i)bot\b|crawl|spider|monitor|scan"
# Paths requested only by crawlers and scanners.
_PROBE_PAGE_PATTERN = r"\A/(?:robots\.txt|\.env|\.git|wp-login|wp-admin|xmlrpc|admin|phpmyadmin)(?:\.php)?(?:/|\z)"

# Prior log-odds that a client is a robot, and the log-odds each signal adds at full strength.
_PRIOR = -4.0
_WEIGHTS = {
    "tool agent": 6.0,
    "tool word": 1.5,
    "unlisted agent": 0.5,
    "errors": 3.5,
    "probes": 4.0,
    "no cookie": 2.0,
    "no referer": 1.5,
    "no assets": 1.0,
    "bursts": 1.5,
    "sleepless": 1.0,
}

# Pseudocount added to rate denominators so that a single 404 does not flag a client.
_SMOOTHING_COUNT = 5
_BURST_PER_MINUTE = 30
_WAKING_HOURS = 16


def detect_robots(
    requests_df: DataFrame, agents_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each client (`ip`, `useragent`) with a robot `score` from 0 to 1 and its `reasons`.

    No single behavioral signal is enough to flag a client. For example, a busy office gateway has
    a high request rate at all hours, but it sends cookies and referers and loads images, so it
    stays below `threshold`. A keyword such as "bot" is not enough either, unless the user agent
    explicitly identifies an automated tool.
    """
    signals = _signals()
    log_odds = (
        reduce(add, [_WEIGHTS[name] * signal for name, signal in signals.items()])
        + _PRIOR
    )
    reasons = [F.when(signal >= 0.5, name) for name, signal in signals.items()]
    return (
        with_device(_aggregate_client_features(requests_df), agents_df)
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .select(
            *CLIENT_KEYS,
            "requests",
            "errors",
            "peak_per_minute",
            "hours_of_day",
            "score",
            (F.col("score") >= threshold).alias("is_robot"),
            F.concat_ws(", ", *reasons).alias("reasons"),
        )
    )


def filter_out_robots(requests_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Drop requests from clients flagged as robots in `clients_df`."""
    robots_df = snapshot(
        clients_df.filter("is_robot").select(F.struct(*CLIENT_KEYS).alias("_robot"))
    )
    return requests_df.join(
        robots_df, F.struct(*CLIENT_KEYS) == F.col("_robot"), "left_anti"
    )


def _aggregate_client_features(requests_df: DataFrame) -> DataFrame:
    """Compute request counts and timing features per client, rolled up from per-minute counts."""
    conditions = {
        "requests": F.lit(True),
        "errors": ~is_success("status"),
        "probes": F.col("page").rlike(_PROBE_PAGE_PATTERN),
        "assets": is_static_asset("page"),
        "with_cookie": is_present("sessionid"),
        "with_referer": is_present("referer"),
    }
    hour_bit = F.expr("shiftleft(1, CAST(minute DIV 60 % 24 AS INT))")
    requests_per_minute = F.when(
        F.col("minute").isNotNull(), F.col("requests")
    ).otherwise(0)
    return (
        with_path(requests_df)
        .withColumn("page", page_of("path"))
        .groupBy(*CLIENT_KEYS, time_bucket("time", MINUTE).alias("minute"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy(*CLIENT_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            F.max(requests_per_minute).alias("peak_per_minute"),
            F.coalesce(F.bit_count(F.bit_or(hour_bit)), F.lit(0)).alias("hours_of_day"),
        )
    )


def _signals() -> dict[str, Column]:
    """Return an expression for the strength of each signal, from 0 to 1."""
    request_count = F.col("requests")

    def to_smoothed_rate(count: Column) -> Column:
        return count / (request_count + _SMOOTHING_COUNT)

    def to_indicator(condition: Column) -> Column:
        return F.when(condition, 1.0).otherwise(0.0)

    return {
        "tool agent": to_indicator(
            F.col("useragent").rlike(_TOOL_AGENT_PATTERN)
            | (F.col("device") == DOMAIN_MONITOR)
        ),
        "tool word": to_indicator(F.col("useragent").rlike(_TOOL_WORD_PATTERN)),
        "unlisted agent": to_indicator(F.col("device").isNull()),
        "errors": to_smoothed_rate(F.col("errors")),
        "probes": to_smoothed_rate(F.col("probes")),
        "no cookie": to_smoothed_rate(request_count - F.col("with_cookie")),
        "no referer": to_smoothed_rate(request_count - F.col("with_referer")),
        "no assets": to_smoothed_rate(request_count)
        * to_indicator(F.col("assets") == 0),
        "bursts": F.least(F.col("peak_per_minute") / _BURST_PER_MINUTE, F.lit(1.0)),
        "sleepless": to_indicator(F.col("hours_of_day") > _WAKING_HOURS),
    }
