"""Data quality audits that trace dropped rows across the log, the lookups and the reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where, deterministic_max_by
from trailmart.functions.referers import source_id, source_name
from trailmart.functions.requests import is_success, page_of
from trailmart.functions.text import first_match
from trailmart.functions.times import DAY, HOUR, MINUTE, logged_time, seconds_between
from trailmart.operators.devices import with_device
from trailmart.operators.dimensions import union_dimensions
from trailmart.operators.parsing import parse_timestamped_requests, with_request_fields
from trailmart.operators.regions import with_ip_block
from trailmart.operators.reports import count_hits_per_key
from trailmart.operators.requests import (
    page_requests,
    count_requests_by,
    filter_successful,
)
from trailmart.operators.topics import join_matching_rules, with_topic
from trailmart.plans.combine import union_all
from trailmart.plans.ordered import with_preceding_aggregate
from trailmart.plans.snapshots import snapshot
from trailmart.sources.layouts import Dimension

LINE_CLASSES = ("malformed", "failed", "bad_time", "loadable")

_TOP_FOLDER = r"\A(/[^/?#]++/)"

# The running maximum over a log file is computed in chunks of 2^16 consecutive line ids.
_LINE_CHUNK_BITS = 16


def reconcile_log_layers(lines: DataFrame) -> DataFrame:
    """Count each log file's `lines` in total and by class, using the first class that matches."""
    line_class = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~is_success("status"), "failed")
        .when(logged_time("time").isNull(), "bad_time")
        .otherwise("loadable")
    )
    class_counts = [
        F.count_if(F.col("class") == name).alias(name) for name in LINE_CLASSES
    ]
    return (
        with_request_fields(lines, ["status", "time"])
        .withColumn("class", line_class)
        .groupBy("log_file")
        .agg(F.count("*").alias("lines"), *class_counts)
    )


def log_lateness_profile(lines: DataFrame) -> DataFrame:
    """Summarize late-arriving lines per log file, relative to the maximum preceding timestamp."""
    timestamped_lines = snapshot(parse_timestamped_requests(lines, ["time"]))
    with_running_max = with_preceding_aggregate(
        timestamped_lines,
        "latest",
        F.max,
        "time",
        order=["line_id"],
        chunk=F.shiftright("line_id", _LINE_CHUNK_BITS),
        groups=["log_file"],
    )
    lateness = F.col("late")
    return (
        with_running_max.withColumn(
            "late", seconds_between("time", F.greatest("time", "latest"))
        )
        .groupBy("log_file")
        .agg(
            F.count("*").alias("timed_lines"),
            F.count_if(lateness > MINUTE).alias("over_minute"),
            F.count_if(lateness > HOUR).alias("over_hour"),
            F.count_if(lateness > DAY).alias("over_day"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def audit_star_keys(
    star: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count hits with null, unknown, valid or ambiguous keys, and unused ids, per dimension.

    Page-view reports drop hits with null or unknown keys and overcount those with ambiguous keys.
    """
    members = union_dimensions(dimensions).select(
        "dimension", "id", F.lit(1).alias("members")
    )
    # A placeholder row keeps each dimension in the result even if it and the fact table are empty.
    dimension_names = F.explode(F.lit([dimension.name for dimension in dimensions]))
    placeholders = star.sparkSession.range(1).select(dimension_names.alias("dimension"))
    key_counts = (
        union_all([count_hits_per_key(star, dimensions), members, placeholders])
        .groupBy("dimension", "id")
        .agg(F.sum("hits").alias("hits"), F.count("members").alias("members"))
    )
    has_key = F.col("id").isNotNull()
    match_count = F.col("members")
    return key_counts.groupBy("dimension").agg(
        sum_where(~has_key, "hits").alias("null_keys"),
        sum_where(has_key & (match_count == 0), "hits").alias("unknown_keys"),
        sum_where(has_key & (match_count == 1), "hits").alias("good_keys"),
        sum_where(has_key & (match_count > 1), "hits").alias("ambiguous_keys"),
        F.count_if(has_key & F.col("hits").isNull()).alias("unused_ids"),
    )


def lookup_misses(
    requests: DataFrame, ip_blocks: DataFrame, agents: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the IPs, user agents and paths of successful requests that have no lookup match."""
    successful = filter_successful(requests)
    lookups = [
        (
            "ip",
            with_ip_block(count_requests_by(successful, "ip"), ip_blocks),
            "ip",
            "area",
        ),
        (
            "agent",
            with_device(count_requests_by(successful, "useragent"), agents),
            "useragent",
            "device",
        ),
        (
            "path",
            with_topic(count_requests_by(page_requests(requests), "path"), rules),
            "path",
            "topic",
        ),
    ]
    return union_all(
        df.filter(F.col(key_col).isNotNull() & F.col(result_col).isNull()).select(
            F.lit(lookup_name).alias("lookup"),
            F.col(key_col).alias("value"),
            "requests",
        )
        for lookup_name, df, key_col, result_col in lookups
    )


def audit_topic_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the successful requests each rule `matched` and `won`, and flag shadowed rules.

    A rule is shadowed (`hidden`) if a later rule matches everything it does, so that its own prefix
    resolves to another rule. To detect this, each prefix is looked up as a path with zero requests.
    """
    paths = count_requests_by(page_requests(requests), "path")
    prefixes = rules.select(F.col("prefix").alias("path"), F.lit(0).alias("requests"))
    stem_counts = (
        with_topic(paths.unionByName(prefixes), rules)
        .groupBy("stem")
        .agg(F.sum("requests").alias("requests"))
    )
    last_match_line = F.max("line_no").over(Window.partitionBy("stem"))
    matches = join_matching_rules(stem_counts, rules).withColumn(
        "winner", last_match_line
    )
    is_last_match = F.col("line_no") == F.col("winner")
    return matches.groupBy("line_no", "topic", "prefix").agg(
        F.sum("requests").alias("matched"),
        sum_where(is_last_match, "requests").alias("won"),
        F.bool_or((F.col("stem") == F.col("prefix")) & ~is_last_match).alias("hidden"),
    )


def suggest_topic_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest a rule `prefix` for each top-level folder that contains unmatched paths.

    Each row counts the successful requests and pages the rule would newly cover, and names the
    most requested of those pages. Placed at the top of the rules file, the rule shadows no other.
    Prefixes have a trailing slash so that they match only their own folder.
    """
    paths = with_topic(count_requests_by(page_requests(requests), "path"), rules)
    return (
        paths.filter(F.col("topic").isNull() & F.col("path").rlike(_TOP_FOLDER))
        .groupBy(page_of("path").alias("page"))
        .agg(F.sum("requests").alias("requests"))
        .groupBy(first_match("page", _TOP_FOLDER).alias("prefix"))
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("pages"),
            deterministic_max_by("requests", "page").alias("top_page"),
        )
    )


def source_id_per_referer(requests: DataFrame) -> DataFrame:
    """Map each distinct referer of the successful requests to its source id and source name."""
    referers = filter_successful(requests).select("referer").distinct()
    return referers.withColumns(
        {"source_id": source_id("referer"), "source_name": source_name("referer")}
    )
