"""Audience reports: active visitors, retention, visitor profiles and topic affinity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where, deterministic_max_by
from trailmart.functions.times import day_of, week_of
from trailmart.operators.visits import (
    filter_identified_hits,
    assign_spans_to_visits,
    build_spans,
)
from trailmart.plans.cooccurrence import count_cooccurrences
from trailmart.plans.snapshots import snapshot

_SAMPLE_RESOLUTION = 1_000_000


def rolling_active_visitors(
    star: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct visitors per rolling window (`uv_1d` etc.) for each day with hits.

    On any day, a visitor is counted only through their latest active day. This turns distinct
    counts into sums, so visitors can be aggregated before exploding over the following days.
    """
    max_window = F.lit(max(window_days))
    next_day = F.lead("active_day").over(
        Window.partitionBy("sessionid").orderBy("active_day")
    )
    age = F.col("age")
    uv_aggs = [
        sum_where(age < days, "visitors").alias(f"uv_{days}d") for days in window_days
    ]
    return (
        filter_identified_hits(star)
        .select("sessionid", day_of("time").alias("active_day"))
        .distinct()
        .withColumn(
            "stands_for", F.least(F.datediff(next_day, "active_day"), max_window)
        )
        .groupBy("active_day", "stands_for")
        .agg(F.count("*").alias("visitors"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
        .groupBy(F.date_add("active_day", age).alias("day"))
        .agg(*uv_aggs, F.bool_or(age == 0).alias("has_hits"))
        .filter("has_hits")
        .drop("has_hits")
    )


def weekly_retention(star: DataFrame) -> DataFrame:
    """Compute retention by `week_offset` for cohorts of visitors first seen in the same week."""
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_identified_hits(star)
        .select("sessionid", week_of("time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("sessionid")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def visitor_profiles(star: DataFrame) -> DataFrame:
    """Return one row per visitor with activity metrics, most viewed topic and latest district.

    Ties between topics or districts go to the smallest id.
    """
    hits = filter_identified_hits(star)
    # Inverting the bits reverses the order of ids and, unlike negation, cannot overflow.
    inverted_id = F.bitwise_not("district").alias("inverted")
    district_sort_key = F.when(
        F.col("district").isNotNull(), F.struct("time", inverted_id)
    )
    days = F.array_union(
        F.collect_set(day_of("visit_start")), F.collect_set(day_of("visit_end"))
    )
    activity = (
        assign_spans_to_visits(
            build_spans(hits, F.max(district_sort_key).alias("sighting"))
        )
        .groupBy("sessionid")
        .agg(
            F.min("visit_start").alias("first_seen"),
            F.max("visit_end").alias("last_seen"),
            F.sum("hits").alias("hits"),
            F.max("visit_no").alias("visits"),
            F.size(days).cast("long").alias("active_days"),
            F.bitwise_not(F.max("sighting").inverted).alias("last_districtid"),
        )
    )
    top_topics = (
        hits.filter(F.col("url").isNotNull())
        .groupBy("sessionid", "url")
        .agg(F.count("*").alias("views"))
        .groupBy("sessionid")
        .agg(deterministic_max_by("views", "url").alias("top_columnid"))
    )
    return activity.join(top_topics, "sessionid", "left").select(
        *activity.columns[:-1], "top_columnid", "last_districtid"
    )


def get_visitor_topics(star: DataFrame) -> DataFrame:
    """Return a sorted array of distinct `topics` for each visitor with at least one topic."""
    return (
        star.filter(F.col("sessionid").isNotNull() & F.col("url").isNotNull())
        .groupBy("sessionid")
        .agg(F.sort_array(F.collect_set("url")).alias("topics"))
    )


def topic_affinity(star: DataFrame) -> DataFrame:
    """Compute the `shared` visitor count and `lift` for each topic pair with common visitors.

    A lift above 1 means that the audiences overlap more than expected by chance.
    """
    topic_sets = snapshot(get_visitor_topics(star).select("topics"))
    pair_counts = snapshot(count_cooccurrences(topic_sets, "topics")).toDF(
        "columnid_a", "columnid_b", "shared"
    )
    topic_a = F.col("columnid_a")
    topic_b = F.col("columnid_b")
    audience_sizes = pair_counts.filter(topic_a == topic_b).drop("columnid_b")
    total_visitors = topic_sets.select(F.count("*")).scalar()
    lift = F.col("shared") / F.col("size_a") * total_visitors / F.col("size_b")
    return (
        pair_counts.filter(topic_a < topic_b)
        .join(audience_sizes.toDF("columnid_a", "size_a"), "columnid_a")
        .join(audience_sizes.toDF("columnid_b", "size_b"), "columnid_b")
        .select(topic_a, topic_b, "shared", lift.alias("lift"))
    )


def sample_visitors(hits: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample a `fraction` of visitors, keeping all their hits so that visit metrics stay valid.

    Sampling uses a hash of the cookie, so it is stable across reruns and added days, and a larger
    sample is a superset of every smaller one.
    """
    bucket = F.pmod(F.xxhash64("sessionid"), F.lit(_SAMPLE_RESOLUTION))
    return hits.filter(
        F.col("sessionid").isNotNull() & (bucket < fraction * _SAMPLE_RESOLUTION)
    )
