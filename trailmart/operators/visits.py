"""Sessionize each visitor's hits into visits.

A visit ends when the inactivity gap before the next hit, in whole minutes, exceeds `gap_minutes`.
With the default of 30, a gap of 30:59 continues the visit and a gap of 31:00 starts a new one.

Traffic can be heavily skewed toward one cookie, such as an office gateway's, so hits are never
sorted per cookie. Instead, time is bucketed into slots as long as the visit timeout. A gap within
a slot cannot end a visit, so a cookie's hits in each slot are pre-aggregated into one *span* before
the shuffle. Only spans are sorted per cookie, at most 47 per day regardless of traffic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.times import MINUTE, format_duration, seconds, time_bucket
from trailmart.operators.star import FACT_KEYS, filter_known_hours

GAP_MINUTES = 30
ENTRY_KEYS = ("district", "referer", "useragent", "url")


def visit_timeout_seconds(gap_minutes: int = GAP_MINUTES) -> int:
    """Return the minimum inactivity gap, in seconds, that ends a visit."""
    return (gap_minutes + 1) * MINUTE


def filter_identified_hits(hits_df: DataFrame) -> DataFrame:
    """Keep hits with a non-null `sessionid` and `time`."""
    return hits_df.filter(F.col("sessionid").isNotNull() & F.col("time").isNotNull())


def with_time_slot(hits_df: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add `slot`, the time bucket of each hit."""
    return hits_df.withColumn(
        "slot", time_bucket("time", visit_timeout_seconds(gap_minutes))
    )


def build_spans(
    hits_df: DataFrame, *measures: Column, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Aggregate `visit_start`, `visit_end`, `hits` and `measures` by `sessionid` and `slot`."""
    return (
        with_time_slot(hits_df, gap_minutes)
        .groupBy("sessionid", "slot")
        .agg(
            F.min("time").alias("visit_start"),
            F.max("time").alias("visit_end"),
            F.count("*").alias("hits"),
            *measures,
        )
    )


def assign_spans_to_visits(
    spans_df: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Add `visit_no` to each span, starting at 1 per `sessionid`. Spans may overlap."""
    visitor_window = Window.partitionBy("sessionid").orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = F.col("visit_start") < prev_max_end + seconds(
        visit_timeout_seconds(gap_minutes)
    )
    return (
        spans_df.withColumn("_opens", F.when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("_opens").over(visitor_window))
        .drop("_opens")
    )


def merge_spans(
    spans_df: DataFrame, *measures: Column, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Aggregate `visit_start`, `visit_end`, `hits` and `measures` by `sessionid` and `visit_no`."""
    return (
        assign_spans_to_visits(spans_df, gap_minutes)
        .groupBy("sessionid", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("hits").alias("hits"),
            *measures,
        )
    )


def sessionize_hits(
    hits_df: DataFrame,
    min_exprs: Mapping[str, Column] | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Return one row per visit: `sessionid`, `visit_no`, `visit_start`, `visit_end` and `hits`.

    Every hit must have a timestamp; null `sessionid` values are treated as one visitor. Each entry
    in `min_exprs` adds a column with the minimum of that expression over the visit.
    """
    min_exprs = min_exprs or {}
    span_aggs = [F.min(expr).alias(name) for name, expr in min_exprs.items()]
    visit_aggs = [F.min(name).alias(name) for name in min_exprs]
    spans_df = build_spans(hits_df, *span_aggs, gap_minutes=gap_minutes)
    return merge_spans(spans_df, *visit_aggs, gap_minutes=gap_minutes)


def visits_with_entry_keys(
    star_df: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return visits with the `district`, `referer`, `useragent` and `url` of their earliest hit.

    Timestamp ties are broken by those keys in ascending order, nulls last.
    """
    tiebreakers = [
        expr
        for key in ENTRY_KEYS
        for expr in (F.isnull(key).alias(f"no_{key}"), F.col(key))
    ]
    visits_df = sessionize_hits(
        filter_identified_hits(star_df),
        {"entry": F.struct("time", *tiebreakers)},
        gap_minutes,
    )
    return visits_df.select("*", *[f"entry.{key}" for key in ENTRY_KEYS]).drop("entry")


def with_visit_number(hits_df: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add `visit_no` to identified hits. A visitor's hits with the same timestamp share a visit."""
    spans_df = assign_spans_to_visits(
        build_spans(hits_df, gap_minutes=gap_minutes), gap_minutes
    )
    visit_numbers_df = spans_df.select("sessionid", "slot", "visit_no")
    return (
        with_time_slot(hits_df, gap_minutes)
        .join(visit_numbers_df, ["sessionid", "slot"], "left")
        .drop("slot")
    )


def visit_fact(star_df: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return identified hits with `visit_no` and five foreign keys under their published names."""
    sessionized_df = with_visit_number(
        filter_identified_hits(star_df), gap_minutes
    ).withColumnsRenamed(FACT_KEYS)
    return sessionized_df.select("sessionid", "time", *FACT_KEYS.values(), "visit_no")


def visit_steps(
    hits_df: DataFrame, step_col: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return each visit's navigation steps over the non-null values of `step_col`.

    A step is a distinct (`sessionid`, `time`, `step_col`) with its `hits` and `visit_no`. Steps are
    ordered by `time`, then `step_col`. `previous` holds those two values for the preceding step and
    is null for the first step of a visit. Hits with a null `step_col` only extend the visit.
    """
    step = F.when(F.col(step_col).isNotNull(), F.struct("time", step_col))
    preceding_frame = (Window.unboundedPreceding, -1)

    # Each slot is sorted independently; a leading seed row carries its `visit_no` and prior step.
    spans_df = build_spans(hits_df, F.max(step).alias("step"), gap_minutes=gap_minutes)
    visit_window = (
        Window.partitionBy("sessionid", "visit_no")
        .orderBy("slot")
        .rowsBetween(*preceding_frame)
    )
    seed_df = assign_spans_to_visits(spans_df, gap_minutes).select(
        "sessionid", "slot", "visit_no", F.max("step").over(visit_window).alias("step")
    )
    steps_df = (
        hits_df.filter(F.col(step_col).isNotNull())
        .groupBy("sessionid", "time", step_col)
        .agg(F.count("*").alias("hits"))
        .withColumn("step", step)
    )
    slot_window = Window.partitionBy("sessionid", "slot").orderBy(
        F.asc_nulls_first("time"), step_col
    )
    return (
        with_time_slot(steps_df, gap_minutes)
        .unionByName(seed_df, allowMissingColumns=True)
        .select(
            "sessionid",
            "time",
            step_col,
            "hits",
            F.first("visit_no")
            .over(slot_window.rowsBetween(*preceding_frame))
            .alias("visit_no"),
            F.lag("step").over(slot_window).alias("previous"),
        )
        .filter(F.col("time").isNotNull())
    )


def drop_last_visits(visits_df: DataFrame) -> DataFrame:
    """Drop the latest visit of each visitor who has more than one."""
    last_visit_no = F.max("visit_no").over(Window.partitionBy("sessionid"))
    should_keep = (F.col("visit_no") == 1) | (F.col("visit_no") < last_visit_no)
    return visits_df.withColumn("_kept", should_keep).filter("_kept").drop("_kept")


def with_depth_and_duration(visits_df: DataFrame) -> DataFrame:
    """Add the published visit depth (`steplength`) and duration (`timelength`) columns."""
    duration = format_duration("visit_start", "visit_end")
    return visits_df.withColumns({"steplength": F.col("hits"), "timelength": duration})


def cast_depth_to_int(visits_df: DataFrame) -> DataFrame:
    """Cast `steplength` to a 32-bit integer, as some consumers expect. Fails on overflow."""
    overflow_error = F.raise_error(
        F.format_string("a visit of %d hits needs 64 bits", "steplength")
    )
    int_depth = F.col("steplength").try_cast("int")
    return visits_df.withColumn("steplength", F.coalesce(int_depth, overflow_error))


def visit_lengths(
    star_df: DataFrame,
    hours: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    drop_last: bool = False,
) -> DataFrame:
    """Return `sessionid`, `steplength` and `timelength` for each visit.

    Only hits that match the time dimension (`hours`) are included. `drop_last` reproduces the
    historical metrics, which exclude each returning visitor's last visit.
    """
    hits_df = filter_known_hours(star_df.filter(F.col("time").isNotNull()), hours)
    visits_df = sessionize_hits(hits_df, gap_minutes=gap_minutes)
    if drop_last:
        visits_df = drop_last_visits(visits_df)
    return with_depth_and_duration(visits_df).select(
        "sessionid", "steplength", "timelength"
    )
