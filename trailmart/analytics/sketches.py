"""Approximate metrics from mergeable sketches whose size does not grow with traffic volume."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.times import day_of, seconds_between, week_of
from trailmart.operators.visits import filter_identified_hits, sessionize_hits
from trailmart.plans.ordered import with_row_number
from trailmart.plans.snapshots import snapshot

# Sketches have 2^15 entries, for a standard error of about 0.6%.
_SKETCH_BITS = 15
# Quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Large sketches are first merged in this many salted groups, so no single task merges them all.
_MERGE_GROUPS = 256


def daily_visitor_sketches(star: DataFrame) -> DataFrame:
    """Compute exact `pv` and a HyperLogLog sketch of `visitors` for each `day`."""
    return (
        filter_identified_hits(star)
        .groupBy(day_of("time").alias("day"))
        .agg(
            F.count("*").alias("pv"),
            F.hll_sketch_agg(_visitor_key(), _SKETCH_BITS).alias("visitors"),
        )
    )


def visitors_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into `pv` and estimated `uv` per day, week, month and overall."""
    periods = {
        "day": F.col("day"),
        "week": week_of("day"),
        "month": F.trunc("day", "month"),
        "all": sketches.select(F.min("day")).scalar(),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["pv", "visitors"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("pv").alias("pv"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("uv"),
        )
    )


def approx_visit_quantiles(star: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of visit `steps` and `seconds`, by visit start day."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "value", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        sessionize_hits(filter_identified_hits(star))
        .select(
            day_of("visit_start").alias("day"),
            F.col("hits").alias("steps"),
            seconds_between("visit_start", "visit_end").alias("seconds"),
        )
        .unpivot("day", ["steps", "seconds"], "metric", "value")
        .groupBy("day", "metric")
        .agg(
            F.count("*").alias("visits"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def approx_heavy_hitters(
    requests: DataFrame,
    fields: Sequence[str] = ("ip", "sessionid", "url", "referer"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values that make up at least `min_share` of a field's non-null values, in one pass.

    The count error is at most `min_share / 10` of the field's total, so every heavy hitter is
    returned, and no value with a true share below `0.8 * min_share` is.
    """
    max_error = min_share / 10
    # A frequent-items sketch has an error bound of 3.5 / capacity times the number of input values.
    capacity = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    return (
        requests.unpivot([], list(fields), "field", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("field", _merge_salt())
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
        )
        .groupBy("field")
        .agg(F.sum("total").alias("total"), F.expr(estimate_sql).alias("top"))
        .select("field", "total", F.inline("top").alias("value", "requests"))
        .filter(F.col("requests") >= F.col("total") * (min_share - max_error))
        .drop("total")
    )


def approx_audience_overlap(star: DataFrame) -> DataFrame:
    """Estimate `combined` (union) and `shared` (intersection) visitors per traffic source pair.

    Each source's hits are aggregated into one theta sketch, and only the sketches are compared.
    """
    audience_sketches = snapshot(
        star.filter(F.col("sessionid").isNotNull() & F.col("referer").isNotNull())
        .groupBy("referer", _merge_salt())
        .agg(F.theta_sketch_agg(_visitor_key(), _SKETCH_BITS).alias("audience"))
        .groupBy("referer")
        .agg(F.theta_union_agg("audience", _SKETCH_BITS).alias("audience"))
    )
    numbered = with_row_number(audience_sketches, "number", ["referer"])
    sources = numbered.select("referer", "audience", "number")
    sources_b = (
        sources.toDF("source_b", "audience_b", "own_number")
        .filter(F.col("own_number") > 1)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("own_number") - 1)))
    )
    combined = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _SKETCH_BITS)
    )
    shared = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return sources_b.join(
        sources.toDF("source_a", "audience_a", "number"), "number"
    ).select(
        "source_a",
        "source_b",
        combined.alias("combined"),
        F.least(shared, combined).alias("shared"),
    )


def _merge_salt() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def _visitor_key() -> Column:
    # Hash the cookie because sketches ignore empty strings, which are valid cookies here.
    return F.xxhash64("sessionid")
