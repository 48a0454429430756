"""Page views and visitors over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where
from trailmart.functions.times import at_hour, day_of, week_of
from trailmart.operators.star import FACT_KEYS
from trailmart.operators.visits import filter_identified_hits, sessionize_hits
from trailmart.plans.ordered import top_n_per_group
from trailmart.sources.layouts import LABEL_DIMENSIONS

_BASELINE_DAYS = 7


def daily_top_topics(star: DataFrame, topics: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` most viewed topics per day. Ties share a `rank` but never add rows."""
    totals = (
        star.dropna(subset=["time", "url"])
        .groupBy(day_of("time").alias("day"), F.col("url").alias("id"))
        .agg(F.count("*").alias("hits"))
        .join(topics.dropna(), "id")
        .groupBy("day", "topic")
        .agg(F.sum("hits").alias("sum_pv"))
    )
    top_topics = top_n_per_group(totals, count, ["day"], [F.desc("sum_pv"), "topic"])
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("sum_pv")))
    return top_topics.select("day", "topic", "sum_pv", rank.alias("rank"))


def daily_traffic_summary(star: DataFrame) -> DataFrame:
    """Count daily page views, visitors, distinct IPs, new visitors, visits started and bounces."""
    traffic = (
        star.filter(F.col("time").isNotNull())
        .groupBy(day_of("time").alias("day"))
        .agg(
            F.count("*").alias("pv"),
            F.count_distinct("sessionid").alias("uv"),
            F.count_distinct("ip").alias("ips"),
        )
    )
    visit_metrics = (
        sessionize_hits(filter_identified_hits(star))
        .groupBy(day_of("visit_start").alias("day"))
        .agg(
            F.count_if(F.col("visit_no") == 1).alias("new_uv"),
            F.count("*").alias("visits"),
            F.count_if(F.col("hits") == 1).alias("bounces"),
        )
    )
    return traffic.join(visit_metrics, "day", "left").fillna(0)


def pv_uv_cube(star: DataFrame) -> DataFrame:
    """Count page views and exact visitors for every combination of device, source and topic.

    `rolled_up` is a bitmask that distinguishes subtotals from null keys: 4 if device is rolled up,
    2 for source and 1 for topic. Hits are pre-aggregated per visitor before the cube expands each
    row into eight grouping sets.
    """
    keys = ("devicetypeid", "refererhostid", "columnid")
    return (
        star.withColumnsRenamed(FACT_KEYS)
        .groupBy("sessionid", *keys)
        .agg(F.count("*").alias("hits"))
        .cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("hits").alias("pv"),
            F.count_distinct("sessionid").alias("uv"),
        )
        .select("rolled_up", *keys, "pv", "uv")
    )


def hourly_pv(star: DataFrame) -> DataFrame:
    """Count page views (`pv`) per `day` and `hour`, omitting hours without hits."""
    return (
        star.filter(F.col("time").isNotNull())
        .groupBy(day_of("time").alias("day"), F.hour("time").alias("hour"))
        .agg(F.count("*").alias("pv"))
    )


def fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill hourly counts so that every `day` in the input has all 24 hours."""
    return (
        hourly_counts.withColumn("each", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy("day", "each")
        .agg(sum_where(F.col("hour") == F.col("each"), "pv"))
        .toDF("day", "hour", "pv")
    )


def hourly_pv_anomalies(
    star: DataFrame, factor: int = 3, margin: int = 10
) -> DataFrame:
    """Compare each hour's `pv` with its `baseline`, that hour's median over the prior seven days.

    The `verdict` is `spike` or `drop` if one exceeds `factor` times the other by more than
    `margin`. The first seven days have no full baseline and are excluded.
    """
    hour_window = Window.partitionBy("hour").orderBy(F.unix_date("day"))
    pv_history = F.collect_list("pv").over(
        hour_window.rangeBetween(-_BASELINE_DAYS, -1)
    )
    # Days without hits are missing from the list. They count as 0, so they would sort last.
    median = F.coalesce(
        F.get(F.sort_array(pv_history, asc=False), _BASELINE_DAYS // 2), F.lit(0)
    )
    days_since_start = F.datediff("day", F.min("day").over(hour_window))
    pv, baseline = F.col("pv"), F.col("baseline")
    anomaly_label = (
        F.when(pv > factor * baseline + margin, "spike")
        .when(baseline > factor * pv + margin, "drop")
        .otherwise("normal")
    )
    return (
        fill_missing_hours(hourly_pv(star))
        .withColumns({"baseline": median, "age": days_since_start})
        .filter(F.col("age") >= _BASELINE_DAYS)
        .select(
            at_hour("day", "hour").alias("hour_start"),
            pv,
            baseline,
            anomaly_label.alias("verdict"),
        )
    )


def explain_weekly_pv_change(star: DataFrame) -> DataFrame:
    """Break down week-over-week page-view growth by region, source, device and topic.

    Consecutive weeks are compared only if both have hits. In each `dimension` the contributions
    sum to the week's growth rate, and `rank` orders the ids by absolute change.
    """
    keys = [dimension.key for dimension in LABEL_DIMENSIONS]
    weekly_counts = (
        star.filter(F.col("time").isNotNull())
        .select(week_of("time").alias("week"), *keys)
        .unpivot("week", keys, "dimension", "id")
        .groupBy("week", "dimension", "id")
        .count()
    )
    stack_weeks_sql = (
        "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, now, before)"
    )
    week_window = Window.partitionBy("week_start", "dimension")
    pv_change = F.col("pv") - F.col("previous_pv")
    return (
        weekly_counts.selectExpr("dimension", "id", stack_weeks_sql)
        .groupBy("week_start", "dimension", "id")
        .agg(F.sum("now").alias("pv"), F.sum("before").alias("previous_pv"))
        .withColumns(
            {
                "contribution": F.try_divide(
                    pv_change, F.sum("previous_pv").over(week_window)
                ),
                "rank": F.rank().over(week_window.orderBy(F.abs(pv_change).desc())),
                "_total": F.sum("pv").over(week_window),
            }
        )
        .filter("contribution IS NOT NULL AND _total > 0")
        .drop("_total")
    )
