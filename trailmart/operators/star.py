"""The star table, which has one row (a hit) per successful request, and its fact views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.referers import source_id
from trailmart.functions.text import empty_as_null
from trailmart.plans.combine import remap_values
from trailmart.plans.snapshots import snapshot
from trailmart.sources.layouts import (
    DEVICE,
    DATE_PARTITION_COLUMNS,
    LOCATION,
    STAR,
    TIME,
    TOPIC,
    Dimension,
)

LOOKUP_DIMENSIONS = (LOCATION, DEVICE, TOPIC, TIME)

# Maps star table foreign keys to their published fact table names. `columnid` is the site topic.
FACT_KEYS = {
    "timeid": "timeid",
    "district": "districtid",
    "referer": "refererhostid",
    "useragent": "devicetypeid",
    "url": "columnid",
}


def build_star_rows(
    classified_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace the labels in classified requests with dimension ids.

    A label missing from its dimension yields a null key. A label duplicated in its dimension
    yields one row per match.
    """
    df = with_time_key(classified_df, dimensions[TIME])
    for dimension in (LOCATION, DEVICE, TOPIC):
        df = remap_values(
            df, dimension.key, dimensions[dimension].select(dimension.label, "id")
        )
    partition_cols = {name: empty_as_null(name) for name in DATE_PARTITION_COLUMNS}
    return df.withColumns({"referer": source_id("referer"), **partition_cols}).select(
        *STAR.columns
    )


def with_time_key(df: DataFrame, time_dim_df: DataFrame) -> DataFrame:
    """Add `timeid` by joining the time dimension on the partition date and the hour of `time`."""
    lookup_df = time_dim_df.select("id", "year", "month", "day", "hour").toDF(
        "timeid", *DATE_PARTITION_COLUMNS, "_hour"
    )
    joined_df = df.withColumn("_hour", F.hour("time")).join(
        lookup_df, [*DATE_PARTITION_COLUMNS, "_hour"], "left"
    )
    return joined_df.select(*df.columns, "timeid")


def filter_known_hours(star_df: DataFrame, time_dim_df: DataFrame) -> DataFrame:
    """Keep hits whose `timeid` exists in the time dimension."""
    return star_df.join(
        time_dim_df.select(F.col("id").alias("timeid")), "timeid", "left_semi"
    )


def pv_fact(star_df: DataFrame) -> DataFrame:
    """Build the page view fact table: one row per hit with five foreign keys and a `pv` of 1."""
    return star_df.withColumnsRenamed(FACT_KEYS).select(
        *FACT_KEYS.values(), F.lit(1).alias("pv")
    )


def with_pv_total(fact_df: DataFrame, key: str) -> DataFrame:
    """Add `sum_pv`, the total page views per `key`. Null keys form a single group.

    Uses an aggregate and join because a window would shuffle all rows of a hot key to one task.
    """
    totals_df = snapshot(
        fact_df.groupBy(F.col(key).alias("_key")).agg(F.sum("pv").alias("sum_pv"))
    )
    return fact_df.join(totals_df, F.col(key).eqNullSafe(F.col("_key")), "left").drop(
        "_key"
    )


def partition_summary(star_df: DataFrame) -> DataFrame:
    """Return control totals per date partition: hits, visitors, hits with a topic, latest time."""
    return star_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("hits"),
        F.count_distinct("sessionid").alias("sessions"),
        F.count("url").alias("with_topic"),
        F.max("time").alias("last_time"),
    )
