"""Region history per visitor, modeled as SCD Type 2 validity intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName
from trailmart.functions.requests import is_present
from trailmart.functions.times import hour_start


def get_region_observations(star_df: DataFrame) -> DataFrame:
    """Return the minimum `district` for each `sessionid` and `time`."""
    return (
        star_df.filter(is_present("sessionid"))
        .dropna(subset=["time", "district"])
        .groupBy("sessionid", "time")
        .agg(F.min("district").alias("district"))
    )


def build_region_history(star_df: DataFrame) -> DataFrame:
    """Return one row per visitor and interval in a region (`districtid`), numbered by `version`.

    An interval runs from its first hit to the first hit of the next; the last is open-ended.
    Unchanged observations are dropped within each hour first, to shrink the per-visitor sort.
    """
    visitor_window = Window.partitionBy("sessionid").orderBy("time")
    changes_df = _filter_region_changes(
        _filter_region_changes(
            get_region_observations(star_df), "sessionid", hour_start("time")
        ),
        "sessionid",
    )
    return changes_df.select(
        "sessionid",
        F.count("*").over(visitor_window).alias("version"),
        F.col("district").alias("districtid"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(visitor_window).alias("valid_to"),
    )


def _filter_region_changes(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    prev_district = F.lag("district").over(
        Window.partitionBy(*partition_cols).orderBy("time")
    )
    return (
        df.withColumn("_before", prev_district)
        .filter("NOT district <=> _before")
        .drop("_before")
    )
