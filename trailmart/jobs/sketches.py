"""Jobs that store daily visitor sketches and roll them up without rescanning the hits."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics.sketches import daily_visitor_sketches, visitors_per_period
from trailmart.sources.layouts import STAR, TableLayout
from trailmart.sources.tables import open_table

VISITOR_SKETCHES = TableLayout("day DATE, pv BIGINT, visitors BINARY")


def store_visitor_sketches(
    spark: SparkSession, *, star_table: str, sketch_table: str
) -> None:
    """Overwrite the sketch table with one compact, mergeable visitor sketch per day."""
    star_df = open_table(spark, star_table, STAR).read()
    open_table(spark, sketch_table, VISITOR_SKETCHES).replace(
        daily_visitor_sketches(star_df)
    )


def estimate_unique_visitors(spark: SparkSession, *, sketch_table: str) -> DataFrame:
    """Estimate unique visitors per day, week, month and overall from the stored sketches."""
    return visitors_per_period(open_table(spark, sketch_table, VISITOR_SKETCHES).read())
