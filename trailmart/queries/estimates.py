"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import audience, sketches
from trailmart.jobs import sketches as jobs
from trailmart.queries.scratch import new_scratch_table
from trailmart.sources.dataset import load, get_table_path


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique visitors per day, week, month and overall from stored daily sketches."""
    sketch_path = new_scratch_table(spark, jobs.VISITOR_SKETCHES).folder
    star_path = get_table_path(folder, "star_hits")
    jobs.store_visitor_sketches(spark, star_table=star_path, sketch_table=sketch_path)
    return jobs.estimate_unique_visitors(spark, sketch_table=sketch_path)


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of visit depth and duration."""
    return sketches.approx_visit_quantiles(load(spark, folder, "star_hits"))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent IP addresses, cookies, request lines and referers."""
    return sketches.approx_heavy_hitters(load(spark, folder, "request_log"))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of traffic sources."""
    return sketches.approx_audience_overlap(load(spark, folder, "star_hits"))


def sample_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits for a deterministic 10% sample of visitors."""
    return audience.sample_visitors(load(spark, folder, "star_hits"))
