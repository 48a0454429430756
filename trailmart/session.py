"""SparkSession setup for CLI jobs, and temporary config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache holds (100).
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a SparkSession tuned for this library, or return the active one.

    Results never depend on these settings, so every function works in any other session too.
    """
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def counts_from_footers(spark: SparkSession) -> Iterator[None]:
    """Enable aggregate pushdown so table and partition row counts come from Parquet footers.

    The tables must be both opened and counted inside the `with` block.
    """
    with (
        setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        # Only the DataSource V2 Parquet reader supports aggregate pushdown.
        setting(spark, "spark.sql.sources.useV1SourceList", ""),
    ):
        yield
