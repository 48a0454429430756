"""Helpers for databases, tables and views in the Spark session catalog."""

from collections.abc import Mapping
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from trailmart.session import setting
from trailmart.sources import storage
from trailmart.sources.layouts import TableLayout

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Config and temporary views are session-scoped, and threads may share a session.
_overwrite_mode_lock = Lock()
_views_lock = Lock()


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, storing its managed tables at `location` if given."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        statement += " LOCATION :folder"
        location = storage.qualify_path(spark, location)
    spark.sql(statement, args={"name": name, "folder": location})


def create_table(
    spark: SparkSession,
    name: str,
    layout: TableLayout,
    location: str | None = None,
    storage_format: str = "parquet",
) -> None:
    """Create a table if it does not exist: external if `location` is given, otherwise managed."""
    if not storage_format.isalnum():
        raise ValueError(f"{storage_format!r} is not the name of a storage format")
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({layout.schema}) USING {storage_format}"
    if layout.partition_by:
        statement += f" PARTITIONED BY ({', '.join(layout.partition_by)})"
    if location:
        statement += " LOCATION :folder"
        location = storage.qualify_path(spark, location)
        storage.create_directory(spark, location)
    spark.sql(statement, args={"name": name, "folder": location})
    if location and layout.partition_by:
        spark.catalog.recoverPartitions(name)


def insert_overwrite(
    df: DataFrame, table_name: str, only_present_partitions: bool
) -> None:
    """Overwrite a table, or only the partitions present in `df`. Columns are matched by position.

    `insertInto` ignores the `partitionOverwriteMode` writer option, so the session config is
    overridden for the duration of the write.
    """
    mode = "dynamic" if only_present_partitions else "static"
    with _overwrite_mode_lock, setting(df.sparkSession, _OVERWRITE_MODE, mode):
        df.write.insertInto(table_name, overwrite=True)


def run_sql_with_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    database: str | None = None,
) -> DataFrame:
    """Run a SQL statement with `views` as temporary views, resolving other tables in `database`.

    The session's current database and temporary views are restored afterwards.
    """
    catalog = spark.catalog
    with _views_lock, ExitStack() as cleanup:
        if database:
            cleanup.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
            catalog.setCurrentDatabase(database)
        for name, df in views.items():
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary:
                cleanup.callback(spark.table(name).createTempView, name)
            cleanup.callback(catalog.dropTempView, name)
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
