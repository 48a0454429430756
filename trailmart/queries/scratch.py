"""Temporary tables, databases and directories for running jobs without modifying the dataset."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from trailmart.plans.combine import run_together
from trailmart.plans.snapshots import create_scratch_folder
from trailmart.sources import catalog
from trailmart.sources.dataset import TABLE_LAYOUTS, load
from trailmart.sources.layouts import Dimension, TableLayout
from trailmart.sources.tables import ParquetTable, open_dimension_table
from trailmart.sources.text_files import write_log_files


def new_scratch_table(spark: SparkSession, layout: TableLayout) -> ParquetTable:
    """Return a handle to a scratch Parquet table that has not been written yet."""
    return ParquetTable(spark, f"{create_scratch_folder(spark)}/table", layout)


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database and return its name. Its files last until the application exits."""
    database = f"trailmart_{uuid4().hex}"
    catalog.create_database(spark, database, create_scratch_folder(spark))
    return database


def copy_dataset_table(
    spark: SparkSession, folder: str, table_name: str
) -> ParquetTable:
    """Copy a dataset table to a scratch table with the warehouse's partitioning."""
    table = new_scratch_table(spark, TABLE_LAYOUTS[table_name])
    table.replace(load(spark, folder, table_name))
    return table


def copy_dimensions(
    spark: SparkSession, folder: str, dimensions: Iterable[Dimension]
) -> str:
    """Copy the given dimension tables to a scratch store and return its path."""
    store = create_scratch_folder(spark)
    copy_tasks = [
        partial(
            open_dimension_table(spark, store, dim).replace,
            load(spark, folder, dim.name),
        )
        for dim in dimensions
    ]
    run_together(spark, copy_tasks)
    return store


def log_files(spark: SparkSession, folder: str) -> str:
    """Write the dataset's archived log lines to text files and return their directory."""
    log_dir = f"{create_scratch_folder(spark)}/logs"
    write_log_files(load(spark, folder, "access_log"), log_dir)
    return log_dir
