"""Run ad hoc SQL over the warehouse tables and register them in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.sources import catalog
from trailmart.sources.dataset import TABLE_LAYOUTS
from trailmart.sources.layouts import DIMENSIONS
from trailmart.sources.tables import (
    CatalogTable,
    ParquetTable,
    get_table_location,
    open_table,
)

STAR_SCHEMA = ("star_hits", *(dimension.name for dimension in DIMENSIONS))


def adhoc_sql(
    spark: SparkSession,
    *,
    statement: str,
    tables: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a SQL statement over the warehouse tables.

    Tables in the `tables` folder are exposed as views named `star_hits`, `request_log`, `dim_topic`
    and so on. Any other table name is resolved against `database` in the catalog.
    """
    existing_tables = _get_existing_tables(spark, tables) if tables else {}
    views = {name: table.read() for name, table in existing_tables.items()}
    return catalog.run_sql_with_views(spark, statement, views, database)


def register_tables(spark: SparkSession, *, tables: str, database: str) -> None:
    """Register the warehouse tables in a folder as external tables in a catalog database.

    Rerun it to register newly added partitions.
    """
    catalog.create_database(spark, database)
    for name, table in _get_existing_tables(spark, tables).items():
        catalog.create_table(spark, f"{database}.{name}", table.layout, table.folder)


def load_external_warehouse(
    spark: SparkSession, *, tables: str, database: str, locations: str
) -> None:
    """Load the star table and its dimensions from `tables` into external tables in `database`.

    Missing tables are created in subfolders of `locations`. Dimensions are fully overwritten; in
    the star table, only the date partitions in the input are. Dropping a table keeps its files.
    """
    catalog.create_database(spark, database)
    for name in STAR_SCHEMA:
        layout = TABLE_LAYOUTS[name]
        rows = open_table(spark, get_table_location(tables, name), layout).read()
        table = CatalogTable(
            spark, f"{database}.{name}", layout, get_table_location(locations, name)
        )
        if layout.partition_by:
            table.replace_partitions(rows)
        else:
            table.replace(rows)


def _get_existing_tables(spark: SparkSession, store: str) -> dict[str, ParquetTable]:
    known_tables = {
        name: ParquetTable(spark, get_table_location(store, name), layout)
        for name, layout in TABLE_LAYOUTS.items()
    }
    return {name: table for name, table in known_tables.items() if table.exists()}
