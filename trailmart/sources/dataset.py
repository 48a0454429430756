"""Access to a dataset, the directory that contains the warehouse's input tables."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.sources import layouts
from trailmart.sources.tables import NAME_PLACEHOLDER, get_table_location, open_table

TABLE_LAYOUTS = {
    "access_log": layouts.LOG_LINES,
    "request_log": layouts.REQUESTS,
    "star_hits": layouts.STAR,
    "ip_range_lines": layouts.LOOKUP_LINES,
    "agent_lines": layouts.LOOKUP_LINES,
    "topic_rule_lines": layouts.LOOKUP_LINES,
    "dim_file_lines": layouts.MEMBER_LINES,
    **{dimension.name: dimension.layout for dimension in layouts.DIMENSIONS},
}


def get_dataset_store(dataset_dir: str) -> str:
    """Return the store location template for a directory of `<name>.parquet` tables."""
    return f"{dataset_dir}/{NAME_PLACEHOLDER}.parquet"


def get_table_path(dataset_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return get_table_location(get_dataset_store(dataset_dir), table_name)


def load(spark: SparkSession, dataset_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset."""
    return open_table(
        spark, get_table_path(dataset_dir, table_name), TABLE_LAYOUTS[table_name]
    ).read()
