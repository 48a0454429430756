"""Read logs, lookup files and dimension member files as one row per line.

Every reader accepts either text files (a file, directory or glob pattern) or an archive: a Parquet
table of lines whose location ends in `.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.plans.ordered import with_row_number
from trailmart.plans.snapshots import snapshot
from trailmart.sources.layouts import LOG_LINES, LOOKUP_LINES, MEMBER_LINES
from trailmart.sources.tables import ParquetTable


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read access logs as `line_id`, `log_file` and `line`. Only archived lines have an ID."""
    if _is_archive(location):
        return ParquetTable(spark, location, LOG_LINES).read()
    return to_log_lines(spark.read.text(location))


def to_log_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame from Spark's text source to the log line schema."""
    return text_df.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("_metadata.file_name").alias("log_file"),
        F.col("value").alias("line"),
    )


def write_log_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write archived log lines as text files to a new directory."""
    lines_df.select("line").write.text(output_dir)


def read_lookup_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a lookup file as `line_no` and `line`. Line order breaks ties between matches.

    Lines are numbered consecutively from 1 across all files, in path order.
    """
    if _is_archive(location):
        return ParquetTable(spark, location, LOOKUP_LINES).read()
    lines_df = spark.read.text(location).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered_df = with_row_number(
        snapshot(lines_df), "line_no", ["file", "block", "place"]
    )
    return numbered_df.select(*LOOKUP_LINES.columns)


def read_member_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read files listing new dimension members as `file_name` and `line`."""
    if _is_archive(location):
        return (
            ParquetTable(spark, location, MEMBER_LINES)
            .read()
            .select("file_name", "line")
        )
    return spark.read.text(location).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
