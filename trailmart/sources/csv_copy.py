"""Lossless CSV exports of tables, for systems that do not support Parquet.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as `""`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trailmart.sources.layouts import TableLayout

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_copy(df: DataFrame, path: str, files: int = 1) -> None:
    """Overwrite `path` with `files` uncompressed CSV files, each with a header.

    Use `files=0` for large tables: it skips the shuffle and writes one file per task.
    """
    if files:
        df = df.repartition(files)
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite", compression="none")


def read_csv_copy(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read a CSV export, failing on any header or record that does not match the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=layout.schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        # Spark substitutes this sentinel for missing values, then parses it as null. With the
        # default sentinel, the empty string, quoted empty strings would also become null.
        nullValue=uuid4().hex,
    )
