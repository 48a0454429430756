"""A common interface for Parquet, catalog and JDBC tables, each identified by a location string.

/data/star, s3a://bucket/star      a directory of Parquet files
table:web.star                     a table in the session catalog
table:web.star:orc@/data/star      the same, created with that format and path if missing
jdbc:mysql://host/reports#pv_fact  a database table
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from secrets import randbits
from typing import Self
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from trailmart.plans.snapshots import release, snapshot
from trailmart.sources import catalog, storage
from trailmart.sources.layouts import DIMENSIONS, Dimension, TableLayout

CATALOG_PREFIX = "table:"
JDBC_PREFIX = "jdbc:"
JDBC_SETTINGS_PREFIX = "spark.trailmart.jdbc."
NAME_PLACEHOLDER = "{name}"

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


class Table(ABC):
    """A persistent table with a declared layout. Writes resolve columns by name."""

    def __init__(self, spark: SparkSession, layout: TableLayout):
        self.spark = spark
        self.layout = layout

    @abstractmethod
    def create_if_absent(self) -> Self:
        """Create an empty table if it does not exist, and return `self`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows with the declared schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, creating the table if it does not exist."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        With `regroup=False` the rebalance shuffle is skipped and each task writes its own rows.
        """

    def load_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in `df` and read them back from the table."""
        snapshot_df = snapshot(df.select(*self.layout.columns))
        self.replace_partitions(snapshot_df)
        partition_names = self.partitions_of(snapshot_df)
        release(snapshot_df)
        return self.read_partitions(partition_names)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = [
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in self.layout.types.items()
        ]
        return self.spark.range(1).selectExpr(*columns).limit(0)

    def partition_name(self) -> Column:
        """Return each row's partition name, such as `2024/01/05`. Nulls become empty segments."""
        segments = [
            F.url_encode(F.col(name).cast("string"))
            for name in self.layout.partition_by
        ]
        return F.array_join(F.array(*segments), "/", "")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions present in `df`."""
        names_df = (
            df.select(*self.layout.partition_by)
            .distinct()
            .select(self.partition_name())
        )
        return sorted({name for (name,) in names_df.collect()})

    def read_partitions(self, partition_names: Sequence[str]) -> DataFrame:
        """Read the named partitions, pruning all others."""
        df = self.read()
        # Plain column predicates can also be pushed down to catalogs, databases and Parquet scans.
        for index, name in enumerate(self.layout.partition_by):
            segments = {
                unquote_plus(partition.split("/")[index])
                for partition in partition_names
            }
            values = [
                F.lit(segment).cast(self.layout.types[name])
                for segment in sorted(segments - {""})
            ]
            df = df.filter(
                F.col(name).isin(values) | (F.isnull(name) & F.lit("" in segments))
            )
        return df.filter(self.partition_name().isin(list(partition_names)))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given days from a table whose first partition column is a date."""
        return self.read().filter(F.col(self.layout.partition_by[0]).isin(list(days)))

    def _conformed(self, df: DataFrame) -> DataFrame:
        dtypes = self.layout.types.items()
        return df.select(
            *[F.col(name).try_cast(dtype).alias(name) for name, dtype in dtypes]
        )

    def _arranged(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Select the table's columns and optionally rebalance by its partition columns.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        df = df.select(*self.layout.columns)
        partition_by = self.layout.partition_by
        return df.hint("rebalance", *partition_by) if partition_by and regroup else df


class ParquetTable(Table):
    """A Parquet directory. The explicit schema keeps partition values like `01` as strings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        rows_per_file: int | None = None,
    ):
        super().__init__(spark, layout)
        self.folder = folder
        self._options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return storage.exists(self.spark, self.folder)

    def is_streamed(self) -> bool:
        """Return whether a streaming sink log exists. If so, readers see only committed files."""
        return storage.exists(self.spark, f"{self.folder}/_spark_metadata")

    def create_if_absent(self) -> Self:
        if not self.exists():
            storage.create_directory(self.spark, self.folder)
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.layout.schema)
        return reader.parquet(self.folder).select(*self.layout.columns)

    def append(self, df: DataFrame) -> None:
        # Use a random attempt ID: Hadoop commits the output of all completed tasks that share an
        # ID, which would otherwise include output left behind by a killed job.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", randbits(31)
        )
        writer.parquet(self.folder, mode="append")

    def replace(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.parquet(self.folder, mode="overwrite")

    def replace_partitions(self, df: DataFrame, *, regroup: bool = True) -> None:
        writer = self._writer(df, regroup).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder, mode="overwrite")

    def load_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions in `df` and read them back, identifying them by new files."""
        existing_files_df = snapshot(self.files()) if self.exists() else None
        self.replace_partitions(df)
        if existing_files_df is None:
            return self.read()
        new_files_df = self.files().join(existing_files_df, "path", "left_anti")
        return self.read_partitions(self.partitions_of(new_files_df))

    def empty_partition(self, name: str) -> None:
        """Truncate the named partition."""
        values = [unquote_plus(segment) for segment in name.split("/")]
        partition_path = storage.get_partition_path(
            self.spark, self.layout.partition_by, values
        )
        empty_df = self.no_rows().drop(*self.layout.partition_by)
        self._refuse_if_streamed()
        empty_df.write.parquet(f"{self.folder}/{partition_path}", mode="overwrite")

    def files(self) -> DataFrame:
        """Return each data file's `path` and partition values, or no rows for an empty table."""
        if self.read().isEmpty():
            return self.no_rows().select(
                F.lit("").alias("path"), *self.layout.partition_by
            )
        partition_fields = [
            f"{name} {self.layout.types[name]}" for name in self.layout.partition_by
        ]
        schema = ", ".join([_FILE_SCHEMA, *partition_fields])
        files_df = self.spark.read.format("binaryFile").schema(schema).load(self.folder)
        return files_df.select("path", *self.layout.partition_by)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        paths = [self._day_folder(day) for day in days]
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        if not existing_paths:
            return self.no_rows()
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.folder
        )
        return reader.parquet(*existing_paths).select(*self.layout.columns)

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite the entire `day` partition with its rows from `df`, even if there are none."""
        date_column, *subpartition_columns = self.layout.partition_by
        day_df = (
            df.filter(F.col(date_column) == day)
            .select(*self.layout.columns)
            .drop(date_column)
        )
        writer = day_df.write.partitionBy(subpartition_columns).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._day_folder(day), mode="overwrite")

    def _day_folder(self, day: date) -> str:
        return f"{self.folder}/{self.layout.partition_by[0]}={day.isoformat()}"

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        self._refuse_if_streamed()
        writer = self._arranged(df, regroup).write.options(**self._options)
        return writer.partitionBy(list(self.layout.partition_by))

    def _refuse_if_streamed(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"{self.folder} is written by a stream and takes no other rows"
            )


class CatalogTable(Table):
    """A table in the session catalog, such as a Hive table.

    Columns are cast on read, so legacy tables with string keys need no migration. A new table is
    created in `storage_format`, and is external if `folder` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        folder: str | None = None,
        storage_format: str = "parquet",
    ):
        super().__init__(spark, layout)
        self.name = name
        self._folder = folder
        self._storage_format = storage_format

    def create_if_absent(self) -> Self:
        catalog.create_table(
            self.spark, self.name, self.layout, self._folder, self._storage_format
        )
        return self

    def read(self) -> DataFrame:
        return self._conformed(self.spark.table(self.name))

    def append(self, df: DataFrame) -> None:
        self.create_if_absent()
        self._arranged(df).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        self.create_if_absent()
        catalog.insert_overwrite(
            self._arranged(df), self.name, only_present_partitions=False
        )

    def replace_partitions(self, df: DataFrame, *, regroup: bool = True) -> None:
        self.create_if_absent()
        output_df = self._arranged(df, regroup)
        catalog.insert_overwrite(output_df, self.name, only_present_partitions=True)


class JdbcTable(Table):
    """A database table accessed through JDBC.

    Session settings under `spark.trailmart.jdbc.` become JDBC options, such as `user`, `password`
    and `numPartitions`. This keeps credentials out of command-line arguments.
    """

    def __init__(self, spark: SparkSession, url: str, name: str, layout: TableLayout):
        super().__init__(spark, layout)
        self.url = url
        self.name = name
        self._options = {
            key.removeprefix(JDBC_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS_PREFIX)
        }

    def create_if_absent(self) -> Self:
        self._write(self.no_rows(), "ignore")
        return self

    def read(self) -> DataFrame:
        return self._conformed(
            self.spark.read.jdbc(self.url, self.name, properties=self._options)
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def replace_partitions(self, df: DataFrame, *, regroup: bool = True) -> None:
        raise ValueError(
            f"{self.name} is a database table and has no partitions to replace"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        df.select(*self.layout.columns).write.jdbc(
            self.url, self.name, mode, self._options
        )


def open_table(spark: SparkSession, location: str, layout: TableLayout) -> Table:
    """Return the table at `location`: a path, `table:NAME[:FORMAT][@FOLDER]` or `jdbc:URL#NAME`."""
    if location.startswith(CATALOG_PREFIX):
        table_spec, _, path = location.removeprefix(CATALOG_PREFIX).partition("@")
        name, _, storage_format = table_spec.partition(":")
        return CatalogTable(
            spark, name, layout, path or None, storage_format or "parquet"
        )
    if location.startswith(JDBC_PREFIX):
        url, separator, name = location.rpartition("#")
        if not separator:
            raise ValueError("a database table is given as jdbc:URL#NAME")
        return JdbcTable(spark, url, name, layout)
    return ParquetTable(spark, location, layout)


def get_table_location(store: str, name: str) -> str:
    """Return the location of table `name` in a multi-table store.

    A store is a directory, `table:DATABASE`, `jdbc:URL`, or a location with a `{name}` placeholder.
    """
    if NAME_PLACEHOLDER in store:
        return store.replace(NAME_PLACEHOLDER, name)
    if store.startswith(CATALOG_PREFIX):
        return f"{store}.{name}"
    if store.startswith(JDBC_PREFIX):
        return f"{store}#{name}"
    return f"{store.rstrip('/')}/{name}"


def open_dimension_table(
    spark: SparkSession, store: str, dimension: Dimension
) -> Table:
    """Return the table for `dimension` in `store`."""
    return open_table(
        spark, get_table_location(store, dimension.name), dimension.layout
    )


def read_dimensions(
    spark: SparkSession, store: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Read the given dimension tables from `store`, keyed by dimension."""
    return {
        dimension: open_dimension_table(spark, store, dimension).read()
        for dimension in dimensions
    }
