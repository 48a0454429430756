"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


class TemporaryDirectory:
    """A uniquely named directory under `parent_dir`, deleted no later than Spark shutdown."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.location = f"{parent_dir.rstrip('/')}/trailmart-{uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def size(self) -> int:
        """Return the total size of the directory's files in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_partition_path(
    spark: SparkSession, columns: Sequence[str], values: Sequence[str]
) -> str:
    """Return the relative path Spark uses for a partition. Empty strings are treated as null."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return "/".join(map(catalog_utils.getPartitionPathString, columns, values))


def read_metadata_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small metadata file with `text`."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
