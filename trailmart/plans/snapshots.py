"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage and survives the loss of any executor. It also has a measured size,
which is what Spark needs to choose between a broadcast and a shuffle join, and to split a hot key
of the other side.
"""

from collections import deque
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trailmart.session import setting
from trailmart.sources import storage

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_snapshot_folders: WeakKeyDictionary[DataFrame, storage.TemporaryDirectory] = (
    WeakKeyDictionary()
)
_step_folders: ContextVar[list[storage.TemporaryDirectory]] = ContextVar("made_in_step")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that all executors can access until the application ends."""
    return storage.TemporaryDirectory(spark, _get_shared_folder(spark)).location


def snapshot(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to Parquet and return a DataFrame that reads it back.

    The upstream shuffle files are deleted immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    folder = storage.TemporaryDirectory(spark, _get_shared_folder(spark))
    _step_folders.get([]).append(folder)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(f"{folder.location}/rows")
    snapshot_df = spark.read.schema(df.schema).parquet(f"{folder.location}/rows")
    _snapshot_folders[snapshot_df] = folder
    return snapshot_df


def snapshot_size_bytes(snapshot_df: DataFrame) -> int:
    """Return the size in bytes of a `snapshot` result without running a Spark job."""
    return _snapshot_folders[snapshot_df].size()


def release(*snapshots: DataFrame) -> None:
    """Delete the files backing the given `snapshot` results, which must not be read again."""
    for snapshot_df in snapshots:
        _snapshot_folders.pop(snapshot_df).remove()


def self_contained[**Options](
    step: Callable[Options, DataFrame],
) -> Callable[Options, DataFrame]:
    """Decorate `step` to return a snapshot of its result and delete its intermediate snapshots."""

    @wraps(step)
    def wrapper(*args: Options.args, **kwargs: Options.kwargs) -> DataFrame:
        intermediate_folders: list[storage.TemporaryDirectory] = []
        token = _step_folders.set(intermediate_folders)
        try:
            df = step(*args, **kwargs)
        finally:
            _step_folders.reset(token)
        result = snapshot(df)
        for folder in intermediate_folders:
            folder.remove()
        return result

    return wrapper


class IterationState:
    """DataFrame state of an iterative algorithm. Only the latest `keep` snapshots are retained."""

    def __init__(self, df: DataFrame, keep: int = 1):
        self._keep = keep
        self._states: deque[DataFrame] = deque()
        self.advance(df)

    def advance(self, df: DataFrame) -> DataFrame:
        """Snapshot `df`, which may be derived from retained states, and return the new state."""
        self.rows = snapshot(df)
        self._states.append(self.rows)
        if len(self._states) > self._keep:
            release(self._states.popleft())
        return self.rows


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = storage.qualify_path(
        spark, spark.conf.get("spark.sql.warehouse.dir")
    )
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return warehouse_dir
