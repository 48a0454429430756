"""Checkpointing and staging that let a job restart safely after an interruption at any point.

Both helpers assume that a table has a single writer at a time.
"""

import json
from collections.abc import Callable
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.sources import storage


def compute_digest(*dfs: DataFrame) -> str:
    """Return a checksum of the DataFrames' contents that is independent of row order."""
    hash_dfs = [
        df.select(F.xxhash64(F.lit(index), F.to_json(F.struct("*"))).alias("hash"))
        for index, df in enumerate(dfs)
    ]
    hash_sum = F.sum(F.col("hash").cast("decimal(38, 0)"))
    return str(reduce(DataFrame.union, hash_dfs).select(hash_sum).first()[0])


class CheckpointJournal:
    """Tracks a job's completed steps with marker files in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def claim(self, *run_identifiers: str) -> None:
        """Bind the journal to one run, so that another run cannot skip steps it never executed.

        `run_identifiers` must distinguish any two runs with different inputs or outputs.
        """
        metadata_path = f"{self.folder}/run"
        run_hash = sha256(json.dumps(run_identifiers).encode()).hexdigest()
        stored_hash = storage.read_metadata_file(self.spark, metadata_path)
        if not stored_hash:
            storage.write_metadata_file(self.spark, metadata_path, run_hash)
        elif stored_hash != run_hash:
            raise ValueError(
                f"{self.folder} belongs to a run with other inputs or outputs; use a new folder"
            )

    def once(self, step: str, action: Callable[[], object]) -> bool:
        """Run `action` unless `step` has already completed, and return whether it ran.

        An interrupted step runs again, so `action` must be idempotent.
        """
        marker_path = f"{self.folder}/{step}.done"
        if storage.exists(self.spark, marker_path):
            return False
        action()
        storage.write_metadata_file(self.spark, marker_path, "")
        return True


class StagingArea:
    """Stages new partition data for a job that overwrites the table it reads from.

    Partition overwrites are not atomic: a failure mid-write destroys the input needed for a retry.
    The new rows are therefore staged first, and a restart writes the staged rows to the table
    instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows = f"{folder}/rows"
        self._note = f"{folder}/change"

    def stage(self, change_id: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the staged rows for `change_id`, computing them only if not already staged."""
        reader = self._spark.read
        if storage.read_metadata_file(self._spark, self._note) != change_id:
            df = compute_fn()
            df.write.parquet(self._rows, mode="overwrite")
            storage.write_metadata_file(self._spark, self._note, change_id)
            reader = reader.schema(df.schema)
        return reader.parquet(self._rows)

    def release(self) -> None:
        """Mark the staged change as applied, so that its ID can be reused."""
        storage.write_metadata_file(self._spark, self._note, "")
