"""Test helpers for building DataFrames, inspecting results and injecting failures."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.datasets import Record
from trailmart.sources.layouts import TableLayout


def create_df(
    spark: SparkSession, layout: TableLayout, records: Sequence[Record]
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    rows = [[record.get(name) for name in layout.columns] for record in records]
    return spark.createDataFrame(rows, layout.schema)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by a tuple of the given columns (all by default)."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Sequence
) -> dict:
    """Apply a column function to `texts` and return a mapping from input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(df.select("text", function(F.col("text"))).collect())


def write_lines(path: Path, lines: Sequence[str]) -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def data_files(directory: Path | str) -> set[Path]:
    """List Parquet files under a directory recursively. Spark gives each new file a unique name."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def stopped_after(
    owner: Any, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Inject a failure right after a call to `owner.name` completes, and assert it is raised."""
    original = getattr(owner, name)

    def call_then_fail(*args: Any, **kwargs: Any) -> Any:
        result = original(*args, **kwargs)
        if when is None or when(*args):
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield


@contextmanager
def executed_plans() -> Iterator[list[JavaObject]]:
    """Capture the final physical plan of each DataFrame written to Parquet in this context.

    Each DataFrame is executed one extra time to obtain its plan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: Any, **kwargs: Any
    ) -> None:
        df = writer._df.select("*")
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def rows_shuffled(plan: JavaObject, column: str = "") -> int:
    """Count the shuffle records written by an executed plan, including its cached subplans.

    If `column` is given, count only shuffles whose schema contains it.
    """
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    subplans = [children.apply(i) for i in range(children.size())]
    if node_type == "AdaptiveSparkPlanExec":
        subplans = [plan.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        subplans = [plan.plan()]
    elif node_type == "InMemoryTableScanExec":
        subplans = [plan.relation().cachedPlan()]
    elif node_type == "ShuffleExchangeExec" and column in (
        "",
        *plan.schema().fieldNames(),
    ):
        records_written = plan.metrics().apply("shuffleRecordsWritten").value()
        return records_written + rows_shuffled(plan.child(), column)
    return sum(rows_shuffled(child, column) for child in subplans)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows that its Spark jobs read from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_next_job_id() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.dagScheduler().nextJobId()

    first_job_id = get_next_job_id()
    action()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_next_job_id()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        spark_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
