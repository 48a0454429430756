"""Build, extend and rekey dimension tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.plans.combine import union_all, find_new_rows
from trailmart.plans.ordered import with_row_number
from trailmart.sources.layouts import (
    DEVICE,
    DATE_PARTITION_COLUMNS,
    LOCATION,
    SOURCE,
    TIME,
    TOPIC,
    Dimension,
)

# Maps each file of new members to its label dimension.
MEMBER_FILES = {
    "referer.dat": SOURCE,
    "topic.dat": TOPIC,
    "pcormove.dat": DEVICE,
    "location.dat": LOCATION,
}

_MEMBER_LINE = r"\A\d{1,18} \S+\z"


def union_dimensions(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union several dimensions into one table of `dimension`, `id` and a string `label`."""
    return union_all(
        df.select(
            F.lit(dimension.name).alias("dimension"),
            "id",
            F.col(dimension.label).cast("string").alias("label"),
        )
        for dimension, df in dimensions.items()
    )


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Add `dimension`, `id` and `label` by parsing member lines of the form `<id> <label>`.

    All three are null if the line is malformed or comes from an unknown file.
    """
    file_name = F.col("file_name")
    is_valid = F.col("line").rlike(_MEMBER_LINE) & file_name.isin(list(MEMBER_FILES))
    dimension_cases = [
        F.when(file_name == name, dim.name) for name, dim in MEMBER_FILES.items()
    ]
    return lines.withColumns(
        {
            "dimension": F.when(is_valid, F.coalesce(*dimension_cases)),
            "id": F.when(is_valid, F.substring_index("line", " ", 1).cast("long")),
            "label": F.when(is_valid, F.substring_index("line", " ", -1)),
        }
    )


def assign_label_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each of `columns` as `dimension`, `id` and `label`.

    Each column's labels are numbered from 1 in code-point order, nulls first.
    """
    labels = df.unpivot([], list(columns), "dimension", "label").distinct()
    numbered = with_row_number(labels, "id", ["label"], groups=["dimension"])
    return numbered.select("dimension", "id", "label")


def distinct_hours(df: DataFrame) -> DataFrame:
    """Return each distinct partition date and hour of `time` as `year`, `month`, `day`, `hour`."""
    return (
        df.select(*DATE_PARTITION_COLUMNS, F.hour("time"))
        .toDF("year", "month", "day", "hour")
        .distinct()
    )


def time_dimension(df: DataFrame) -> DataFrame:
    """Build the time dimension from `df`, assigning `id` by hour and then date, nulls first."""
    # Each partition date has at most 25 rows here, so an unpartitioned window is safe.
    row_number = F.row_number().over(Window.orderBy("hour", "year", "month", "day"))
    return (
        distinct_hours(df)
        .withColumn("id", row_number.cast("long"))
        .select(*TIME.layout.columns)
    )


def find_new_members(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct `candidates` missing from `members`, each with a new `id`.

    Ids continue from the current maximum, ordered by the candidates' columns.
    """
    max_id = members.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_row_number(
        find_new_rows(candidates, members), "serial", candidates.columns
    )
    return numbered.select((F.col("serial") + max_id).alias("id"), *candidates.columns)


def rekey_dimension(members: DataFrame, label_col: str) -> DataFrame:
    """Deduplicate the non-null labels and assign new ids from 1 in label order."""
    labels = members.select(label_col).dropna().distinct()
    return with_row_number(labels, "id", [label_col]).select("id", label_col)


def build_id_mapping(
    old_dim: DataFrame, new_dim: DataFrame, label_col: str
) -> DataFrame:
    """Map `old_id` to `new_id` by label. An old id with multiple labels uses the smallest."""
    old_labels = (
        old_dim.dropna()
        .groupBy(F.col("id").alias("old_id"))
        .agg(F.min(label_col).alias(label_col))
    )
    return old_labels.join(new_dim, label_col).select(
        "old_id", F.col("id").alias("new_id")
    )
