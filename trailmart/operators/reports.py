"""Page view reports by dimension.

Hits are pre-aggregated per key in a single scan before being joined to the dimensions, so the
join cost does not grow with the star table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import sum_where
from trailmart.operators.dimensions import union_dimensions
from trailmart.sources.layouts import (
    DEVICE,
    LOCATION,
    SOURCE,
    TIME,
    TOPIC,
    Dimension,
    TableLayout,
)


@dataclass(frozen=True)
class Report:
    """A report of page views per dimension label, optionally ranked and limited to the `top` N."""

    name: str
    dimension: Dimension
    top: int | None = None

    @property
    def layout(self) -> TableLayout:
        """The schema of the published table."""
        label_col = self.dimension.label
        schema = f"{label_col} {self.dimension.layout.types[label_col]}, sum_pv BIGINT"
        return TableLayout(f"{schema}, rank INT" if self.top else schema)


HOURLY_REPORT = Report("pv_hour", TIME)
PV_REPORTS = (
    Report("pv_pcormove", DEVICE),
    Report("pv_topic", TOPIC),
    Report("pv_location", LOCATION),
    Report("pv_referer", SOURCE),
    HOURLY_REPORT,
    Report("pv_topic_rank", TOPIC, top=3),
    Report("pv_hour_rank", TIME, top=3),
)


def count_hits_per_key(
    star_df: DataFrame, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Count `hits` per `dimension` and `id` for every observed key value, including null."""
    keys_df = star_df.select(
        *[F.col(dimension.key).alias(dimension.name) for dimension in dimensions]
    )
    return (
        keys_df.unpivot([], keys_df.columns, "dimension", "id")
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("hits"))
    )


def pv_per_label(
    star_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return `sum_pv` per `dimension` and `label`. A hit counts once per matching dimension row."""
    return (
        count_hits_per_key(star_df, dimensions)
        .join(union_dimensions(dimensions), ["dimension", "id"])
        .groupBy("dimension", "label")
        .agg(F.sum("hits").alias("sum_pv"))
    )


def select_report_rows(totals_df: DataFrame, report: Report) -> DataFrame:
    """Select the rows for one report from the output of `pv_per_label`."""
    label_col = report.dimension.label
    report_df = totals_df.filter(F.col("dimension") == report.dimension.name).select(
        F.col("label").try_cast(report.layout.types[label_col]).alias(label_col),
        "sum_pv",
    )
    return top_by_pv(report_df, label_col, report.top) if report.top else report_df


def top_by_pv(totals_df: DataFrame, label_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by `sum_pv`, with their `rank`.

    Tied rows share a rank, but at most `n` rows are returned. Ties at the cutoff are broken by
    label, nulls last.
    """
    top_df = totals_df.orderBy(F.desc("sum_pv"), F.asc_nulls_last(label_col)).limit(n)
    return top_df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("sum_pv"))))


def count_hits_by_dimension(
    star_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return `cnt` per `dimension` and `label`. Unlabeled hits yield a null label with `cnt` 0."""
    return (
        count_hits_per_key(star_df, dimensions)
        .join(union_dimensions(dimensions), ["dimension", "id"], "left")
        .groupBy("dimension", "label")
        .agg(sum_where(F.col("label").isNotNull(), "hits").alias("cnt"))
    )


def count_requests(star_df: DataFrame) -> DataFrame:
    """Return a single row with the hit count (`cnt`), used as the control total for a load."""
    return star_df.agg(F.count("*").alias("cnt"))
