"""Jobs that publish facts, reports and dimensions to the report store (directory or database)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.reports import (
    HOURLY_REPORT,
    PV_REPORTS,
    Report,
    pv_per_label,
    select_report_rows,
)
from trailmart.operators.star import pv_fact
from trailmart.operators.visits import GAP_MINUTES, visit_lengths
from trailmart.plans.combine import run_together
from trailmart.plans.snapshots import snapshot
from trailmart.sources.layouts import DIMENSIONS, STAR, TIME, TableLayout
from trailmart.sources.tables import (
    Table,
    open_dimension_table,
    get_table_location,
    open_table,
    read_dimensions,
)

PUBLISHED_LAYOUTS = {
    "pv_fact": TableLayout(
        "timeid BIGINT, districtid BIGINT, refererhostid BIGINT, devicetypeid BIGINT, "
        "columnid BIGINT, pv INT"
    ),
    "uv_long": TableLayout("sessionid STRING, steplength BIGINT, timelength STRING"),
    **{report.name: report.layout for report in PV_REPORTS},
    **{dimension.name: dimension.layout for dimension in DIMENSIONS},
}


def get_published_table(
    spark: SparkSession, report_store: str, table_name: str
) -> Table:
    """Return the named table from the report store."""
    return open_table(
        spark,
        get_table_location(report_store, table_name),
        PUBLISHED_LAYOUTS[table_name],
    )


def export_pv_fact(spark: SparkSession, *, star_table: str, report_store: str) -> None:
    """Append one row per hit, with its five dimension keys, to `pv_fact`."""
    star_df = open_table(spark, star_table, STAR).read()
    get_published_table(spark, report_store, "pv_fact").append(pv_fact(star_df))


def publish_pv_reports(
    spark: SparkSession, *, star_table: str, dimensions: str, report_store: str
) -> None:
    """Append the seven page-view reports to their tables, scanning the star table once.

    The reports cover page views by device, topic, region, source and hour, plus the top three
    topics and hours.
    """
    star_df = open_table(spark, star_table, STAR).read()
    totals_df = snapshot(pv_per_label(star_df, read_dimensions(spark, dimensions)))

    def publish_report(report: Report) -> None:
        append_report(report_store, report, select_report_rows(totals_df, report))

    run_together(spark, [partial(publish_report, report) for report in PV_REPORTS])


def append_report(report_store: str, report: Report, df: DataFrame) -> None:
    """Append rows to a report's table. The hourly report's 24 rows are written in hour order."""
    if report == HOURLY_REPORT:
        df = df.repartition(1).sortWithinPartitions("hour")
    get_published_table(df.sparkSession, report_store, report.name).append(df)


def publish_visit_lengths(
    spark: SparkSession,
    *,
    star_table: str,
    dimensions: str,
    report_store: str,
    gap_minutes: int = GAP_MINUTES,
    drop_last_visit: bool = False,
) -> None:
    """Append the depth and duration of every visit to `uv_long`.

    `drop_last_visit` reproduces the historical figures, which omit each returning visitor's last
    visit.
    """
    star_df = open_table(spark, star_table, STAR).read()
    time_dim_df = open_dimension_table(spark, dimensions, TIME).read()
    visit_lengths_df = visit_lengths(star_df, time_dim_df, gap_minutes, drop_last_visit)
    get_published_table(spark, report_store, "uv_long").append(visit_lengths_df)


def export_dimensions(
    spark: SparkSession, *, dimensions: str, report_store: str
) -> None:
    """Overwrite the report store's copies of the five dimension tables."""
    export_tasks = [
        partial(
            get_published_table(spark, report_store, dimension.name).replace,
            dimension_df,
        )
        for dimension, dimension_df in read_dimensions(spark, dimensions).items()
    ]
    run_together(spark, export_tasks)
