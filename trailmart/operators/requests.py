"""Filter, enrich and classify parsed requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import once
from trailmart.functions.referers import source_name
from trailmart.functions.requests import (
    FIRST_ERROR_STATUS,
    is_present,
    is_static_asset,
    is_success,
    page_of,
    request_path,
)
from trailmart.functions.times import (
    TIME_FORMAT,
    date_parts,
    day_of,
    detect_time_format,
    leading_date,
    logged_time,
)
from trailmart.operators.devices import with_device
from trailmart.operators.regions import with_district
from trailmart.operators.topics import with_topic
from trailmart.sources.layouts import (
    CLASSIFIED,
    DETAIL,
    DATE_PARTITION_COLUMNS,
    REQUESTS,
)


def filter_successful(
    requests_df: DataFrame, min_error_status: int = FIRST_ERROR_STATUS
) -> DataFrame:
    """Keep requests with a numeric status below `min_error_status`. Redirects pass by default."""
    return requests_df.filter(is_success("status", min_error_status))


def with_path(requests_df: DataFrame) -> DataFrame:
    """Add the `path` extracted from the request line in `url`, or null if it has none."""
    return requests_df.withColumn("path", once(request_path("url")))


def drop_static_assets(requests_df: DataFrame) -> DataFrame:
    """Drop requests for images, scripts, stylesheets and blog engine files."""
    return (
        with_path(requests_df)
        .filter(~is_static_asset("path"))
        .select(*requests_df.columns)
    )


def page_requests(requests_df: DataFrame) -> DataFrame:
    """Keep successful requests with a path, including static assets, and add `path` and `page`."""
    valid_df = with_path(filter_successful(requests_df)).filter(
        F.col("path").isNotNull()
    )
    return valid_df.withColumn("page", page_of("path"))


def tracked_page_requests(requests_df: DataFrame) -> DataFrame:
    """Return page requests that have the cookie and timestamp needed for visitor tracking."""
    return page_requests(
        requests_df.filter(is_present("sessionid") & F.col("time").isNotNull())
    )


def count_requests_by(requests_df: DataFrame, *keys: str) -> DataFrame:
    """Count `requests` grouped by `keys`."""
    return requests_df.groupBy(*keys).agg(F.count("*").alias("requests"))


def traffic_measures() -> tuple[Column, Column]:
    """Return aggregate expressions that count `requests` and distinct cookies (`sessions`)."""
    return F.count("*").alias("requests"), F.count_distinct("sessionid").alias(
        "sessions"
    )


def enrich(
    raw_df: DataFrame,
    blocks_df: DataFrame,
    time_formats: Sequence[str] = (TIME_FORMAT,),
) -> DataFrame:
    """Build detail rows by enriching raw rows with district, traffic source, timestamp and date.

    `referer` is replaced by the source name, and its original value is kept in `referer_raw`. The
    timestamp and date are null if `time` matches none of the formats.
    """
    return (
        with_district(raw_df, blocks_df)
        .withColumns(
            {
                "time": logged_time("time", time_formats),
                "referer": source_name("referer"),
                "referer_raw": F.col("referer"),
            }
        )
        .withColumns(dict(zip(DETAIL.partition_by, date_parts("time"), strict=True)))
        .select(*DETAIL.columns)
    )


def with_dates(raw_df: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse `time` with the first matching format (`format_no`) and add `year`, `month` and `day`.

    The original string is kept in `logged_time`. If no format matches, the date columns fall back
    to the string's leading date, if any.
    """
    return (
        raw_df.withColumnRenamed("time", "logged_time")
        .withColumn("time", once(logged_time("logged_time", time_formats)))
        .withColumn("format_no", detect_time_format("logged_time", time_formats))
        .withColumn("_date", F.coalesce(day_of("time"), leading_date("logged_time")))
        .withColumns(dict(zip(DETAIL.partition_by, date_parts("_date"), strict=True)))
        .drop("_date")
    )


def detail_as_requests(detail_df: DataFrame) -> DataFrame:
    """Convert detail rows to the request table schema, which uses the raw referer."""
    renames = {
        "referer_raw": "referer",
        **dict(zip(DETAIL.partition_by, DATE_PARTITION_COLUMNS, strict=True)),
    }
    return (
        detail_df.drop("referer").withColumnsRenamed(renames).select(*REQUESTS.columns)
    )


def classify_successful_requests(
    requests_df: DataFrame, user_agents_df: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return successful requests with `useragent` mapped to its device and `url` to its topic.

    Values with no lookup match are left unchanged. The status and size columns are dropped.
    """
    labeled_df = with_topic(
        with_device(with_path(filter_successful(requests_df)), user_agents_df), rules
    )
    return labeled_df.withColumns(
        {
            "useragent": F.coalesce("device", "useragent"),
            "url": F.coalesce("topic", "url"),
        }
    ).select(*CLASSIFIED.columns)
