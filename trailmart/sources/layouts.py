"""Schemas and partition columns of the warehouse tables."""

from dataclasses import dataclass, replace
from typing import Self


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, as a flat DDL string, and its partition columns, which come last."""

    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in column order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    def unpartitioned(self) -> Self:
        """Return a layout with the same schema and no partitioning."""
        return replace(self, partition_by=())


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its label column, and its foreign key column in the star table."""

    name: str
    label: str
    key: str
    layout: TableLayout


DATE_PARTITION_COLUMNS = ("yearstr", "monthstr", "daystr")

LOG_LINES = TableLayout("line_id BIGINT, log_file STRING, line STRING")
LOOKUP_LINES = TableLayout("line_no BIGINT, line STRING")
MEMBER_LINES = TableLayout("line_no BIGINT, file_name STRING, line STRING")

REJECTED_LOG_LINES = TableLayout(
    "line_id BIGINT, log_file STRING, line STRING, reason STRING"
)
REJECTED_MEMBER_LINES = TableLayout("file_name STRING, line STRING")

RAW = TableLayout(
    "ip STRING, sessionid STRING, time STRING, url STRING, status STRING, sentbytes STRING, "
    "referer STRING, useragent STRING"
)
DATED_REQUESTS = TableLayout(
    "line_id BIGINT, ip STRING, sessionid STRING, logged_time STRING, format_no INT, "
    "time TIMESTAMP_NTZ, url STRING, status STRING, sentbytes STRING, referer STRING, "
    "useragent STRING, year STRING, month STRING, day STRING",
    ("year", "month", "day"),
)
DETAIL = TableLayout(
    "ip STRING, district STRING, sessionid STRING, time TIMESTAMP_NTZ, url STRING, status STRING, "
    "sentbytes STRING, referer STRING, referer_raw STRING, useragent STRING, "
    "year STRING, month STRING, day STRING",
    ("year", "month", "day"),
)
REQUESTS = TableLayout(
    "ip STRING, district STRING, sessionid STRING, time TIMESTAMP_NTZ, url STRING, status STRING, "
    "sentbytes STRING, referer STRING, useragent STRING, "
    "yearstr STRING, monthstr STRING, daystr STRING",
    DATE_PARTITION_COLUMNS,
)
CLASSIFIED = TableLayout(
    "ip STRING, district STRING, sessionid STRING, time TIMESTAMP_NTZ, url STRING, "
    "referer STRING, useragent STRING, yearstr STRING, monthstr STRING, daystr STRING"
)
STAR = TableLayout(
    "ip STRING, district BIGINT, sessionid STRING, time TIMESTAMP_NTZ, url BIGINT, "
    "referer BIGINT, useragent BIGINT, timeid BIGINT, "
    "yearstr STRING, monthstr STRING, daystr STRING",
    DATE_PARTITION_COLUMNS,
)

LOCATION = Dimension(
    "dim_location", "location", "district", TableLayout("id BIGINT, location STRING")
)
TOPIC = Dimension("dim_topic", "topic", "url", TableLayout("id BIGINT, topic STRING"))
SOURCE = Dimension(
    "dim_source", "referer", "referer", TableLayout("id BIGINT, referer STRING")
)
DEVICE = Dimension(
    "dim_pcormove", "pcormove", "useragent", TableLayout("id BIGINT, pcormove STRING")
)
TIME = Dimension(
    "dim_time",
    "hour",
    "timeid",
    TableLayout("id BIGINT, year STRING, month STRING, day STRING, hour INT"),
)
LABEL_DIMENSIONS = (LOCATION, TOPIC, SOURCE, DEVICE)
DIMENSIONS = (*LABEL_DIMENSIONS, TIME)
