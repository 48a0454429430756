"""Parsing and arithmetic for wall-clock timestamps (`TIMESTAMP_NTZ`).

`date_trunc`, `unix_timestamp` and `date_format` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_LOGGED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?<year>\d{4})",
    "MMM": f"(?<month>{'|'.join(_MONTHS)})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
    "HH": r"(?<hour>\d\d)",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?<second>\d\d)",
    "Z": r"[+-]\d{4}",
}


def logged_time(text: ColumnOrName, formats: Sequence[str] = (TIME_FORMAT,)) -> Column:
    """Parse a timestamp that exactly matches one of `formats`; null if unmatched or invalid.

    A format must contain `yyyy`, `MM` or `MMM`, `dd`, `HH`, `mm` and `ss` once each, with literal
    letters in single quotes. `Z` matches a UTC offset such as `+0800`, which is ignored.
    """
    return F.coalesce(*[_parse_time(as_column(text), fmt) for fmt in formats])


def detect_time_format(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format `logged_time` uses for `text`; null if none match."""
    matches = [logged_time(text, [fmt]).isNotNull() for fmt in formats]
    return F.coalesce(
        *[F.when(is_match, index) for index, is_match in enumerate(matches, 1)]
    )


def leading_date(text: ColumnOrName) -> Column:
    """Parse the `yyyy-MM-dd` prefix of a string as a date; null if it is missing or invalid."""
    return day_of(logged_time(F.concat(F.substring(text, 1, 10), F.lit(" 00:00:00"))))


def _parse_time(text: Column, time_format: str) -> Column:
    if time_format == TIME_FORMAT:
        return F.when(text.rlike(_LOGGED_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    pattern = _format_to_regex(time_format)
    month = F.regexp_replace(text, pattern, "${month}")
    if "MMM" in time_format:
        month = F.lpad(F.array_position(F.lit(_MONTHS), month).cast("string"), 2, "0")
    year = F.regexp_replace(text, pattern, "${year}")
    rest = F.regexp_replace(text, pattern, "${day} ${hour}:${minute}:${second}")
    return F.when(
        text.rlike(pattern),
        _parse_time(F.concat_ws("-", year, month, rest), TIME_FORMAT),
    )


def _format_to_regex(time_format: str) -> str:
    tokens = [
        match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", time_format)
    ]
    fields = sorted(
        token[0] for token in tokens if token in _FORMAT_TOKEN_PATTERNS and token != "Z"
    )
    unknown = {
        token for token in tokens if token.encode().isalpha()
    } - _FORMAT_TOKEN_PATTERNS.keys()
    if unknown or fields != sorted("yMdHms"):
        raise ValueError(f"{time_format!r} is not a supported time format")
    parts = [
        _FORMAT_TOKEN_PATTERNS.get(token) or re.escape(token.strip("'"))
        for token in tokens
    ]
    return rf"\A{''.join(parts)}\z"


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def within_times(
    time: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether `time` is between two inclusive wall-clock bounds; null if both are None."""
    # Pass the bounds as strings: a datetime literal would be interpreted in the local time zone.
    bounds = [F.lit(bound and bound.isoformat()) for bound in (start, end)]
    return as_column(time).between(*[bound.cast("timestamp_ntz") for bound in bounds])


def time_bucket(time: ColumnOrName, width: int) -> Column:
    """Return the index of the `width`-second bucket containing `time`, in chronological order."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.floor(seconds_between(origin, time) / width)


def time_buckets_spanned(time: ColumnOrName, width: int, offset: int) -> Column:
    """Return an array of the bucket indexes from `time` to `offset` seconds later (or earlier).

    Replicating each row to these buckets lets a window that spans `offset` seconds be evaluated
    independently per bucket.
    """
    return F.sequence(
        time_bucket(time, width), time_bucket(as_column(time) + seconds(offset), width)
    )


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(day_of(time), "week")


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return F.timestamp_add("HOUR", hour, as_column(day).cast("timestamp_ntz"))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(day_of(time), F.hour(time))


def date_parts(time: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return the year, month and day of a timestamp as zero-padded strings."""
    return (
        F.lpad(F.year(time).cast("string"), 4, "0"),
        F.lpad(F.month(time).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(time).cast("string"), 2, "0"),
    )


def format_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format the duration from `start` to `end` as minutes and seconds, e.g. `75m5s`."""
    elapsed = seconds_between(start, end)
    minutes = F.floor(elapsed / MINUTE).cast("string")
    return F.concat(minutes, F.lit("m"), (elapsed % MINUTE).cast("string"), F.lit("s"))
