"""Column expressions for HTTP request lines, status codes and cookies."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column
from trailmart.functions.text import extract_field, integer_value

FIRST_ERROR_STATUS = 400

# Static assets: image, stylesheet and script suffixes, blog engine prefix, stylesheet directory.
ASSET_ENDINGS = ("png", "jpg", "css", "js", "ico", "gif")
ASSET_PREFIX = "/wp-"
ASSET_FOLDER = "/css/"

# Placeholders that a web server logs for a missing cookie, referer or user agent.
ABSENT_VALUES = ("", "-")


def is_success(status: ColumnOrName, upper_bound: int = FIRST_ERROR_STATUS) -> Column:
    """Check whether a status code is below `upper_bound`; null if it is not an integer."""
    return integer_value(status) < upper_bound


def is_present(value: ColumnOrName) -> Column:
    """Check that a logged value is not a missing-value placeholder; null if it is null."""
    return ~as_column(value).isin(*ABSENT_VALUES)


def request_path(request_line: ColumnOrName) -> Column:
    """The path of a request line such as `GET /news?page=2 HTTP/1.1`, with its query string."""
    return extract_field(request_line, 2)


def page_of(path: ColumnOrName) -> Column:
    """Strip the query string and fragment from a path."""
    return F.substring_index(F.substring_index(path, "?", 1), "#", 1)


def page_section(page: ColumnOrName) -> Column:
    """Return the first path segment of a page, e.g. `/news` for `/news/tech/chips`."""
    return F.substring_index(page, "/", 2)


def is_static_asset(path: ColumnOrName) -> Column:
    """Check whether a path is an image, script, stylesheet or blog engine file; false for null.

    Suffixes are matched against the full path and need two preceding characters, but no dot. So
    `/nodejs` is an asset and `/a.js?v=1` is not, consistent with all previously published metrics.
    """
    path = as_column(path)
    length = F.length(path)
    conditions = [
        path.endswith(suffix) & (length >= len(suffix) + 2) for suffix in ASSET_ENDINGS
    ]
    conditions.append(path.startswith(ASSET_PREFIX) & (length > len(ASSET_PREFIX)))
    conditions.append(path == ASSET_FOLDER)
    return F.coalesce(reduce(or_, conditions), F.lit(False))
