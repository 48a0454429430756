"""Referer parsing: traffic sources, hosts, internal pages and search terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column
from trailmart.functions.requests import is_present, page_of
from trailmart.functions.text import ascii_lower, empty_as_null, first_match

# Keywords of the known traffic sources, in order of precedence, and the dim_source IDs.
SOURCE_KEYWORDS = (
    "baidu",
    "google",
    "weibo",
    "100rmb",
    "blog",
    "cnodejs",
    "weixin",
    "duowan",
    "cloud",
)
OTHER_SOURCE, OTHER_SOURCE_ID = "other", 0
DIRECT_SOURCE, DIRECT_SOURCE_ID = "direct", 1
FIRST_KEYWORD_ID = 2

# Search engines, in order of precedence, mapped to the query parameter holding the search term.
SEARCH_PARAMETERS = {"baidu": "wd", "google": "q"}
SEARCH_ENGINES = tuple(SEARCH_PARAMETERS)

_REPLACEMENT_CHARACTER = "\ufffd"


def first_keyword(
    referer: ColumnOrName, keywords: Sequence[str] = SOURCE_KEYWORDS
) -> Column:
    """Return the first of `keywords` that the referer contains, or null if none match."""
    referer = as_column(referer)
    return F.coalesce(
        *[F.when(referer.contains(keyword), keyword) for keyword in keywords]
    )


def source_id(
    referer: ColumnOrName, keywords: Sequence[str] = SOURCE_KEYWORDS
) -> Column:
    """Map a referer to its dim_source ID: direct for `-`, otherwise by first matching keyword."""
    referer = as_column(referer)
    case_expr = F.when(referer == "-", DIRECT_SOURCE_ID)
    for keyword_id, keyword in enumerate(keywords, FIRST_KEYWORD_ID):
        case_expr = case_expr.when(referer.contains(keyword), keyword_id)
    return case_expr.otherwise(OTHER_SOURCE_ID).cast("long")


def source_name(
    referer: ColumnOrName, keywords: Sequence[str] = SOURCE_KEYWORDS
) -> Column:
    """Return the first keyword that occurs with at least one character on each side, or `other`.

    This is stricter than `source_id`, which also matches a keyword at either end of the referer.
    """
    referer = as_column(referer)
    inner = F.substring(referer, 2, F.length(referer) - 2)
    # The first check is implied by the second, but avoids the substring copy for most rows.
    matches = [
        F.when(referer.contains(word) & inner.contains(word), word) for word in keywords
    ]
    return F.coalesce(*matches, F.lit(OTHER_SOURCE))


def is_external(referer: ColumnOrName, origin: str) -> Column:
    """Check whether the referer is present and outside the site at `origin`; null if it is null."""
    return is_present(referer) & ~as_column(referer).startswith(f"{origin}/")


def referring_page(referer: ColumnOrName, origin: str) -> Column:
    """Extract the page from a referer on the site at `origin`, or null for any other referer."""
    referer = as_column(referer)
    path = F.substr(referer, F.lit(len(origin) + 1))
    return F.when(referer.startswith(f"{origin}/"), page_of(path))


def referer_host(referer: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) referer, without user info or port; else null."""
    authority = first_match(referer, r"\A(?i:https?)://([^/?#\s]*+)")
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return empty_as_null(ascii_lower(host))


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the URL-encoded value of the first query parameter called `name`, or null."""
    query = first_match(url, r"\A[^?#]*+\?([^#]*+)")
    return first_match(query, rf"(?:\A|&)\Q{name}\E=([^&]*+)")


def strict_url_decode(value: ColumnOrName) -> Column:
    """Decode a form-encoded value, returning null for malformed escapes or invalid UTF-8.

    Spark's decoder accepts signs inside escapes and replaces invalid bytes with U+FFFD. To detect
    invalid bytes, mask any U+FFFD already in the input and check whether decoding produces more.
    """
    value = as_column(value)
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_escape = value.rlike(r"%(?!\p{XDigit}{2})")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return F.when(~has_invalid_escape & ~has_invalid_utf8, F.try_url_decode(value))


def search_term(encoded: ColumnOrName) -> Column:
    """Decode and lowercase a search term and normalize its spaces; null if empty or invalid."""
    phrase = ascii_lower(strict_url_decode(encoded))
    return empty_as_null(F.trim(F.regexp_replace(phrase, " +", " ")))
