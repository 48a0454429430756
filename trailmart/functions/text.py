"""String parsing helpers. Only ASCII whitespace and digits are recognized."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match of `pattern`; null (not an empty string) if no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def extract_field(text: ColumnOrName, position: int) -> Column:
    """Extract the whitespace-delimited field at the 1-based `position`.

    Leading whitespace produces an empty first field, and trailing whitespace is ignored.
    Returns null if the field does not exist.
    """
    if position == 1:
        return first_match(text, r"\A(\S*)")
    return first_match(text, r"\A\S*" + r"\s+\S+" * (position - 2) + r"\s+(\S+)")


def integer_value(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer, ignoring surrounding whitespace; null if invalid.

    The result is a double, so that any number of digits can be compared without overflow.
    """
    text = as_column(text)
    return F.when(text.rlike(r"\A\s*+[+-]?\d++\s*+\z"), text.try_cast("double"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
