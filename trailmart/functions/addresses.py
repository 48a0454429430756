"""Column expressions for IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, as_column

_OCTET_PATTERN = r"(?:[01]?\d\d?|2[0-4]\d|25[0-5])"
_IPV4_PATTERN = r"\A" + r"\.".join([_OCTET_PATTERN] * 4) + r"\z"


def address_number(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if the address is invalid."""
    address = as_column(address)
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.cast("long")
    return F.when(address.rlike(_IPV4_PATTERN), number)
