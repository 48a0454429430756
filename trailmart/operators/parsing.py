"""Parse access log lines into fields.

<ip> <sessionid> [<time>] "<request line>" <status> <bytes> "<referer>" "<user agent>"
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import once
from trailmart.functions.times import logged_time
from trailmart.sources.layouts import RAW

REQUEST_FIELDS = tuple(RAW.columns)

# Log line grammar. Ambiguous lines are resolved by matching earlier fields greedily.
LINE_PATTERN = r'(\S+)\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+(\d+)\s+(\d+)\s+"(.+)"\s+"(.+)"'

# Fast path: nearly all lines are printable ASCII with no embedded quotes and parse unambiguously.
_SIMPLE_LINE_PATTERN = (
    r'\A([#-~]+) ([#-~]+) \[([-0-9: ]+)\] "([ !#-~]+)" ([0-9]+) ([0-9]+) '
    r'"([ !#-~]+)" "([ !#-~]+)"\z'
)

# On other lines, LINE_PATTERN can backtrack catastrophically. Matching earlier fields greedily is
# equivalent to matching later ones lazily, so the text after the head is parsed in reverse, with
# each field ending at the first separator.
_HEAD_PATTERN = r"\A(\S++)\s++(\S++)\s++\["
_REVERSED_TAIL_PATTERN = (
    r'\A"(?>(.+?)"\s++")(?>(.+?)"\s++(\d++)\s++(\d++)\s++")(?>(.+?)"\s++\])(.++)\z'
)

MALFORMED = "malformed"
INVALID_TIME = "invalid time"


def with_request_fields(
    lines_df: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Add `well_formed` and the given fields of `line` as strings (null for malformed lines).

    To avoid one regex match per field, the line is matched once and rewritten with a newline
    before each field. The delimiter is safe because a line cannot contain a newline.
    """
    fast_path = F.col("_plain")
    delimited = F.when(fast_path.startswith("\n"), fast_path).otherwise(
        _split_fields_in_reverse(fast_path)
    )
    is_well_formed = F.size("_pieces") == len(REQUEST_FIELDS) + 1
    field_cols = {
        name: F.when(is_well_formed, F.get("_pieces", REQUEST_FIELDS.index(name) + 1))
        for name in fields
    }
    return (
        lines_df.withColumn(
            "_plain",
            once(
                F.regexp_replace(
                    "line", _SIMPLE_LINE_PATTERN, _build_group_replacement(8)
                )
            ),
        )
        .withColumn("_pieces", once(F.split(delimited, "\n")))
        .withColumns({"well_formed": is_well_formed, **field_cols})
        .drop("_plain", "_pieces")
    )


def _split_fields_in_reverse(line: Column) -> Column:
    """Rewrite a line as newline-delimited fields in linear time. Malformed lines yield too few."""
    head = F.regexp_extract(line, _HEAD_PATTERN, 0)
    reversed_tail = F.reverse(F.substr(line, F.length(head) + 1))
    reversed_fields = F.regexp_replace(
        reversed_tail,
        _REVERSED_TAIL_PATTERN,
        _build_group_replacement(6).lstrip() + "\n",
    )
    return F.concat(
        F.regexp_replace(head, _HEAD_PATTERN, _build_group_replacement(2)),
        F.reverse(reversed_fields),
    )


def _build_group_replacement(num_groups: int) -> str:
    return "".join(f"\n${group}" for group in range(1, num_groups + 1))


def parse_access_log(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed line into its eight fields, as unmodified strings."""
    return with_request_fields(lines_df).filter("well_formed").select(*REQUEST_FIELDS)


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the input rows that `parse_access_log` drops, unchanged."""
    candidates_df = lines_df.filter(~F.col("line").rlike(_SIMPLE_LINE_PATTERN))
    return (
        with_request_fields(candidates_df, [])
        .filter("NOT well_formed")
        .select(*lines_df.columns)
    )


def parse_timestamped_requests(
    lines_df: DataFrame,
    fields: Sequence[str] = REQUEST_FIELDS,
    *,
    keep_untimed: bool = False,
) -> DataFrame:
    """Parse well-formed lines with a valid time into the given fields, with `time` as a timestamp.

    If `keep_untimed` is set, the other rows are retained with a null `time`, and `line` is
    populated only for those rows.
    """
    parsed_df = with_request_fields(lines_df, fields).withColumn(
        "time", once(logged_time("time"))
    )
    has_time = F.col("time").isNotNull()
    if keep_untimed:
        return parsed_df.withColumn("line", F.when(~has_time, F.col("line"))).drop(
            "well_formed"
        )
    return parsed_df.filter(has_time).drop("line", "well_formed")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the input rows that `parse_timestamped_requests` drops, with a rejection `reason`."""
    reason = F.when(F.col("well_formed"), INVALID_TIME).otherwise(MALFORMED)
    return (
        with_request_fields(lines_df, ["time"])
        .filter(logged_time("time").isNull())
        .select(*lines_df.columns, reason.alias("reason"))
    )
