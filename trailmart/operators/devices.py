"""Classify user agents by device type using a lookup file of known agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels in dim_pcormove, and the line prefixes that identify mobile and domain monitor agents.
DESKTOP = "PC端"
MOBILE = "移动端"
DOMAIN_MONITOR = "开启域名监控"
MOBILE_PREFIX = "User-Agent:"
DOMAIN_MONITOR_PREFIX = "DNS"

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def parse_known_agents(agent_lines: DataFrame) -> DataFrame:
    """Return one row per `agent`, with the `device` from the first line that lists it.

    Double quotes are removed. Prefixes are checked before trimming, so a line with leading
    whitespace is always classified as desktop.
    """
    text = F.replace("line", F.lit('"'))
    device = (
        F.when(text.startswith(MOBILE_PREFIX), MOBILE)
        .when(text.startswith(DOMAIN_MONITOR_PREFIX), DOMAIN_MONITOR)
        .otherwise(DESKTOP)
    )
    agent = F.btrim(
        F.regexp_replace(text, rf"\A{MOBILE_PREFIX}", ""), F.lit(_SPACE_AND_CONTROLS)
    )
    first_device = F.min_by(device, "line_no").alias("device")
    return agent_lines.groupBy(agent.alias("agent")).agg(first_device)


def with_device(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Add `device` by exact match of `useragent` against known agents; null if unmatched."""
    return df.join(agents, F.col("useragent") == F.col("agent"), "left").drop("agent")
