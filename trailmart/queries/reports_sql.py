"""DuckDB SQL for the page-view fact table and its reports."""

from trailmart.queries.shared_sql import (
    CLASSIFIED_REQUESTS,
    LABEL_KEYS,
    LABEL_MEMBERS,
    LOGGED_REQUESTS,
    build_requests_ctes,
    build_star_cte,
)

_FACT_KEYS = """timeid, district AS districtid, referer AS refererhostid,
    useragent AS devicetypeid, url AS columnid"""


def _pv_totals_sql(
    star_table: str, join_key: str, dim_table: str, label_col: str
) -> str:
    return f"""SELECT d.{label_col}, count(*) AS sum_pv
    FROM {star_table} s JOIN {dim_table} d ON d.id = s.{join_key} GROUP BY d.{label_col}"""


def _top_three_sql(totals_sql: str) -> str:
    return f"""SELECT *, rank() OVER (ORDER BY sum_pv DESC)::INT AS rank
    FROM ({totals_sql}) ORDER BY sum_pv DESC, 1 NULLS LAST LIMIT 3"""


def _all_reports_sql(star_table: str, time_dim: str) -> str:
    by_topic = _pv_totals_sql(star_table, "url", "dim_topic", "topic")
    by_hour = _pv_totals_sql(star_table, "timeid", time_dim, "hour")
    unranked = {
        "pv_pcormove": _pv_totals_sql(
            star_table, "useragent", "dim_pcormove", "pcormove"
        ),
        "pv_topic": by_topic,
        "pv_location": _pv_totals_sql(
            star_table, "district", "dim_location", "location"
        ),
        "pv_referer": _pv_totals_sql(star_table, "referer", "dim_source", "referer"),
        "pv_hour": by_hour,
    }
    reports = {
        name: f"SELECT *, NULL::INT AS rank FROM ({sql})"
        for name, sql in unranked.items()
    }
    reports |= {
        "pv_topic_rank": _top_three_sql(by_topic),
        "pv_hour_rank": _top_three_sql(by_hour),
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS report, label::VARCHAR AS label, sum_pv, rank FROM ({sql}) r(label)"
        for name, sql in reports.items()
    )


PV_FACT = f"SELECT {_FACT_KEYS}, 1 AS pv FROM star_hits"

HITS_WITH_TOPIC_TOTAL = f"""
SELECT {_FACT_KEYS}, count(*) OVER (PARTITION BY url) AS sum_pv FROM star_hits
"""

REQUEST_COUNT = "SELECT count(*) AS cnt FROM star_hits"

HITS_BY_DIMENSION = f"""
WITH {LABEL_KEYS}, {LABEL_MEMBERS}
SELECT dimension, label, count(label) AS cnt
FROM keys LEFT JOIN members USING (dimension, id)
GROUP BY dimension, label
"""

PV_REPORTS = _all_reports_sql("star_hits", "dim_time")

PV_REPORTS_FROM_LOG = f"""
WITH {LOGGED_REQUESTS}, {build_requests_ctes("logged_requests")}, {CLASSIFIED_REQUESTS},
hours AS (
    SELECT DISTINCT epoch(time)::BIGINT // 3600 AS id, yearstr AS year, monthstr AS month,
        daystr AS day, hour(time) AS hour
    FROM logged_requests),
{build_star_cte("hours")}
{_all_reports_sql("star", "hours")}
"""

PV_BY_DEVICE = _pv_totals_sql("star_hits", "useragent", "dim_pcormove", "pcormove")
PV_BY_TOPIC = _pv_totals_sql("star_hits", "url", "dim_topic", "topic")
PV_BY_LOCATION = _pv_totals_sql("star_hits", "district", "dim_location", "location")
PV_BY_SOURCE = _pv_totals_sql("star_hits", "referer", "dim_source", "referer")
PV_BY_HOUR = _pv_totals_sql("star_hits", "timeid", "dim_time", "hour")
TOP_TOPICS = _top_three_sql(PV_BY_TOPIC)
TOP_HOURS = _top_three_sql(PV_BY_HOUR)
