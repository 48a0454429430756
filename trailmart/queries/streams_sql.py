"""DuckDB SQL for the final output of the streaming jobs."""

from trailmart.queries.shared_sql import PARSED_LOG, REQUESTS, VISITS, is_asset

DATED_RAW_ROWS = f"""
WITH {PARSED_LOG} SELECT * EXCLUDE (log_file), time::DATE AS day FROM logged WHERE time IS NOT NULL
"""

UNIQUE_REQUESTS = """
SELECT DISTINCT ip, sessionid, time, url, status, sentbytes, referer, useragent
FROM request_log WHERE time IS NOT NULL
"""

HOURLY_PV_UV = """
SELECT date_trunc('hour', time) AS hour_start, s.referer AS source, count(*) AS pv,
    count(DISTINCT sessionid) AS uv
FROM star_hits h JOIN dim_source s ON s.id = h.referer
WHERE time IS NOT NULL AND s.referer IS NOT NULL GROUP BY ALL
"""

LIVE_VISITS = f"""
WITH {VISITS} SELECT sessionid, visit_start, visit_end, hits::INT AS steplength FROM visits
"""

ERROR_ALERTS = f"""
WITH {REQUESTS},
spread AS (
    SELECT code,
        time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45])) AS span_start
    FROM requests WHERE time IS NOT NULL)
SELECT span_start, count(*) AS requests, count(*) FILTER (code BETWEEN 500 AND 599) AS errors,
    errors >= 3 AND errors * 5 >= count(*) AS alert
FROM spread GROUP BY span_start
"""

TOP_PAGES = f"""
WITH {REQUESTS}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY views DESC, page)::INT AS position,
    page, views
FROM (
    SELECT time::DATE AS day, page, count(*) AS views FROM successful
    WHERE time IS NOT NULL AND page IS NOT NULL AND NOT {is_asset("path")} GROUP BY ALL)
QUALIFY position <= 10
"""

REDIRECT_FOLLOW_UPS = f"""
WITH {REQUESTS}
SELECT r.sessionid, r.time AS redirect_time, r.url, min(f.time) AS follow_time
FROM (SELECT * FROM requests WHERE code IN (301, 302)) r
LEFT JOIN (SELECT * FROM requests WHERE code BETWEEN 200 AND 299) f
    ON f.sessionid = r.sessionid AND f.time BETWEEN r.time AND r.time + INTERVAL 10 SECOND
WHERE r.sessionid NOT IN ('', '-') AND r.time IS NOT NULL AND r.url IS NOT NULL
GROUP BY ALL
"""
