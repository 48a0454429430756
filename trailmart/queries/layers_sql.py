"""DuckDB SQL equivalents of the warehouse layer queries."""

from trailmart.queries.shared_sql import (
    CLASSIFIED_REQUESTS,
    FILING_DATE_OR_NULL,
    LOG_LINE_PATTERN,
    PARSED_LOG,
    LOGGED_REQUESTS,
    REQUESTS,
    is_asset,
    classify_referer,
    build_star_cte,
)

RAW_ROWS = f"WITH {PARSED_LOG} SELECT * EXCLUDE (line_id, log_file) FROM parsed"

MALFORMED_LINES = (
    f"SELECT * FROM access_log WHERE NOT regexp_full_match(line, '{LOG_LINE_PATTERN}')"
)

DETAIL_ROWS = f"""
WITH {LOGGED_REQUESTS}
SELECT ip, district, sessionid, time, url, status, sentbytes,
    {classify_referer("r.referer")} AS referer, r.referer AS referer_raw, useragent,
    yearstr AS year, monthstr AS month, daystr AS day
FROM logged_requests r
"""

REQUESTS_WITHOUT_ASSETS = f"""
WITH {REQUESTS}
SELECT * EXCLUDE (code, path, page) FROM requests WHERE NOT {is_asset("path")}
"""

CLASSIFIED_ROWS = f"WITH {REQUESTS}, {CLASSIFIED_REQUESTS} SELECT * FROM classified"

STAR_ROWS = f"WITH {REQUESTS}, {CLASSIFIED_REQUESTS}, {build_star_cte('dim_time')} SELECT * FROM star"

RELOADED_PARTITIONS = f"""
WITH {REQUESTS}, {CLASSIFIED_REQUESTS}, {build_star_cte("dim_time")},
versions AS (
    SELECT * REPLACE (nullif(yearstr, '') AS yearstr, nullif(monthstr, '') AS monthstr,
        nullif(daystr, '') AS daystr), 1 AS version
    FROM star_hits
    UNION ALL SELECT *, 2 FROM star)
SELECT yearstr, monthstr, daystr, count(*) AS hits, count(DISTINCT sessionid) AS sessions,
    count(url) AS with_topic, max(time) AS last_time
FROM versions
GROUP BY yearstr, monthstr, daystr, version
QUALIFY version = max(version) OVER (PARTITION BY yearstr, monthstr, daystr)
"""

RESTORED_STAR = "SELECT * FROM star_hits"

DATED_REQUESTS = f"""
WITH {PARSED_LOG},
readings AS (
    SELECT line_id, reading, CASE
        WHEN time = strftime(reading, '%Y-%m-%d %H:%M:%S') THEN 1
        WHEN time = strftime(reading, '%Y-%m-%dT%H:%M:%S') THEN 2
        WHEN time SIMILAR TO strftime(reading, '%d/%b/%Y:%H:%M:%S [+-][0-9]{{4}}') THEN 3
        END AS format_no
    FROM (
        SELECT *, try_strptime(regexp_replace(time, ' [+-][0-9]+$', ''),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%b/%Y:%H:%M:%S']) AS reading
        FROM parsed)
    WHERE year(reading) > 0 AND format_no IS NOT NULL),
dated AS (
    SELECT *, try_cast(time[:10] AS DATE) AS written,
        coalesce(reading,
            if(year(written) > 0 AND written::VARCHAR = time[:10], written, NULL)) AS d
    FROM parsed LEFT JOIN readings USING (line_id))
SELECT line_id, time AS logged_time, format_no, reading AS time,
    strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day
FROM dated
"""

WAREHOUSE_INVENTORY = f"""
SELECT 'star_hits' AS table_name, {FILING_DATE_OR_NULL}, count(*) AS row_count,
    min(time) AS first_time, max(time) AS last_time
FROM star_hits GROUP BY ALL
""" + "".join(
    f"UNION ALL BY NAME SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}\n"
    for name in ("dim_location", "dim_topic", "dim_source", "dim_pcormove", "dim_time")
)
