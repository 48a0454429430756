"""DuckDB SQL equivalents of the maintenance jobs."""

from trailmart.queries.shared_sql import (
    FILING_DATE_OR_NULL,
    LOGGED_REQUESTS,
    IP_RANGES,
    build_areas_cte,
)

MERGED_REQUESTS = f"""
WITH {LOGGED_REQUESTS}
SELECT * REPLACE ({FILING_DATE_OR_NULL})
FROM request_log
UNION ALL
SELECT DISTINCT *
FROM logged_requests
ANTI JOIN request_log USING (ip, sessionid, time, url, status, sentbytes, referer, useragent)
WHERE time IS NOT NULL
"""

DISTRICT_CHANGES = f"""
WITH {IP_RANGES}, {build_areas_cte("request_log")}
SELECT ip, district AS old_district, coalesce(area, ip) AS new_district, count(*) AS requests
FROM request_log LEFT JOIN areas USING (ip)
WHERE district IS DISTINCT FROM coalesce(area, ip)
GROUP BY ALL
"""

DAILY_PV = """
SELECT time::DATE AS day, url AS columnid, count(*) AS sum_pv, max(time) AS last_time
FROM star_hits WHERE time IS NOT NULL GROUP BY ALL
"""

REGION_HISTORY = """
WITH seen AS (
    SELECT sessionid, time, min(district) AS district FROM star_hits
    WHERE sessionid NOT IN ('', '-') AND time IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
moves AS (
    FROM seen
    QUALIFY district IS DISTINCT FROM lag(district) OVER (PARTITION BY sessionid ORDER BY time))
SELECT sessionid, row_number() OVER own AS version, district AS districtid, time AS valid_from,
    lead(time) OVER own AS valid_to
FROM moves WINDOW own AS (PARTITION BY sessionid ORDER BY time)
"""

REQUESTS_BY_TIER = f"""
SELECT if(regexp_full_match(filed, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND try_cast(filed AS DATE) BETWEEN '0001-01-01' AND '2024-02-29',
        'archive', 'live') AS tier,
    * EXCLUDE (filed) REPLACE ({FILING_DATE_OR_NULL})
FROM (SELECT *, yearstr || '-' || monthstr || '-' || daystr AS filed FROM request_log)
"""
