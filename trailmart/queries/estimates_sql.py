"""DuckDB SQL that computes exact baselines for the approximate queries."""

from trailmart.queries.shared_sql import IDENTIFIED_HITS, VISITS

VISITORS_PER_PERIOD = f"""
WITH {IDENTIFIED_HITS},
periods AS (
    SELECT sessionid, unnest(['day', 'week', 'month', 'all']) AS grain,
        unnest([day, date_trunc('week', day), date_trunc('month', day), first_day])::DATE
            AS period_start
    FROM (SELECT *, min(day) OVER () AS first_day FROM identified))
SELECT grain, period_start, count(*) AS pv, count(DISTINCT sessionid) AS uv
FROM periods GROUP BY ALL
"""

VISIT_MEASURES = f"""
WITH {VISITS}
SELECT visit_start::DATE AS day, 'steps' AS metric, list(hits) AS measures FROM visits GROUP BY 1
UNION ALL SELECT visit_start::DATE, 'seconds', list(seconds) FROM visits GROUP BY 1
"""

VALUE_COUNTS = """
SELECT field, value, count(*) AS requests, sum(count(*)) OVER (PARTITION BY field) AS total
FROM request_log UNPIVOT (value FOR field IN (ip, sessionid, url, referer))
GROUP BY field, value
"""

SOURCE_AUDIENCES = """
SELECT referer, list(DISTINCT sessionid) AS audience
FROM star_hits WHERE sessionid IS NOT NULL GROUP BY referer
"""
