"""DuckDB SQL that computes ground truth for model evaluation."""

from trailmart.queries.shared_sql import (
    USER_AGENTS,
    IDENTIFIED_HITS,
    REQUESTS,
    TOPIC_RULES,
    VISITS,
)

AGENTS_TO_PREDICT = f"""
WITH {USER_AGENTS}
SELECT agent AS useragent, 'test' AS split, device
FROM agents WHERE agent <> '' AND length(agent) % 5 = 0
UNION
SELECT useragent, 'unknown', NULL
FROM request_log ANTI JOIN agents ON agent = useragent WHERE useragent <> ''
"""

PAGES_TO_PREDICT = f"""
WITH {REQUESTS}, {TOPIC_RULES},
pages AS (
    SELECT page, arg_max(topic, line_no) AS topic
    FROM (SELECT DISTINCT page FROM successful WHERE page IS NOT NULL)
    LEFT JOIN rules ON starts_with(page, prefix) GROUP BY page)
SELECT page, if(topic IS NULL, 'unknown', 'test') AS split, topic
FROM pages WHERE topic IS NULL OR length(page) % 5 = 0
"""

HOURLY_PV = """
WITH timed AS (SELECT date_trunc('hour', time) AS hour FROM star_hits),
hours AS (
    SELECT unnest(range(min(hour)::DATE, max(hour)::DATE + 1, INTERVAL 1 HOUR)) AS hour_start
    FROM timed)
SELECT hour_start, count(hour) AS pv
FROM hours LEFT JOIN timed ON hour = hour_start GROUP BY ALL ORDER BY hour_start
"""

BOUNCES = f"""
WITH {VISITS}
SELECT sessionid, visit_start, hits = 1 AS bounced,
    visit_start::DATE > max(visit_start::DATE) OVER () - 7 AS held_out
FROM visits
"""

VISITOR_MEASURES = f"""
WITH {IDENTIFIED_HITS}
SELECT sessionid, count(*) AS hits, count(DISTINCT day) AS active_days,
    count(DISTINCT url) AS topics
FROM identified GROUP BY sessionid
"""

TOPICS_READ = f"""
WITH {IDENTIFIED_HITS}
SELECT DISTINCT sessionid, url, day > max(day) OVER () - 7 AS held_out
FROM identified WHERE url IS NOT NULL
"""
