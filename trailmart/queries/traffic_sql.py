"""DuckDB SQL for the traffic, audience and acquisition queries."""

from trailmart.queries.shared_sql import (
    IDENTIFIED_HITS,
    REQUESTS,
    SITE,
    TRACKED_REQUESTS,
    VISITS,
    find_source_keyword,
)

_TO_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DAILY_TOP_TOPICS = """
SELECT *, rank() OVER (PARTITION BY day ORDER BY sum_pv DESC)::INT AS rank
FROM (
    SELECT time::DATE AS day, topic, count(*) AS sum_pv
    FROM star_hits JOIN dim_topic ON id = url
    WHERE time IS NOT NULL AND topic IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum_pv DESC, topic) <= 3
"""

DAILY_TRAFFIC_SUMMARY = f"""
WITH {VISITS},
debuts AS (SELECT min(day) AS debut FROM identified GROUP BY sessionid)
SELECT *, (SELECT count(*) FROM debuts WHERE debut = day) AS new_uv,
    (SELECT count(*) FROM visits WHERE visit_start::DATE = day) AS visits,
    (SELECT count(*) FROM visits WHERE visit_start::DATE = day AND hits = 1) AS bounces
FROM (
    SELECT time::DATE AS day, count(*) AS pv, count(DISTINCT sessionid) AS uv,
        count(DISTINCT ip) AS ips
    FROM star_hits WHERE time IS NOT NULL GROUP BY ALL)
"""

PV_UV_CUBE = """
SELECT grouping(useragent, referer, url)::INT AS rolled_up, useragent AS devicetypeid,
    referer AS refererhostid, url AS columnid, count(*) AS pv, count(DISTINCT sessionid) AS uv
FROM star_hits GROUP BY CUBE (useragent, referer, url) HAVING pv > 0
"""

HOURLY_PV_ANOMALIES = """
WITH counts AS (
    SELECT date_trunc('hour', time) AS hour, count(*) AS hits
    FROM star_hits WHERE time IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT DISTINCT hour::DATE + to_hours(unnest(range(24))) AS hour_start
    FROM counts WHERE hour::DATE >= (SELECT min(hour)::DATE + 7 FROM counts)),
levels AS (
    SELECT hour_start, max(coalesce(hits, 0)) FILTER (back = 0) AS pv,
        quantile_disc(coalesce(hits, 0), 0.5) FILTER (back > 0) AS baseline
    FROM (SELECT hour_start, unnest(range(8)) AS back FROM compared)
    LEFT JOIN counts ON hour = hour_start - to_days(back::INT)
    GROUP BY hour_start)
SELECT *, CASE WHEN pv - 3 * baseline > 10 THEN 'spike' WHEN baseline - 3 * pv > 10 THEN 'drop'
    ELSE 'normal' END AS verdict
FROM levels
"""

ROLLING_ACTIVE_VISITORS = f"""
WITH {IDENTIFIED_HITS}
SELECT day, count(DISTINCT sessionid) FILTER (seen = day) AS uv_1d,
    count(DISTINCT sessionid) FILTER (seen > day - 7) AS uv_7d, count(DISTINCT sessionid) AS uv_30d
FROM (SELECT DISTINCT day FROM identified)
JOIN (SELECT DISTINCT sessionid, day AS seen FROM identified) ON seen BETWEEN day - 29 AND day
GROUP BY day
"""

WEEKLY_RETENTION = f"""
WITH {IDENTIFIED_HITS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT sessionid, date_trunc('week', min(day))::DATE AS cohort_week
        FROM identified GROUP BY sessionid))
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT sessionid) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM identified JOIN cohorts USING (sessionid) GROUP BY cohort_week, week_offset, cohort_size
"""

VISITOR_PROFILES = f"""
WITH {VISITS}
SELECT sessionid, min(time) AS first_seen, max(time) AS last_seen, count(*) AS hits,
    max(visit_no) AS visits, count(DISTINCT day) AS active_days,
    first(url ORDER BY views DESC, url) FILTER (url IS NOT NULL) AS top_columnid,
    first(district ORDER BY time DESC, district) FILTER (district IS NOT NULL) AS last_districtid
FROM (SELECT *, count(*) OVER (PARTITION BY sessionid, url) AS views FROM tagged)
GROUP BY sessionid
"""

TOPIC_AFFINITY = """
WITH readers AS (
    SELECT sessionid, url, count(*) OVER (PARTITION BY url) AS audience
    FROM star_hits WHERE sessionid IS NOT NULL AND url IS NOT NULL GROUP BY sessionid, url)
SELECT a.url AS columnid_a, b.url AS columnid_b, count(*) AS shared,
    count(*) * (SELECT count(DISTINCT sessionid) FROM readers) / (a.audience * b.audience) AS lift
FROM readers a JOIN readers b ON a.sessionid = b.sessionid AND a.url < b.url
GROUP BY a.url, b.url, a.audience, b.audience
"""

REFERER_HOSTS = rf"""
WITH {REQUESTS},
hosts AS (
    SELECT sessionid, regexp_replace(regexp_replace(
        regexp_extract(translate(referer, {_TO_ASCII_LOWER}), '^https?://([^/?#\t-\r ]*)', 1),
        '^.*@', ''), ':.*', '') AS host
    FROM successful)
SELECT host, count(*) AS requests, count(DISTINCT sessionid) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM hosts WHERE host NOT IN ('', 'www.portal.example') GROUP BY host
"""

SEARCH_TERMS = rf"""
WITH searches AS (
    SELECT sessionid, if(contains(referer, 'baidu'), 'baidu', 'google') AS engine,
        if(contains(referer, 'baidu'), 'wd=', 'q=') AS lead,
        string_split(regexp_extract(referer, '^[^?#]*\?([^#]*)', 1), '&') AS pieces
    FROM request_log WHERE contains(referer, 'baidu') OR contains(referer, 'google')),
phrases AS (
    SELECT *, list_filter(pieces, lambda piece: starts_with(piece, lead))[1][len(lead) + 1:] AS raw
    FROM searches),
terms AS (
    SELECT *, trim(regexp_replace(translate(try(url_decode(replace(raw, '+', ' '))),
        {_TO_ASCII_LOWER}), ' +', ' ', 'g'), ' ') AS term
    FROM phrases WHERE regexp_full_match(raw, '([^%]|%[0-9a-fA-F]{{2}})*'))
SELECT engine, term, count(*) AS requests, count(DISTINCT sessionid) AS sessions
FROM terms WHERE term <> '' GROUP BY ALL
"""

SOURCE_ATTRIBUTION = f"""
WITH {TRACKED_REQUESTS},
orders AS (SELECT DISTINCT sessionid, time AS order_time FROM tracked WHERE page = '/shop/done'),
touches AS (
    SELECT * FROM tracked WHERE referer NOT IN ('', '-') AND NOT starts_with(referer, '{SITE}/'))
SELECT DISTINCT ON (o.sessionid, order_time) o.sessionid, order_time,
    if(time IS NULL, 'direct', coalesce({find_source_keyword("referer")}, 'other')) AS source,
    time AS touch_time
FROM orders o LEFT JOIN touches t
    ON t.sessionid = o.sessionid AND time BETWEEN order_time - INTERVAL 168 HOUR AND order_time
ORDER BY time DESC, referer
"""

WEEKLY_PV_CHANGE = """
WITH hits AS (
    SELECT date_trunc('week', time)::DATE AS week,
        unnest(['district', 'referer', 'useragent', 'url']) AS dimension,
        unnest([district, referer, useragent, url]) AS id
    FROM star_hits WHERE time IS NOT NULL),
weeks AS (SELECT DISTINCT week AS week_start FROM hits WHERE week - 7 IN (SELECT week FROM hits)),
counts AS (
    SELECT week_start, dimension, id, count(*) FILTER (week = week_start) AS pv,
        count(*) FILTER (week < week_start) AS previous_pv
    FROM weeks JOIN hits ON week BETWEEN week_start - 7 AND week_start GROUP BY ALL)
SELECT *, (pv - previous_pv) / sum(previous_pv) OVER whole AS contribution,
    (rank() OVER (whole ORDER BY abs(pv - previous_pv) DESC))::INT AS rank
FROM counts WINDOW whole AS (PARTITION BY week_start, dimension)
"""
