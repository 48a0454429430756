"""DuckDB SQL equivalents of the audits and operations reports."""

from trailmart.queries.shared_sql import (
    USER_AGENTS,
    LABEL_KEYS,
    LABEL_MEMBERS,
    PARSED_LOG,
    IP_RANGES,
    REQUESTS,
    TOPIC_RULES,
    SITE,
    SPACE,
    VISITS,
    ipv4_to_int,
    build_areas_cte,
    split_fields,
    page,
    source_id,
    classify_referer,
    seconds_between,
)

LOG_LAYERS = f"""
WITH {PARSED_LOG}
SELECT log_file, count(*) AS lines, count(*) - count(status) AS malformed,
    count(*) FILTER (status::DOUBLE >= 400) AS failed,
    count(*) FILTER (status::DOUBLE < 400 AND time IS NULL) AS bad_time,
    count(time) FILTER (status::DOUBLE < 400) AS loadable
FROM access_log LEFT JOIN logged USING (line_id, log_file) GROUP BY log_file
"""

LOG_LATENESS = f"""
WITH {PARSED_LOG},
lateness AS (
    SELECT log_file,
        {seconds_between("time", "max(time) OVER (PARTITION BY log_file ORDER BY line_id)")} AS late
    FROM logged WHERE time IS NOT NULL)
SELECT log_file, count(*) AS timed_lines, count(*) FILTER (late > 60) AS over_minute,
    count(*) FILTER (late > 3600) AS over_hour, count(*) FILTER (late > 86400) AS over_day,
    max(late) AS max_late_seconds
FROM lateness GROUP BY log_file
"""

STAR_KEY_AUDIT = f"""
WITH {LABEL_KEYS}, {LABEL_MEMBERS},
names (dimension) AS (
    SELECT unnest(['dim_location', 'dim_topic', 'dim_source', 'dim_pcormove', 'dim_time'])),
all_keys AS (SELECT *, 1 AS hit FROM keys UNION ALL SELECT 'dim_time', timeid, 1 FROM star_hits),
ids AS (
    SELECT dimension, id, count(*) AS copies
    FROM (SELECT dimension, id FROM members UNION ALL SELECT 'dim_time', id FROM dim_time)
    WHERE id IS NOT NULL GROUP BY ALL),
unused AS (SELECT dimension AS name FROM ids ANTI JOIN all_keys USING (dimension, id))
SELECT dimension, count(hit) - count(id) AS null_keys, count(id) - count(copies) AS unknown_keys,
    count(*) FILTER (copies = 1) AS good_keys, count(*) FILTER (copies > 1) AS ambiguous_keys,
    (SELECT count(*) FROM unused WHERE name = dimension) AS unused_ids
FROM names LEFT JOIN all_keys USING (dimension) LEFT JOIN ids USING (dimension, id)
GROUP BY dimension
"""

LOOKUP_MISSES = f"""
WITH {REQUESTS}, {IP_RANGES}, {build_areas_cte("successful")}, {USER_AGENTS}, {TOPIC_RULES}
SELECT lookup, value, count(*) AS requests
FROM (
    SELECT 'ip' AS lookup, ip AS value FROM successful ANTI JOIN areas USING (ip)
    UNION ALL SELECT 'agent', useragent FROM successful ANTI JOIN agents ON agent = useragent
    UNION ALL SELECT 'path', path FROM successful ANTI JOIN rules ON starts_with(path, prefix))
WHERE value IS NOT NULL GROUP BY ALL
"""

TOPIC_RULE_AUDIT = f"""
WITH {REQUESTS}, {TOPIC_RULES},
matches AS (
    SELECT line_no, line_no = max(line_no) OVER (PARTITION BY path) AS wins
    FROM successful JOIN rules ON starts_with(path, prefix))
SELECT line_no, topic, prefix, count(wins) AS matched, count(*) FILTER (wins) AS won,
    EXISTS (SELECT * FROM rules later
        WHERE later.line_no > r.line_no AND starts_with(r.prefix, later.prefix)) AS hidden
FROM rules r LEFT JOIN matches USING (line_no) GROUP BY r.line_no, topic, prefix
"""

SUGGESTED_TOPIC_RULES = f"""
WITH {REQUESTS}, {TOPIC_RULES},
missed AS (
    SELECT page, regexp_extract(page, '^/[^/]+/') AS section, count(*) AS hits
    FROM successful ANTI JOIN rules ON starts_with(path, prefix) GROUP BY ALL)
SELECT section AS prefix, sum(hits)::BIGINT AS requests, count(*) AS pages,
    first(page ORDER BY hits DESC, page) AS top_page
FROM missed WHERE section <> '' GROUP BY section
"""

SOURCES_PER_REFERER = f"""
WITH {REQUESTS}
SELECT referer, {source_id("referer")} AS source_id, {classify_referer("referer")} AS source_name
FROM (SELECT DISTINCT referer FROM successful)
"""

TRAFFIC_BY_ADDRESS_BLOCK = f"""
WITH {IP_RANGES},
cuts AS (SELECT start_ip AS cut FROM ranges UNION SELECT end_ip + 1 FROM ranges),
owners AS (
    SELECT cut, first(area ORDER BY start_ip, line_no) AS area
    FROM cuts LEFT JOIN ranges ON cut BETWEEN start_ip AND end_ip GROUP BY cut),
changes AS (SELECT * FROM owners QUALIFY area IS DISTINCT FROM lag(area) OVER (ORDER BY cut)),
runs AS (SELECT cut AS start_ip, lead(cut) OVER (ORDER BY cut) - 1 AS end_ip, area FROM changes)
SELECT start_ip, end_ip, area, count(number) AS requests
FROM runs LEFT JOIN (SELECT {ipv4_to_int("ip")} AS number FROM request_log)
    ON number BETWEEN start_ip AND end_ip
WHERE area IS NOT NULL GROUP BY ALL
"""

HOURLY_STATUS_AND_BYTES = f"""
WITH {REQUESTS},
sized AS (
    SELECT *, try_cast(regexp_extract(sentbytes, '^{SPACE}*([0-9]{{1,12}}){SPACE}*$', 1) AS BIGINT)
        AS size
    FROM requests WHERE time IS NOT NULL)
SELECT date_trunc('hour', time) AS hour_start,
    CASE WHEN code BETWEEN 100 AND 599 THEN (code::INT // 100) || 'xx' ELSE 'invalid' END
        AS status_class,
    count(*) AS requests, count(size) AS sized_requests,
    coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM sized GROUP BY ALL
"""

BROKEN_LINKS = f"""
WITH {REQUESTS}
SELECT {page(f"referer[{len(SITE) + 1}:]")} AS from_page, page AS to_page, count(*) AS requests,
    count(DISTINCT sessionid) AS sessions, min(time) AS first_seen, max(time) AS last_seen
FROM requests WHERE code = 404 AND page IS NOT NULL AND starts_with(referer, '{SITE}/')
GROUP BY ALL
"""

REQUEST_BURSTS = """
WITH timed AS (SELECT ip, time FROM request_log WHERE ip IS NOT NULL AND time IS NOT NULL),
loads AS (
    SELECT a.ip, a.time, a.requests, count(*) AS level
    FROM (SELECT ip, time, count(*) AS requests FROM timed GROUP BY ALL) a
    JOIN timed b ON a.ip = b.ip AND b.time > a.time - INTERVAL 60 SECOND AND b.time <= a.time
    GROUP BY ALL)
SELECT ip, max(level) AS peak_load, first(time ORDER BY level DESC, time) AS peak_time,
    sum(requests)::BIGINT AS requests
FROM loads GROUP BY ip HAVING peak_load >= 20
"""

CONCURRENT_VISITS = f"""
WITH {VISITS},
levels AS (
    SELECT moment, started, count(*) AS level
    FROM (SELECT visit_start AS moment, count(*) AS started FROM visits GROUP BY ALL)
    JOIN visits ON moment BETWEEN visit_start AND visit_end
    GROUP BY ALL)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS started,
    max(level) AS peak_open, first(moment ORDER BY level DESC, moment) AS peak_time
FROM levels GROUP BY ALL
"""

CACHE_SAVINGS = f"""
WITH RECURSIVE {REQUESTS},
sized AS (
    SELECT path, time, unnest([60, 3600, 86400]) AS ttl_seconds, coalesce(try_cast(
        regexp_extract(sentbytes, '^{SPACE}*([0-9]{{1,12}}){SPACE}*$', 1) AS BIGINT), 0) AS size
    FROM requests
    WHERE code = 200 AND {split_fields("url")}[1] = 'GET' AND path IS NOT NULL AND time IS NOT NULL),
placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ttl_seconds, path ORDER BY time, size DESC) AS place
    FROM sized),
fetches(ttl_seconds, path, place, fetched) AS (
    SELECT ttl_seconds, path, place, time FROM placed WHERE place = 1
    UNION ALL
    SELECT ttl_seconds, path, min(placed.place), min(time)
    FROM fetches JOIN placed USING (ttl_seconds, path)
    WHERE time >= fetched + to_seconds(ttl_seconds) GROUP BY ALL)
SELECT ttl_seconds, time::DATE AS day, count(*) AS requests,
    count(*) FILTER (fetched IS NULL) AS cached_requests, sum(size)::BIGINT AS total_bytes,
    sum(if(fetched IS NULL, size, 0))::BIGINT AS cached_bytes
FROM placed LEFT JOIN fetches USING (ttl_seconds, path, place) GROUP BY ALL
"""
