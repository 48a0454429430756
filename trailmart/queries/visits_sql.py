"""DuckDB SQL for the visit queries."""

from trailmart.queries.shared_sql import (
    PARSED_LOG,
    TRACKED_REQUESTS,
    VISITS,
    is_asset,
    build_requests_ctes,
    build_visits_ctes,
    seconds_between,
)

_VISIT_LENGTH_COLUMNS = "hits::INT AS steplength, (seconds // 60) || 'm' || (seconds % 60) || 's' AS timelength"
_VISITS_IN_KNOWN_HOURS = build_visits_ctes(
    "(SELECT * FROM star_hits WHERE time IS NOT NULL AND timeid IN (SELECT id FROM dim_time))"
)
_TOPIC_HITS = f"""{VISITS},
topic_hits AS (
    SELECT *, lag(url) OVER (PARTITION BY sessionid, visit_no ORDER BY time, url) AS previous
    FROM tagged WHERE url IS NOT NULL)"""

VISIT_FACT = f"""
WITH {VISITS}
SELECT sessionid, time, timeid, district AS districtid, referer AS refererhostid,
    useragent AS devicetypeid, url AS columnid, visit_no
FROM tagged
"""

VISIT_LENGTHS = f"WITH {_VISITS_IN_KNOWN_HOURS} SELECT sessionid, {_VISIT_LENGTH_COLUMNS} FROM visits"

VISIT_LENGTHS_WITHOUT_LAST = f"""
{VISIT_LENGTHS}
QUALIFY visit_no = 1 OR visit_no < max(visit_no) OVER (PARTITION BY sessionid)
"""

VISITS_FROM_LOG = f"""
WITH {PARSED_LOG}, {build_requests_ctes("logged")},
pages AS (SELECT * FROM successful WHERE time IS NOT NULL AND NOT {is_asset("path")}),
{build_visits_ctes("pages")}
SELECT sessionid, visit_start, {_VISIT_LENGTH_COLUMNS} FROM visits
"""

VISIT_METRICS_BY_DIMENSION = f"""
WITH {VISITS},
entries AS (
    SELECT DISTINCT ON (sessionid, visit_no) * FROM tagged
    ORDER BY time, district NULLS LAST, referer NULLS LAST, useragent NULLS LAST, url NULLS LAST),
keyed AS (
    SELECT hits, seconds, unnest(['district', 'referer', 'useragent', 'url']) AS dimension,
        unnest([district, referer, useragent, url]) AS id
    FROM visits JOIN entries USING (sessionid, visit_no))
SELECT dimension, id, count(*) AS visits, count(*) FILTER (hits = 1) AS bounces,
    avg(hits) AS avg_steps, avg(seconds) AS avg_seconds
FROM keyed GROUP BY ALL
"""

VISIT_LENGTH_DISTRIBUTION = f"""
WITH {VISITS},
powers AS (SELECT 1::BIGINT << range AS power FROM range(40)),
banded AS (
    SELECT hits, (SELECT max(power) FROM powers WHERE power <= hits) AS steps_from,
        (SELECT coalesce(max(power), 0) FROM powers WHERE power * 60 <= seconds) AS minutes_from
    FROM visits)
SELECT steps_from, minutes_from, count(*) AS visits, sum(hits)::BIGINT AS hits,
    count(*) / (SELECT count(*) FROM visits) AS share
FROM banded GROUP BY steps_from, minutes_from
"""

CHECKOUT_FUNNEL = f"""
WITH {TRACKED_REQUESTS}, {build_visits_ctes("tracked")},
carts AS (SELECT sessionid, visit_no, min(time) AS cart FROM tagged
    WHERE page = '/shop/cart' GROUP BY ALL),
checkouts AS (SELECT sessionid, visit_no, min(time) AS checkout FROM tagged NATURAL JOIN carts
    WHERE page = '/shop/checkout' AND time >= cart GROUP BY ALL),
orders AS (SELECT sessionid, visit_no, min(time) AS done FROM tagged NATURAL JOIN checkouts
    WHERE page = '/shop/done' AND time >= checkout GROUP BY ALL)
SELECT visit_start::DATE AS day, count(*) AS visits, count(cart) AS carts,
    count(checkout) AS checkouts, count(done) AS orders
FROM visits NATURAL LEFT JOIN carts NATURAL LEFT JOIN checkouts NATURAL LEFT JOIN orders
GROUP BY ALL
"""

ENTRY_EXIT_PAGES = f"""
WITH {TRACKED_REQUESTS},
views AS (SELECT DISTINCT sessionid, time, page FROM tracked WHERE NOT {is_asset("path")}),
{build_visits_ctes("views")},
neighbours AS (
    SELECT page, time, lag(time) OVER visit AS earlier, lead(time) OVER visit AS later
    FROM tagged WINDOW visit AS (PARTITION BY sessionid, visit_no ORDER BY time, page))
SELECT page, count(*) AS views, count(*) - count(earlier) AS entries,
    count(*) - count(later) AS exits, avg({seconds_between("time", "later")}) AS avg_seconds
FROM neighbours GROUP BY page
"""

TOPIC_TRANSITIONS = f"""
WITH {_TOPIC_HITS}
SELECT previous AS from_columnid, url AS to_columnid, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY previous) AS share
FROM topic_hits WHERE previous IS NOT NULL GROUP BY previous, url
"""

TOP_VISIT_ROUTES = f"""
WITH {_TOPIC_HITS},
routes AS (
    SELECT string_agg(url, '>' ORDER BY time, url) AS route, count(*) AS topics
    FROM topic_hits WHERE previous IS DISTINCT FROM url GROUP BY sessionid, visit_no)
SELECT route, topics, count(*) AS visits
FROM routes WHERE topics >= 2 GROUP BY ALL ORDER BY visits DESC, route LIMIT 100
"""

FREQUENT_TOPIC_SETS = f"""
WITH RECURSIVE {VISITS},
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY sessionid, visit_no) AS basket, url
    FROM tagged WHERE url IS NOT NULL),
held (ids, basket) AS (
    SELECT DISTINCT []::BIGINT[], basket FROM items
    UNION ALL
    SELECT list_append(ids, url), basket
    FROM held JOIN items USING (basket)
    WHERE len(ids) = 0 OR url > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, url)
        >= (SELECT greatest(5, max(basket) / 200) FROM items))
SELECT array_to_string(ids, ',') AS columnids, len(ids)::INT AS topics, count(*) AS visits
FROM held WHERE len(ids) > 0 GROUP BY ids
"""
