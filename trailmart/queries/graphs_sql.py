"""DuckDB SQL equivalents of the graph queries where possible, and edge lists for the rest."""

from trailmart.queries.shared_sql import REQUESTS, SITE, TRACKED_REQUESTS, page

_REFERRING_PAGE = f"""CASE WHEN starts_with(referer, '{SITE}/')
    THEN {page(f"referer[{len(SITE) + 1}:]")} END"""

FOLLOWED_LINKS = f"""
WITH {REQUESTS}
SELECT {_REFERRING_PAGE} AS source, page AS target FROM successful WHERE page IS NOT NULL
"""

PAGE_TRANSITIONS = f"""
WITH {TRACKED_REQUESTS}
SELECT page AS source,
    if(lead(time) OVER views < time + INTERVAL 31 MINUTE, lead(page) OVER views, NULL) AS target
FROM (SELECT DISTINCT sessionid, time, page FROM tracked)
WINDOW views AS (PARTITION BY sessionid ORDER BY time, page)
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT sessionid, ip, useragent FROM request_log WHERE sessionid NOT IN ('', '-')),
links AS (
    SELECT a.sessionid AS member, b.sessionid AS partner
    FROM uses a JOIN uses b USING (ip, useragent)
    WHERE ip NOT IN ('', '-') AND useragent NOT IN ('', '-')),
smallest (member, visitor) USING KEY (member) AS (
    SELECT DISTINCT sessionid, sessionid FROM uses
    UNION ALL
    SELECT partner, min(changed.visitor)
    FROM smallest changed JOIN links USING (member)
    JOIN recurring.smallest known ON known.member = partner AND changed.visitor < known.visitor
    GROUP BY partner)
SELECT member AS sessionid, visitor, count(*) OVER (PARTITION BY visitor) AS cluster_size
FROM smallest
"""

CLICK_DEPTH = f"""
WITH RECURSIVE links AS ({FOLLOWED_LINKS}),
pages AS (SELECT target AS page FROM links UNION SELECT source FROM links WHERE source IS NOT NULL),
reached (page, depth) USING KEY (page) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT target, depth + 1 FROM reached JOIN links ON source = page
    WHERE target NOT IN (SELECT page FROM recurring.reached))
SELECT page, depth FROM pages LEFT JOIN reached USING (page)
"""

CHAIN_ORIGINS = f"""
WITH RECURSIVE {TRACKED_REQUESTS},
views AS (
    SELECT *, {_REFERRING_PAGE} AS parent_page
    FROM (SELECT sessionid, time, page, min(referer) AS referer FROM tracked GROUP BY ALL)),
linked AS (
    SELECT v.*, p.time AS parent_time
    FROM views v ASOF LEFT JOIN views p
        ON p.sessionid = v.sessionid AND p.page = v.parent_page AND v.time > p.time),
chains AS (
    SELECT sessionid, time, page, page AS landing_page, referer AS origin_referer, 0 AS hops
    FROM linked WHERE parent_time IS NULL
    UNION ALL
    SELECT v.sessionid, v.time, v.page, landing_page, origin_referer, hops + 1
    FROM chains c JOIN linked v
        ON v.sessionid = c.sessionid AND v.parent_time = c.time AND v.parent_page = c.page)
SELECT * FROM chains
"""

SIMILAR_PAGES = f"""
WITH {REQUESTS},
readers AS (
    SELECT page, sessionid, count(*) OVER (PARTITION BY page) AS audience
    FROM successful WHERE page IS NOT NULL AND sessionid NOT IN ('', '-')
    GROUP BY page, sessionid QUALIFY audience >= 3)
SELECT a.page AS page_a, b.page AS page_b,
    count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM readers a JOIN readers b ON a.sessionid = b.sessionid AND a.page < b.page
GROUP BY a.page, b.page, a.audience, b.audience HAVING similarity >= 0.3
"""
