"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries.

They favour readability over performance and are independent of the library's implementation.
"""

SPACE = r"[\t-\r ]"
NON_SPACE = r"[^\t-\r ]"
SITE = "https://www.portal.example"

FILING_DATE_OR_NULL = """nullif(yearstr, '') AS yearstr, nullif(monthstr, '') AS monthstr,
    nullif(daystr, '') AS daystr"""

# Keywords of the known traffic sources, in order of precedence.
KEYWORDS = "['baidu', 'google', 'weibo', '100rmb', 'blog', 'cnodejs', 'weixin', 'duowan', 'cloud']"

_ANY = r"([^\r\n\x{85}\x{2028}\x{2029}]+)"
_TOKEN = f"({NON_SPACE}+)"
_TIME_PATTERN = rf"\[{_ANY}\]"
_NUMBER_PATTERN = "([0-9]+)"
_QUOTED_PATTERN = f'"{_ANY}"'
LOG_LINE_PATTERN = f"{SPACE}+".join(
    [
        _TOKEN,
        _TOKEN,
        _TIME_PATTERN,
        _QUOTED_PATTERN,
        _NUMBER_PATTERN,
        _NUMBER_PATTERN,
        _QUOTED_PATTERN,
        _QUOTED_PATTERN,
    ]
)


def split_fields(text: str) -> str:
    """Return SQL that splits a string on whitespace, ignoring trailing whitespace."""
    return f"regexp_split_to_array(regexp_replace({text}, '{SPACE}+$', ''), '{SPACE}+')"


def parse_integer(text: str) -> str:
    """Return SQL that parses a trimmed integer string as a DOUBLE, or NULL if invalid."""
    digits = f"regexp_extract({text}, '^{SPACE}*([+-]?[0-9]+){SPACE}*$', 1)"
    return f"try_cast({digits} AS DOUBLE)"


def ipv4_to_int(ip: str) -> str:
    """Return SQL that converts an IPv4 address to an integer, or NULL if invalid."""
    octets = f"try_cast(string_split({ip}, '.') AS BIGINT[])"
    return rf"""CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
        AND list_max({octets}) <= 255 THEN list_reduce({octets}, lambda a, b: a * 256 + b) END"""


def page(path: str) -> str:
    """Return SQL that strips the query string and fragment from a path."""
    return f"regexp_extract({path}, '^[^?#]*')"


def is_asset(path: str) -> str:
    """Return SQL that checks whether a path is a static asset."""
    pattern = "(?s)..+(png|jpg|css|js|ico|gif)|/wp-.+|/css/"
    return f"coalesce(regexp_full_match({path}, '{pattern}'), false)"


def find_source_keyword(text: str) -> str:
    """Return SQL that finds the highest-precedence traffic source keyword in a string."""
    return f"list_filter({KEYWORDS}, lambda word: contains({text}, word))[1]"


def source_id(referer: str) -> str:
    """Return SQL that maps a referer to its traffic source ID."""
    keyword_id = f"list_position({KEYWORDS}, {find_source_keyword(referer)}) + 1"
    return (
        f"(CASE WHEN {referer} = '-' THEN 1 ELSE coalesce({keyword_id}, 0) END)::BIGINT"
    )


def classify_referer(referer: str) -> str:
    """Return SQL that maps a referer to its traffic source name."""
    return f"coalesce({find_source_keyword(f'{referer}[2:-2]')}, 'other')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL that computes the whole seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def build_areas_cte(table: str) -> str:
    """Build the `areas` CTE, mapping each `ip` in a known range to its area. Needs `IP_RANGES`."""
    return f"""areas AS (
    SELECT ip, first(area ORDER BY start_ip, line_no) AS area
    FROM (SELECT DISTINCT ip, {ipv4_to_int("ip")} AS number FROM {table})
    JOIN ranges ON number BETWEEN start_ip AND end_ip
    GROUP BY ip)"""


def build_requests_ctes(table: str) -> str:
    """Build the `requests` and `successful` CTEs, adding status `code`, `path` and `page`."""
    path = f"{split_fields('url')}[2]"
    return f"""requests AS (
    SELECT *, {parse_integer("status")} AS code, {path} AS path, {page(path)} AS page FROM {table}),
successful AS (SELECT * FROM requests WHERE code < 400)"""


def build_star_cte(time_dim: str) -> str:
    """Build the `star` CTE, replacing the labels in `classified` with dimension keys."""
    return f"""star AS (
    SELECT ip, l.id AS district, sessionid, time, t.id AS url, {source_id("referer")} AS referer,
        d.id AS useragent, h.id AS timeid, nullif(yearstr, '') AS yearstr,
        nullif(monthstr, '') AS monthstr, nullif(daystr, '') AS daystr
    FROM classified c
    LEFT JOIN dim_location l ON l.location = c.district
    LEFT JOIN dim_topic t ON t.topic = c.url
    LEFT JOIN dim_pcormove d ON d.pcormove = c.useragent
    LEFT JOIN {time_dim} h
        ON h.year = yearstr AND h.month = monthstr AND h.day = daystr AND h.hour = hour(time))"""


def build_visits_ctes(hits_table: str) -> str:
    """Build the sessionization CTEs: `tagged` (hits with `visit_no`) and aggregated `visits`."""
    return f"""tagged AS (
    SELECT *, sum(opens) OVER (PARTITION BY sessionid ORDER BY time)::BIGINT AS visit_no
    FROM (
        SELECT *, CASE WHEN time < lag(time) OVER (PARTITION BY sessionid ORDER BY time)
            + INTERVAL 31 MINUTE THEN 0 ELSE 1 END AS opens
        FROM {hits_table})),
visits AS (
    SELECT sessionid, visit_no, min(time) AS visit_start, max(time) AS visit_end, count(*) AS hits,
        {seconds_between("min(time)", "max(time)")} AS seconds
    FROM tagged GROUP BY sessionid, visit_no)"""


PARSED_LOG = rf"""parsed AS (
    SELECT line_id, log_file, unnest(regexp_extract(line, '^{LOG_LINE_PATTERN}$',
        ['ip', 'sessionid', 'time', 'url', 'status', 'sentbytes', 'referer', 'useragent']))
    FROM access_log WHERE regexp_full_match(line, '{LOG_LINE_PATTERN}')),
logged AS (
    SELECT * REPLACE (CASE WHEN strftime(try_cast(time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time
        AND length(time) = 19 AND time >= '0001' THEN try_cast(time AS TIMESTAMP) END AS time)
    FROM parsed)"""

IP_RANGES = f"""ranges AS (
    SELECT line_no, {ipv4_to_int("f[1]")} AS start_ip, {ipv4_to_int("f[2]")} AS end_ip, f[3] AS area
    FROM (SELECT line_no, {split_fields("line")} AS f FROM ip_range_lines)
    WHERE start_ip IS NOT NULL AND end_ip IS NOT NULL AND area IS NOT NULL)"""

USER_AGENTS = r"""agents AS (
    SELECT regexp_replace(regexp_replace(text, '^User-Agent:', ''),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agent,
        first(CASE WHEN starts_with(text, 'User-Agent:') THEN '移动端'
            WHEN starts_with(text, 'DNS') THEN '开启域名监控'
            ELSE 'PC端' END ORDER BY line_no) AS device
    FROM (SELECT line_no, replace(line, '"', '') AS text FROM agent_lines)
    GROUP BY agent)"""

TOPIC_RULES = f"""rules AS (
    SELECT line_no, f[1] AS topic, f[2] AS prefix
    FROM (SELECT line_no, {split_fields("line")} AS f FROM topic_rule_lines) WHERE len(f) >= 2)"""

REQUESTS = build_requests_ctes("request_log")

LOGGED_REQUESTS = f"""{PARSED_LOG}, {IP_RANGES}, {build_areas_cte("logged")},
logged_requests AS (
    SELECT ip, coalesce(area, ip) AS district, sessionid, time, url, status, sentbytes, referer,
        useragent, strftime(time, '%Y') AS yearstr, strftime(time, '%m') AS monthstr,
        strftime(time, '%d') AS daystr
    FROM logged LEFT JOIN areas USING (ip))"""

CLASSIFIED_REQUESTS = f"""{USER_AGENTS}, {TOPIC_RULES},
topics AS (
    SELECT path, arg_max(topic, line_no) AS topic
    FROM (SELECT DISTINCT path FROM successful) JOIN rules ON starts_with(path, prefix)
    GROUP BY path),
classified AS (
    SELECT ip, district, sessionid, time, coalesce(topic, url) AS url, referer,
        coalesce(device, useragent) AS useragent, yearstr, monthstr, daystr
    FROM successful LEFT JOIN topics USING (path) LEFT JOIN agents ON agent = useragent)"""

TRACKED_REQUESTS = f"""{REQUESTS},
tracked AS (
    SELECT * FROM successful
    WHERE time IS NOT NULL AND page IS NOT NULL AND sessionid NOT IN ('', '-'))"""

IDENTIFIED_HITS = """identified AS (
    SELECT *, time::DATE AS day FROM star_hits WHERE sessionid IS NOT NULL AND time IS NOT NULL)"""

VISITS = f"{IDENTIFIED_HITS}, {build_visits_ctes('identified')}"

LABEL_MEMBERS = """members AS (
    SELECT 'dim_location' AS dimension, id, location AS label FROM dim_location
    UNION ALL SELECT 'dim_topic', id, topic FROM dim_topic
    UNION ALL SELECT 'dim_source', id, referer FROM dim_source
    UNION ALL SELECT 'dim_pcormove', id, pcormove FROM dim_pcormove)"""

LABEL_KEYS = """keys AS (
    SELECT 'dim_location' AS dimension, district AS id FROM star_hits
    UNION ALL SELECT 'dim_topic', url FROM star_hits
    UNION ALL SELECT 'dim_source', referer FROM star_hits
    UNION ALL SELECT 'dim_pcormove', useragent FROM star_hits)"""
