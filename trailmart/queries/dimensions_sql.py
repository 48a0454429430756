"""DuckDB SQL equivalents of the dimension jobs."""

from trailmart.queries.shared_sql import (
    CLASSIFIED_REQUESTS,
    LABEL_MEMBERS,
    NON_SPACE,
    IP_RANGES,
    REQUESTS,
    TOPIC_RULES,
)

EXPORTED_DIMENSIONS = f"""
WITH {LABEL_MEMBERS}
SELECT * FROM members UNION ALL BY NAME SELECT 'dim_time' AS dimension, * FROM dim_time
"""

DIMENSIONS_WITH_FILES = f"""
WITH {LABEL_MEMBERS},
files (file_name, dimension) AS (
    VALUES ('referer.dat', 'dim_source'), ('topic.dat', 'dim_topic'),
        ('pcormove.dat', 'dim_pcormove'), ('location.dat', 'dim_location'))
SELECT * FROM members
UNION ALL
SELECT dimension, split_part(line, ' ', 1)::BIGINT, split_part(line, ' ', 2)
FROM dim_file_lines JOIN files USING (file_name)
WHERE regexp_full_match(line, '[0-9]{{1,18}} {NON_SPACE}+')
"""

TIME_DIMENSION = """
SELECT row_number() OVER (
    ORDER BY hour NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS id, *
FROM (
    SELECT DISTINCT yearstr AS year, monthstr AS month, daystr AS day, hour(time)::INT AS hour
    FROM star_hits)
"""

LABEL_DIMENSIONS = f"""
WITH {REQUESTS}, {CLASSIFIED_REQUESTS}
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY label NULLS FIRST) AS id, label
FROM (
    SELECT 'url' AS dimension, url AS label FROM classified
    UNION SELECT 'useragent', useragent FROM classified
    UNION SELECT 'district', district FROM classified)
"""

EXTENDED_DIMENSIONS = f"""
WITH {LABEL_MEMBERS}, {IP_RANGES}, {TOPIC_RULES},
missing AS (
    (SELECT 'dim_location' AS dimension, area AS label FROM ranges
        UNION SELECT 'dim_topic', topic FROM rules WHERE topic <> '')
    EXCEPT SELECT dimension, label FROM members)
SELECT *, false AS added FROM members WHERE dimension IN ('dim_location', 'dim_topic')
UNION ALL
SELECT dimension,
    (SELECT coalesce(max(id), 0) FROM members WHERE members.dimension = missing.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY label),
    label, true
FROM missing
"""

EXTENDED_TIME_DIMENSION = """
WITH missing AS (
    SELECT yearstr AS year, monthstr AS month, daystr AS day, hour(time)::INT AS hour
    FROM request_log
    EXCEPT SELECT year, month, day, hour FROM dim_time)
SELECT * FROM dim_time
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_time)
    + row_number() OVER (ORDER BY year, month, day, hour), *
FROM missing WHERE COLUMNS(*) IS NOT NULL
"""

REKEYED_STAR = """
WITH numbered AS (
    SELECT id, dense_rank() OVER (ORDER BY topic) AS new_id FROM dim_topic WHERE topic IS NOT NULL)
SELECT * REPLACE (
    (SELECT min(new_id) FROM numbered WHERE id = url) AS url, nullif(yearstr, '') AS yearstr,
    nullif(monthstr, '') AS monthstr, nullif(daystr, '') AS daystr)
FROM star_hits
"""
