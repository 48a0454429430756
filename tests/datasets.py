"""Builders for small test tables. All addresses, cookies and log lines are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from trailmart.site import DEFAULT_SITE
from trailmart.sources.dataset import TABLE_LAYOUTS, get_table_path
from trailmart.sources.layouts import TableLayout

Record = dict[str, Any]

SITE = DEFAULT_SITE.origin
NOON = datetime(2024, 3, 9, 12)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(
    path: Path | str, layout: TableLayout, records: Sequence[Record]
) -> str:
    """Write records to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in layout.types.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)
    return str(path)


def write_dataset(dataset_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for name, layout in TABLE_LAYOUTS.items():
        write_table(
            get_table_path(str(dataset_dir), name), layout, tables.get(name, [])
        )
    return str(dataset_dir)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def time_fields(time: datetime) -> Record:
    """Return the timestamp and its date partition columns."""
    return {
        "time": time,
        "yearstr": f"{time:%Y}",
        "monthstr": f"{time:%m}",
        "daystr": f"{time:%d}",
    }


def request(page: str = "/", time: datetime = NOON, **changes: Any) -> Record:
    """Build a successful request record, with `changes` overriding the defaults."""
    return {
        "ip": "10.0.0.1",
        "district": "North",
        "sessionid": "a",
        "url": f"GET {page} HTTP/1.1",
        "status": "200",
        "sentbytes": "512",
        "referer": "-",
        "useragent": "Desk/1",
        **time_fields(time),
        **changes,
    }


def hit(time: datetime = NOON, **changes: Any) -> Record:
    """Build a star table record, with `changes` overriding the defaults."""
    dimension_keys = dict.fromkeys(
        ("district", "url", "referer", "useragent", "timeid"), 1
    )
    return {
        "ip": "10.0.0.1",
        "sessionid": "a",
        **dimension_keys,
        **time_fields(time),
        **changes,
    }


def log_line(record: Record) -> str:
    """Format a request as an access log line."""
    template = '{ip} {sessionid} [{time}] "{url}" {status} {sentbytes} "{referer}" "{useragent}"'
    return template.format(**record)


def numbered_lines(lines: Sequence[str]) -> list[Record]:
    """Convert lines to lookup table records, numbered from 1."""
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines, 1)]


RANGE_LINES = [
    "10.0.0.50 10.0.0.200 South",
    "10.0.0.0\t10.0.0.100  North extra",
    "10.0.0.0 10.0.0.10 Hidden",
    "10.0.0.201 10.0.0.210 South",
    "10.0.0.212 10.0.0.220 South",
    "10.9.0.0 10.8.0.0 Inverted",
    "11.0.0.0 12.255.255.255 东区",
    "255.255.255.255 255.255.255.255 Edge",
    " 10.0.1.0 10.0.1.9 Padded",
    "10.0.2.0 10.0.2.256 Overflow",
    "10.0.3.0 10.0.3.9 ",
    "",
]
AGENT_LINES = [
    '"Desk/1"',
    '"User-Agent: \tPhone/2"\x01',
    "Phone/2",
    "DNSWatch/1",
    '" DNSPadded/1"',
    "user-agent: Lower/1",
    "",
]
RULE_LINES = [
    "short /d",
    "data /data",
    "spark /data/spark moved",
    "tech /news/tech",
    "news\t/news",
    "shop /shop",
    "code /c++",
    "deals /50%",
    "专题 /专题",
    "late /data/spark/old",
    "early /da\U0010ffff",
    " /blank",
    "orphan ",
    "",
]

_PAGES = [
    "/",
    "/news",
    "/news/tech/x",
    "/data",
    "/data/spark/a",
    "/shop/cart",
    "/shop/checkout",
]
_PAGES += ["/shop/done", "/shop/done?id=1", "/a.png", "/unmapped", "/d"]
_GAP_SECONDS = [
    0,
    0,
    0.25,
    1,
    2,
    5,
    10,
    10.000001,
    59.999999,
    60,
    600,
    1859.999999,
    1860,
    7200,
]
_EXTERNAL_REFERERS = [
    "-",
    "http://google.example/?q=baidu&wd=Two++Words+",
    "HTTPS://me:pw@Google.Example:8080/s?aq=1&q=%E6%98%A5%20%C3%89#q=x",
    "https://weibo.example",
]

# Deliberately corrupted values for each column of a request.
_EDGE_CASE_VALUES = {
    "ip": [
        "",
        "-",
        "::1",
        "010.000.000.060",
        "10.0.0.256",
        "10.0",
        " 10.0.0.1",
        "255.255.255.255",
    ],
    "district": ["", "Gone", "north", "东区"],
    "sessionid": ["", "-", "V1", "v1 ", '"v,\\', "\U0001f600", "\uffff"],
    "url": [
        *[
            "",
            "-",
            "/data",
            "GET ",
            " GET /news",
            "GET\x0b/news\tHTTP",
            "GET ?x",
            "GET /c++#top",
        ],
        *[
            "GET /nodejs",
            "GET /js",
            "GET /wp-",
            "GET /wp-x",
            "GET /css/",
            "GET /a.js?v=1",
        ],
        *[
            "GET /专题/春",
            "GET /50%25",
            "GET /blank",
            "GET /da\U0010ffff\U0010ffff",
            "GET\xa0/news",
        ],
    ],
    "status": [
        "",
        "OK",
        " 200\t",
        "+302",
        "-1",
        "0404",
        "2e2",
        "200.0",
        "٢٠٠",
        "9" * 40,
        "0" * 40,
    ],
    "sentbytes": ["", "-", " 7 ", "+7", "9" * 12, "9" * 13],
    "referer": [
        *[
            "",
            "baidu",
            "http://a.example/blog",
            "xblogx",
            SITE,
            f"{SITE}.evil/",
            "http://@:80/",
        ],
        *[
            f"http://google.example/?q={term}"
            for term in ("%", "%+1", "%FF", "%EF%BF%BD", "+")
        ],
        "http://baidu.example/#?wd=x",
    ],
    "useragent": [
        "",
        "-",
        "desk/1",
        "DNSPadded/1",
        "user-agent: Lower/1",
        'Quo"ted" "Agent',
    ],
    "yearstr": [""],
    "monthstr": ["3"],
    "daystr": [""],
    "time": [],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate a dataset with many ties, boundary gaps, duplicates, nulls and malformed values."""
    rng = Random(seed)
    requests = [_generate_request(rng, *event) for event in _generate_hit_times(rng)]
    hits = [_generate_hit(rng, *event) for event in _generate_hit_times(rng)]
    logged_requests = [
        _generate_request(rng, *event) for event in _generate_hit_times(rng)
    ] + requests[:80]
    hours = sorted(
        {row["time"].strftime("%Y %m %d %H") for row in requests if row["time"]}
    )
    hours = [
        dict(zip(("year", "month", "day", "hour"), hour.split())) for hour in hours
    ]
    dimension_lines = [
        "7 new",
        "007 新",
        "1 news",
        "x 1",
        "1  two",
        "1",
        "9" * 19 + " long",
        "8 a b",
        "",
    ]
    return {
        "access_log": _generate_log_records(rng, logged_requests),
        "request_log": _shuffled(rng, requests + rng.sample(requests, 40)),
        "star_hits": _shuffled(rng, hits + rng.sample(hits, 40)),
        "ip_range_lines": _shuffled(rng, numbered_lines(RANGE_LINES)),
        "agent_lines": _shuffled(rng, numbered_lines(AGENT_LINES)),
        "topic_rule_lines": _shuffled(rng, numbered_lines(RULE_LINES)),
        "dim_file_lines": [
            {**line, "file_name": rng.choice(["topic.dat", "referer.dat", "other.dat"])}
            for line in numbered_lines(dimension_lines * 3)
        ],
        "dim_location": _build_dimension(
            "location", ["North", "South", "North", None, "东区", ""]
        ),
        "dim_topic": _build_dimension(
            "topic", ["news", "data", "news", None, "spark", "-"]
        ),
        "dim_source": _build_dimension("referer", ["direct", "baidu", "baidu", None]),
        "dim_pcormove": _build_dimension(
            "pcormove", ["PC端", "移动端", "开启域名监控"]
        ),
        "dim_time": [
            {**hour, "id": time_id, "hour": int(hour["hour"]) if time_id != 3 else None}
            for time_id, hour in enumerate(hours[5:] + hours[-2:])
        ],
    }


def _generate_hit_times(rng: Random) -> list[tuple[str, datetime]]:
    """Generate (visitor, timestamp) sequences that span midnight and New York's DST gap."""
    events = [("burst", time_at(seconds=i * 2.5)) for i in range(40)]
    for _ in range(70):
        visitor = rng.choice(["gateway"] * 6 + [f"v{i}" for i in range(12)])
        time = time_at(
            days=rng.choice([-33, -8, -7, -2, -1, 0, 0]), hours=rng.choice([12, 14])
        )
        time -= timedelta(seconds=rng.choice([0, 3, 900]))
        for _ in range(rng.choice([1, 2, 6, 20])):
            events.append((visitor, time))
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
    return events


def _generate_request(rng: Random, visitor: str, time: datetime) -> Record:
    record = request(
        rng.choice(_PAGES),
        time,
        sessionid=visitor,
        ip=Random(visitor).choice(
            [f"10.0.0.{octet}" for octet in range(0, 240, 20)] + ["12.1.1.1"]
        ),
        district=rng.choice(["North", "South"]),
        status=rng.choice(
            ["200"] * 8 + ["301", "302", "399", "400", "404", "503", "503"]
        ),
        referer=rng.choice([SITE + page for page in _PAGES] + _EXTERNAL_REFERERS),
        useragent=rng.choice(["Desk/1", "Phone/2", "DNSWatch/1", "Unknown/3"]),
    )
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.01 * max(len(values), 1):
            record[column] = rng.choice([*values, None])
    return record


def _generate_hit(rng: Random, visitor: str, time: datetime) -> Record:
    def generate_key() -> int | None:
        return rng.choice([1, 1, 2, 2, 3, 4, 5, 12, None, None, -(2**63)])

    dimension_keys = {
        column: generate_key() for column in ("district", "url", "useragent", "timeid")
    }
    return {
        **_generate_request(rng, visitor, time),
        **dimension_keys,
        "referer": generate_key() or 0,
    }


def _generate_log_records(rng: Random, requests: Sequence[Record]) -> list[Record]:
    # Deliberate corruption: truncated, padded, concatenated and empty lines, tabs, a Unicode line
    # separator and invalid timestamps.
    corruptions = [
        lambda line: line[:30],
        lambda line: f"{line} ",
        lambda line: line + line,
        lambda line: line.replace(" ", "\t", 2),
        lambda line: line.replace("HTTP", "\u2028"),
        lambda line: line.replace("2024-03-0", "2024-02-3"),
        lambda line: line.replace("2024-03", "2024-3"),
        lambda line: "",
    ]
    lines = []
    for record in _shuffled(rng, list(requests)):
        time = record["time"] and record["time"].replace(microsecond=0)
        line = log_line({**record, "time": time})
        lines.append(rng.choice(corruptions)(line) if rng.random() < 0.15 else line)
    return [
        {"line_id": (i - 50) * 100_003, "log_file": f"web{i % 3}.log", "line": line}
        for i, line in enumerate(lines + lines[:20])
    ]


def _build_dimension(label_column: str, labels: Sequence[str | None]) -> list[Record]:
    members = [
        {"id": member_id, label_column: label}
        for member_id, label in enumerate(labels, 1)
    ]
    return [
        *members,
        members[1],
        {"id": 1, label_column: "also one"},
        {"id": None, label_column: "no id"},
    ]


def _shuffled(rng: Random, records: list[Record]) -> list[Record]:
    return rng.sample(records, len(records))
