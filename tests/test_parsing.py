"""Test the log parser against Python's regex engine."""

import re
import time
from random import Random

from tests.datasets import log_line, request
from trailmart.operators import parsing

GRAMMAR = re.compile(
    parsing.LINE_PATTERN.replace(".", "[^\r\n\x85\u2028\u2029]"), re.ASCII
)

# Synthetic fragments spliced into log lines to fuzz the parser.
MUTATION_FRAGMENTS = [
    "",
    " ",
    "\t",
    '"',
    '" "',
    '] "',
    '" 1 2 "',
    "[",
    "!",
    "$1",
    "\\",
    "é",
    "\x85",
    "٢",
]


def generate_corrupted_lines(count):
    rng = Random(3)
    for _ in range(count):
        line = log_line(request("/news")) * rng.choice([1, 1, 1, 2])
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start]
                + rng.choice(MUTATION_FRAGMENTS)
                + line[start + rng.randrange(3) :]
            )
        yield line


def test_parsed_fields_and_rejected_lines_match_reference_regex(spark):
    expected = {
        line: GRAMMAR.fullmatch(line) for line in generate_corrupted_lines(4000)
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line STRING")

    for line, well_formed, *fields in parsing.with_request_fields(lines_df).collect():
        match = expected[line]
        assert well_formed == bool(match), line
        assert tuple(fields) == (match.groups() if match else (None,) * 8), line

    rejected_lines = {row.line for row in parsing.malformed_lines(lines_df).collect()}
    assert rejected_lines == {line for line, match in expected.items() if not match}
    assert 500 < len(rejected_lines) < len(expected) - 500


def test_each_line_is_parsed_with_timestamp_or_rejected_with_reason(spark):
    valid_line = log_line(request())
    bad_time_line = log_line({**request(), "time": "yesterday"})
    lines_df = spark.createDataFrame(
        enumerate([valid_line, bad_time_line, valid_line[:-1]]), "id INT, line STRING"
    )

    assert [
        row.id for row in parsing.parse_timestamped_requests(lines_df).collect()
    ] == [0]
    reasons = {
        row.id: row.reason for row in parsing.get_rejected_lines(lines_df).collect()
    }
    assert reasons == {1: parsing.INVALID_TIME, 2: parsing.MALFORMED}


def test_adversarial_lines_do_not_cause_catastrophic_backtracking(spark):
    # Synthetic user agents that give the regex many ambiguous ways to split the line.
    agents = [
        part * (24_000 // len(part))
        for part in ('] "x" 1 2 "y" "z', '" ', '" 1 ', " ", "é")
    ]
    valid_lines = [log_line(request(useragent=f"{agent}!")) for agent in agents]
    lines = [
        *valid_lines,
        *(line[:-1] for line in valid_lines),
        *(f"a b [\x85{line}" for line in valid_lines),
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines * 10], "line STRING")
    start_time = time.monotonic()
    assert parsing.parse_access_log(lines_df).count() == 50
    assert parsing.malformed_lines(lines_df).count() == 100
    assert time.monotonic() - start_time < 30
