"""Test IP range, path prefix and user agent lookups against brute-force implementations."""

from collections import Counter
from ipaddress import IPv4Address
from random import Random

from tests.datasets import AGENT_LINES, numbered_lines
from tests.helpers import row_counts, create_df, write_lines
from trailmart.analytics import audits
from trailmart.operators import devices, regions, topics
from trailmart.sources.dataset import load
from trailmart.sources.layouts import LOOKUP_LINES
from trailmart.sources.text_files import read_lookup_lines


def test_overlapping_ip_ranges_resolve_by_lowest_start_then_line_number(spark):
    rng = Random(5)
    starts = [
        rng.randrange(1, 400) * 2**14 + rng.choice([-1, 0, 9]) for _ in range(300)
    ]
    ranges = [
        (start, start + rng.choice([-5, 0, 99, 2**14, 2**17])) for start in starts
    ]
    ranges.append((2**21 + 7, 2**22 + 7))
    lines = [
        f"{IPv4Address(start)} {IPv4Address(end)} area{n}"
        for n, (start, end) in enumerate(ranges)
    ]
    boundary_ips = [
        bound + offset for bounds in ranges for bound in bounds for offset in (-1, 0, 1)
    ]

    def lookup_district(ip):
        matches = [
            (start, n) for n, (start, end) in enumerate(ranges) if start <= ip <= end
        ]
        return f"area{min(matches)[1]}" if matches else str(IPv4Address(ip))

    ips_df = spark.createDataFrame(
        [(str(IPv4Address(ip)),) for ip in boundary_ips], "ip STRING"
    )
    ip_blocks = regions.build_ip_blocks(
        create_df(spark, LOOKUP_LINES, numbered_lines(lines))
    )
    expected = Counter(
        (str(IPv4Address(ip)), lookup_district(ip)) for ip in boundary_ips
    )
    assert row_counts(regions.with_district(ips_df, ip_blocks)) == expected


def test_last_matching_rule_takes_precedence(spark):
    rng = Random(7)
    alphabet = ["a", "a", "a", "a", "%", "春", "\U0010ffff"]
    paths = ["".join(rng.choices(alphabet, k=rng.randrange(15))) for _ in range(1500)]
    prefixes = [
        path[: rng.choice([1, 3, 4, 5, 9, 10, 12])] or "a" for path in paths[:80]
    ]
    prefixes.sort(key=lambda prefix: len(prefix) + rng.randrange(8))
    lines = [f"topic{n} {prefix}" for n, prefix in enumerate(prefixes)]

    def get_matching_topics(path):
        return [
            f"topic{n}" for n, prefix in enumerate(prefixes) if path.startswith(prefix)
        ]

    paths_df = spark.createDataFrame([(path,) for path in paths], "path STRING")
    rules_df = topics.parse_topic_rules(
        create_df(spark, LOOKUP_LINES, numbered_lines(lines))
    )
    last_matches = Counter(
        (path, [None, *get_matching_topics(path)][-1]) for path in paths
    )
    labeled_df = topics.with_topic(paths_df, rules_df)
    assert row_counts(labeled_df, "path", "topic") == last_matches
    all_matches = Counter(
        (path, topic) for path in paths for topic in get_matching_topics(path)
    )
    assert (
        row_counts(
            topics.join_matching_rules(labeled_df.drop("topic"), rules_df),
            "path",
            "topic",
        )
        == all_matches
    )


def test_first_entry_for_user_agent_determines_device(spark):
    agents_df = devices.parse_known_agents(
        create_df(spark, LOOKUP_LINES, numbered_lines(AGENT_LINES)[::-1])
    )
    assert dict(agents_df.collect()) == {
        "Desk/1": devices.DESKTOP,
        "Phone/2": devices.MOBILE,
        "DNSWatch/1": devices.DOMAIN_MONITOR,
        "DNSPadded/1": devices.DESKTOP,
        "user-agent: Lower/1": devices.DESKTOP,
        "": devices.DESKTOP,
    }


def test_lookup_files_preserve_line_order_across_splits(spark, tmp_path):
    lines = [f"line {n * 7919 % 1000}" if n % 50 else "" for n in range(900)]
    write_lines(tmp_path / "1.txt", lines[:200])
    write_lines(tmp_path / "2.txt", lines[200:])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    assert sorted(row_counts(read_lookup_lines(session, str(tmp_path)))) == list(
        enumerate(lines, 1)
    )


def test_suggested_rules_match_reported_request_counts(spark, small_dataset):
    requests_df = load(spark, small_dataset, "request_log")
    rules_df = topics.parse_topic_rules(load(spark, small_dataset, "topic_rule_lines"))
    suggestions_df = audits.suggest_topic_rules(requests_df, rules_df)
    new_rules_df = suggestions_df.selectExpr(
        "0L AS line_no", "'new' AS topic", "prefix"
    )
    audit_df = audits.audit_topic_rules(
        requests_df, rules_df.unionByName(new_rules_df)
    ).filter("line_no = 0")
    assert (
        row_counts(audit_df, "prefix", "won")
        == row_counts(suggestions_df, "prefix", "requests")
        != {}
    )
