"""Test column functions against manually computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.datasets import SITE
from tests.helpers import evaluate_column_function
from trailmart.functions import addresses, referers, requests, text, times

CASES = {
    addresses.address_number: {
        "0.0.0.0": 0,
        "1.2.3.4": 16909060,
        "001.002.003.004": 16909060,
        "255.255.255.255": 2**32 - 1,
        **dict.fromkeys(
            ["1.2", "0.0.0.256", "0001.2.3.4", "1.2.3.4.5", "1.2.3.4\n", "::1", None]
        ),
    },
    text.integer_value: {
        " +0200\t": 200,
        "-1": -1,
        "1" + "0" * 40: 1e40,
        **dict.fromkeys(["", "2e2", "200.0", "200d", "NaN", "٢٠٠", "\x00200", None]),
    },
    requests.request_path: {
        "GET /news?page=2 HTTP/1.1": "/news?page=2",
        "GET\t\t/news": "/news",
        " GET /news": "GET",
        **dict.fromkeys(["/news", "GET ", "", None]),
    },
    requests.page_of: {"/a?b#c": "/a", "/a#b?c": "/a", "?a": "", None: None},
    requests.is_static_asset: {
        **dict.fromkeys(["/a.png", "/a.js", "/nodejs", "/wp-admin", "/css/"], True),
        **dict.fromkeys(
            ["/a.js?v=1", "/a.PNG", "/a.jpeg", "/css/a", "/wp-", "/js", None], False
        ),
    },
    referers.source_id: {
        "-": 1,
        "http://google.example/?q=baidu&p=1": 2,
        "http://a.example/blog": 6,
        "cloud": 10,
        "http://BAIDU.example/": 0,
        None: 0,
    },
    referers.source_name: {
        "http://google.example/?q=baidu&p=1": "baidu",
        "http://google.example/?q=baidu": "google",
        "blog.blog.": "blog",
        **dict.fromkeys(["-", "", "http://a.example/blog", None], "other"),
    },
    referers.referer_host: {
        "HTTPS://me:pw@a@É.Example:8080/x": "É.example",
        "http://a.example?b@c": "a.example",
        **dict.fromkeys(["a.example", "ftp://a.example", "http://:80/", None]),
    },
    referers.search_term: {
        "+Two++Words%20": "two words",
        "%E6%98%A5%2B%C3%89": "春+É",
        "%2541": "%41",
        "%ef%bf%bd": "\N{REPLACEMENT CHARACTER}",
        **dict.fromkeys(
            ["", "+", "50%", "%+1", "%zz", "%FF", "%E6%98", "%ED%A0%80", None]
        ),
    },
    times.logged_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60"]
        ),
        **dict.fromkeys(
            ["2024-1-01 00:00:00", "2024-01-01T00:00:00", "0000-01-01 00:00:00", None]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert (
        evaluate_column_function(spark, function, list(CASES[function]))
        == CASES[function]
    )


def test_referring_page_requires_exact_origin(spark):
    cases = {f"{SITE}/a?b": "/a", f"{SITE}/": "/", SITE: None, f"{SITE}.evil/": None}
    assert (
        evaluate_column_function(
            spark, lambda url: referers.referring_page(url, SITE), list(cases)
        )
        == cases
    )


def test_duration_and_hour_start_ignore_daylight_saving_time(spark):
    def format_duration_and_hour(end):
        start = F.lit("2024-03-10 01:30:00").cast("timestamp_ntz")
        end = end.cast("timestamp_ntz")
        return F.array(
            times.format_duration(start, end), times.hour_start(end).cast("string")
        )

    cases = {
        "2024-03-10 01:30:00.9": ["0m0s", "2024-03-10 01:00:00"],
        "2024-03-10 02:45:05": ["75m5s", "2024-03-10 02:00:00"],
        "2024-03-10 03:30:00": ["120m0s", "2024-03-10 03:00:00"],
    }
    assert (
        evaluate_column_function(spark, format_duration_and_hour, list(cases)) == cases
    )
