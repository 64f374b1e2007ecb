"""Tests for URL filtering. All hosts and filter list entries are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from termlink.llm.url_filters import (
    ACTIONS,
    evaluate_captures,
    build_validity_intervals,
)
from tests.helpers import assert_same_rows

ENTRY_SCHEMA = "pattern string, action string, category string, listed_on date"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
START = datetime(2024, 1, 1, tzinfo=UTC)


def day(offset):
    return START.date() + timedelta(offset)


def test_builds_disjoint_intervals_from_change_log(spark):
    change_log = [("A.example.", "block", "spam", day(n)) for n in (1, 2, 2, 3)]
    change_log += [
        ("a.example", "remove", None, day(5)),
        ("http://a.example/", " Block", "ads", day(9)),
    ]
    change_log += [
        ("a.example", "allow", None, day(9)),
        ("a.example//docs/", "allow", None, day(4)),
    ]
    change_log += [
        (None, "block", None, day(1)),
        ("b.example", "typo", None, day(1)),
        ("b.example", "block", None, None),
    ]
    assert_same_rows(
        build_validity_intervals(spark.createDataFrame(change_log, ENTRY_SCHEMA)),
        [
            ("a.example", "block", "spam", day(1), day(5)),
            ("a.example", "block", "ads", day(9), None),
            ("a.example/docs", "allow", None, day(4), None),
        ],
    )


def test_filter_results_match_change_log_replay(spark, either_plan):
    rng = random.Random(3)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "c.example"]
    paths = ["", "/en", "/en/1", "/english", "/EN"]
    days = [day(n) for n in range(20)]
    timestamps = [
        START + timedelta(days=n, seconds=offset)
        for n in range(22)
        for offset in (-1, 0)
    ]
    change_log = [
        tuple(map(rng.choice, (hosts[:4], paths, ACTIONS, days))) for _ in range(70)
    ]
    captures = [tuple(map(rng.choice, (hosts, paths, timestamps))) for _ in range(400)]

    def replay_change_log(host, path, fetched_at):
        latest_actions = {}
        for listed_host, listed_path, action, listed_on in sorted(
            change_log, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            matches_url = f".{host}".endswith(
                f".{listed_host}"
            ) and f"{path}/".startswith(f"{listed_path}/")
            if matches_url and listed_on <= fetched_at.date():
                latest_actions[
                    len(listed_host), len(listed_path), listed_host + listed_path
                ] = action
        active_rules = [
            (*key, action)
            for key, action in latest_actions.items()
            if action != "remove"
        ]
        *_, pattern, action = max(active_rules, default=(None, None))
        return action == "block", action, pattern

    entries_df = spark.createDataFrame(
        [
            (host + path, action, None, listed_on)
            for host, path, action, listed_on in change_log
        ],
        ENTRY_SCHEMA,
    )
    rows = [
        (page_id, f"https://{host}{path}?next=/en#top", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(captures)
    ]
    result_df = evaluate_captures(
        spark.createDataFrame(rows, CAPTURE_SCHEMA), entries_df
    )
    expected = [
        (page_id, *replay_change_log(*capture))
        for page_id, capture in enumerate(captures)
    ]
    assert_same_rows(
        result_df.select("page_id", "blocked", "action", "pattern"), expected
    )


def test_edge_cases_return_one_result_per_capture(spark):
    entries_df = spark.createDataFrame(
        [
            (pattern, "block", "spam", date(2020, 1, 1))
            for pattern in ("bad.example", "[::1]")
        ],
        ENTRY_SCHEMA,
    )
    blocked_urls = [
        " HTTP://me:pw@BAD.example.:8080",
        "//bad.example?q",
        "bad.example/x",
        "http://[::1]:80/",
    ]
    blocked_urls.append(f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}")
    unblocked_urls = [
        None,
        "",
        "http://",
        "http://bad.example@good.example/bad.example",
        "http://bad.example.org",
        "not a url",
    ]
    rows = [(None, url, START) for url in blocked_urls + unblocked_urls] + [
        (1, "bad.example/x", None)
    ] * 2
    captures_df = spark.createDataFrame(rows, CAPTURE_SCHEMA).selectExpr(
        "*", "1 row_id", "2 day", "3 blocked", "4 `a.b`"
    )
    result_df = evaluate_captures(captures_df, entries_df)
    expected = [(url, url in blocked_urls, 1, 2) for _, url, _ in rows]
    assert_same_rows(result_df.select("url", "blocked", "row_id", "day"), expected)
    assert evaluate_captures(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert evaluate_captures(captures_df.limit(0), entries_df).isEmpty()
