"""Test the point-in-time URL filter against a per-capture replay of the list's change log. All hosts are fictional."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from tallymart.llm.url_lists import ACTIONS, filter_urls, validity_intervals
from tests.compare import rows_of

ENTRIES_SCHEMA = "pattern string, category string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "number long, url string, fetched_at timestamp"


def day(offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def get_filter_decisions(spark, captures, entries, **options):
    captures_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(captures)], CAPTURES_SCHEMA
    )
    decisions_df = filter_urls(
        captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA), **options
    )
    return [
        row[1:]
        for row in rows_of(decisions_df.select("number", "blocked", "rule", "category"))
    ]


def compute_expected_decision(host, path, fetched_at, entries):
    latest_actions = {}
    for pattern, category, action, _ in sorted(
        (e for e in entries if e[3] <= fetched_at), key=replay_order
    ):
        latest_actions[pattern, category] = action
    matching_rules = []
    for (pattern, category), action in latest_actions.items():
        domain = pattern.split("/")[0]
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{domain}{path}/".startswith(f"{pattern}/")
        ):
            matching_rules.append(
                (-len(domain), -len(pattern), action != "block", category, pattern)
            )
    if not matching_rules:
        return False, None, None
    _, _, allowed, category, pattern = min(matching_rules)
    return not allowed, pattern, category


def replay_order(entry):
    return entry[3], ACTIONS.index(entry[2])


@pytest.mark.parametrize("period_days", [3, 90])
def test_applies_rules_in_effect_at_fetch_time(spark, period_days):
    rng = random.Random(period_days)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.example"]
    paths = ["", "/ads", "/adsl", "/ads/1", "/ads/1/2/3"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths[:4]),
            rng.choice("xy"),
            rng.choice(ACTIONS),
            day(rng.randrange(0, 40, 4)),
        )
        for _ in range(90)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-2, 45)))
        for _ in range(400)
    ]
    urls = [
        (f"https://{host}{path}?q=1", fetched_at) for host, path, fetched_at in captures
    ]
    actual = get_filter_decisions(spark, urls, entries, period_days=period_days)
    assert actual == [
        compute_expected_decision(*capture, entries) for capture in captures
    ]


def test_entries_become_half_open_intervals(spark):
    change_log = [
        ("block", 1),
        ("block", 1),
        ("remove", 5),
        ("allow", 8),
        ("remove", 8),
        ("typo", 9),
        (None, 9),
    ]
    entries = [
        ("HTTP://*.A.example:80/Ads/", None, action, day(n)) for action, n in change_log
    ]
    entries += [
        (None, "x", "block", day(1)),
        ("/ads", "x", "block", day(1)),
        ("b.example", "x", "block", None),
    ]
    assert rows_of(
        validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA))
    ) == [
        ("", "a.example/Ads", "allow", datetime(2024, 1, 9), None),
        ("", "a.example/Ads", "block", datetime(2024, 1, 2), datetime(2024, 1, 6)),
    ]


def test_edge_case_urls_match_on_parsed_host(spark):
    blocked_urls = [
        "HTTPS://user:pw@WWW.A.Example.:8080/x",
        " a.example",
        "//a.example#top",
        "a.example" + "/x" * 50_000,
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "https://a.example@b.example/",
        "https://b.example/a.example",
        "http://[::1]/",
    ]
    captures = [(url, day(2)) for url in blocked_urls + allowed_urls] + [
        ("https://a.example/", None)
    ]
    actual = get_filter_decisions(
        spark, captures, [("a.example", "x", "block", day(1))]
    )
    assert [row[0] for row in actual] == [True] * len(blocked_urls) + [False] * (
        len(allowed_urls) + 1
    )


def test_handles_empty_entries_or_captures(spark):
    assert get_filter_decisions(spark, [("https://a.example/", day(1))], []) == [
        (False, None, None)
    ]
    assert get_filter_decisions(spark, [], [("a.example", "x", "block", day(1))]) == []
