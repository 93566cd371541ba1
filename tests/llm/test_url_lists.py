"""Tests for point-in-time URL classification against a replay of each list's changes. All URLs and lists are synthetic."""

import random
import re
from datetime import timedelta

from tests.llm.corpus import with_conflicting_columns
from tests.support import at, to_multiset, get_final_plan
from varve.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from varve.sources.literal import create_literal_df

DAY = at("2024-03-01")


def make_captures(spark, rows):
    return create_literal_df(spark, rows, "url string, fetched_at timestamp_ntz")


def make_entries(spark, rows):
    return create_literal_df(
        spark,
        rows,
        "list_name string, pattern string, action string, effective_at timestamp_ntz",
    )


def reference_verdict(url: str, fetched_at, changes) -> tuple:
    state = {}
    effective_changes = (change for change in changes if change[3] <= fetched_at)
    for list_name, pattern, action, _ in sorted(
        effective_changes, key=lambda change: (change[3], ACTIONS.index(change[2]))
    ):
        state[list_name, pattern] = action
    host, *segments = url.removeprefix("https://").split("/")
    matches = []
    for (list_name, pattern), action in state.items():
        domain, *path = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and segments[: len(path)] == path
        ):
            matches.append(
                (len(domain), len(path), action == "allow", list_name, pattern)
            )
    *_, is_allowed, list_name, pattern = max(matches, default=(True, None, None))
    return url, fetched_at, not is_allowed, len(matches), list_name, pattern


def test_classification_matches_replay_of_list_changes(spark):
    rng = random.Random(1)
    hosts = "a.test", "b.a.test", "ba.test", "c.b.a.test"
    patterns = [host + path for host in hosts for path in ("", "/x", "/x/y", "/xy")]
    hour_offsets = [
        rng.choice([-1, 1]) * round(rng.lognormvariate(6, 2.5)) % 600_000
        for _ in range(40)
    ]
    timestamps = [DAY + timedelta(hours=offset) for offset in hour_offsets]
    timestamps += [
        at("1969-12-31 23:59"),
        at("2024-09-08 00:30"),
        DAY,
        DAY + timedelta.resolution,
    ]
    changes = [
        tuple(map(rng.choice, ("pq", patterns, ACTIONS, timestamps)))
        for _ in range(150)
    ]
    captures = [
        (f"https://{pattern}", timestamp)
        for pattern in patterns
        for timestamp in timestamps
    ]
    classified_df = classify_captures(
        make_captures(spark, captures), make_entries(spark, changes)
    )
    assert to_multiset(classified_df.drop("valid_from", "valid_to")) == to_multiset(
        reference_verdict(*capture, changes) for capture in captures
    )
    assert not re.findall(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(classified_df)
    )


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    removed_at = at("2024-07-01")
    allowed_at = at("2024-07-02")
    changes = [
        ("l", "a.test", "block", DAY),
        ("l", "*.A.test", "BLOCK", DAY),
        ("l", "a.test/", "remove", removed_at),
    ]
    changes += [
        ("l", "a.test", "remove", allowed_at),
        ("l", "a.test", "allow", allowed_at),
    ]
    changes += [
        (None, "http://b.test//x/?q", "block", DAY),
        ("l", None, "block", DAY),
        ("l", "", "block", DAY),
    ]
    changes += [
        ("l", "c", None, DAY),
        ("l", "c", "ban", DAY),
        ("l", "c", "block", None),
    ]
    assert to_multiset(
        build_validity_intervals(with_conflicting_columns(make_entries(spark, changes)))
    ) == to_multiset(
        [
            ("l", "a.test", "", "block", DAY, removed_at),
            ("l", "a.test", "", "allow", allowed_at, None),
            ("", "b.test", "x", "block", DAY, None),
        ]
    )


def test_classifies_edge_case_urls_and_preserves_rows_and_columns(spark):
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Test.:8080/a?x#y",
        "bad.test",
        " //bad.test\\x",
        "http://[::1]:80/",
        "bad.test",
    ]
    blocked_urls += [f"http://{'a.' * 50_000}bad.test{'/b' * 50_000}"]
    allowed_urls = [None, "", "::", "http://notbad.test", "http://bad.test.good.test"]
    allowed_urls += ["http://bad.test@good.test", "good.test/?u=@bad.test"]
    input_df = with_conflicting_columns(
        make_captures(
            spark,
            [*((url, DAY) for url in blocked_urls + allowed_urls), ("bad.test", None)],
        )
    )
    entries_df = make_entries(
        spark, [("l", "bad.test", "block", DAY), ("l", "[::1]", "block", DAY)]
    )
    classified = classify_captures(
        input_df.selectExpr("*", "'mine' AS blocked"), entries_df
    )
    classified = classified.select(*input_df.columns, "blocked").collect()
    assert to_multiset(row[:-1] for row in classified) == to_multiset(input_df)
    assert to_multiset(
        (row.url, row.fetched_at) for row in classified if row.blocked
    ) == to_multiset((url, DAY) for url in blocked_urls)


def test_empty_list_blocks_nothing_and_empty_input_returns_no_rows(spark):
    assert (
        not classify_captures(
            make_captures(spark, [("a.test", DAY)]), make_entries(spark, [])
        )
        .first()
        .blocked
    )
    assert (
        classify_captures(
            make_captures(spark, []),
            make_entries(spark, [("l", "a.test", "block", DAY)]),
        ).collect()
        == []
    )
