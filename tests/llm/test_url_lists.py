import random
from datetime import datetime, timedelta

from ledgerloom.llm.url_lists import apply_url_rules, url_host
from tests.llm.corpus import documents
from tests.support import assert_column_mapping, assert_rows_equal

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "list_name string, kind string, pattern string, action string, effective_at timestamp_ntz"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_extracts_normalized_host(spark):
    # These are dummy credentials.
    cases = {
        "HTTPS://ann:pw@WWW.Site.example.:8080/a@b?c": "www.site.example",
        "*.site.example/x": "site.example",
    }
    assert_column_mapping(
        spark,
        url_host,
        cases
        | {"http://[::1]:80/": "[::1]", "/only/a/path": None, "": None, None: None},
    )


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [
        ("spam", "block", "site.example", "add", day(10)),
        ("spam", "block", "site.example", "add", day(10)),
        ("spam", "block", "site.example", "remove", day(200)),
        ("good", "allow", "site.example/docs", "add", day(50)),
        ("bad", "block", "site.example/docs/", "add", day(60)),
        (None, "block", "www.site.example", "add", day(300)),
        ("tie", "block", "other.example", "add", day(0)),
        ("tie", "block", "other.example", "remove", day(0)),
        ("odd", "block", None, "add", day(0)),
        ("odd", None, "other.example", "add", day(0)),
        ("odd", "block", "other.example", None, day(0)),
        ("odd", "block", "other.example", "add", None),
    ]
    cases = [
        ("http://site.example/", day(9), False, None),
        ("http://site.example/", day(10), True, "site.example"),
        ("http://site.example/", day(10), True, "site.example"),
        ("http://a.b.SITE.example/docsx", day(199), True, "site.example"),
        ("http://site.example/", day(200), False, None),
        ("http://site.example/docs/a?b", day(49), True, "site.example"),
        ("http://site.example/docs/a?b", day(70), False, "site.example/docs"),
        (
            "http://www.site.example/docs" + "/deep" * 50_000,
            day(9000),
            True,
            "www.site.example",
        ),
        ("http://notsite.example/", day(20), False, None),
        ("http://other.example/", day(20), False, None),
        ("http://site.example/", None, False, None),
        ("", day(20), False, None),
        (None, day(20), False, None),
    ]
    captures_df = documents(
        spark, [case[:2] for case in cases], CAPTURES_SCHEMA
    ).withColumnRenamed("scan", "blocked")
    result_df = apply_url_rules(captures_df, documents(spark, entries, ENTRIES_SCHEMA))
    assert_rows_equal(result_df.select("url", "fetched_at", "blocked", "rule"), cases)


def test_frequently_updated_rule_matches_changelog_replay(spark):
    rng = random.Random(0)
    actions_by_day = {
        rng.randrange(400): rng.choice(["add", "remove"]) for _ in range(90)
    }
    entries = [
        ("spam", "block", "site.example", action, day(offset))
        for offset, action in actions_by_day.items()
    ]
    captures = [("http://site.example/", day(offset)) for offset in range(420)]
    expected, is_blocked = [], False
    for offset in range(420):
        is_blocked = (
            actions_by_day[offset] == "add" if offset in actions_by_day else is_blocked
        )
        expected.append((day(offset), is_blocked))
    result_df = apply_url_rules(
        documents(spark, captures, CAPTURES_SCHEMA),
        documents(spark, entries, ENTRIES_SCHEMA),
        period_days=3,
    )
    assert_rows_equal(result_df.select("fetched_at", "blocked"), expected)


def test_empty_inputs(spark):
    empty_entries_df = documents(spark, [], ENTRIES_SCHEMA)
    assert (
        apply_url_rules(
            documents(spark, [], CAPTURES_SCHEMA), empty_entries_df
        ).collect()
        == []
    )
    assert (
        not apply_url_rules(
            documents(spark, [("a.example", day(0))], CAPTURES_SCHEMA), empty_entries_df
        )
        .first()
        .blocked
    )
