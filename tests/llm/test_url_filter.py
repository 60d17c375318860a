"""Test point-in-time URL filtering with explicit cases and a changelog replay. All URLs are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from shelfcast.llm.url_filter import evaluate_captures, build_validity_intervals
from tests.llm.corpus import with_clashing_columns

CHANGES_SCHEMA = "list_name string, pattern string, allows boolean, changed_at timestamp, listed boolean"


def day_to_timestamp(day):
    return None if day is None else datetime(2020, 1, 1) + timedelta(days=day)


def make_changes_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], day_to_timestamp(row[3]), row[4]) for row in rows], CHANGES_SCHEMA
    )


def make_captures_df(spark, rows):
    rows = [(url, day_to_timestamp(day), expected) for url, day, expected in rows]
    return spark.createDataFrame(
        rows, "url string, fetched_at timestamp, wanted boolean"
    )


def test_builds_disjoint_intervals_from_changes(spark):
    history = [
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (5, False),
        (6, True),
        (6, False),
    ]
    history += [(7, None), (8, True)]
    rows = [("spam", "HTTP://A.example./", None, *change) for change in history]
    rows += [(None, "b.example/x/", True, None, True), ("spam", None, False, 1, True)]
    assert Counter(
        build_validity_intervals(make_changes_df(spark, rows)).collect()
    ) == Counter(
        [
            ("spam", "a.example", False, day_to_timestamp(2), day_to_timestamp(5)),
            ("spam", "a.example", False, day_to_timestamp(8), None),
            (None, "b.example/x", True, None, None),
        ]
    )


def test_most_specific_active_entry_takes_precedence(spark):
    changes = [
        ("spam", "bad.example", False, 10, True),
        ("spam", "bad.example", False, 20, False),
        ("review", "bad.example/help", True, 12, True),
        ("malware", "bad.example/help/setup.exe", False, None, True),
        ("spam", "tie.example", False, 0, True),
        ("review", "tie.example", True, 5, True),
    ]
    cases = [
        ("http://bad.example", 9, True),
        ("http://bad.example", 10, False),
        ("http://bad.example", 10, False),
        ("http://bad.example", 20, True),
        ("http://bad.example", None, True),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080/a?b=/help#c", 15, False),
        ("http://notbad.example/?to=me@bad.example", 15, True),
        ("http://bad.example.org/bad.example", 15, True),
        ("bad.example//help/faq", 15, True),
        ("bad.example/help/faq", 11, False),
        ("bad.example/helpful", 15, False),
        ("bad.example/help/setup.exe", None, False),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 15, False),
        ("tie.example", 4, False),
        ("tie.example", 5, True),
        (None, 15, True),
        ("", None, True),
    ]
    captures_df = with_clashing_columns(
        make_captures_df(spark, cases), "key", "row", "entry", "pattern", "kept"
    )
    result_df = evaluate_captures(captures_df, make_changes_df(spark, changes))
    actual = [
        (row.url, row.fetched_at, row.kept, row.entry) for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        (url, day_to_timestamp(day), kept, "extra") for url, day, kept in cases
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_filter_results_match_changelog_replay(spark):
    rng = random.Random(0)
    hosts = ["busy.example"] * 5 + [f"site{n}.example" for n in range(9)]
    history = [
        (rng.choice(hosts), rng.randrange(160) / 4, n % 2 == 0) for n in range(400)
    ]
    history.sort(key=lambda change: (change[1], not change[2]))

    def is_listed(host, as_of):
        return [
            False,
            *(listed for name, day, listed in history if name == host and day <= as_of),
        ][-1]

    captures = [(rng.choice(hosts), rng.randrange(170) / 4) for _ in range(600)]
    captures_df = make_captures_df(
        spark,
        [(f"//m.{host}/p", day, not is_listed(host, day)) for host, day in captures],
    )
    changes_df = make_changes_df(
        spark, [("spam", host, False, day, listed) for host, day, listed in history]
    )
    results = evaluate_captures(captures_df, changes_df).collect()
    assert len(results) == 600 and all(row.kept == row.wanted for row in results)


def test_empty_lists_keep_all_captures_and_empty_captures_return_no_rows(spark):
    result_df = evaluate_captures(
        make_captures_df(spark, [("a.example", 1, True)]), make_changes_df(spark, [])
    )
    assert [(row.kept, row.n_active) for row in result_df.collect()] == [(True, 0)]
    changes_df = make_changes_df(spark, [("spam", "a.example", False, 1, True)])
    assert evaluate_captures(make_captures_df(spark, []), changes_df).count() == 0
