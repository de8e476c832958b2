"""Test report and audit queries on small synthetic datasets with hand-computed results.

The inputs cover each rule's boundary values, including nulls and ties.
"""

import math

import pytest

from pagepulse.plans.catalog import QUERIES
from pagepulse.tables import EVENT_TABLES, FEED_LINES, MESSAGES
from tests.support import (
    BASE_TIME,
    time_at,
    make_message,
    collect_sorted_rows,
    make_sized_edit,
    write_export,
)

TABLES = {table.name: table for table in (*EVENT_TABLES, FEED_LINES, MESSAGES)}
JUST_OVER_ONE_DAY = {"days": 1, "milliseconds": 1}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner whose input rows default to sequential IDs and ``BASE_TIME``."""

    def run_query(query_name, **tables):
        rows_by_table = {
            TABLES[name]: [
                {"id": n, "event_time": BASE_TIME, **row} for n, row in enumerate(rows)
            ]
            for name, rows in tables.items()
        }
        return collect_sorted_rows(
            QUERIES[query_name](
                spark, write_export(tmp_path / query_name, rows_by_table)
            )
        )

    return run_query


def make_event_burst(title, count, minute=0, users="a", **columns):
    """Build ``count`` events with the same title and timestamp, cycling through ``users``."""
    event_time = time_at(minutes=minute)
    return [
        {
            "title": title,
            "event_time": event_time,
            "user": users[n % len(users)],
            **columns,
        }
        for n in range(count)
    ]


def make_revert_pair(revision, reverted_user, reverting_user, title="Oak"):
    """Build an edit and the edit that reverts it."""
    page = {"wiki": "w", "title": title}
    edit = {
        "revision_old": revision - 1,
        "revision_new": revision,
        **make_sized_edit(9),
    }
    revert = {
        "revision_old": revision,
        "revision_new": -1,
        "old_length": 9,
        "new_length": 0,
    }
    return [
        {**page, **edit, "user": reverted_user},
        {**page, **revert, "user": reverting_user},
    ]


def make_log_event(log_type, title, event_time, **columns):
    defaults = {"wiki": "w", "log_type": log_type, "log_action": log_type}
    return {**defaults, "title": title, "event_time": event_time, **columns}


def test_trending_reports_count_only_trending_windows_and_sort_nulls_last(run):
    rows = (
        make_event_burst("Oak", 6, 9.99)
        + make_event_burst("Oak", 7, 10)
        + make_event_burst("Oak", 5, 20)
    )
    rows += (
        make_event_burst(None, 7)
        + make_event_burst("elm", 7)
        + make_event_burst("Yew", 7)
    )
    assert run("report_trending_titles", events_base=rows) == [
        (1, "Oak", 13, 2),
        (2, "Yew", 7, 1),
        (3, "elm", 7, 1),
        (4, None, 7, 1),
    ]
    assert run("report_trending_windows", events_base=rows) == [
        (1, "Oak", time_at(minutes=10), 7),
        (2, "Yew", BASE_TIME, 7),
        (3, "elm", BASE_TIME, 7),
        (4, None, BASE_TIME, 7),
        (5, "Oak", BASE_TIME, 6),
    ]


def test_report_is_limited_to_200_rows_even_with_ties(run):
    rows = [
        row for n in reversed(range(205)) for row in make_event_burst(f"{n:03d}", 6)
    ]
    expected = [(n + 1, f"{n:03d}", 6, 1) for n in range(200)]
    assert run("report_trending_titles", events_base=rows) == expected


def test_edit_wars_are_ranked_by_edit_count_user_count_title_and_time(run):
    rows = make_event_burst("few edits", 8, 0, "abcd") + make_event_burst(
        "few users", 20, 0, [*"abc", None]
    )
    rows += (
        make_event_burst(None, 9, 0, "abcd")
        + make_event_burst("Oak", 9, 5, "abcd")
        + make_event_burst("Oak", 9, 0, "abcd")
    )
    rows += make_event_burst("Yew", 9, 0, "abcde") + make_event_burst(
        "Zed", 10, 0, "abcd"
    )
    assert run("report_edit_wars", events_base=rows) == [
        (1, "Zed", BASE_TIME, 4, 10),
        (2, "Yew", BASE_TIME, 5, 9),
        (3, "Oak", BASE_TIME, 4, 9),
        (4, "Oak", time_at(minutes=5), 4, 9),
        (5, None, BASE_TIME, 4, 9),
    ]


def test_tied_anomalies_get_distinct_ranks(run):
    large_edits = [
        make_sized_edit(100, wiki=None),
        make_sized_edit(-100, wiki="w"),
        make_sized_edit(100, wiki="w"),
    ]
    # The mean is 3, and the sum of squared deviations is 3 * 97**2 + 97 * 3**2.
    z_score = pytest.approx(97 / math.sqrt(29_100 / 99))
    assert run(
        "report_anomalies",
        events_edit=[*large_edits, *[make_sized_edit(0)] * 97, make_sized_edit(None)],
    ) == [
        (1, "w", BASE_TIME, None, None, z_score),
        (2, "w", BASE_TIME, None, None, z_score),
        (3, None, BASE_TIME, None, None, z_score),
    ]


def test_anomalies_are_scored_against_per_wiki_statistics(run):
    rows = [make_sized_edit(16), *[make_sized_edit(0)] * 15, make_sized_edit(None)]
    rows += [make_sized_edit(900, wiki="ten"), *[make_sized_edit(0, wiki="ten")] * 9]
    rows += [
        make_sized_edit(9000, wiki="lone"),
        *[make_sized_edit(7000, wiki="flat")] * 20,
    ]
    expected = (
        0,
        None,
        BASE_TIME,
        None,
        None,
        16,
        *map(pytest.approx, (1.0, 4.0, 3.75)),
    )
    assert run("anomalies_per_wiki", events_edit=rows) == [expected]


def test_rollup_distinguishes_null_wiki_from_grand_total_and_counts_distinct_humans(
    run,
):
    rows = [
        {"wiki": "w", "type": "edit", "user": "ann", "bot": False},
        {
            "wiki": "w",
            "type": "Edit",
            "user": "bob",
            "event_time": time_at(days=1, milliseconds=-1),
        },
        {
            "wiki": "w",
            "type": "new",
            "user": "ann",
            "bot": False,
            "event_time": time_at(days=1),
        },
        {"wiki": None, "type": "log", "user": "cy", "bot": True},
        {"wiki": None, "bot": False},
    ]
    assert run("activity_rollup", events_base=rows) == [
        ("all", None, None, 5, 1, 1, 1, 1, 1),
        ("wiki", "w", None, 3, 1, 1, 0, 0, 1),
        ("wiki", None, None, 2, 0, 0, 1, 1, 0),
        ("wiki_day", "w", BASE_TIME.date(), 2, 1, 0, 0, 0, 1),
        ("wiki_day", "w", time_at(days=1).date(), 1, 0, 1, 0, 0, 1),
        ("wiki_day", None, BASE_TIME.date(), 2, 0, 0, 1, 1, 0),
    ]


def test_trending_counts_only_human_edits_per_wiki(run):
    human_edit = {"type": "edit", "bot": False}
    rows = make_event_burst(None, 6, **human_edit) + make_event_burst(
        "Oak", 5, wiki="w", **human_edit
    )
    for overrides in (
        {"bot": None},
        {"bot": True},
        {"type": "edit "},
        {"wiki": "x"},
        {"minute": 10},
    ):
        rows += make_event_burst("Oak", 1, **{"wiki": "w", **human_edit, **overrides})
    assert run("trending_human_edits", events_base=rows) == [(None, None, BASE_TIME, 6)]


def test_top_ten_pages_are_ranked_per_hour(run):
    rows = [{"wiki": "w", "title": title} for title in "kjihgfedcbaZ" + "k"]
    rows += (
        make_event_burst(None, 5, wiki="w")
        + make_event_burst("Oak", 5)
        + make_event_burst("Oak", 1, 60, wiki="w")
    )
    first_hour_ties = [
        (BASE_TIME, rank, "w", title, 1) for rank, title in enumerate("Zabcdefgh", 2)
    ]
    assert run("top_pages_per_hour", events_edit=rows) == [
        (BASE_TIME, 1, "w", "k", 2),
        *first_hour_ties,
        (time_at(hours=1), 1, "w", "Oak", 1),
    ]


def test_mutual_reverts_require_both_directions_and_distinct_non_null_users(run):
    rows = (
        make_revert_pair(10, "ann", "Bob")
        + make_revert_pair(20, "Bob", "ann")
        + make_revert_pair(10, "Bob", "ann", "Yew")
    )
    rows += make_revert_pair(30, "cy", "ann") + make_revert_pair(40, "cy", "cy")
    rows += make_revert_pair(50, None, "cy") + make_revert_pair(60, "cy", None)
    rows += make_revert_pair(20, "cy", "unused")[:1]
    assert run("mutual_revert_pairs", events_edit=rows) == [("Bob", "ann", 1, 2, 2)]


def test_edit_war_counts_reverts_of_edits_outside_its_window(run):
    original_edit, revert = make_revert_pair(10, "x", "a")
    rows = [{**original_edit, "event_time": time_at(days=-1)}] * 2 + [
        revert,
        revert,
        *make_revert_pair(20, "b", None),
    ]
    rows += make_event_burst("Oak", 5, 4.99, "cd", wiki="w") + make_event_burst(
        "Oak", 1, 5, "e", wiki="w"
    )
    rows += make_event_burst("Yew", 9, 0, "abcd", wiki="w") + make_event_burst(
        "Elm", 9, 0, "abcd"
    )
    assert run("edit_wars_with_reverts", events_edit=rows) == [
        ("w", "Oak", BASE_TIME, 4, 9, 3, 1),
        ("w", "Yew", BASE_TIME, 4, 9, 0, 0),
    ]


def test_streak_requires_three_consecutive_weeks_above_size_threshold(run):
    days_by_user = {"ann": [6.99, 7, 8, 14, 28], "bob": [0, 7, 21], None: [0, 7, 14]}
    rows = [
        make_sized_edit(-5001, user=user, event_time=time_at(days=day))
        for user in days_by_user
        for day in days_by_user[user]
    ]
    rows.append(make_sized_edit(5000, user="bob", event_time=time_at(days=14)))
    expected = [("ann", BASE_TIME.date(), time_at(days=14).date(), 3, 4, 20_004)]
    assert run("consistent_large_editors", events_edit=rows) == expected


def test_log_action_shares_sum_to_one_per_wiki(run):
    rows = [
        make_log_event("block", "A", BASE_TIME, user="ann"),
        make_log_event("block", "a", time_at(hours=2), user="ann"),
        make_log_event("block", None, time_at(hours=1)),
        make_log_event(None, "A", BASE_TIME),
        make_log_event("block", None, BASE_TIME, wiki=None),
    ]
    assert run("log_action_summary", events_log=rows) == [
        ("w", "block", "block", 3, 1, 2, 0.75, time_at(hours=2)),
        ("w", None, None, 1, 0, 1, 0.25, BASE_TIME),
        (None, "block", "block", 1, 0, 0, 1.0, BASE_TIME),
    ]


def test_protection_matches_within_one_day_after_edit_war_start(run):
    edit_wars = [("Oak", 0), ("Oak", 5), ("Yew", 0)]
    base_rows = [
        row
        for title, minute in edit_wars
        for row in make_event_burst(title, 9, minute, "abcd", wiki="w")
    ]
    log_rows = [
        make_log_event("protect", "Oak", time_at(days=1), id=8, user="second"),
        make_log_event("protect", "Oak", time_at(days=1), id=7, user="first"),
        make_log_event("protect", "Yew", time_at(milliseconds=-1)),
        make_log_event("protect", "Yew", time_at(**JUST_OVER_ONE_DAY)),
        make_log_event("protect", "Yew", BASE_TIME, wiki="x"),
        make_log_event("protect", "Yew", BASE_TIME, log_action="unprotect"),
    ]
    assert run("protection_after_wars", events_base=base_rows, events_log=log_rows) == [
        ("w", "Oak", BASE_TIME, 9, 7, time_at(days=1), "first"),
        ("w", "Oak", time_at(minutes=5), 9, 7, time_at(days=1), "first"),
        ("w", "Yew", BASE_TIME, 9, None, None, None),
    ]


def test_block_matches_within_one_day_after_suspicious_edit(run):
    users = ["ann", "bob", "cy", None]
    edit_rows = [make_sized_edit(5001, wiki="w", user=user) for user in users]
    edit_rows.append(make_sized_edit(5000, wiki="w", user="ann"))
    log_rows = [
        make_log_event("block", "User:ann", BASE_TIME, id=9),
        make_log_event("block", "User:ann", BASE_TIME, id=8),
        make_log_event("block", "User:bob", time_at(days=1)),
        make_log_event("block", "User:cy", time_at(**JUST_OVER_ONE_DAY)),
        make_log_event("block", "User:Cy", BASE_TIME),
        make_log_event("block", None, BASE_TIME),
    ]
    assert run(
        "blocks_after_suspicious_edits", events_edit=edit_rows, events_log=log_rows
    ) == [
        (0, "w", BASE_TIME, None, "ann", 5001, 8, BASE_TIME),
        (1, "w", BASE_TIME, None, "bob", 5001, 2, time_at(days=1)),
        (2, "w", BASE_TIME, None, "cy", 5001, None, None),
        (3, "w", BASE_TIME, None, None, 5001, None, None),
    ]


def test_user_flag_summary_includes_only_flagged_non_null_users(run):
    edit_rows = [make_sized_edit(0, user="quiet", title=f"t{n}") for n in range(30)]
    edit_rows += [
        make_sized_edit(100, user="quiet"),
        make_sized_edit(149, user="ann"),
        make_sized_edit(199, user="ann"),
    ]
    edit_rows += [make_sized_edit(5001, user="bob"), make_sized_edit(5001, user=None)]
    edit_war_rows = make_event_burst(None, 9, 0, ["ann", "x", "y", "z", None])
    assert run(
        "user_flag_summary", events_edit=edit_rows, events_base=edit_war_rows
    ) == [
        ("ann", 2, 0, 0, 1, 1),
        ("bob", 1, 1, 1, 0, 0),
        *((user, 0, 0, 0, 0, 1) for user in "xyz"),
    ]


def test_resent_payloads_are_detected_by_line_number_across_hours(run):
    first_hour_lines = [
        ":ok",
        ":ok ",
        "",
        "data:1",
        "data: ",
        "data: 'a'",
        "data: 'a'",
        "data: [1]",
    ]
    timestamped_lines = [
        (1, "data: [1]"),
        (1, "data: [1] "),
        *((0.99, value) for value in first_hour_lines),
    ]
    rows = [
        {"line_no": line_no, "received_at": time_at(hours=hour), "value": value}
        for line_no, (hour, value) in enumerate(timestamped_lines)
    ]
    expected = [(BASE_TIME, 8, 1, 4, 3, 1), (time_at(hours=1), 2, 0, 2, 0, 0)]
    assert run("feed_health_hourly", feed_lines=rows) == expected


def test_schema_drift_checks_only_top_level_object_fields(run):
    message = make_message(0, {"bot": "false", "Title": None, "meta": {"dt": 1}})
    rows = [
        message,
        message,
        make_message(1, {"bot": "x", "id": 1.5}, time_at(hours=1)),
        make_message(2, [{"a": 1}]),
    ]
    assert run(
        "payload_schema_drift", change_messages=[*rows, make_message(3, None)]
    ) == [
        ("Title", "null", False, 1, BASE_TIME, BASE_TIME),
        ("bot", "string", True, 2, BASE_TIME, time_at(hours=1)),
        ("id", "number", True, 1, time_at(hours=1), time_at(hours=1)),
        ("meta", "object", True, 1, BASE_TIME, BASE_TIME),
    ]


def test_offset_gaps_are_detected_per_partition(run):
    rows = [
        make_message(offset, None, time_at(hours=-hour))
        for hour, offset in enumerate([5, 6, 8, 2**40])
    ]
    assert run(
        "offset_gap_audit",
        change_messages=[*rows, *rows, make_message(7, "", partition=1)],
    ) == [
        (0, 7, 7, 1, time_at(hours=-1), time_at(hours=-2)),
        (0, 9, 2**40 - 1, 2**40 - 9, time_at(hours=-2), time_at(hours=-3)),
    ]


def test_lag_percentiles_use_only_messages_with_valid_event_time(run):
    payload = {"wiki": "w", "meta": {"dt": "2025-03-03T00:00:00.000Z"}}
    lags_ms = [-5, 10, 600_000, 600_001]
    rows = [
        make_message(offset, payload, time_at(milliseconds=lag))
        for offset, lag in enumerate(lags_ms)
    ]
    rows += [
        rows[3],
        make_message(8, {"wiki": "w", "meta": {"dt": "unknown"}}),
        make_message(9, "{cut"),
    ]
    assert run("capture_lag_by_wiki", change_messages=rows) == [
        ("w", 5, 4, 1, 10, 600_001, 600_001),
        (None, 1, 0, 0, None, None, None),
    ]


def test_namespaces_are_extracted_from_parseable_edit_events(run):
    payloads = [
        '{"type": "edit", "namespace": 1, "minor": true, "length": {"old": 9, "new": 2}}',
        '{"type": "edit", "namespace": 1, "minor": "true", "length": {"new": 50}}',
        '{"type": "edit", "namespace": 2147483648, "wiki": "w"}',
        '{"type": "new", "namespace": 1}',
        '{"type": "edit", "namespace": 1',
    ]
    actual = run(
        "archive_namespace_activity",
        raw_events=[{"raw_json": payload} for payload in payloads],
    )
    assert actual == [("w", None, 1, 0, 0), (None, 1, 2, 1, -7)]


def test_reconciliation_labels_each_mismatch_with_first_applicable_issue(run):
    base_rows = [
        {"type": event_type} for event_type in ("edit", "edit", "log", None, "edit")
    ]
    edit_rows = [{"id": 0}, {"id": 1, "user": ""}, {"id": 2, "user": "x"}, {"id": 3}]
    new_page_rows = [{"id": 9, "event_time": time_at(hours=1)}]
    tables = {
        "events_base": base_rows,
        "events_edit": edit_rows,
        "events_log": [],
        "events_new": new_page_rows,
    }
    assert run("event_table_reconciliation", **tables) == [
        ("events_edit", 1, "differs", BASE_TIME),
        ("events_edit", 2, "wrong_type", BASE_TIME),
        ("events_edit", 3, "wrong_type", BASE_TIME),
        ("events_edit", 4, "missing_typed", BASE_TIME),
        ("events_log", 2, "missing_typed", BASE_TIME),
        ("events_new", 9, "missing_base", time_at(hours=1)),
    ]


def test_backtest_evaluates_both_rules_at_observed_and_default_thresholds(run):
    rows = [*make_revert_pair(10, "ann", "bob"), make_sized_edit(70, title="Oak")]
    assert run("detector_threshold_backtest", events_edit=rows) == [
        ("revert", 0, 0, 1, 0, None, 0.0),
        ("revert", 50, 1, 1, 1, 1.0, 1.0),
        ("revert", 61, 1, 1, 1, 1.0, 1.0),
        ("suspicious", 9, 1, 1, 0, 0.0, 0.0),
        ("suspicious", 70, 0, 1, 0, None, 0.0),
        ("suspicious", 5000, 0, 1, 0, None, 0.0),
    ]


def test_co_editors_match_at_both_thresholds_including_most_popular_title(run):
    titles_by_user = {
        "Ann": "abZ",
        "bob": "abZ123456789",
        "cy": "abZABCDEFGHIJ",
        None: "abZ",
        "di": "aZZ",
    }
    titles_by_user |= {f"visitor{n}": "Z" for n in range(50)}
    rows = [
        {"user": user, "title": title}
        for user in titles_by_user
        for title in [*titles_by_user[user], None]
    ]
    assert run("co_editing_accounts", events_edit=rows) == [
        ("Ann", "bob", 3, 12, 3, 0.25)
    ]
