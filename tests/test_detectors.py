"""Threshold and boundary tests for the analytics operators."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest

from pagepulse import Thresholds
from pagepulse.operators import activity, pages, reports, reverts, users, wars
from pagepulse.operators.edits import size_anomalies, size_stats, suspicious_edits
from pagepulse.tables import EVENTS_LOG, EVENTS_NEW, PAGE
from tests.support import (
    BASE_TIME,
    time_at,
    make_edits_df,
    make_events_df,
    make_df,
    collect_sorted_rows,
    make_sized_edit,
    collect_column_values,
)

OAK_PAGE = {"wiki": "big", "title": "Oak"}


def make_event_burst(title, usernames, **time):
    """Return one event on ``title`` per entry in ``usernames``, all with the same timestamp."""
    return [
        {"title": title, "user": name, "event_time": time_at(**time)}
        for name in usernames
    ]


def test_user_activity_excludes_true_and_null_bot_flags(spark):
    df = make_events_df(
        spark, ({"user": "Bo", "bot": flag} for flag in (False, True, None))
    )
    assert collect_sorted_rows(activity.user_activity(df)) == [("Bo", 1)]


def test_edit_wars_requires_user_column(spark):
    with pytest.raises(ValueError, match="user"):
        wars.edit_wars(make_events_df(spark, [{}]).drop("user"))


def test_suspicious_edits_applies_threshold_to_absolute_size_change(spark):
    lengths = [(100, 5100), (100, 5101), (6000, 0), (None, 9000), (-1, 2**31 - 1)]
    df = make_edits_df(
        spark, ({"old_length": old, "new_length": new} for old, new in lengths)
    )
    assert collect_column_values(suspicious_edits(df), "size_diff") == [
        5001,
        6000,
        2**31,
    ]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], (0, None, None)), ([4, None], (1, 4.0, None)), ([3, 3], (2, 3.0, 0.0))],
)
def test_size_stats_handles_empty_single_and_constant_inputs(spark, sizes, expected):
    assert collect_sorted_rows(
        size_stats(make_edits_df(spark, map(make_sized_edit, sizes)))
    ) == [expected]


@pytest.mark.parametrize(
    ("sizes", "scores"),
    [
        ([0] * 10 + [1000, None], [3.015113]),
        ([0] * 9 + [1000], []),
        ([1000] * 10 + [0], []),
        ([5] * 20, []),
        ([5], []),
    ],
)
def test_size_anomalies_exceed_mean_by_over_three_sample_stddevs(spark, sizes, scores):
    anomalies = size_anomalies(make_edits_df(spark, map(make_sized_edit, sizes)))
    assert collect_column_values(anomalies, "z_score") == pytest.approx(scores)


def test_trending_requires_more_than_five_events_in_one_window(spark):
    rows = make_event_burst("five", "a" * 5) + make_event_burst(
        "six", "a" * 6, minutes=19
    )
    rows += make_event_burst(
        "split", "a" * 5, minutes=10, milliseconds=-1
    ) + make_event_burst("split", "a", minutes=10)
    assert collect_sorted_rows(
        activity.trending_pages(make_events_df(spark, rows))
    ) == [("six", time_at(minutes=10), 6)]


def test_page_key_controls_grouping_across_wikis(spark):
    df = make_events_df(spark, ({"title": "Oak", "wiki": wiki} for wiki in "aaabbb"))
    assert activity.trending_pages(df).count() == 1
    assert activity.trending_pages(df, page_key=PAGE).isEmpty()


def test_edit_war_must_exceed_both_user_and_event_thresholds(spark):
    rows = (
        make_event_burst("war", "abcdaaaaa")
        + make_event_burst("few users", "abcaaaaaa")
        + make_event_burst("short", "abcdaaaa")
    )
    rows += make_event_burst("unnamed fourth", [*"abcaaaaa", None])
    assert collect_sorted_rows(wars.edit_wars(make_events_df(spark, rows))) == [
        ("war", BASE_TIME, 4, 9)
    ]


def test_edit_war_thresholds_are_configurable(spark):
    df = make_events_df(
        spark, make_event_burst("Oak", "a") + make_event_burst("Oak", "b", minutes=59)
    )
    thresholds = Thresholds(war_window=timedelta(hours=1), war_users=1, war_edits=1)
    assert collect_sorted_rows(wars.edit_wars(df, thresholds)) == [
        ("Oak", BASE_TIME, 2, 2)
    ]


@pytest.mark.parametrize("boundary", [5, 60, 24 * 60])
def test_sliding_windows_detect_edit_war_across_tumbling_window_boundary(
    spark, boundary
):
    rows = make_event_burst("Oak", "abcd", minutes=boundary - 2) + make_event_burst(
        "Oak", "aaaaa", minutes=boundary + 1
    )
    assert wars.edit_wars(make_events_df(spark, rows)).isEmpty()
    result = wars.sliding_edit_wars(make_events_df(spark, rows))
    assert collect_sorted_rows(result) == [
        ("Oak", time_at(minutes=boundary - offset), 4, 9) for offset in (3, 2)
    ]


def test_war_episode_ends_at_first_inactive_window(spark):
    rows = make_event_burst("Oak", "abcdbbbbb") + make_event_burst(
        "Oak", "aaaaaecdx", minutes=5
    )
    rows += make_event_burst("Oak", [*"abcd", *[None] * 5], minutes=15)
    assert collect_sorted_rows(wars.war_episodes(make_events_df(spark, rows))) == [
        ("Oak", BASE_TIME, time_at(minutes=10), 2, 18, 6, "a"),
        ("Oak", time_at(minutes=15), time_at(minutes=20), 1, 9, 4, "a"),
    ]


def test_war_groups_are_connected_components_of_users(spark):
    rows = (
        make_event_burst("one", "wxyzzzzzz")
        + make_event_burst("two", "mnowwwwww")
        + make_event_burst("apart", "abcdddddd")
    )
    groups = wars.war_groups(make_events_df(spark, rows))
    assert set(collect_sorted_rows(groups, "group_id", "group_size")) == {
        ("a", 4),
        ("m", 7),
    }
    assert collect_column_values(groups.filter("wars = 2"), "user") == ["w"]


@pytest.mark.parametrize(("count", "scores"), [(8, []), (9, [4.0])])
def test_activity_spike_threshold_is_exclusive(spark, count, scores):
    baseline = [{"event_time": time_at(hours=hour)} for hour in range(24)] * 5
    df = make_events_df(spark, baseline + [{"event_time": time_at(hours=24)}] * count)
    assert (
        collect_column_values(activity.detect_activity_spikes(df), "z_score") == scores
    )


def test_seasonal_anomalies_flag_outage_but_not_daily_peak(spark):
    noon_events = [
        {"event_time": time_at(days=day, hours=12)} for day in (0, 1, 3, 4)
    ] * 9
    other_wiki_event = {"event_time": time_at(days=2, hours=12), "wiki": "small"}
    assert activity.detect_seasonal_anomalies(
        make_events_df(spark, noon_events)
    ).isEmpty()
    anomalies = activity.detect_seasonal_anomalies(
        make_events_df(spark, [*noon_events, other_wiki_event])
    )
    assert collect_sorted_rows(anomalies) == [
        (None, time_at(days=2, hours=12), 0, 9.0, -9.0)
    ]


def test_revert_candidates_exclude_null_size_edit_and_its_successor(spark):
    df = make_edits_df(spark, map(make_sized_edit, [100, 149, 199, None, 199, 199]))
    assert collect_sorted_rows(reverts.revert_candidates(df), "id", "prev_diff") == [
        (1, 100),
        (5, 199),
    ]


def test_edits_with_equal_timestamps_are_ordered_by_id(spark):
    df = make_edits_df(
        spark,
        [
            make_sized_edit(100, id=1),
            make_sized_edit(110, id=3),
            make_sized_edit(900, id=2),
        ],
    )
    assert reverts.revert_candidates(df).isEmpty()


def test_revert_matches_lowest_id_among_duplicate_edits(spark):
    edit = OAK_PAGE | {
        "old_length": 10,
        "new_length": 4,
        "revision_old": 1,
        "revision_new": 2,
    }
    revert = OAK_PAGE | {
        "old_length": 4,
        "new_length": 10,
        "revision_old": 2,
        "revision_new": 3,
    }
    df = make_edits_df(
        spark, [revert, edit | {"user": None}, edit | {"user": "Bo"}, revert]
    )
    actual = collect_sorted_rows(
        reverts.confirmed_reverts(df), "id", "reverted_id", "reverted_user"
    )
    assert actual == [(0, 1, None), (3, 1, None)]


def make_revert_pairs(times, author="Ada", reverter="Bo"):
    """Return an edit/revert pair for each of ``times``, with the edit one minute earlier."""
    rows = []
    for revision, time in enumerate(times):
        edit = {
            "old_length": 10,
            "new_length": 4,
            "revision_new": revision,
            "user": author,
        }
        revert = {
            "old_length": 4,
            "new_length": 10,
            "revision_old": revision,
            "user": reverter,
        }
        rows.append(OAK_PAGE | edit | {"event_time": time - timedelta(minutes=1)})
        rows.append(OAK_PAGE | revert | {"event_time": time})
    return rows


@pytest.mark.parametrize(
    ("fourth", "author", "expected"),
    [
        (time_at(hours=24, milliseconds=-1), "Ada", [4]),
        (time_at(hours=24), "Ada", []),
        (time_at(hours=2), None, [4]),
        (time_at(hours=2), "Bo", []),
    ],
    ids=["just in time", "a day later", "unknown author", "own edits"],
)
def test_fourth_revert_within_24_hours_breaches_limit(spark, fourth, author, expected):
    df = make_edits_df(
        spark,
        make_revert_pairs(
            [BASE_TIME, time_at(hours=1), time_at(hours=2), fourth], author
        ),
    )
    assert (
        collect_column_values(reverts.revert_limit_breaches(df), "recent_reverts")
        == expected
    )


def test_revert_delay_is_measured_from_reverted_edit(spark):
    delays = reverts.revert_delays(
        make_edits_df(spark, make_revert_pairs([BASE_TIME, time_at(days=1)]))
    )
    assert collect_sorted_rows(delays) == [("big", 2, 60_000, 60_000)]


def test_user_stays_in_original_cohort_after_inactive_week(spark):
    visits = [("Ada", 0), ("Bo", 0), ("Bo", 2), ("Cy", 2), (None, 1)]
    df = make_edits_df(
        spark,
        ({"user": user, "event_time": time_at(weeks=week)} for user, week in visits),
    )
    assert collect_sorted_rows(users.weekly_retention(df)) == [
        (BASE_TIME.date(), 0, 2, 1.0),
        (BASE_TIME.date(), 2, 1, 0.5),
        (time_at(weeks=2).date(), 0, 1, 1.0),
    ]


def test_mean_edit_size_is_zero_when_all_sizes_are_null(spark):
    df = make_edits_df(
        spark,
        [make_sized_edit(None, user="Bo"), make_sized_edit(4), make_sized_edit(None)],
    )
    assert collect_sorted_rows(users.mean_edit_sizes(df)) == [("Bo", 0.0), (None, 4.0)]


def test_inactivity_equal_to_session_gap_starts_new_session(spark):
    times = [
        time_at(minutes=1),
        time_at(minutes=31, milliseconds=-1),
        time_at(minutes=61, milliseconds=-1),
    ]
    df = make_edits_df(
        spark,
        (make_sized_edit(2, user="Bo", title="Oak", event_time=time) for time in times),
    )
    assert collect_sorted_rows(users.edit_sessions(df)) == [
        ("Bo", times[0], times[1], 2, 1, 4),
        ("Bo", times[2], times[2], 1, 1, 2),
    ]


def test_bucketed_sessionization_matches_sequential_reference(spark, as_if_large):
    rng = random.Random(4)
    minutes = accumulate(rng.choices([0, 1, 29, 30, 31, 59, 60], k=400))
    edits = [
        (rng.choice(["Bot"] * 30 + list("abcdefghij")), time_at(minutes=m))
        for m in minutes
    ]
    expected = []
    for user, time in sorted(edits):
        if (
            expected
            and expected[-1][0] == user
            and time - expected[-1][2] < timedelta(minutes=30)
        ):
            _, start, _, count = expected.pop()
            expected.append((user, start, time, count + 1))
        else:
            expected.append((user, time, time, 1))
    sessions = users.edit_sessions(
        make_edits_df(spark, ({"user": u, "event_time": t} for u, t in edits))
    )
    assert (
        collect_sorted_rows(sessions, "user", "session_start", "session_end", "edits")
        == expected
    )


def test_symmetric_history_has_exactly_zero_slope(spark):
    df = make_edits_df(
        spark, (OAK_PAGE | {"event_time": time_at(days=day)} for day in (0, 3, 3, 6))
    )
    assert collect_sorted_rows(pages.page_trends(df), "peak_day", "slope") == [
        (time_at(days=3).date(), 0.0)
    ]


def test_creation_outcome_window_bounds_are_inclusive(spark):
    times = [
        time_at(milliseconds=-1),
        BASE_TIME,
        time_at(hours=24),
        time_at(hours=24, milliseconds=1),
    ]
    edits = make_edits_df(
        spark, (OAK_PAGE | {"user": "Bo", "event_time": time} for time in times)
    )
    deletion = OAK_PAGE | {"log_type": "delete", "log_action": "delete"}
    logs = make_df(
        spark, EVENTS_LOG, (deletion | {"event_time": time} for time in times[::2])
    )
    outcomes = pages.creation_outcomes(
        make_df(spark, EVENTS_NEW, [OAK_PAGE, {}]), edits, logs
    )
    assert collect_sorted_rows(outcomes, "id", "edits", "editors", "deleted_at") == [
        (0, 2, 1, time_at(hours=24)),
        (1, 0, 0, None),
    ]


def test_interleaved_revision_chains_resolve_to_separate_roots(spark, as_if_large):
    df = make_edits_df(
        spark,
        (OAK_PAGE | {"revision_old": n - 2, "revision_new": n} for n in range(300)),
    )
    chains = collect_sorted_rows(
        pages.revision_chains(df), "revision", "root_revision", "depth"
    )
    assert chains == [(n, n % 2, n // 2) for n in range(300)]


def test_overview_totals_are_not_capped_by_report_row_limit(spark):
    rows = (
        {"user": f"u{n}", "wiki": "big" if n else None, "bot": False}
        for n in range(250)
    )
    df = make_events_df(spark, rows)
    wiki_counts = activity.wiki_counts(df)
    user_counts = activity.user_activity(df)
    assert collect_sorted_rows(reports.overview(wiki_counts, user_counts)) == [
        (250, 250, 2)
    ]
    assert collect_column_values(
        reports.most_active_users(user_counts), "rank"
    ) == list(range(1, 201))


def test_ties_are_ranked_by_code_point_with_null_last(spark):
    names = ["Z", "a", "￮", "😀", None]
    counts = activity.wiki_counts(
        make_events_df(spark, ({"wiki": name} for name in reversed(names)))
    )
    assert collect_sorted_rows(reports.busiest_wikis(counts), "rank", "wiki") == list(
        enumerate(names, 1)
    )
