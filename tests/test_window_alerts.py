"""Test watermarked window alerts against a plain Python replay of the same micro-batches."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from pagepulse.streaming.alerts import (
    EDIT_WAR,
    FUTURE,
    LATE,
    QUARANTINED_MESSAGES,
    TABLES,
    TRENDING,
    WINDOW_ALERTS,
    start_window_alerts,
)
from pagepulse.tables import MESSAGES
from tests.support import (
    BASE_TIME,
    IncrementalExport,
    time_at,
    make_message,
    collect_sorted_rows,
)

ALLOWED_LATENESS = timedelta(minutes=10)
WINDOW_DURATIONS = {TRENDING: timedelta(minutes=10), EDIT_WAR: timedelta(minutes=5)}


def make_micro_batches():
    """Return four successive batches of (offset, time, user) with late and duplicate messages."""
    rng = random.Random(11)
    batches, messages = [], []
    for latest_minute in (25, 47, 70, 200):
        for _ in range(90):
            minute = latest_minute - rng.choice([0, 0, *range(45)])
            messages.append(
                (len(messages), time_at(minutes=minute), rng.choice([*"abcde", None]))
            )
        batches.append(messages[-90:] + rng.sample(messages, 20))
    return batches


def replay_batches(batches):
    """Return the expected alerts and late messages.

    Each batch is aggregated before windows are closed using the watermark from earlier batches.
    """
    messages_by_window = defaultdict(set)
    late_messages = set()
    closed_until = watermark = time_at(days=-1)
    for batch in batches:
        for offset, event_time, user in batch:
            if event_time <= closed_until:
                late_messages.add((LATE, offset))
                continue
            for alert_type, duration in WINDOW_DURATIONS.items():
                messages_by_window[
                    alert_type, event_time - (event_time - BASE_TIME) % duration
                ].add((offset, user))
        closed_until = watermark
        watermark = max(
            [watermark, *(event_time - ALLOWED_LATENESS for _, event_time, _ in batch)]
        )
    alerts = []
    for (alert_type, window_start), messages in messages_by_window.items():
        user_count = len({user for _, user in messages if user})
        exceeds_threshold = (
            len(messages) > 5
            if alert_type == TRENDING
            else len(messages) > 8 and user_count > 3
        )
        if (
            exceeds_threshold
            and window_start + WINDOW_DURATIONS[alert_type] <= closed_until
        ):
            alerts.append(
                (
                    alert_type,
                    "Oak",
                    window_start,
                    len(messages),
                    user_count if alert_type == EDIT_WAR else None,
                )
            )
    return sorted(alerts), sorted(late_messages)


@pytest.mark.parametrize(
    "restarting", [False, True], ids=["one run", "a run per batch"]
)
def test_each_message_is_counted_or_quarantined(
    spark, tmp_path, store, progress, restarting
):
    source = IncrementalExport(spark, tmp_path / "input")
    batches = make_micro_batches()
    for batch in batches:
        rows = (
            make_message(n, {"title": "Oak", "user": user}, event_time)
            for n, event_time, user in batch
        )
        source.deliver(MESSAGES, rows)
        if restarting or batch is batches[-1]:
            query = start_window_alerts(source.stream(MESSAGES), store, progress)
            query.awaitTermination()

    # Every run ends with an empty batch, in which Spark applies the latest watermark.
    runs = [[batch] for batch in batches] if restarting else [batches]
    expected_alerts, expected_late = replay_batches(
        batch for run in runs for batch in [*run, []]
    )
    assert {alert_type for alert_type, *_ in expected_alerts} == set(
        WINDOW_DURATIONS
    ) and expected_late
    assert collect_sorted_rows(store.read(WINDOW_ALERTS)) == expected_alerts
    assert (
        collect_sorted_rows(store.read(QUARANTINED_MESSAGES), "reason", "id")
        == expected_late
    )

    recent_offsets = {
        offset
        for offset, event_time, _ in batches[-1]
        if event_time > time_at(minutes=200) - ALLOWED_LATENESS
    }
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    open_window_count, user_count = 5, 6
    assert (
        state_row_counts["dedupe"] == len(recent_offsets)
        and 0 < state_row_counts["stateStoreSave"] <= open_window_count * user_count
    )
    # All branches of the query must share one source, or they could read different input.
    assert len(query.lastProgress.sources) == 1


def test_future_dated_message_does_not_suppress_alerts(
    spark, tmp_path, store, progress
):
    source = IncrementalExport(spark, tmp_path / "input")
    tomorrow = datetime.now(UTC) + timedelta(days=1)
    burst_batch = [
        make_message(n, {"title": "Oak"}, time_at(minutes=31)) for n in range(2, 502)
    ]
    first_batch = [make_message(0, {}), make_message(1, {}, tomorrow)]
    last_batch = [make_message(502, {}, time_at(hours=1))]
    for rows in (first_batch, burst_batch, last_batch):
        for table in TABLES:
            store.compact(table)
        source.deliver(MESSAGES, rows)
        query = start_window_alerts(source.stream(MESSAGES), store, progress)
        query.awaitTermination()
        state_row_counts = {
            op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
        }
        assert state_row_counts["stateStoreSave"] == len(WINDOW_DURATIONS)
    assert collect_sorted_rows(store.read(WINDOW_ALERTS)) == [
        (TRENDING, "Oak", time_at(minutes=30), 500, None)
    ]
    assert collect_sorted_rows(store.read(QUARANTINED_MESSAGES), "reason", "id") == [
        (FUTURE, 1)
    ]
