"""Test that live jobs converge to the batch result regardless of order, batching or failures."""

import random
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from pagepulse import Thresholds
from pagepulse.plans import live
from pagepulse.sources.export import ParquetExport
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming import changes, counters, detectors, pages, reverts
from pagepulse.streaming.runner import Batch, StreamConfig
from pagepulse.tables import EVENTS_EDIT, EVENTS_LOG, EVENTS_NEW, MESSAGES, Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    IncrementalExport,
    assert_same_rows,
    time_at,
    make_edits_df,
    make_message,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    make_sized_edit,
    collect_column_values,
)


class LiveJobSpec(NamedTuple):
    """A live job's start function, input tables, output table and SQL for the expected output."""

    start: Callable
    inputs: list[Table]
    output: Table
    sql: str


LIVE_JOBS = [
    LiveJobSpec(
        counters.start_wiki_counts,
        [MESSAGES],
        counters.LIVE_WIKI_COUNTS,
        live.STREAM_WIKI_COUNTS_SQL,
    ),
    LiveJobSpec(
        counters.start_minute_counts,
        [MESSAGES],
        counters.LIVE_MINUTE_COUNTS,
        live.STREAM_EDITS_PER_MINUTE_SQL,
    ),
    LiveJobSpec(
        detectors.start_trending,
        [MESSAGES],
        detectors.LIVE_TRENDING,
        live.STREAM_TRENDING_PAGES_SQL,
    ),
    LiveJobSpec(
        detectors.start_edit_wars,
        [MESSAGES],
        detectors.LIVE_EDIT_WARS,
        live.STREAM_EDIT_WARS_SQL,
    ),
    LiveJobSpec(
        changes.start_distinct_changes,
        [MESSAGES],
        changes.DISTINCT_CHANGES,
        live.STREAM_CHANGE_DEDUP_SQL,
    ),
    LiveJobSpec(
        reverts.start_revert_candidates,
        [EVENTS_EDIT],
        reverts.LIVE_REVERTS,
        live.STREAM_REVERT_CANDIDATES_SQL,
    ),
    LiveJobSpec(
        pages.start_page_state,
        [EVENTS_EDIT],
        pages.PAGE_STATE,
        live.PAGE_STATE_MERGE_SQL,
    ),
    LiveJobSpec(
        pages.start_quick_deletions,
        [EVENTS_NEW, EVENTS_LOG],
        pages.QUICK_DELETIONS,
        live.STREAM_QUICK_DELETIONS_SQL,
    ),
]


class CrashingStore(FileStore):
    """A store that simulates a partial batch write by writing only selected tables and raising."""

    def __init__(self, store, should_write):
        super().__init__(store.spark, store.root)
        self.writes = should_write

    def append_batch(self, table, df, batch_id):
        if self.writes(table):
            super().append_batch(table, df, batch_id)
        raise OSError("crash")


@pytest.fixture
def arrivals(spark, tmp_path):
    return IncrementalExport(spark, tmp_path / "input")


def shuffle_and_split(table, num_batches):
    rows = generate_edge_case_tables()[table]
    random.Random(table.name).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize("job", LIVE_JOBS, ids=lambda job: job.output.name)
def test_job_matches_sql_after_out_of_order_batches_and_crashes(
    store, progress, arrivals, odd_dir, job
):
    start_job, input_tables, output_table, sql = job

    def deliver_batch(batch_index):
        for table in input_tables:
            arrivals.deliver(table, shuffle_and_split(table, 4)[batch_index])

    def run_job(target_store):
        start_job(
            *map(arrivals.stream, input_tables), target_store, progress
        ).awaitTermination()

    deliver_batch(0)
    run_job(store)
    for batch_index, should_write in [
        (1, lambda table: table == output_table),
        (2, lambda table: table != output_table),
    ]:
        deliver_batch(batch_index)
        with pytest.raises(StreamingQueryException, match="crash"):
            run_job(CrashingStore(store, should_write))
        run_job(store)
    for table in (
        *counters.TABLES,
        *detectors.TABLES,
        *changes.TABLES,
        *reverts.TABLES,
    ):
        store.compact(table)
    deliver_batch(3)
    run_job(store)
    expected = run_sql(odd_dir, sql)
    merge_on_read = output_table == changes.DISTINCT_CHANGES
    stored_df = (
        changes.read_distinct_changes(store)
        if merge_on_read
        else store.read(output_table)
    )
    assert_same_rows(stored_df.select(expected.column_names), expected)


def test_messages_are_deduplicated_after_compaction(store, progress, arrivals):
    for offsets in (range(3), range(3, 5)):
        for table in counters.TABLES:
            store.compact(table)
        for offset in offsets:
            arrivals.deliver(
                MESSAGES, [make_message(n * 21, {"wiki": "big"}) for n in (0, offset)]
            )
        counters.start_wiki_counts(
            arrivals.stream(MESSAGES), store, progress
        ).awaitTermination()
    table = store.read(counters.LIVE_WIKI_COUNTS)
    assert collect_sorted_rows(table, "wiki", "event_count") == [("big", 5)]
    assert len(table.inputFiles()) == 3


def test_change_resent_after_restart_is_consumed_exactly_once(
    spark, store, progress, arrivals, tmp_path
):
    def deliver_and_consume(*messages):
        rows = (
            make_message(n, {"meta": {"id": change_id}}, time_at(days=day))
            for n, change_id, day in messages
        )
        arrivals.deliver(MESSAGES, rows)
        query = changes.start_distinct_changes(
            arrivals.stream(MESSAGES), store, progress
        )
        query.awaitTermination()
        consumer = StreamConfig(str(tmp_path / "consumer"))
        output_path = str(tmp_path / "copy")
        changes_df = store.stream(changes.DISTINCT_CHANGES, consumer.location)
        consumer.start(
            changes_df.writeStream.option("path", output_path)
        ).awaitTermination()
        return collect_column_values(spark.read.parquet(output_path), "change_id")

    assert deliver_and_consume((0, "a", 9), (1, "a", 9), (2, None, 9)) == ["a", None]
    assert deliver_and_consume((3, "a", 0), (4, "b", 9), (5, None, 9), (0, "a", 9)) == [
        "a",
        "b",
        None,
        None,
    ]
    merged_rows = collect_sorted_rows(
        changes.read_distinct_changes(store), "id", "change_id", "sends"
    )
    assert merged_rows == [(2, None, 1), (3, "a", 3), (4, "b", 1), (5, None, 1)]
    assert "Exchange" not in get_query_plan(store.read(changes.DISTINCT_CHANGES))


def test_late_edit_reprocesses_only_adjacent_edits(
    store, progress, arrivals, monkeypatch
):
    def make_edit(title, hour):
        return make_sized_edit(
            100,
            id=1000 * title + hour,
            title=str(title),
            event_time=time_at(hours=hour),
        )

    def run_job():
        query = reverts.start_revert_candidates(
            arrivals.stream(EVENTS_EDIT), store, progress
        )
        query.awaitTermination()

    arrivals.deliver(
        EVENTS_EDIT,
        (make_edit(t, hour) for t in range(20) for hour in range(0, 340, 4)),
    )
    run_job()
    reprocessed_ids = []
    original_with_previous = reverts.with_previous

    def with_previous_spy(timeline_df, *args):
        reprocessed_ids.extend(
            collect_column_values(timeline_df.filter("source = 'stored'"), "id")
        )
        return original_with_previous(timeline_df, *args)

    monkeypatch.setattr(reverts, "with_previous", with_previous_spy)
    arrivals.deliver(
        EVENTS_EDIT, [make_edit(7, 6), *(make_edit(title, 340) for title in range(20))]
    )
    run_job()
    assert reprocessed_ids == [7008, 7336]
    assert store.read(reverts.LIVE_REVERTS).count() == 20 * 85 + 1


@pytest.mark.parametrize("start", [detectors.start_trending, detectors.start_edit_wars])
def test_late_message_reads_only_affected_window(
    store, progress, arrivals, monkeypatch, start
):
    def make_messages(first_offset, hours):
        return (
            make_message(first_offset + h, {"title": "Oak"}, time_at(hours=h))
            for h in hours
        )

    arrivals.deliver(MESSAGES, make_messages(0, range(96)))
    start(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    lookups = []
    original_earlier_for = Batch.earlier_for

    def earlier_for_spy(batch, *args):
        state_df = original_earlier_for(batch, *args)
        days = {
            path.split("day=")[1][:10]
            for path in state_df.inputFiles()
            if "_counts/" in path
        }
        lookups.append(
            (
                collect_column_values(state_df, "window_start"),
                days,
                get_query_plan(state_df),
            )
        )
        return state_df

    monkeypatch.setattr(Batch, "earlier_for", earlier_for_spy)
    arrivals.deliver(MESSAGES, make_messages(100, [2, 95]))
    start(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    [(windows, days, plan)] = lookups
    assert windows == [time_at(hours=2), time_at(hours=95)] and days == {
        "2025-03-03",
        "2025-03-06",
    }
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(window_no" in plan


def test_new_checkpoint_is_rejected_for_populated_table(store, progress, arrivals):
    arrivals.deliver(MESSAGES, [make_message(0, {})])
    counters.start_wiki_counts(
        arrivals.stream(MESSAGES), store, progress
    ).awaitTermination()
    with pytest.raises(ValueError, match="already holds live_wiki_counts"):
        counters.start_wiki_counts(
            arrivals.stream(MESSAGES), store, StreamConfig(f"{store.root}/new")
        )


def test_late_edits_add_and_retract_revert_candidates(store, progress, arrivals):
    def process_edit(day, size):
        arrivals.deliver(
            EVENTS_EDIT, [make_sized_edit(size, id=day, event_time=time_at(days=day))]
        )
        query = reverts.start_revert_candidates(
            arrivals.stream(EVENTS_EDIT), store, progress
        )
        query.awaitTermination()
        return collect_sorted_rows(store.read(reverts.LIVE_REVERTS), "id", "prev_diff")

    assert process_edit(day=0, size=100) == []
    assert process_edit(day=30, size=110) == [(30, 100)]
    assert process_edit(day=10, size=900) == []
    assert process_edit(day=20, size=120) == [(30, 120)]
    assert process_edit(day=15, size=910) == [(15, 900), (30, 120)]
    assert process_edit(day=25, size=None) == [(15, 900)]


def test_in_order_edits_are_linked_across_batches(store, progress, arrivals, odd_dir):
    rows = sorted(
        generate_edge_case_tables()[EVENTS_EDIT], key=lambda row: row["event_time"]
    )
    batch_size = len(rows) // 3
    for batch in (rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]):
        arrivals.deliver(EVENTS_EDIT, batch)
    query = reverts.start_revert_candidates(
        arrivals.stream(EVENTS_EDIT), store, progress
    )
    query.awaitTermination()
    expected = run_sql(odd_dir, live.STREAM_REVERT_CANDIDATES_SQL)
    assert_same_rows(
        store.read(reverts.LIVE_REVERTS).select(expected.column_names), expected
    )


def test_window_spanning_midnight_is_counted_across_batches(store, progress, arrivals):
    arrivals.deliver(
        MESSAGES, (make_message(n, {}, time_at(seconds=-1)) for n in range(5))
    )
    arrivals.deliver(MESSAGES, [make_message(5, {}, time_at(seconds=1))])
    thresholds = Thresholds(trending_window=timedelta(minutes=7))
    query = detectors.start_trending(
        arrivals.stream(MESSAGES), store, progress, thresholds
    )
    query.awaitTermination()
    assert collect_sorted_rows(store.read(detectors.LIVE_TRENDING), "edit_count") == [
        (6,)
    ]


def test_edit_alerts_reuse_initial_baseline_after_restart(
    spark, store, progress, arrivals, odd_dir
):
    initial_history_df = ParquetExport(spark, odd_dir).read(EVENTS_EDIT)
    history_dfs = [
        initial_history_df,
        make_edits_df(spark, [make_sized_edit(1), make_sized_edit(2)]),
    ]
    for batch, history_df in zip(
        shuffle_and_split(MESSAGES, 2), history_dfs, strict=True
    ):
        arrivals.deliver(MESSAGES, batch)
        query = detectors.start_edit_alerts(
            arrivals.stream(MESSAGES), history_df, store, progress
        )
        query.awaitTermination()
    expected = run_sql(odd_dir, live.STREAM_ANOMALY_ALERTS_SQL)
    assert_same_rows(store.read(detectors.EDIT_ALERTS), expected)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([5, 5], [(9, 4.0, True, False), (6000, 5995.0, True, True)]),
        ([5], [(6000, None, False, True)]),
    ],
    ids=["no spread", "spread undefined"],
)
def test_edit_alerts_handle_zero_or_undefined_stddev(
    spark, store, progress, arrivals, history, expected
):
    payloads = [
        {"type": "edit", "length": {"old": 0, "new": size}} for size in (8, 9, 6000)
    ]
    arrivals.deliver(
        MESSAGES, (make_message(n, payload) for n, payload in enumerate(payloads))
    )
    history_df = make_edits_df(spark, map(make_sized_edit, history))
    query = detectors.start_edit_alerts(
        arrivals.stream(MESSAGES), history_df, store, progress
    )
    query.awaitTermination()
    alerts_df = store.read(detectors.EDIT_ALERTS)
    assert (
        collect_sorted_rows(
            alerts_df, "size_diff", "z_score", "anomalous", "suspicious"
        )
        == expected
    )
