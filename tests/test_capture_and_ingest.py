"""Tests for capture and ingest across restarts, failures and redeliveries, on synthetic data."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pagepulse.sources.feed import stream_text_feed
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.message_log import FileLog
from pagepulse.streaming.capture import REJECTED_PAYLOADS, start_capture
from pagepulse.streaming.ingest import skip_backlog, start_ingest, start_tap
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENT_TABLES, EVENTS_BASE, FEED_LINES, MESSAGES
from tests.support import (
    BASE_TIME,
    IncrementalExport,
    time_at,
    make_message,
    collect_sorted_rows,
    session_settings,
    collect_column_values,
)

EVENT_TYPES = ("edit", "log", "new", "categorize")


class FailingWriteStore(FileStore):
    """A file store that simulates an outage by failing every insert into the given table."""

    def __init__(self, store, table):
        super().__init__(store.spark, store.root)
        self.broken = table

    def insert_missing(self, table, df, *args):
        if table == self.broken:
            raise OSError("outage")
        super().insert_missing(table, df, *args)


@pytest.fixture
def arrivals(spark, tmp_path):
    return IncrementalExport(spark, tmp_path / "input")


def changes(offsets):
    return [
        make_message(n, {"type": EVENT_TYPES[n % 4]}, time_at(days=n % 3))
        for n in offsets
    ]


def lines(start, *values):
    return [
        {"line_no": n, "received_at": BASE_TIME, "value": v}
        for n, v in enumerate(values, start)
    ]


def assert_ingested(store, count):
    offsets = list(range(count))
    expected = [offsets, offsets, offsets[0::4], offsets[1::4], offsets[2::4]]
    assert [
        collect_column_values(store.read(table), "id") for table in EVENT_TABLES
    ] == expected


@pytest.mark.parametrize(
    "broken", [MESSAGES, REJECTED_PAYLOADS], ids=lambda table: table.name
)
def test_capture_resumes_without_data_loss_or_duplicates(
    store, progress, arrivals, broken
):
    def run_capture(sink):
        start_capture(
            arrivals.stream(FEED_LINES), FileLog(sink), sink, progress
        ).awaitTermination()

    arrivals.deliver(
        FEED_LINES, lines(1, ":ok", 'data: {"title": "Föhre"}', "data: {bad")
    )
    run_capture(store)
    arrivals.deliver(FEED_LINES, lines(4, "data: ", 'data: {"title": "Föhre"}'))
    with pytest.raises(StreamingQueryException, match="outage"):
        run_capture(FailingWriteStore(store, broken))
    run_capture(store)
    value = '{"title": "Föhre"}'.encode()
    assert collect_sorted_rows(store.read(MESSAGES), "offset", "value") == [
        (2, value),
        (5, value),
    ]
    assert collect_sorted_rows(store.read(REJECTED_PAYLOADS), "offset", "value") == [
        (3, b"{bad"),
        (4, b""),
    ]


def test_text_feed_uses_payload_timestamps(spark, store, progress, tmp_path):
    feed_path = tmp_path / "feed.txt"
    feed_path.write_text(
        ':ok\n\ndata: {"meta": {"dt": "2025-03-03T00:00:05Z"}}\n\ndata: {bad\n'
    )
    log = FileLog(store)
    start_capture(
        stream_text_feed(spark, str(feed_path)), log, store, progress
    ).awaitTermination()
    assert collect_column_values(log.read(), "timestamp") == [time_at(seconds=5)]
    assert collect_column_values(store.read(REJECTED_PAYLOADS), "value") == [b"{bad"]


def test_text_feed_continues_offsets_across_files_and_preserves_duplicate_lines(
    spark, store, progress, tmp_path
):
    feed_dir, log = tmp_path / "feed", FileLog(store)
    feed_dir.mkdir()

    def write_feed_file(name, mtime_offset, payloads):
        (feed_dir / name).write_text(
            "".join(f"data: {payload}\n" for payload in payloads)
        )
        os.utime(feed_dir / name, (time_at(seconds=mtime_offset).timestamp(),) * 2)

    def run_capture(config):
        start_capture(
            stream_text_feed(spark, str(feed_dir)), log, store, config
        ).awaitTermination()

    def ingest_from_latest():
        consumer_config = StreamConfig(str(tmp_path / "consumer"))
        messages = skip_backlog(
            log.stream(consumer_config.location), log.read(), consumer_config
        )
        start_ingest(messages, store, consumer_config, [EVENTS_BASE]).awaitTermination()

    write_feed_file("z.txt", 1, [0] * 10)
    run_capture(progress)
    ingest_from_latest()
    write_feed_file("b.txt", 2, range(11, 600))
    write_feed_file("a.txt", 3, range(600, 1011))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        run_capture(progress)
    run_capture(StreamConfig(str(tmp_path / "replay")))
    ingest_from_latest()
    expected = [
        (offset, b"%d" % (offset if offset > 10 else 0)) for offset in range(1, 1011)
    ]
    assert collect_sorted_rows(log.read(), "offset", "value") == expected
    assert collect_column_values(store.read(EVENTS_BASE), "id") == list(range(11, 1011))


@pytest.mark.parametrize("broken", EVENT_TABLES[::2], ids=lambda table: table.name)
def test_ingest_fails_on_write_error_and_recovers_on_restart(
    store, progress, arrivals, broken
):
    arrivals.deliver(MESSAGES, changes(range(8)))
    start_ingest(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    arrivals.deliver(MESSAGES, changes(range(4, 16)) * 2)
    query = start_ingest(
        arrivals.stream(MESSAGES), FailingWriteStore(store, broken), progress
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        query.awaitTermination()
    assert (
        store.read(EVENTS_BASE).count() == 16
        and max(collect_column_values(store.read(broken), "id")) < 8
    )
    start_ingest(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    assert_ingested(store, 16)


def test_idle_run_and_new_checkpoint_do_not_rewrite_existing_files(
    store, progress, arrivals
):
    arrivals.deliver(MESSAGES, changes(range(8)))
    start_ingest(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    original_files = set(store.read(EVENTS_BASE).inputFiles())
    start_ingest(arrivals.stream(MESSAGES), store, progress).awaitTermination()
    assert set(store.read(EVENTS_BASE).inputFiles()) == original_files

    arrivals.deliver(MESSAGES, changes(range(8, 12)))
    new_config = StreamConfig(f"{progress.location}-fresh")
    start_ingest(arrivals.stream(MESSAGES), store, new_config).awaitTermination()
    assert set(store.read(EVENTS_BASE).inputFiles()) > original_files
    assert_ingested(store, 12)


def test_ingest_by_change_time_deduplicates_redelivered_events(
    store, progress, arrivals
):
    late_message = make_message(
        0, {"meta": {"dt": "2025-03-03T00:00:00Z"}}, time_at(days=2)
    )
    for _ in range(2):
        arrivals.deliver(MESSAGES, [late_message, make_message(1, {}, time_at(days=2))])
    messages = arrivals.stream(MESSAGES)
    start_ingest(
        messages, store, progress, [EVENTS_BASE], by_change_time=True
    ).awaitTermination()
    assert collect_sorted_rows(store.read(EVENTS_BASE), "id", "event_time") == [
        (0, BASE_TIME),
        (1, time_at(days=2)),
    ]


def test_file_backlog_is_processed_in_micro_batches(store, progress, arrivals):
    for offsets in (range(4), range(8)):
        arrivals.deliver(MESSAGES, changes(offsets))
    query = start_ingest(
        arrivals.export.stream(MESSAGES, maxBytesPerTrigger="8"), store, progress
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert_ingested(store, 8)


def test_running_ingest_processes_new_messages(store, progress, arrivals):
    arrivals.deliver(MESSAGES, changes(range(4)))
    config = StreamConfig(progress.location, every=timedelta(milliseconds=100))
    query = start_ingest(arrivals.stream(MESSAGES), store, config)
    try:
        query.processAllAvailable()
        arrivals.deliver(MESSAGES, changes(range(8)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_ingested(store, 8)


@pytest.mark.parametrize("backlog", [range(3), []], ids=["backlog", "empty log"])
def test_new_consumer_skips_backlog_only_on_first_run(
    store, progress, arrivals, backlog
):
    def consume():
        messages = skip_backlog(
            arrivals.stream(MESSAGES), arrivals.export.read(MESSAGES), progress
        )
        start_ingest(messages, store, progress, [EVENTS_BASE]).awaitTermination()

    arrivals.deliver(MESSAGES, changes(backlog))
    consume()
    arrivals.deliver(
        MESSAGES,
        [make_message(3, {}, time_at(days=-9)), make_message(0, {}, partition=1)],
    )
    consume()
    assert collect_sorted_rows(store.read(EVENTS_BASE), "partition", "id") == [
        (0, 3),
        (1, 0),
    ]


def test_console_tap_prints_every_message_without_truncation(
    progress, arrivals, capsys
):
    title = "long " * 300
    arrivals.deliver(
        MESSAGES, (make_message(n // 2, {"title": title}) for n in range(300))
    )
    start_tap(arrivals.stream(MESSAGES), progress).awaitTermination()
    output_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert sorted(row["id"] for row in output_rows) == [n // 2 for n in range(300)]
    assert {(row["title"], row["user"]) for row in output_rows} == {(title, None)}
