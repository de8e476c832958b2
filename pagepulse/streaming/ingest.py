"""Ingest job that loads the message log into the event tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators.events import (
    STORED_FIELDS,
    with_change_time_as_event_time,
    decode_messages,
    repartition_and_deduplicate,
    parse_events,
    route_events,
)
from pagepulse.runtime import cached, run_concurrently, scratch_tables
from pagepulse.sources.extent import compute_scan_bounds
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.store import Store
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENT_TABLES, POSITION, RAW_EVENTS, Table

STARTING_OFFSETS = Table("starting_offsets", "partition int, first_offset bigint")


def start_ingest(
    messages: DataFrame,
    store: Store,
    progress: StreamConfig,
    tables: Collection[Table] = EVENT_TABLES,
    by_change_time: bool = False,
) -> StreamingQuery:
    """Route every message to the raw archive, the base table and the table for its event type.

    The log is read and parsed once for all tables, and any failed write stops the stream. Writes
    are idempotent: each table inserts only its missing messages. No data is lost or duplicated by
    a redelivery, a crash between table writes, or a fresh start against populated tables.

    With ``by_change_time``, the payload's change time is used as the event time when present.
    A given store must always be loaded with the same setting.
    """

    def parse_batch(raw_events: DataFrame) -> DataFrame:
        if by_change_time:
            return with_change_time_as_event_time(
                parse_events(raw_events, [*STORED_FIELDS, "change_time"])
            )
        return parse_events(raw_events)

    def ingest_batch(batch: DataFrame, _number: int) -> None:
        with cached(parse_batch(repartition_and_deduplicate(batch))) as events:
            events_by_table = route_events(events, tables)
            bounds = compute_scan_bounds(events, RAW_EVENTS, gathered=True)

            def insert_events(table: Table) -> None:
                store.insert_missing(table, events_by_table[table], bounds)

            if bounds.days:
                run_concurrently(store.spark, insert_events, tables)

    return progress.start(
        decode_messages(messages).writeStream.foreachBatch(ingest_batch)
    )


def skip_backlog(
    messages: DataFrame,
    backlog: DataFrame,
    progress: StreamConfig,
    since: datetime | None = None,
) -> DataFrame:
    """Filter ``messages`` so that a new consumer starts at the end of the log.

    The starting offsets are resolved on the first run and saved with the checkpoint, so a restart
    does not skip messages that arrived in the meantime.

    Args:
        messages: The log as a stream, from its beginning.
        backlog: A snapshot of the log, read only on the first run.
        progress: The configuration of the stream that will consume the result.
        since: Start each partition at its lowest offset recorded at or after this time instead.
    """
    checkpoint_store = FileStore(messages.sparkSession, progress.location)
    if not checkpoint_store.exists(STARTING_OFFSETS):
        min_offset_since = F.min(when(col("timestamp") >= lit(since), col("offset")))
        first_offset = coalesce(min_offset_since, F.max("offset") + 1).alias(
            "first_offset"
        )
        checkpoint_store.replace(
            STARTING_OFFSETS, backlog.groupBy("partition").agg(first_offset)
        )
    offset_rows = checkpoint_store.read(STARTING_OFFSETS).collect()
    offset_map = create_map(
        *(lit(value).cast("long") for row in offset_rows for value in row)
    )
    start_offset = try_element_at(
        offset_map.cast("map<long, long>"), col("partition").cast("long")
    )
    return messages.filter(coalesce(col("offset") >= start_offset, lit(True)))


def parse_with_raw_json(messages: DataFrame) -> DataFrame:
    """Parse every delivered message into flattened fields, keeping the raw JSON alongside."""
    fields = ("event_id", *STORED_FIELDS)
    events = parse_events(decode_messages(messages), fields)
    return events.select(*POSITION, "event_time", *fields, "raw_json")


def start_tap(
    messages: DataFrame, progress: StreamConfig, format: str = "console", **options: str
) -> StreamingQuery:
    """Emit every delivered message, parsed and untruncated, for debugging.

    ``console`` prints one JSON line per message. Any other format is a Spark sink with ``options``.
    """
    writer = parse_with_raw_json(messages).writeStream
    if format == "console":
        return progress.start(writer.foreachBatch(_print_batch))
    return progress.start(writer.format(format).options(**options))


def _print_batch(events: DataFrame, _number: int) -> None:
    """Stage the batch on disk and print one partition at a time, so it need not fit in memory."""
    line = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line")
    with scratch_tables(events.sparkSession) as materialize:
        for row in materialize(events.select(line)).toLocalIterator():
            print(row.line)
