"""Streaming event counts per wiki and per minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import MINUTE, window_start
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.ledger import ledger_table, start_stateful_message_stream
from pagepulse.streaming.runner import Batch, StreamConfig
from pagepulse.tables import Table


def _merge_wiki_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.sum("event_count").alias("event_count"),
        F.max("last_event_time").alias("last_event_time"),
    )


def _merge_minute_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    count_columns = ("events", "edits", "bot_edits")
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in count_columns))


LIVE_WIKI_COUNTS = Table(
    "live_wiki_counts",
    "wiki string, event_count bigint, last_event_time timestamp",
    key=("wiki",),
    combine=_merge_wiki_counts,
)
LIVE_MINUTE_COUNTS = Table(
    "live_minute_counts",
    "minute_start timestamp, events bigint, edits bigint, bot_edits bigint",
    key=("minute_start",),
    time_column="minute_start",
    combine=_merge_minute_counts,
)

TABLES = (
    LIVE_WIKI_COUNTS,
    ledger_table(LIVE_WIKI_COUNTS),
    LIVE_MINUTE_COUNTS,
    ledger_table(LIVE_MINUTE_COUNTS),
)


def start_wiki_counts(
    messages: DataFrame, store: FileStore, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the event count and latest event time of each wiki."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        counts = batch.rows.groupBy("wiki").agg(
            count("*").alias("event_count"),
            F.max("event_time").alias("last_event_time"),
        )
        return {LIVE_WIKI_COUNTS: counts}

    return start_stateful_message_stream(
        messages, ["wiki"], process_batch, [LIVE_WIKI_COUNTS], store, progress
    )


def start_minute_counts(
    messages: DataFrame, store: FileStore, progress: StreamConfig
) -> StreamingQuery:
    """Maintain per-minute counts of events, edits and bot edits."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        is_edit = col("type") == "edit"
        counts = batch.rows.groupBy(
            window_start("event_time", MINUTE).alias("minute_start")
        ).agg(
            count("*").alias("events"),
            count_if(is_edit).alias("edits"),
            count_if(is_edit & col("bot")).alias("bot_edits"),
        )
        return {LIVE_MINUTE_COUNTS: counts}

    fields = ["type", "bot"]
    return start_stateful_message_stream(
        messages, fields, process_batch, [LIVE_MINUTE_COUNTS], store, progress
    )
