"""Deduplicate messages across batches, no matter how late the log redelivers them.

The ledger is a bitmap with one bit per message seen. A duplicate has the same event time as its
original, so a batch reads only the ledger partitions for its own days.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import DAY, window_start
from pagepulse.operators.events import parse_messages
from pagepulse.runtime import cached
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import Batch, StreamConfig, Step, start_stateful_stream
from pagepulse.tables import Table

# Each ledger row is a bitmap word covering 64 consecutive offsets of a partition, one bit each.
_BITMAP_WORD_KEY = ("day_start", "partition", "word")


def ledger_table(table: Table) -> Table:
    """Return the deduplication ledger table for the job that maintains ``table``."""
    return Table(
        f"{table.name}_ledger",
        "day_start timestamp, partition int, word bigint, seen bigint",
        key=_BITMAP_WORD_KEY,
        time_column="day_start",
        combine=_merge_bitmap_words,
    )


def start_stateful_message_stream(
    messages: DataFrame,
    fields: Iterable[str],
    process_batch: Step,
    tables: Sequence[Table],
    store: FileStore,
    progress: StreamConfig,
) -> StreamingQuery:
    """Like ``start_stateful_stream``, but with messages deduplicated and parsed into ``fields``.

    The ledger is stored next to the first of ``tables``.
    """
    ledger = ledger_table(tables[0])

    def process_unseen_messages(batch: Batch) -> dict[Table, DataFrame]:
        with_bits = _with_ledger_bit(batch.rows)
        joined = with_bits.join(
            batch.earlier(ledger, batch.days), list(_BITMAP_WORD_KEY), "left"
        )
        unseen = joined.filter(coalesce("seen", lit(0)).bitwiseAND(col("bit")) == 0)
        outputs = process_batch(replace(batch, rows=unseen.select(*batch.rows.columns)))
        return {
            **outputs,
            ledger: _merge_bitmap_words(
                with_bits.withColumnRenamed("bit", "seen"), _BITMAP_WORD_KEY
            ),
        }

    return start_stateful_stream(
        parse_messages(messages, fields),
        process_unseen_messages,
        [*tables, ledger],
        store,
        progress,
        prepare=lambda df: cached(df.distinct()),
    )


def _with_ledger_bit(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "day_start": window_start("event_time", DAY),
            "word": shiftright("id", 6),
            "bit": expr("shiftleft(1L, int(id & 63))"),
        }
    )


def _merge_bitmap_words(words: DataFrame, key: Collection[str]) -> DataFrame:
    return words.groupBy(*key).agg(bit_or("seen").alias("seen"))
