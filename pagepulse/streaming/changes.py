"""Deduplicate changes that the feed resends under new offsets.

A change is appended to ``DISTINCT_CHANGES`` only by the first batch that sees it, so consumers can
stream from that table. Updates from later batches (additional sends or an earlier message) are
stored separately in ``RESENT_CHANGES``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.ledger import ledger_table, start_stateful_message_stream
from pagepulse.streaming.runner import Batch, StreamConfig, hash_bucket
from pagepulse.tables import POSITION, Table, event_table

_DETAIL_FIELDS = ("type", "title", "user", "wiki")
# Message columns, in the sort order used to pick a change's earliest message.
_MESSAGE_COLUMNS = ("event_time", *POSITION, *_DETAIL_FIELDS)


def _deduplicate_changes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep each change's earliest message. A message with no change ID is a distinct change."""
    fallback_key = when(col("change_id").isNull(), struct(*POSITION))
    changes = rows.groupBy(*key, fallback_key).agg(
        F.min(struct(*_MESSAGE_COLUMNS)).alias("first"), F.sum("sends").alias("sends")
    )
    return changes.select(*key, "first.*", "sends")


DISTINCT_CHANGES = event_table(
    "distinct_changes",
    "change_id string, type string, title string, user string, wiki string, sends bigint",
)
RESENT_CHANGES = Table(
    "distinct_changes_resent",
    f"{DISTINCT_CHANGES.schema}, passed_on_as timestamp",
    key=("change_id", "passed_on_as"),
    time_column="passed_on_as",
    combine=_deduplicate_changes,
)

_SEEN_CHANGES = Table(
    "distinct_changes_seen",
    "lot int, change_id string, passed_on_as timestamp",
    sort_column="lot",
)

TABLES = (
    DISTINCT_CHANGES,
    RESENT_CHANGES,
    _SEEN_CHANGES,
    ledger_table(DISTINCT_CHANGES),
)


def start_distinct_changes(
    messages: DataFrame, store: FileStore, progress: StreamConfig
) -> StreamingQuery:
    """Emit each change when it is first seen, and record any later resends."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        changes = batch.keep(
            _deduplicate_changes(batch.rows.withColumn("sends", lit(1)), ["change_id"])
        )
        changes = changes.withColumn("lot", hash_bucket("change_id"))
        seen = batch.earlier_for(
            _SEEN_CHANGES, changes.select("lot", "change_id").dropna()
        )
        unseen = changes.join(batch.keep(seen), "change_id", "left_anti")
        return {
            DISTINCT_CHANGES: unseen,
            RESENT_CHANGES: changes.join(seen, ["lot", "change_id"]),
            _SEEN_CHANGES: unseen.dropna(subset="change_id").withColumnRenamed(
                "event_time", "passed_on_as"
            ),
        }

    tables = [DISTINCT_CHANGES, RESENT_CHANGES, _SEEN_CHANGES]
    return start_stateful_message_stream(
        messages, ["change_id", *_DETAIL_FIELDS], process_batch, tables, store, progress
    )


def read_distinct_changes(store: FileStore, period: Period = ALL_TIME) -> DataFrame:
    """Return the earliest message and send count of each change emitted with a time in ``period``."""
    emitted_message = struct(*_MESSAGE_COLUMNS)
    resent = store.read(RESENT_CHANGES, period).select(
        "change_id",
        struct(*_MESSAGE_COLUMNS).alias("resent"),
        col("sends").alias("resends"),
    )
    merged = (
        store.read(DISTINCT_CHANGES, period)
        .join(resent, "change_id", "left")
        .select(
            "change_id",
            least(emitted_message, "resent").alias("first"),
            (col("sends") + coalesce("resends", lit(0))).alias("sends"),
        )
    )
    return DISTINCT_CHANGES.conform(merged.select("change_id", "first.*", "sends"))
