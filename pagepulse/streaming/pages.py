"""Streaming jobs that track the latest page state and pages deleted soon after creation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import HOUR
from pagepulse.functions.sizes import length_change
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.moderation import filter_by_log_action
from pagepulse.operators.pages import quick_deletions
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import Batch, StreamConfig, start_stateful_stream
from pagepulse.tables import PAGE, Table, event_table


def _merge_page_state(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    pages = rows.groupBy(*key).agg(
        F.max(struct("last_time", "last_id", "last_user", "length", "revision")).alias(
            "latest"
        ),
        F.sum("edit_count").alias("edit_count"),
        sum_or_zero("net_change").alias("net_change"),
    )
    return pages.select(*key, "latest.*", "edit_count", "net_change")


PAGE_STATE = Table(
    "page_state",
    "wiki string, title string, last_id bigint, last_time timestamp, last_user string, "
    "length int, revision bigint, edit_count bigint, net_change bigint",
    key=PAGE,
    combine=_merge_page_state,
)
QUICK_DELETIONS = Table(
    "quick_deletions",
    "creation_id bigint, deletion_id bigint, wiki string, title string, creator string, "
    "created_at timestamp, deleted_by string, deleted_at timestamp",
    key=("creation_id", "deletion_id"),
    time_column="created_at",
)

_LIFECYCLE_EVENTS = event_table(
    "quick_deletions_seen",
    "wiki string, title string, user string, is_creation boolean",
)

TABLES = (PAGE_STATE, QUICK_DELETIONS, _LIFECYCLE_EVENTS)


def start_page_state(
    edits: DataFrame, store: FileStore, progress: StreamConfig
) -> StreamingQuery:
    """Maintain each page's latest edit and running totals; late edits never replace newer ones."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        state_updates = batch.rows.select(
            *PAGE,
            col("event_time").alias("last_time"),
            col("id").alias("last_id"),
            col("user").alias("last_user"),
            col("new_length").alias("length"),
            col("revision_new").alias("revision"),
            lit(1).alias("edit_count"),
            length_change().alias("net_change"),
        )
        return {PAGE_STATE: _merge_page_state(state_updates, PAGE)}

    return start_stateful_stream(
        edits.dropna(subset=PAGE), process_batch, [PAGE_STATE], store, progress
    )


def start_quick_deletions(
    creations: DataFrame,
    logs: DataFrame,
    store: FileStore,
    progress: StreamConfig,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Join the creation and log streams to find pages deleted ``within`` a time of their creation.

    Either side may arrive first, with any delay; a match is written by the batch that completes it.
    """
    is_creation = col("is_creation")

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        incoming = batch.rows
        stored = batch.earlier_near(_LIFECYCLE_EVENTS, within)
        all_deletions = incoming.unionByName(stored).filter(~is_creation)
        new_page_matches = quick_deletions(
            incoming.filter(is_creation), all_deletions, within
        )
        stored_page_matches = quick_deletions(
            stored.filter(is_creation), incoming.filter(~is_creation), within
        )
        return {
            _LIFECYCLE_EVENTS: incoming,
            QUICK_DELETIONS: new_page_matches.unionByName(stored_page_matches),
        }

    created = creations.withColumn("is_creation", lit(True))
    deleted = filter_by_log_action(logs, "delete").withColumn("is_creation", lit(False))
    events = _LIFECYCLE_EVENTS.conform(created).unionByName(
        _LIFECYCLE_EVENTS.conform(deleted)
    )
    tables = [QUICK_DELETIONS, _LIFECYCLE_EVENTS]
    return start_stateful_stream(
        events.dropna(subset=PAGE), process_batch, tables, store, progress
    )
