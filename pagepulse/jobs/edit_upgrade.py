"""Schema evolution for the edit table: add payload fields that the standard ingest drops.

Columns are resolved by name, so existing readers are unaffected and older rows return null for
the new columns. Only daily partitions that can be backfilled from the archive are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.payload import EVENT_FIELDS, Field, with_payload_fields
from pagepulse.operators.events import BASE_FIELDS, EDIT_FIELDS, decode_messages
from pagepulse.operators.joins import disable_broadcast
from pagepulse.runtime import cached, scratch_tables
from pagepulse.sources.extent import compute_scan_bounds
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENTS_EDIT, POSITION

ADDED_FIELDS = {
    "bot": EVENT_FIELDS["bot"],
    "minor": Field("minor", "boolean"),
    "namespace": Field("namespace", "int"),
    "comment": Field("comment", "string"),
}
WIDE_EDITS = EVENTS_EDIT.with_columns(
    ", ".join(f"{name} {field.type}" for name, field in ADDED_FIELDS.items())
    + ", origin string"
)


def widen_edits(raw_events: DataFrame, store: FileStore) -> None:
    """Backfill the added columns for unfilled edits that have a matching archived message."""
    join_keys = list(POSITION)
    is_unfilled = col("origin").isNull()
    unfilled_edits = store.read(WIDE_EDITS).filter(
        is_unfilled & compute_scan_bounds(raw_events, WIDE_EDITS).offsets
    )
    added_struct = struct(*ADDED_FIELDS, lit("archive").alias("origin")).alias("added")
    parsed_df = with_payload_fields(raw_events, ADDED_FIELDS).select(
        *join_keys, added_struct
    )
    with scratch_tables(store.spark) as materialize:
        unfilled_keys = disable_broadcast(
            unfilled_edits.select(*join_keys, "event_time")
        )
        updates = materialize(unfilled_keys.join(parsed_df, join_keys))
        affected_days = compute_scan_bounds(updates, WIDE_EDITS).days
        joined_df = store.read_days(WIDE_EDITS, affected_days).join(
            updates.drop("event_time"), join_keys, "left"
        )
        backfill_exprs = {
            name: coalesce(f"added.{name}", name) for name in (*ADDED_FIELDS, "origin")
        }
        store.replace_days(
            WIDE_EDITS, joined_df.withColumns(backfill_exprs), affected_days
        )


def start_wide_ingest(
    messages: DataFrame, store: FileStore, stream_config: StreamConfig
) -> StreamingQuery:
    """Append streamed edits with the wide schema, skipping log positions stored under any day."""
    fields = {
        name: EVENT_FIELDS[name] for name in (*BASE_FIELDS, *EDIT_FIELDS)
    } | ADDED_FIELDS
    edits = with_payload_fields(decode_messages(messages), fields).filter(
        col("type") == "edit"
    )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            existing_df = store.read(WIDE_EDITS).filter(
                compute_scan_bounds(deduped_df, WIDE_EDITS).offsets
            )
            store.append(
                WIDE_EDITS, deduped_df.join(existing_df, list(POSITION), "left_anti")
            )

    wide_edits = WIDE_EDITS.conform(edits.withColumn("origin", lit("stream")))
    return stream_config.start(wide_edits.writeStream.foreachBatch(append_batch))


def read_wide_edits(store: FileStore) -> DataFrame:
    """Read edits with the added columns; ``origin`` is "archive", "stream" or "unfilled"."""
    return store.read(WIDE_EDITS).fillna({"origin": "unfilled"})
