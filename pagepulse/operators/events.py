"""Convert between messages and events. Parsing and routing support both batch and streaming."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, to_json

from pagepulse.functions.clock import utc_day
from pagepulse.functions.frames import require_columns
from pagepulse.functions.payload import (
    EVENT_FIELDS,
    parse_utc_timestamp,
    with_payload_fields,
)
from pagepulse.tables import EVENT_TABLES, EVENTS_BASE, RAW_EVENTS, TYPED_TABLES, Table

BASE_FIELDS = ("type", "title", "user", "wiki", "bot")
EDIT_FIELDS = ("old_length", "new_length", "revision_old", "revision_new")
STORED_FIELDS = (*BASE_FIELDS, *EDIT_FIELDS, "log_type", "log_action")

# A lane is a shuffle bucket covering 2**3 adjacent log partitions and 2**13 consecutive offsets.
_LANE_PARTITION_BITS, _LANE_OFFSET_BITS = 3, 13


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into raw events: partition, offset, record timestamp and UTF-8 payload."""
    return messages.select(
        "partition",
        col("offset").alias("id"),
        col("timestamp").alias("event_time"),
        col("value").cast("string").alias("raw_json"),
    )


def parse_events(
    raw_events: DataFrame, fields: Iterable[str] = STORED_FIELDS
) -> DataFrame:
    """Add declared payload fields to raw events. Malformed rows are kept with null fields."""
    return with_payload_fields(
        raw_events, {name: EVENT_FIELDS[name] for name in fields}
    )


def parse_messages(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse each delivery into partition, offset, timestamp and ``fields``, dropping the raw JSON."""
    return parse_events(decode_messages(messages), fields).drop("raw_json")


def parse_distinct_messages(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Apply ``parse_messages`` and deduplicate redelivered messages.

    Messages with the same partition and offset are exact duplicates. Deduplication runs after
    parsing, when there is less data to shuffle.
    """
    return parse_messages(messages, fields).distinct()


def repartition_and_deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate rows and repartition them for a day-partitioned write in a single shuffle.

    Rows are bucketed by day, log partition range and offset range, so low-volume days use few tasks
    and high-volume days use many.
    """
    shuffle_key = struct(
        utc_day("event_time"),
        shiftright("partition", _LANE_PARTITION_BITS),
        shiftright("id", _LANE_OFFSET_BITS),
    )
    return (
        events.withColumn("_lane", shuffle_key)
        .repartition("_lane")
        .distinct()
        .drop("_lane")
    )


def with_change_time_as_event_time(events: DataFrame) -> DataFrame:
    """Use ``change_time`` as the event time where valid, falling back to the record timestamp."""
    changed_at = coalesce(parse_utc_timestamp(col("change_time")), col("event_time"))
    return events.withColumn("event_time", changed_at).drop("change_time")


def route_events(
    events: DataFrame, tables: Iterable[Table] = EVENT_TABLES
) -> dict[Table, DataFrame]:
    """Route parsed events to ``tables``, returning one DataFrame per table.

    Every event goes to the raw and base tables, and to at most one typed table.
    """
    events = events.withColumn("length", col("new_length"))
    routed = {RAW_EVENTS: events, EVENTS_BASE: events}
    for event_type, table in TYPED_TABLES.items():
        routed[table] = events.filter(col("type") == event_type)
    return {table: table.conform(routed[table]) for table in tables}


def edits_to_messages(edits: DataFrame) -> DataFrame:
    """Serialize stored edits back into messages for replay."""
    require_columns(
        edits, "partition", "id", "event_time", "title", "user", "wiki", *EDIT_FIELDS
    )
    lengths = struct(col("old_length").alias("old"), col("new_length").alias("new"))
    revisions = struct(
        col("revision_old").alias("old"), col("revision_new").alias("new")
    )
    payload = struct(
        lit("edit").alias("type"),
        "title",
        "user",
        "wiki",
        lengths.alias("length"),
        revisions.alias("revision"),
    )
    return edits.select(
        "partition",
        col("id").alias("offset"),
        col("event_time").alias("timestamp"),
        to_json(payload).cast("binary").alias("value"),
    )
