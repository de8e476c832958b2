"""Jobs that load, backfill and republish the stored event tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from pagepulse.functions.clock import utc_day
from pagepulse.functions.frames import union_with_label
from pagepulse.operators.events import (
    BASE_FIELDS,
    parse_distinct_messages,
    edits_to_messages,
    parse_events,
    route_events,
)
from pagepulse.operators.upsert import upsert
from pagepulse.runtime import run_concurrently, scratch_tables
from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.extent import compute_scan_bounds
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.message_log import MessageLog
from pagepulse.sources.store import Store, TableSource
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, PARSED_TABLES, POSITION, Table

MERGED_BASE = EVENTS_BASE.with_columns("origin string")


def load_events(
    source: TableSource, store: Store, tables: Collection[Table] = PARSED_TABLES
) -> None:
    """Run a full load of the event tables into a store. File stores partition them by day."""
    run_concurrently(
        store.spark, lambda table: store.replace(table, source.read(table)), tables
    )


def reload_day(source: TableSource, store: FileStore, table: Table, day: date) -> None:
    """Reload one day of a table, overwriting only that partition."""
    store.replace_days(table, source.read(table, Period.of_days(day)), [day])


def compute_daily_stats(
    source: TableSource, tables: Collection[Table] = PARSED_TABLES
) -> DataFrame:
    """Return the row count and the min/max id and event time per table and UTC day."""
    events = union_with_label(
        {table.name: source.read(table) for table in tables}, "table_name"
    )
    return events.groupBy("table_name", utc_day("event_time").alias("day")).agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def backfill(archived: DataFrame, store: FileStore) -> dict[Table, DataFrame]:
    """Insert missing rows from archived messages and return the inserted rows per table.

    Existing rows are never modified, so the backfill is idempotent.
    """
    with scratch_tables(store.spark) as materialize:
        events = materialize(parse_events(archived).drop("raw_json"))
        offset_filter = compute_scan_bounds(events, EVENTS_BASE).offsets
        routed = route_events(events, PARSED_TABLES)

        def backfill_table(table: Table) -> DataFrame:
            existing = store.read(table).filter(offset_filter)
            return store.append(
                table, routed[table].join(existing, list(POSITION), "left_anti")
            )

        return dict(
            zip(
                routed,
                run_concurrently(store.spark, backfill_table, routed),
                strict=True,
            )
        )


def upsert_base_events(messages: DataFrame, store: FileStore) -> None:
    """Upsert messages into the base table by log position, replacing matched rows in full.

    Only the day partitions that gain or lose a row are rewritten (copy-on-write), so reads remain
    a plain scan.
    """
    with scratch_tables(store.spark) as materialize:
        updates = materialize(parse_distinct_messages(messages, BASE_FIELDS))
        bounds = compute_scan_bounds(updates, EVENTS_BASE)
        existing = store.read(EVENTS_BASE).filter(bounds.offsets)
        matched = existing.join(updates, list(POSITION), "left_semi")
        affected_days = {*bounds.days, *compute_scan_bounds(matched, EVENTS_BASE).days}
        merged = upsert(store.read_days(EVENTS_BASE, affected_days), updates, POSITION)
        store.replace_days(MERGED_BASE, merged, affected_days)


def read_merged_base(store: FileStore) -> DataFrame:
    """Read the base table with each row's ``origin`` from the latest upsert of its partition."""
    return store.read(MERGED_BASE).withColumn("origin", coalesce("origin", lit("kept")))


def republish_edits(
    source: TableSource, log: MessageLog, period: Period = ALL_TIME
) -> None:
    """Republish stored edits as messages so that a new consumer can be backfilled."""
    log.publish(edits_to_messages(source.read(EVENTS_EDIT, period)))
