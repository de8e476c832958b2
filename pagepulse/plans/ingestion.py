"""Queries that capture, ingest, backfill or republish events and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagepulse.functions.clock import utc_day
from pagepulse.functions.frames import union_with_label
from pagepulse.jobs import edit_upgrade, event_store, retention
from pagepulse.operators.events import (
    EDIT_FIELDS,
    STORED_FIELDS,
    decode_messages,
    parse_events,
)
from pagepulse.plans.inputs import (
    create_stream_config,
    read,
    create_scratch_store,
    stream,
)
from pagepulse.plans.shared_sql import (
    DELIVERIES,
    DISTINCT_MESSAGES,
    FEED_PAYLOADS,
    UTC_DAY,
    parsed_events_sql,
)
from pagepulse.runtime import run_concurrently
from pagepulse.settings import midnight
from pagepulse.sources.locations import open_source
from pagepulse.sources.message_log import FileLog
from pagepulse.streaming.capture import REJECTED_PAYLOADS, start_capture
from pagepulse.streaming.ingest import (
    skip_backlog,
    start_ingest,
    start_tap,
    parse_with_raw_json,
)
from pagepulse.tables import (
    EVENT_TABLES,
    EVENTS_BASE,
    EVENTS_EDIT,
    FEED_LINES,
    MESSAGES,
    PARSED_TABLES,
    POSITION,
    RAW_EVENTS,
    Table,
)

_ROUTED_SQL = """
SELECT 'events_base' AS table_name, "partition", id, event_time, type, title, "user", wiki, bot
FROM parsed
UNION ALL BY NAME
SELECT 'events_edit' AS table_name, "partition", id, event_time, title, "user", wiki,
    old_length, new_length, revision_old, revision_new
FROM parsed WHERE type = 'edit'
UNION ALL BY NAME
SELECT 'events_log' AS table_name, "partition", id, event_time, title, "user", wiki,
    log_type, log_action
FROM parsed WHERE type = 'log'
UNION ALL BY NAME
SELECT 'events_new' AS table_name, "partition", id, event_time, title, "user", wiki,
    new_length AS length
FROM parsed WHERE type = 'new'
"""


def feed_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the feed and return every payload with its published or rejected status.

    Malformed payloads are quarantined so that they neither fail the capture nor get lost.
    """
    store = create_scratch_store(spark)
    message_log = FileLog(store)
    lines = stream(spark, data_dir, FEED_LINES)
    start_capture(
        lines, message_log, store, create_stream_config(store)
    ).awaitTermination()
    outputs = {
        "published": message_log.read(),
        "rejected": store.read(REJECTED_PAYLOADS),
    }
    return union_with_label(outputs, "status").select(
        col("offset").alias("line_no"),
        col("timestamp").alias("received_at"),
        "status",
        col("value").cast("string").alias("payload"),
    )


FEED_CAPTURE_JOB_SQL = f"""
SELECT line_no, received_at, if(valid, 'published', 'rejected') AS status, payload
FROM {FEED_PAYLOADS}
"""


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log and return the rows of all five event tables.

    Payloads are parsed once at ingestion so that downstream queries can read typed columns.
    """
    store = create_scratch_store(spark)
    start_ingest(
        stream(spark, data_dir, MESSAGES), store, create_stream_config(store)
    ).awaitTermination()
    events = union_with_label(
        {table.name: store.read(table) for table in EVENT_TABLES}, "table_name"
    )
    return events.select(
        "table_name", *POSITION, "event_time", *STORED_FIELDS, "length", "raw_json"
    )


EVENT_INGEST_JOB_SQL = f"""
WITH parsed AS {DISTINCT_MESSAGES}
{_ROUTED_SQL}
UNION ALL BY NAME
SELECT 'raw_events' AS table_name, "partition", id, event_time, raw_json FROM parsed
"""


def ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the start of the message log's last day and return the base table.

    Skipping the backlog lets a new deployment process current events immediately.
    """
    store = create_scratch_store(spark)
    backlog = read(spark, data_dir, MESSAGES)
    stream_config = create_stream_config(store)
    last_day = backlog.agg(utc_day(F.max("timestamp"))).first()[0]
    start_time = midnight(last_day) if last_day else None
    messages = skip_backlog(
        stream(spark, data_dir, MESSAGES), backlog, stream_config, start_time
    )
    start_ingest(messages, store, stream_config, [EVENTS_BASE]).awaitTermination()
    return store.read(EVENTS_BASE)


INGEST_FROM_LATEST_SQL = f"""
WITH messages AS (SELECT *, {UTC_DAY} AS day FROM {DISTINCT_MESSAGES}), starts AS (
    SELECT "partition", min(id) AS first_id FROM messages
    WHERE day = (SELECT max(day) FROM messages) GROUP BY ALL
)
SELECT "partition", id, event_time, type, title, "user", wiki, bot
FROM messages JOIN starts USING ("partition") WHERE id >= first_id
"""


def parsed_event_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed stream to Parquet and return every record, including duplicates.

    Comparing the parsed fields with the raw JSON helps debug parsing errors.
    """
    store = create_scratch_store(spark)
    messages = stream(spark, data_dir, MESSAGES)
    path = f"{store.root}/tap"
    start_tap(
        messages, create_stream_config(store), "parquet", path=path
    ).awaitTermination()
    return spark.read.schema(parse_with_raw_json(messages).schema).parquet(path)


PARSED_EVENT_TAP_SQL = f"""
SELECT "partition", id, event_time, event_id, type, title, "user", wiki, bot,
    old_length, new_length, revision_old, revision_new, log_type, log_action, raw_json
FROM {DELIVERIES}
"""


def republish_stored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored edits to the message log and return the parsed messages.

    The log has limited retention, so new consumers need a replay to get the history.
    """
    message_log = FileLog(create_scratch_store(spark))
    event_store.republish_edits(open_source(spark, data_dir), message_log)
    fields = ["type", "title", "user", "wiki", *EDIT_FIELDS]
    events = parse_events(decode_messages(message_log.read()), fields)
    return events.select("id", "event_time", col("raw_json").alias("payload"), *fields)


def base_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message log into a copy of the base table and return the merged table.

    Replaying the log as an upsert repairs incomplete rows, which an insert-only load cannot do.
    """
    store = create_scratch_store(spark)
    event_store.load_events(open_source(spark, data_dir), store, [EVENTS_BASE])
    event_store.upsert_base_events(read(spark, data_dir, MESSAGES), store)
    return event_store.read_merged_base(store)


BASE_EVENTS_UPSERT_SQL = f"""
WITH updates AS (
    SELECT "partition", id, event_time, type, title, "user", wiki, bot FROM {DISTINCT_MESSAGES}
)
SELECT *, if("partition" = 0 AND id IN (SELECT id FROM events_base), 'replaced', 'inserted')
    AS origin
FROM updates
UNION ALL
SELECT 0, id, event_time, type, title, "user", wiki, bot, 'kept' FROM events_base
WHERE id NOT IN (SELECT id FROM updates WHERE "partition" = 0)
"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill copies of the event tables from the archive and return the inserted rows.

    The archive retains every raw payload, so missing rows can be rebuilt.
    """
    store = create_scratch_store(spark)
    event_store.load_events(open_source(spark, data_dir), store)
    inserted_by_table = event_store.backfill(read(spark, data_dir, RAW_EVENTS), store)
    inserted = union_with_label(
        {table.name: df for table, df in inserted_by_table.items()}, "table_name"
    )
    return inserted.select("table_name", "id", "event_time", *STORED_FIELDS, "length")


ARCHIVE_BACKFILL_SQL = f"""
WITH parsed AS (SELECT 0 AS "partition", * FROM {parsed_events_sql("raw_events")}), present AS (
    SELECT 'events_base' AS table_name, id FROM events_base
    UNION ALL SELECT 'events_edit', id FROM events_edit
    UNION ALL SELECT 'events_log', id FROM events_log
    UNION ALL SELECT 'events_new', id FROM events_new
)
SELECT * EXCLUDE ("partition") FROM ({_ROUTED_SQL}) ANTI JOIN present USING (table_name, id)
"""


def event_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the event tables by day, reload each one's latest day, and return daily stats.

    With daily partitions, a run reads and overwrites only the data in its date range.
    """
    source = open_source(spark, data_dir)
    store = create_scratch_store(spark)

    def reload_latest_day(table: Table) -> None:
        for day in store.days(table)[-1:]:
            event_store.reload_day(source, store, table, day)

    event_store.load_events(source, store)
    run_concurrently(spark, reload_latest_day, PARSED_TABLES)
    return event_store.compute_daily_stats(store)


EVENT_STORE_BY_DAY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {UTC_DAY} AS day, count(*) AS row_count,
        min(id) AS min_id, max(id) AS max_id,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM {table} GROUP BY day
    """ for table in ("events_base", "events_edit", "events_log", "events_new"))


def edit_schema_upgrade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the edit table to the wide schema, resume ingestion, and return the table.

    The new columns are backfilled from the archive, so bot and minor flags, namespaces and comments
    can be analysed without parsing payloads.
    """
    store = create_scratch_store(spark)
    messages = stream(spark, data_dir, MESSAGES)
    event_store.load_events(open_source(spark, data_dir), store, [EVENTS_EDIT])
    edit_upgrade.widen_edits(read(spark, data_dir, RAW_EVENTS), store)
    edit_upgrade.start_wide_ingest(
        messages, store, create_stream_config(store)
    ).awaitTermination()
    return edit_upgrade.read_wide_edits(store)


EDIT_SCHEMA_UPGRADE_JOB_SQL = f"""
SELECT 0 AS "partition", e.id, e.event_time, e.title, e."user", e.wiki,
    e.old_length, e.new_length, e.revision_old, e.revision_new,
    bot, minor, namespace, comment, if(a.id IS NULL, 'unfilled', 'archive') AS origin
FROM events_edit e LEFT JOIN {parsed_events_sql("raw_events")} a ON a.id = e.id
UNION ALL
SELECT "partition", id, event_time, title, "user", wiki,
    old_length, new_length, revision_old, revision_new, bot, minor, namespace, comment, 'stream'
FROM {DISTINCT_MESSAGES}
WHERE type = 'edit' AND NOT ("partition" = 0 AND id IN (SELECT id FROM events_edit))
"""


def event_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 21-day, then 14-day retention to copies of the event tables; return all-time metrics.

    Old events take up storage and contain personal data, but all-time totals are still needed.
    """
    store = create_scratch_store(spark)
    event_store.load_events(open_source(spark, data_dir), store, EVENT_TABLES)
    for retention_days in (21, 14):
        retention.expire_events(store, retention_days)
    return retention.compute_all_time_metrics(store)


_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT 'table_rows', '{table.name}', event_time, NULL FROM {table.name}"
    for table in EVENT_TABLES
)
EVENT_RETENTION_JOB_SQL = f"""
WITH counted AS (
    SELECT 'user_edit_size' AS result, "user" AS name, event_time,
        abs(new_length::BIGINT - old_length) AS size
    FROM events_edit
    UNION ALL SELECT 'wiki_counts', wiki, event_time, NULL FROM events_base
    UNION ALL SELECT 'user_activity', "user", event_time, NULL FROM events_base WHERE NOT bot
    UNION ALL {_TABLE_ROWS_SQL}
)
SELECT result, name,
    count(*) FILTER ({UTC_DAY} < (SELECT max({UTC_DAY}) - 14 FROM events_base)) AS expired_rows,
    count(*) - count(*) FILTER ({UTC_DAY} < (SELECT max({UTC_DAY}) - 14 FROM events_base))
        AS kept_rows,
    if(result = 'user_edit_size', coalesce(avg(size), 0), count(*)) AS value
FROM counted GROUP BY result, name
"""
