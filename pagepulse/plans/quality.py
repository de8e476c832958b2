"""Data quality queries for the feed, the message log and the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagepulse.jobs.validation import (
    ACCEPTED_MESSAGES,
    QUARANTINED_MESSAGES,
    run_validation,
)
from pagepulse.operators import feed, quality
from pagepulse.plans.inputs import read, create_scratch_store
from pagepulse.plans.shared_sql import (
    CHANGED_AT,
    DISTINCT_MESSAGES,
    FEED_PAYLOADS,
    parsed_events_sql,
)
from pagepulse.tables import (
    EVENTS_BASE,
    FEED_LINES,
    MESSAGES,
    POSITION,
    RAW_EVENTS,
    TYPED_TABLES,
)


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: volume, reconnections, invalid payloads and resent payloads.

    Shows whether a drop in edits was caused by a capture failure.
    """
    return feed.feed_health(read(spark, data_dir, FEED_LINES))


FEED_HEALTH_HOURLY_SQL = f"""
WITH judged AS (
    SELECT line_no, valid, line_no > min(line_no) OVER (PARTITION BY payload) AS seen_before
    FROM {FEED_PAYLOADS}
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS lines,
    count(*) FILTER (value = ':ok') AS connections, count(valid) AS payloads,
    count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (valid AND seen_before) AS resent
FROM feed_lines LEFT JOIN judged USING (line_no) GROUP BY ALL
"""


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the accepted or quarantine table and return their validation status.

    Ingestion silently keeps invalid messages with null fields; this reports the failure reason.
    """
    store = create_scratch_store(spark)
    run_validation(read(spark, data_dir, MESSAGES), store)
    accepted = store.read(ACCEPTED_MESSAGES).withColumn("status", lit(quality.ACCEPTED))
    return accepted.unionByName(store.read(QUARANTINED_MESSAGES)).select(
        *POSITION, "status"
    )


MESSAGE_VALIDATION_SQL = f"""
SELECT "partition", id, CASE
    WHEN raw_json IS NULL OR raw_json = '' THEN 'empty'
    WHEN payload IS NULL THEN 'invalid_json'
    WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
    WHEN type IS NULL OR title IS NULL OR "user" IS NULL OR wiki IS NULL OR bot IS NULL
        THEN 'missing_field'
    WHEN type = 'edit' AND (old_length IS NULL OR new_length IS NULL) THEN 'missing_length'
    WHEN type = 'new' AND new_length IS NULL THEN 'missing_length'
    ELSE 'ok' END AS status
FROM {DISTINCT_MESSAGES}
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types, marking the fields declared in the schema.

    A fixed schema hides new fields and type changes in the feed. This shows when each first appeared.
    """
    return quality.profile_payload_fields(read(spark, data_dir, MESSAGES))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
SELECT member.key AS field,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind,
    member.key IN ('meta', 'id', 'type', 'title', 'user', 'wiki', 'bot', 'length', 'revision',
        'log_type', 'log_action') AS declared,
    count(*) AS messages, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT event_time, payload FROM {DISTINCT_MESSAGES} WHERE json_type(payload) = 'OBJECT'),
    LATERAL json_each(payload) AS member
GROUP BY ALL
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition.

    The timestamps before and after a gap identify the range of the log to replay.
    """
    return quality.offset_gaps(read(spark, data_dir, MESSAGES))


OFFSET_GAP_AUDIT_SQL = """
SELECT "partition", lag("offset") OVER in_order + 1 AS first_missing, "offset" - 1 AS last_missing,
    "offset" - first_missing AS missing,
    lag("timestamp") OVER in_order AS time_before, "timestamp" AS time_after
FROM change_messages
WINDOW in_order AS (PARTITION BY "partition" ORDER BY "offset")
QUALIFY missing > 0
"""


def capture_lag_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a change and its arrival in the message log, per wiki.

    Indicates how accurate record timestamps are and how much lateness streaming alerts should allow.
    """
    return quality.capture_lag(read(spark, data_dir, MESSAGES))


CAPTURE_LAG_BY_WIKI_SQL = f"""
SELECT wiki, count(*) AS messages, count(lag) AS timed, count(*) FILTER (lag > 600000) AS late,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_ms,
    list(lag ORDER BY lag)[(95 * count(lag) + 99) // 100] AS p95_ms, max(lag) AS max_ms
FROM (SELECT wiki, epoch_ms(event_time) - epoch_ms({CHANGED_AT}) AS lag FROM {DISTINCT_MESSAGES})
GROUP BY wiki
"""


def archive_namespace_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edits by wiki and namespace from the raw archive.

    Namespaces separate articles from talk and user pages, but the event tables do not store them.
    """
    return quality.namespace_activity(read(spark, data_dir, RAW_EVENTS))


ARCHIVE_NAMESPACE_ACTIVITY_SQL = f"""
SELECT wiki, namespace, count(*) AS edits, count(*) FILTER (minor) AS minor_edits,
    coalesce(sum(new_length::BIGINT - old_length), 0)::BIGINT AS net_change
FROM {parsed_events_sql("raw_events")} WHERE type = 'edit' GROUP BY ALL
"""


def event_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the base table with each typed table and return the mismatched messages.

    The tables are written independently and can diverge; this lists what a backfill must repair.
    """
    events_by_type = {
        name: read(spark, data_dir, table) for name, table in TYPED_TABLES.items()
    }
    return quality.reconcile(read(spark, data_dir, EVENTS_BASE), events_by_type).drop(
        "partition"
    )


EVENT_TABLE_RECONCILIATION_SQL = " UNION ALL ".join(f"""
    SELECT 'events_{event_type}' AS table_name, id, CASE
        WHEN t.event_time IS NULL THEN CASE WHEN b.type = '{event_type}' THEN 'missing_typed' END
        WHEN b.event_time IS NULL THEN 'missing_base'
        WHEN b.type IS DISTINCT FROM '{event_type}' THEN 'wrong_type'
        WHEN (b.event_time, b.title, b."user", b.wiki)
            IS DISTINCT FROM (t.event_time, t.title, t."user", t.wiki) THEN 'differs' END AS issue,
        coalesce(b.event_time, t.event_time) AS event_time
    FROM events_base b FULL JOIN events_{event_type} t USING (id) WHERE issue IS NOT NULL
    """ for event_type in ("edit", "log", "new"))
