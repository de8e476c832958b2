"""Queries that run a streaming job on all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagepulse.plans.edits import EDIT_SIZE_STATS_SQL, REVERT_CANDIDATES_SQL
from pagepulse.plans.inputs import (
    create_stream_config,
    read,
    create_scratch_store,
    stream,
)
from pagepulse.plans.shared_sql import (
    DISTINCT_MESSAGES,
    SIZED_EDITS,
    trending_windows_sql,
    edit_wars_sql,
)
from pagepulse.streaming import alerts, changes, counters, detectors, pages, reverts
from pagepulse.tables import EVENTS_EDIT, EVENTS_LOG, EVENTS_NEW, MESSAGES, Table


def _run_stream_to_table(
    start: Callable[..., StreamingQuery], table: Table, *inputs: DataFrame
) -> DataFrame:
    store = create_scratch_store(inputs[0].sparkSession)
    start(*inputs, store, create_stream_config(store)).awaitTermination()
    return store.read(table)


def stream_wiki_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per wiki incrementally from the message stream.

    Lets the dashboard's traffic chart update without waiting for the next batch run.
    """
    messages = stream(spark, data_dir, MESSAGES)
    return _run_stream_to_table(
        counters.start_wiki_counts, counters.LIVE_WIKI_COUNTS, messages
    )


STREAM_WIKI_COUNTS_SQL = f"""
SELECT wiki, count(*) AS event_count, max(event_time) AS last_event_time
FROM {DISTINCT_MESSAGES} GROUP BY wiki
"""


def stream_edits_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, edits and bot edits per minute incrementally from the message stream.

    Tracks overall activity across wikis. A late message updates its event-time window.
    """
    messages = stream(spark, data_dir, MESSAGES)
    return _run_stream_to_table(
        counters.start_minute_counts, counters.LIVE_MINUTE_COUNTS, messages
    )


STREAM_EDITS_PER_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start, count(*) AS events,
    count(*) FILTER (type = 'edit') AS edits, count(*) FILTER (type = 'edit' AND bot) AS bot_edits
FROM {DISTINCT_MESSAGES} GROUP BY ALL
"""


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trending titles in the message stream.

    A window is written as soon as it crosses the threshold, leaving time to react.
    """
    messages = stream(spark, data_dir, MESSAGES)
    return _run_stream_to_table(
        detectors.start_trending, detectors.LIVE_TRENDING, messages
    )


STREAM_TRENDING_PAGES_SQL = f"SELECT * FROM {trending_windows_sql(DISTINCT_MESSAGES)}"


def stream_edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edit wars in the message stream.

    An edit war is written while still in progress, and its counts update as events arrive.
    """
    messages = stream(spark, data_dir, MESSAGES)
    return _run_stream_to_table(
        detectors.start_edit_wars, detectors.LIVE_EDIT_WARS, messages
    )


STREAM_EDIT_WARS_SQL = f"SELECT * FROM {edit_wars_sql(DISTINCT_MESSAGES)}"


def stream_alerts_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending and edit-war alerts, each emitted once when the watermark closes its window.

    Intended for notifications, which must not be duplicated or retracted.
    """
    messages = stream(spark, data_dir, MESSAGES)
    return _run_stream_to_table(
        alerts.start_window_alerts, alerts.WINDOW_ALERTS, messages
    )


# Assumes the whole log arrives in one micro-batch, so there is no late data.
STREAM_ALERTS_WITH_CUTOFF_SQL = f"""
WITH messages AS {DISTINCT_MESSAGES}, watermark AS (
    SELECT max(event_time) - INTERVAL 10 MINUTE FROM messages
)
SELECT 'edit_war' AS kind, title, window_start, total_edits AS events, unique_users
FROM {edit_wars_sql("messages")} WHERE window_start + INTERVAL 5 MINUTE <= (FROM watermark)
UNION ALL
SELECT 'trending', title, window_start, edit_count, NULL
FROM {trending_windows_sql("messages")} WHERE window_start + INTERVAL 10 MINUTE <= (FROM watermark)
"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed edits that are oversized or anomalous relative to stored edits.

    The baseline is precomputed so that a burst of large edits cannot shift it and go undetected.
    """
    messages = stream(spark, data_dir, MESSAGES)
    historical_edits = read(spark, data_dir, EVENTS_EDIT)
    return _run_stream_to_table(
        detectors.start_edit_alerts, detectors.EDIT_ALERTS, messages, historical_edits
    )


STREAM_ANOMALY_ALERTS_SQL = f"""
WITH baseline AS ({EDIT_SIZE_STATS_SQL}), sized AS (
    SELECT "partition", id, event_time, wiki, title, "user",
        abs(new_length::BIGINT - old_length) AS size_diff
    FROM {DISTINCT_MESSAGES} WHERE type = 'edit'
), scored AS (
    SELECT *, (SELECT (size_diff - mean) / if(std = 0, 1, std) FROM baseline) AS z_score FROM sized
)
SELECT *, coalesce(z_score > 3, false) AS anomalous, size_diff > 5000 AS suspicious
FROM scored WHERE anomalous OR suspicious
"""


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and redelivered changes in the message stream.

    After reconnecting, the feed replays changes with new offsets but the same change id.
    """
    messages = stream(spark, data_dir, MESSAGES)
    store = create_scratch_store(spark)
    changes.start_distinct_changes(
        messages, store, create_stream_config(store)
    ).awaitTermination()
    return changes.read_distinct_changes(store)


STREAM_CHANGE_DEDUP_SQL = f"""
SELECT "partition", id, event_time, change_id, type, title, "user", wiki,
    if(change_id IS NULL, 1, count(*) OVER (PARTITION BY change_id)) AS sends
FROM {DISTINCT_MESSAGES}
QUALIFY change_id IS NULL
    OR row_number() OVER (PARTITION BY change_id ORDER BY event_time, "partition", id) = 1
"""


def stream_revert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revert candidates in a stream of edits that may arrive out of order.

    A late edit becomes the next edit's predecessor, so it may add or retract a candidate.
    """
    edits = stream(spark, data_dir, EVENTS_EDIT)
    candidates = _run_stream_to_table(
        reverts.start_revert_candidates, reverts.LIVE_REVERTS, edits
    )
    return candidates.select(
        "id", "title", "event_time", "user", "wiki", "size_diff", "prev_diff"
    )


STREAM_REVERT_CANDIDATES_SQL = f"""
SELECT id, title, event_time, "user", wiki, size_diff, prev_diff FROM ({REVERT_CANDIDATES_SQL})
"""


def page_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit stream into a table of each page's latest length and revision.

    Provides a page's current state without scanning its history.
    """
    return _run_stream_to_table(
        pages.start_page_state, pages.PAGE_STATE, stream(spark, data_dir, EVENTS_EDIT)
    )


PAGE_STATE_MERGE_SQL = f"""
SELECT wiki, title, id AS last_id, event_time AS last_time, "user" AS last_user,
    new_length AS length, revision_new AS revision, count(*) OVER page AS edit_count,
    coalesce(sum(change) OVER page, 0)::BIGINT AS net_change
FROM {SIZED_EDITS} WHERE wiki IS NOT NULL AND title IS NOT NULL
WINDOW page AS (PARTITION BY wiki, title)
QUALIFY row_number() OVER (PARTITION BY wiki, title ORDER BY event_time DESC, id DESC) = 1
"""


def stream_quick_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages deleted within an hour of creation by joining the creation and log streams.

    These pages are mostly spam or tests, and their creators often try again.
    """
    creations = stream(spark, data_dir, EVENTS_NEW)
    logs = stream(spark, data_dir, EVENTS_LOG)
    return _run_stream_to_table(
        pages.start_quick_deletions, pages.QUICK_DELETIONS, creations, logs
    )


STREAM_QUICK_DELETIONS_SQL = """
SELECT n.id AS creation_id, d.id AS deletion_id, wiki, title,
    n."user" AS creator, n.event_time AS created_at,
    d."user" AS deleted_by, d.event_time AS deleted_at
FROM events_new n JOIN events_log d USING (wiki, title)
WHERE log_type = 'delete' AND log_action = 'delete'
    AND d.event_time BETWEEN n.event_time AND n.event_time + INTERVAL 1 HOUR
"""
