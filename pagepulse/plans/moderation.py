"""Queries on logged moderation actions and the events that preceded them."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import moderation
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import (
    SCORED_EDITS,
    SIZED_EDITS,
    WAR_EVENTS,
    edit_wars_sql,
)
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, EVENTS_LOG


def log_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize blocks, deletions and other logged actions per wiki.

    Shows the types of moderation work and how many moderators share each one.
    """
    return moderation.log_summary(read(spark, data_dir, EVENTS_LOG))


LOG_ACTION_SUMMARY_SQL = """
SELECT wiki, log_type, log_action, count(*) AS actions,
    count(DISTINCT "user") AS actors, count(DISTINCT title) AS targets,
    count(*) / sum(count(*)) OVER (PARTITION BY wiki) AS share, max(event_time) AS last_time
FROM events_log GROUP BY wiki, log_type, log_action
"""


def protection_after_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit war to the first protection of its page within 24 hours.

    The protection columns are null if no moderator protected the page in that time.
    """
    events = read(spark, data_dir, EVENTS_BASE)
    logs = read(spark, data_dir, EVENTS_LOG)
    return moderation.protections_after_wars(events, logs)


PROTECTION_AFTER_WARS_SQL = f"""
SELECT w.wiki, w.title, w.window_start, w.total_edits,
    p.id AS protection_id, p.event_time AS protected_at, p."user" AS protected_by
FROM {edit_wars_sql("events_base", "wiki, title")} w
LEFT JOIN (SELECT * FROM events_log WHERE log_type = 'protect' AND log_action = 'protect') p
    ON p.wiki = w.wiki AND p.title = w.title
    AND p.event_time BETWEEN w.window_start AND w.window_start + INTERVAL 24 HOUR
WHERE w.wiki IS NOT NULL AND w.title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY w.wiki, w.title, w.window_start ORDER BY p.event_time, p.id
) = 1
"""


def blocks_after_suspicious_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each oversized edit to the first block of its author within 24 hours.

    Uses moderator blocks as ground truth for how well edit size alone predicts abuse.
    """
    edits = read(spark, data_dir, EVENTS_EDIT)
    logs = read(spark, data_dir, EVENTS_LOG)
    return moderation.blocks_after_oversized_edits(edits, logs)


BLOCKS_AFTER_SUSPICIOUS_EDITS_SQL = f"""
SELECT e.id, e.wiki, e.event_time, e.title, e."user", e.size_diff,
    b.id AS block_id, b.event_time AS blocked_at
FROM {SIZED_EDITS} e
LEFT JOIN (SELECT * FROM events_log WHERE log_type = 'block' AND log_action = 'block') b
    ON b.wiki = e.wiki AND b.title = 'User:' || e."user"
    AND b.event_time BETWEEN e.event_time AND e.event_time + INTERVAL 24 HOUR
WHERE e.size_diff > 5000
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY b.event_time, b.id) = 1
"""


def user_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with an oversized edit, anomaly, revert candidate or edit war.

    Helps prioritize review of users flagged by multiple detectors.
    """
    events = read(spark, data_dir, EVENTS_BASE)
    edits = read(spark, data_dir, EVENTS_EDIT)
    return moderation.flagged_users(events, edits)


USER_FLAG_SUMMARY_SQL = f"""
WITH edit_flags AS (
    SELECT "user", count(*) AS edits, count(*) FILTER (size_diff > 5000) AS suspicious,
        count(*) FILTER (z_score > 3) AS anomalies,
        count(*) FILTER (abs(size_diff - prev_diff) < 50) AS revert_candidates
    FROM {SCORED_EDITS} GROUP BY "user"
), war_flags AS (
    SELECT "user", count(*) AS wars FROM (SELECT DISTINCT * FROM {WAR_EVENTS}) GROUP BY "user"
)
SELECT "user", coalesce(edits, 0) AS edits, coalesce(suspicious, 0) AS suspicious,
    coalesce(anomalies, 0) AS anomalies, coalesce(revert_candidates, 0) AS revert_candidates,
    coalesce(wars, 0) AS wars
FROM edit_flags FULL JOIN war_flags USING ("user")
WHERE "user" IS NOT NULL AND (suspicious > 0 OR anomalies > 0 OR revert_candidates > 0 OR wars > 0)
"""
