"""Moderation log analysis and flagging of users for review."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from pagepulse.functions.clock import DAY
from pagepulse.functions.frames import require_columns, union_all
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.edits import (
    EDIT_LABELS,
    oversized_edits,
    size_z_score,
    with_edit_size,
)
from pagepulse.operators.joins import join_next_event
from pagepulse.operators.reverts import is_similar_to_previous_size, with_previous_size
from pagepulse.operators.wars import edit_wars, war_participants
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.tables import PAGE

# A block is logged under the title of the blocked user's page.
USER_PAGE_PREFIX = "User:"


def filter_by_log_action(logs: DataFrame, action: str) -> DataFrame:
    """Return log entries whose type and action both equal ``action``, e.g. 'delete' or 'block'."""
    require_columns(logs, "id", "event_time", "user", *PAGE)
    return logs.filter((col("log_type") == action) & (col("log_action") == action))


def log_summary(logs: DataFrame) -> DataFrame:
    """Count log entries, distinct actors and distinct targets per wiki, log type and action.

    ``share`` is each group's fraction of its wiki's log entries.
    """
    require_columns(logs, "user")
    summary = logs.groupBy("wiki", "log_type", "log_action").agg(
        count("*").alias("actions"),
        count_distinct("user").alias("actors"),
        count_distinct("title").alias("targets"),
        F.max("event_time").alias("last_time"),
    )
    share = col("actions") / F.sum("actions").over(Window.partitionBy("wiki"))
    return summary.select(*summary.columns[:-1], share.alias("share"), "last_time")


def protections_after_wars(
    events: DataFrame,
    logs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    within: timedelta = DAY,
) -> DataFrame:
    """Join each edit war to the page's first protection at most ``within`` after the war began."""
    wars = edit_wars(events.dropna(subset=PAGE), thresholds, PAGE).drop("unique_users")
    protections = filter_by_log_action(logs, "protect").select(
        *PAGE, "id", "event_time", "user"
    )
    return join_next_event(wars, protections, PAGE, "window_start", within).select(
        *wars.columns,
        col("next.id").alias("protection_id"),
        col("next.event_time").alias("protected_at"),
        col("next.user").alias("protected_by"),
    )


def blocks_after_oversized_edits(
    edits: DataFrame,
    logs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    within: timedelta = DAY,
) -> DataFrame:
    """Join each oversized edit to its author's next block on that wiki, up to ``within`` later."""
    columns = ["id", *EDIT_LABELS, "size_diff"]
    oversized = oversized_edits(edits, thresholds).select(
        *columns, concat(lit(USER_PAGE_PREFIX), "user").alias("user_page")
    )
    blocks = filter_by_log_action(logs, "block").select(
        "wiki", col("title").alias("user_page"), "id", "event_time"
    )
    return join_next_event(
        oversized, blocks, ["wiki", "user_page"], "event_time", within
    ).select(
        *columns,
        col("next.id").alias("block_id"),
        col("next.event_time").alias("blocked_at"),
    )


def flagged_users(
    events: DataFrame, edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per user flagged by any detector, with their edit and per-flag counts."""
    require_columns(edits, "user")
    scored = with_previous_size(with_edit_size(edits)).withColumn(
        "z_score", size_z_score(edits)
    )
    edit_flags = scored.groupBy("user").agg(
        count("*").alias("edits"),
        count_if(col("size_diff") > thresholds.suspicious_bytes).alias("suspicious"),
        count_if(col("z_score") > thresholds.anomaly_z).alias("anomalies"),
        count_if(is_similar_to_previous_size(thresholds)).alias("revert_candidates"),
    )
    war_flags = war_participants(events, thresholds).select(
        "user", lit(1).alias("wars")
    )
    flag_columns = ["suspicious", "anomalies", "revert_candidates", "wars"]
    return (
        union_all([edit_flags, war_flags])
        .dropna(subset="user")
        .groupBy("user")
        .agg(*(sum_or_zero(name).alias(name) for name in ["edits", *flag_columns]))
        .filter(greatest(*flag_columns) > 0)
    )
