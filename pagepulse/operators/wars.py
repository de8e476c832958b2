"""Edit war detection: many users editing the same page many times within a few minutes.

Distinct user counts are exact and use grouping rather than collecting users, so they scale to any
number of users per page. Events with a null user count only towards ``total_edits``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from pagepulse.functions.clock import (
    MINUTE,
    to_interval_string,
    to_micros,
    window_index,
    window_start,
)
from pagepulse.functions.frames import require_columns
from pagepulse.operators.activity import count_events_per_window
from pagepulse.operators.graph import connected_components
from pagepulse.operators.joins import join_lookup
from pagepulse.operators.reverts import REVERTING_JOIN_KEY, with_reverted_edit
from pagepulse.runtime import materialize
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.tables import PAGE

TITLE_WINDOW = ("title", "window_start")


def count_user_edits_per_window(
    events: DataFrame, width: timedelta, page_key: Sequence[str] = ("title",)
) -> DataFrame:
    """Return each user's ``edit_count`` per page and tumbling window."""
    return count_events_per_window(
        require_columns(events, "user"), width, [*page_key, "user"]
    )


def detect_wars_from_counts(
    counts: DataFrame,
    thresholds: Thresholds,
    key: Sequence[str] = TITLE_WINDOW,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate per-user edit counts by ``key`` and keep the groups above the war thresholds.

    ``counts`` comes from ``count_user_edits_per_window``. Any ``extra_aggs`` become output columns.
    """
    totals = counts.groupBy(*key).agg(
        count("user").alias("unique_users"),
        F.sum("edit_count").alias("total_edits"),
        *extra_aggs,
    )
    return totals.filter(
        (col("unique_users") > thresholds.war_users)
        & (col("total_edits") > thresholds.war_edits)
    )


def edit_wars(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    page_key: Sequence[str] = ("title",),
) -> DataFrame:
    """Detect edit wars per page and tumbling window.

    By default, identical titles on different wikis are treated as one page; add ``wiki`` to
    ``page_key`` to separate them.
    """
    counts = count_user_edits_per_window(events, thresholds.war_window, page_key)
    return detect_wars_from_counts(counts, thresholds, [*page_key, "window_start"])


def sliding_edit_wars(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    slide: timedelta = MINUTE,
) -> DataFrame:
    """Detect edit wars in sliding windows, including wars that span a tumbling window boundary.

    Such a war overlaps two tumbling windows, one of which contains at least half of its events.
    Only events in or adjacent to those few windows are therefore expanded into sliding windows,
    after being pre-aggregated to one row per title, user and ``slide`` step.
    """
    width = thresholds.war_window
    if width % slide:
        raise ValueError(f"a slide of {slide} does not divide a window of {width}")
    candidates = _filter_to_busy_windows(
        events, width, thresholds.war_edits // 2, neighbours=1
    )
    step_counts = count_user_edits_per_window(candidates, slide).withColumnRenamed(
        "window_start", "step_start"
    )
    user_title_window = Window.partitionBy("user", "title").orderBy("step_start")
    previous_step = lag("step_start").over(user_title_window)
    sliding_start = window(
        "step_start", to_interval_string(width), to_interval_string(slide)
    )["start"]
    counts = step_counts.withColumn("step_before", previous_step).withColumn(
        "window_start", sliding_start
    )
    # Null out the user after their first step in each window so that they are counted only once.
    is_first_step = col("step_before").isNull() | (
        col("step_before") < col("window_start")
    )
    return detect_wars_from_counts(
        counts.withColumn("user", when(is_first_step, col("user"))), thresholds
    )


def war_participants(
    events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return per-user edit counts for each war on a title, with the war's ``lowest_user``."""
    counts = _busy_window_user_counts(events, thresholds)
    wars = detect_wars_from_counts(
        counts, thresholds, TITLE_WINDOW, F.min("user").alias("lowest_user")
    )
    return join_lookup(counts, wars.select(*TITLE_WINDOW, "lowest_user"), TITLE_WINDOW)


def war_episodes(
    events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge a title's consecutive war windows into episodes, each with its most active user.

    Only the detected wars, one row per title and window, are sorted.
    """
    width = thresholds.war_window
    counts = _busy_window_user_counts(events, thresholds)
    window_spec = Window.partitionBy("title").orderBy("window_start")
    episode_id = window_index("window_start", width) - row_number().over(window_spec)
    wars = detect_wars_from_counts(counts, thresholds).select(
        *TITLE_WINDOW, episode_id.alias("episode")
    )
    user_totals = (
        join_lookup(counts, wars, TITLE_WINDOW)
        .groupBy("title", "episode", "user")
        .agg(
            F.sum("edit_count").alias("edits"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )
    start = F.min("first_window")
    end = timestamp_micros(unix_micros(F.max("last_window")) + to_micros(width))
    sort_key = when(col("user").isNotNull(), struct(-col("edits"), "user"))
    episodes = user_totals.groupBy("title", "episode").agg(
        start.alias("episode_start"),
        end.alias("episode_end"),
        (window_index(end, width) - window_index(start, width)).alias("war_windows"),
        F.sum("edits").alias("total_edits"),
        count("user").alias("unique_users"),
        min_by("user", sort_key).alias("top_user"),
    )
    return episodes.drop("episode")


def wars_with_reverts(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect edit wars per wiki and title, and count the confirmed reverts made during each.

    Wars are rare, so high-activity windows are found first and the lookup of reverted edits is
    limited to the history of their pages.
    """
    key = [*PAGE, "window_start"]
    width = thresholds.war_window
    edits = require_columns(edits, "user").dropna(subset=PAGE)
    busy_window_edits = _filter_to_busy_windows(
        edits, width, thresholds.war_edits, PAGE
    )
    window_start_col = window_start("event_time", width).alias("window_start")
    candidates = materialize(
        busy_window_edits.select(*REVERTING_JOIN_KEY, window_start_col, "user")
    )
    history = join_lookup(
        edits, materialize(candidates.select(*PAGE).distinct()), PAGE, "left_semi"
    )
    counts = (
        with_reverted_edit(candidates, history)
        .groupBy(*key, "user")
        .agg(count("*").alias("edit_count"), count("undone").alias("reverts"))
    )
    reverts = F.sum("reverts").alias("reverts")
    reverting_users = count(when(col("reverts") > 0, col("user"))).alias(
        "reverting_users"
    )
    return detect_wars_from_counts(counts, thresholds, key, reverts, reverting_users)


def war_groups(
    events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group users into connected components based on participation in the same edit wars.

    Each user is linked only to the ``lowest_user`` of each of their wars. This yields the same
    components as linking every pair, with just one edge per participant.
    """
    edges = materialize(
        war_participants(events, thresholds)
        .dropna(subset="user")
        .groupBy("user", "lowest_user")
        .agg(count("*").alias("wars"))
    )
    components = connected_components(
        edges.select("user", "lowest_user").toDF("a", "b")
    )
    components = components.toDF("user", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    user_war_counts = edges.groupBy("user").agg(F.sum("wars").alias("wars"))
    members = user_war_counts.join(components, "user", "left").withColumn(
        "group_id", coalesce("group_id", "user")
    )
    return join_lookup(members, group_sizes, ["group_id"], "left").select(
        "user", "group_id", coalesce("group_size", lit(1)).alias("group_size"), "wars"
    )


def _busy_window_user_counts(events: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Materialize per-user edit counts for each title and window with enough events for a war."""
    width = thresholds.war_window
    return materialize(
        count_user_edits_per_window(
            _filter_to_busy_windows(events, width, thresholds.war_edits), width
        )
    )


def _filter_to_busy_windows(
    events: DataFrame,
    width: timedelta,
    count_threshold: int,
    page_key: Sequence[str] = ("title",),
    neighbours: int = 0,
) -> DataFrame:
    """Filter events to the windows in which their page has more than ``count_threshold`` events.

    Also keeps ``neighbours`` adjacent windows on each side. The busy windows are materialized first
    so that Spark uses their actual size to choose between a broadcast join and a shuffle join.
    """
    join_key = [*page_key, "slot"]
    bucketed = events.withColumn("slot", window_index("event_time", width))
    busy_windows = (
        bucketed.groupBy(*join_key)
        .count()
        .filter(col("count") > count_threshold)
        .select(*join_key)
    )
    if neighbours:
        slot_range = sequence(col("slot") - neighbours, col("slot") + neighbours)
        busy_windows = busy_windows.withColumn("slot", explode(slot_range)).distinct()
    return join_lookup(bucketed, materialize(busy_windows), join_key, "left_semi").drop(
        "slot"
    )
