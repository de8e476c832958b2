"""User editing behaviour: mean edit size, style features, sessions, streaks and retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    row_number,
    unix_date,
    unix_micros,
    when,
)

from pagepulse.functions.clock import to_micros, utc_week, window_index
from pagepulse.functions.frames import require_columns
from pagepulse.functions.sizes import edit_size, length_change
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.edits import oversized_edits
from pagepulse.operators.joins import join_lookup
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds


def mean_edit_sizes(edits: DataFrame) -> DataFrame:
    """Return each user's mean edit size as ``avg_diff``, or 0 if all sizes are null.

    Edits with a null user form a single group.
    """
    return require_columns(edits, "user").groupBy("user").agg(_mean_size())


def editing_styles(edits: DataFrame) -> DataFrame:
    """Compute edit count, mean size, distinct titles and removal share per non-null user."""
    return (
        _filter_named_users(edits)
        .groupBy("user")
        .agg(
            count("*").alias("edits"),
            _mean_size(),
            count_distinct("title").alias("titles"),
            (count_if(length_change() < 0) / count("*")).alias("removal_share"),
        )
    )


def edit_sessions(
    edits: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each non-null user's edits, splitting on inactivity of at least ``gap``.

    A bot may have too many edits to sort in one task. A session break cannot occur within a time
    bucket of width ``gap``, so only one aggregated row per bucket needs to be sorted.
    """
    bucketed = _filter_named_users(edits).withColumn(
        "slot", window_index("event_time", gap)
    )
    user_window = Window.partitionBy("user").orderBy("slot")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(user_window))
    session_starts = (
        bucketed.groupBy("user", "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn(
            "opening",
            when(idle_micros.isNull() | (idle_micros >= to_micros(gap)), col("first")),
        )
        .withColumn("session_start", F.max("opening").over(user_window))
    )
    sessionized = join_lookup(bucketed, session_starts, ["user", "slot"], "left")
    return sessionized.groupBy("user", "session_start").agg(
        F.max("event_time").alias("session_end"),
        count("*").alias("edits"),
        count_distinct("title").alias("titles"),
        sum_or_zero(edit_size()).alias("bytes_changed"),
    )


def large_edit_streaks(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, min_weeks: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks with an oversized edit.

    Streaks are computed per user, excluding null users.
    """
    weekly = (
        oversized_edits(_filter_named_users(edits), thresholds)
        .groupBy("user", utc_week("event_time").alias("week"))
        .agg(count("*").alias("large_edits"), F.sum("size_diff").alias("bytes_changed"))
    )
    week_rank = row_number().over(Window.partitionBy("user").orderBy("week"))
    streaks = (
        weekly.withColumn("streak", unix_date("week") - 7 * week_rank)
        .groupBy("user", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("weeks"),
            F.sum("large_edits").alias("large_edits"),
            F.sum("bytes_changed").alias("bytes_changed"),
        )
    )
    return streaks.filter(col("weeks") >= min_weeks).drop("streak")


def weekly_retention(edits: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping non-null users by the week of their first edit.

    Weeks in which a cohort has no edits are omitted. The window functions run on one row per week.
    """
    user_weeks = (
        _filter_named_users(edits)
        .select("user", utc_week("event_time").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "first_week") / 7).cast("int")
    cohorts = (
        user_weeks.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("user"))
        )
        .groupBy("first_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("users"))
    )
    cohort_size = F.max("users").over(Window.partitionBy("first_week"))
    return cohorts.withColumn("share", col("users") / cohort_size)


def _filter_named_users(edits: DataFrame) -> DataFrame:
    return require_columns(edits, "user").filter(col("user").isNotNull())


def _mean_size() -> Column:
    return coalesce(avg(edit_size()), lit(0.0)).alias("avg_diff")
