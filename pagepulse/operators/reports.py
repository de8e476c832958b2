"""Summary metrics and rankings for the dashboard.

Metrics are computed over full result tables. Row limits are applied last, using a total ordering,
so reports are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from pagepulse.functions.clock import HOUR
from pagepulse.functions.frames import union_all
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.activity import count_events_per_window
from pagepulse.operators.edits import EDIT_LABELS
from pagepulse.tables import PAGE

REPORT_ROWS = 200


def top_rows(
    df: DataFrame,
    rank_by: Sequence[str],
    tiebreakers: Sequence[str],
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Return the top ``limit`` rows by descending ``rank_by``, with a ``rank`` column.

    Ties are resolved by ascending ``tiebreakers``. Each task keeps only its local top rows, and
    only the final ``limit`` rows are ranked in a single partition.
    """
    order = _ranking_order(rank_by, tiebreakers)
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("rank"), "*")


def overview(wiki_counts: DataFrame, user_activity: DataFrame) -> DataFrame:
    """Return a single row with the total number of events, active users and wikis."""
    unioned = union_all(
        [wiki_counts.select("event_count"), user_activity.select("activity_count")]
    )
    return unioned.agg(
        sum_or_zero("event_count").alias("total_events"),
        count("activity_count").alias("active_users"),
        count("event_count").alias("wikis"),
    )


def busiest_wikis(wiki_counts: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the wikis with the most events."""
    return top_rows(wiki_counts, ["event_count"], ["wiki"], limit)


def most_active_users(user_activity: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the users with the most non-automated events."""
    return top_rows(user_activity, ["activity_count"], ["user"], limit)


def top_trending_titles(trending: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the titles with the most events across their trending windows."""
    title_counts = trending.groupBy("title").agg(
        F.sum("edit_count").alias("edit_count"), count("*").alias("trending_windows")
    )
    return top_rows(title_counts, ["edit_count"], ["title"], limit)


def top_trending_windows(trending: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the individual trending windows with the most events."""
    return top_rows(trending, ["edit_count"], ["title", "window_start"], limit)


def top_edit_wars(wars: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the top edit wars by edit count, then by distinct users."""
    return top_rows(
        wars, ["total_edits", "unique_users"], ["title", "window_start"], limit
    )


def top_anomalies(anomalies: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the anomalous edits with the highest z-scores."""
    return top_rows(anomalies, ["z_score"], EDIT_LABELS, limit)


def hourly_top_pages(edits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most edited pages for each hour.

    Spark applies the rank filter within each task before shuffling by hour, so even a busy hour
    shuffles at most ``limit`` rows per task.
    """
    counts = count_events_per_window(edits.dropna(subset=PAGE), HOUR, PAGE)
    hour_window = Window.partitionBy("window_start").orderBy(
        *_ranking_order(["edit_count"], PAGE)
    )
    ranked = counts.select(
        col("window_start").alias("hour_start"),
        row_number().over(hour_window).alias("rank"),
        *PAGE,
        "edit_count",
    )
    return ranked.filter(col("rank") <= limit)


def _ranking_order(rank_by: Sequence[str], tiebreakers: Sequence[str]) -> list[Column]:
    return [*map(desc, rank_by), *map(asc_nulls_last, tiebreakers)]
