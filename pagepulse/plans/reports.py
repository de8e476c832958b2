"""Queries for the dashboard's metrics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import reports
from pagepulse.plans import activity, edits, wars
from pagepulse.plans.inputs import read
from pagepulse.tables import EVENTS_EDIT


def _top_200_sql(query: str, order_by: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM ({query}) QUALIFY rank <= 200
    """


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, active users and wikis.

    These are the dashboard's summary metrics. Unlike its charts, they cover every row.
    """
    return reports.overview(
        activity.wiki_event_counts(spark, data_dir),
        activity.user_activity_counts(spark, data_dir),
    )


DASHBOARD_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM events_base) AS total_events,
    (SELECT count(*) FROM (SELECT DISTINCT "user" FROM events_base WHERE NOT bot)) AS active_users,
    (SELECT count(*) FROM (SELECT DISTINCT wiki FROM events_base)) AS wikis
"""


def report_events_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 wikis by event count.

    Feeds the dashboard's traffic bar chart.
    """
    return reports.busiest_wikis(activity.wiki_event_counts(spark, data_dir))


REPORT_EVENTS_PER_WIKI_SQL = _top_200_sql(
    activity.WIKI_EVENT_COUNTS_SQL, "event_count DESC, wiki"
)


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 users by non-bot event count.

    Identifies the most active human contributors.
    """
    return reports.most_active_users(activity.user_activity_counts(spark, data_dir))


TOP_ACTIVE_USERS_SQL = _top_200_sql(
    activity.USER_ACTIVITY_COUNTS_SQL, 'activity_count DESC, "user"'
)


def report_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 titles by total event count across their trending windows.

    Feeds the dashboard's trending chart, with one bar per title.
    """
    return reports.top_trending_titles(activity.trending_pages(spark, data_dir))


REPORT_TRENDING_TITLES_SQL = _top_200_sql(
    f"""
    SELECT title, sum(edit_count)::BIGINT AS edit_count, count(*) AS trending_windows
    FROM ({activity.TRENDING_PAGES_SQL}) GROUP BY title
    """,
    "edit_count DESC, title",
)


def report_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 trending windows by event count, for the trending chart's detail table."""
    return reports.top_trending_windows(activity.trending_pages(spark, data_dir))


REPORT_TRENDING_WINDOWS_SQL = _top_200_sql(
    activity.TRENDING_PAGES_SQL, "edit_count DESC, title, window_start"
)


def report_edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 edit wars by edit count.

    Feeds the dashboard's users vs. edits chart and its detail table.
    """
    return reports.top_edit_wars(wars.edit_wars(spark, data_dir))


REPORT_EDIT_WARS_SQL = _top_200_sql(
    wars.EDIT_WARS_SQL, "total_edits DESC, unique_users DESC, title, window_start"
)


def report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 anomalous edits by z-score.

    Feeds the dashboard's chart of z-scores by wiki and its detail table.
    """
    return reports.top_anomalies(edits.edit_size_anomalies(spark, data_dir))


REPORT_ANOMALIES_SQL = _top_200_sql(
    edits.EDIT_SIZE_ANOMALIES_SQL, 'z_score DESC, wiki, event_time, title, "user"'
)


def top_pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by edit count for each hour.

    The latest hour shows current activity; earlier hours provide historical context.
    """
    return reports.hourly_top_pages(read(spark, data_dir, EVENTS_EDIT))


TOP_PAGES_PER_HOUR_SQL = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, wiki, title,
        count(*) AS edit_count
    FROM events_edit WHERE wiki IS NOT NULL AND title IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY edit_count DESC, wiki, title))::INT
        AS rank,
    wiki, title, edit_count
FROM counts QUALIFY rank <= 10
"""
