"""Queries on activity per wiki, user and title."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import activity
from pagepulse.operators.events import (
    with_change_time_as_event_time,
    parse_distinct_messages,
)
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import (
    CHANGED_AT,
    DISTINCT_MESSAGES,
    UTC_DAY,
    trending_windows_sql,
)
from pagepulse.tables import EVENTS_BASE, MESSAGES, PAGE


def wiki_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per wiki.

    Shows how traffic is distributed. Includes all event types and bot events; unparseable events
    are grouped under a null wiki.
    """
    return activity.wiki_counts(read(spark, data_dir, EVENTS_BASE))


WIKI_EVENT_COUNTS_SQL = (
    "SELECT wiki, count(*) AS event_count FROM events_base GROUP BY wiki"
)


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-bot events per user.

    Bots would dominate the counts, so events whose bot flag is true or null are excluded.
    """
    return activity.user_activity(read(spark, data_dir, EVENTS_BASE))


USER_ACTIVITY_COUNTS_SQL = """
SELECT "user", count(*) AS activity_count FROM events_base WHERE NOT bot GROUP BY "user"
"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten-minute windows in which a title has more than five events.

    A burst on one title usually signals news or disruption. Counts span all event types and wikis.
    """
    return activity.trending_pages(read(spark, data_dir, EVENTS_BASE))


TRENDING_PAGES_SQL = f"SELECT * FROM {trending_windows_sql('events_base')}"


def trending_human_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trending pages per wiki, counting only human edits.

    Stricter than ``trending_pages``, which can be triggered by bot runs and log entries.
    """
    edits = activity.human_edits(read(spark, data_dir, EVENTS_BASE))
    return activity.trending_pages(edits, page_key=PAGE)


TRENDING_HUMAN_EDITS_SQL = f"""
WITH human_edits AS (SELECT * FROM events_base WHERE type = 'edit' AND NOT bot)
SELECT * FROM {trending_windows_sql("human_edits", "wiki, title")}
"""


def trending_by_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trending titles in raw messages, using the change time as the event time.

    A capture that catches up after a stall records many changes at once, causing a false spike.
    """
    events = parse_distinct_messages(
        read(spark, data_dir, MESSAGES), ["title", "change_time"]
    )
    return activity.trending_pages(with_change_time_as_event_time(events))


TRENDING_BY_CHANGE_TIME_SQL = f"""
WITH changes AS (
    SELECT title, coalesce({CHANGED_AT}, event_time) AS event_time FROM {DISTINCT_MESSAGES}
)
SELECT * FROM {trending_windows_sql("changes")}
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by event type and bot flag per wiki and day, per wiki, and overall.

    One table backs a drill-down report; ``level`` distinguishes a total row from a null wiki.
    """
    return activity.activity_rollup(read(spark, data_dir, EVENTS_BASE))


ACTIVITY_ROLLUP_SQL = f"""
SELECT CASE grouping(wiki, day) WHEN 0 THEN 'wiki_day' WHEN 1 THEN 'wiki' ELSE 'all' END AS level,
    wiki, day, count(*) AS events,
    count(*) FILTER (type = 'edit') AS edits,
    count(*) FILTER (type = 'new') AS new_pages,
    count(*) FILTER (type = 'log') AS logs,
    count(*) FILTER (bot) AS bot_events,
    count(DISTINCT "user") FILTER (NOT bot) AS human_users
FROM (SELECT *, {UTC_DAY} AS day FROM events_base)
GROUP BY ROLLUP (wiki, day) HAVING count(*) > 0
"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a wiki's activity is far above its trailing 24-hour baseline.

    Each wiki has its own baseline, so spikes are detected on both small and large wikis.
    """
    return activity.detect_activity_spikes(read(spark, data_dir, EVENTS_BASE))


ACTIVITY_SPIKES_SQL = """
WITH hourly AS (
    SELECT wiki, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS event_count
    FROM events_base GROUP BY ALL
), looked_back AS (
    SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS earlier_hour FROM hourly
    WHERE event_count > 5 AND hour_start >= (SELECT min(hour_start) + INTERVAL 24 HOUR FROM hourly)
), baselines AS (
    SELECT h.wiki, h.hour_start, h.event_count, avg(coalesce(b.event_count, 0)) AS baseline_mean,
        stddev_samp(coalesce(b.event_count, 0)) AS std
    FROM looked_back h LEFT JOIN hourly b
        ON b.wiki IS NOT DISTINCT FROM h.wiki AND b.hour_start = h.earlier_hour
    GROUP BY ALL
)
SELECT * EXCLUDE (std), (event_count - baseline_mean) / coalesce(nullif(std, 0), 1) AS z_score
FROM baselines WHERE round(z_score, 12) > 3
"""


def daily_rhythm_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a wiki's activity is unusually high or low for the time of day.

    Catches seasonal anomalies that ``activity_spikes`` misses: outages, and daytime levels of
    traffic at night.
    """
    return activity.detect_seasonal_anomalies(read(spark, data_dir, EVENTS_BASE))


DAILY_RHYTHM_BREAKS_SQL = """
WITH hourly AS (
    SELECT wiki, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS event_count
    FROM events_base GROUP BY ALL
), calendar AS (
    SELECT wiki, unnest((SELECT list(DISTINCT hour_start) FROM hourly)), 0
    FROM (SELECT DISTINCT wiki FROM hourly)
), filled AS (
    SELECT wiki, hour_start, max(event_count) AS event_count
    FROM (FROM hourly UNION ALL FROM calendar) GROUP BY ALL
)
SELECT *, avg(event_count) OVER other_days AS usual_count,
    (event_count - usual_count) / CASE WHEN stddev_samp(event_count) OVER other_days = 0 THEN 1
        ELSE stddev_samp(event_count) OVER other_days END AS z_score
FROM filled
WINDOW other_days AS (
    PARTITION BY wiki, hour(hour_start AT TIME ZONE 'UTC') ORDER BY hour_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY greatest(event_count, usual_count) > 5 AND round(abs(z_score), 12) > 3
"""
