"""Edit war detection queries."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import wars
from pagepulse.plans.edits import CONFIRMED_REVERTS_SQL
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import WAR_EVENTS, WAR_WINDOW, edit_wars_sql
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows where a title has over eight events from over three distinct users.

    Many users editing a page at once is an early sign of a dispute that needs moderation.
    """
    return wars.edit_wars(read(spark, data_dir, EVENTS_BASE))


EDIT_WARS_SQL = f"SELECT * FROM {edit_wars_sql('events_base')}"


def edit_wars_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edit wars using five-minute sliding windows with a one-minute slide.

    Tumbling windows split an edit war that spans a boundary, so both halves may go undetected.
    """
    return wars.sliding_edit_wars(read(spark, data_dir, EVENTS_BASE))


EDIT_WARS_SLIDING_SQL = """
SELECT title, window_start, count(DISTINCT "user") AS unique_users, count(*) AS total_edits
FROM (
    SELECT title, "user",
        time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM events_base
)
GROUP BY ALL HAVING unique_users > 3 AND total_edits > 8
"""


def edit_war_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a title's consecutive edit war windows into episodes, each with its most active user.

    A long edit war produces one episode to review instead of an alert every five minutes.
    """
    return wars.war_episodes(read(spark, data_dir, EVENTS_BASE))


EDIT_WAR_EPISODES_SQL = f"""
WITH openings AS (
    SELECT title, window_start, window_start - INTERVAL 5 MINUTE IS DISTINCT FROM
        lag(window_start) OVER (PARTITION BY title ORDER BY window_start) AS opens
    FROM ({EDIT_WARS_SQL})
), episodes AS (
    SELECT title, window_start,
        max(window_start) FILTER (opens) OVER (PARTITION BY title ORDER BY window_start)
            AS episode_start
    FROM openings
), members AS (
    SELECT p.*, e."user",
        count(e."user") OVER (PARTITION BY p.title, p.episode_start, e."user") AS user_edits
    FROM {WAR_EVENTS} e JOIN episodes p
        ON e.title IS NOT DISTINCT FROM p.title AND e.window_start = p.window_start
)
SELECT title, episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end,
    count(DISTINCT window_start) AS war_windows, count(*) AS total_edits,
    count(DISTINCT "user") AS unique_users,
    first("user" ORDER BY user_edits DESC, "user") AS top_user
FROM members GROUP BY title, episode_start
"""


def edit_wars_with_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edit wars in edit events, with revert counts to distinguish disputes from busy pages.

    Breaking news also attracts many editors, but they extend rather than revert each other's edits.
    """
    return wars.wars_with_reverts(read(spark, data_dir, EVENTS_EDIT))


EDIT_WARS_WITH_REVERTS_SQL = f"""
SELECT wiki, title, {WAR_WINDOW} AS window_start,
    count(DISTINCT "user") AS unique_users, count(*) AS total_edits,
    count(*) FILTER (reverting) AS reverts,
    count(DISTINCT "user") FILTER (reverting) AS reverting_users
FROM (SELECT *, id IN (SELECT id FROM ({CONFIRMED_REVERTS_SQL})) AS reverting FROM events_edit)
WHERE wiki IS NOT NULL AND title IS NOT NULL
GROUP BY ALL HAVING unique_users > 3 AND total_edits > 8
"""


def edit_war_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by participation in the same edit war.

    Identifies groups of accounts that repeatedly appear in disputes together, even across pages.
    """
    return wars.war_groups(read(spark, data_dir, EVENTS_BASE))


EDIT_WAR_GROUPS_SQL = f"""
WITH RECURSIVE fighters AS (
    SELECT DISTINCT * FROM {WAR_EVENTS} WHERE "user" IS NOT NULL
), links AS (
    SELECT DISTINCT a."user", b."user" AS other FROM fighters a JOIN fighters b
        ON a.title IS NOT DISTINCT FROM b.title AND a.window_start = b.window_start
), reach AS (
    SELECT "user", "user" AS origin FROM links GROUP BY "user" HAVING min(other) = "user"
    UNION
    SELECT links.other, reach.origin FROM reach JOIN links USING ("user")
), labels AS (
    SELECT "user", min(origin) AS group_id FROM reach GROUP BY "user"
)
SELECT "user", group_id, count(*) OVER (PARTITION BY group_id) AS group_size, wars
FROM labels JOIN (SELECT "user", count(*) AS wars FROM fighters GROUP BY "user") USING ("user")
"""
