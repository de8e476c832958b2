"""Queries on user editing behavior."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import co_editing, users
from pagepulse.operators.activity import human_edits
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import SIZED_EDITS, UTC_DAY
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT


def user_edit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean edit size per user.

    This is the only feature that ``user_clusters`` uses to cluster editors.
    """
    return users.mean_edit_sizes(read(spark, data_dir, EVENTS_EDIT))


USER_EDIT_FEATURES_SQL = f"""
SELECT "user", coalesce(avg(size_diff), 0) AS avg_diff FROM {SIZED_EDITS} GROUP BY "user"
"""


def user_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's edits using a 30-minute inactivity gap.

    Session length and distinct title count describe editing behavior better than totals do.
    """
    return users.edit_sessions(read(spark, data_dir, EVENTS_EDIT))


USER_EDIT_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(event_time)
        - epoch_us(lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time, id)) AS pause
    FROM {SIZED_EDITS} WHERE "user" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000000)
        OVER (PARTITION BY "user" ORDER BY event_time, id) AS session
    FROM paused
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS edits,
    count(DISTINCT title) AS titles, coalesce(sum(size_diff), 0)::BIGINT AS bytes_changed
FROM numbered GROUP BY "user", session
"""


def consistent_large_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with oversized edits in at least three consecutive weeks.

    One large edit may be an accident; a streak suggests a prolific author or a persistent vandal.
    """
    return users.large_edit_streaks(read(spark, data_dir, EVENTS_EDIT))


CONSISTENT_LARGE_EDITORS_SQL = f"""
WITH large AS (
    SELECT "user", date_trunc('week', {UTC_DAY})::DATE AS week, size_diff
    FROM {SIZED_EDITS} WHERE size_diff > 5000 AND "user" IS NOT NULL
), streaks AS (
    SELECT *, week - (7 * dense_rank() OVER (PARTITION BY "user" ORDER BY week))::INT AS streak
    FROM large
)
SELECT "user", min(week) AS first_week, max(week) AS last_week, count(DISTINCT week) AS weeks,
    count(*) AS large_edits, sum(size_diff)::BIGINT AS bytes_changed
FROM streaks GROUP BY "user", streak HAVING weeks >= 3
"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of human editors, with cohorts defined by the week of first edit.

    Shows whether new editors stay active. The earliest cohort also includes pre-existing editors.
    """
    return users.weekly_retention(human_edits(read(spark, data_dir, EVENTS_BASE)))


EDITOR_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT "user", date_trunc('week', {UTC_DAY})::DATE AS week FROM events_base
    WHERE type = 'edit' AND NOT bot AND "user" IS NOT NULL
), joined AS (
    SELECT "user", min(week) AS first_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY "user"
)
SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(*) AS users,
    count(*) / any_value(cohort_size) AS share
FROM active JOIN joined USING ("user") GROUP BY ALL
"""


def co_editing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least three shared titles and a Jaccard similarity of at least 0.25.

    These pairs may indicate coordinated editing or one person using multiple accounts.
    """
    return co_editing.find_co_editors(read(spark, data_dir, EVENTS_EDIT))


CO_EDITING_ACCOUNTS_SQL = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY "user") AS titles
    FROM (SELECT DISTINCT "user", title FROM events_edit WHERE "user" NOT NULL AND title NOT NULL)
)
SELECT a."user" AS user_a, b."user" AS user_b, a.titles AS titles_a, b.titles AS titles_b,
    count(*) AS shared_titles, count(*) / (a.titles + b.titles - count(*)) AS similarity
FROM sets a JOIN sets b ON a.title = b.title AND a."user" < b."user"
GROUP BY 1, 2, 3, 4 HAVING shared_titles >= 3 AND similarity >= 0.25
"""
