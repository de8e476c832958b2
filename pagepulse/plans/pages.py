"""Queries on the page lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import pages
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import UTC_DAY
from pagepulse.tables import EVENTS_EDIT, EVENTS_LOG, EVENTS_NEW


def page_activity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in daily edits for each page edited on at least three days.

    Detects gradual changes in interest that ten-minute windows miss.
    """
    return pages.page_trends(read(spark, data_dir, EVENTS_EDIT))


PAGE_ACTIVITY_TRENDS_SQL = f"""
WITH dated AS (
    SELECT wiki, title, {UTC_DAY} AS day, day - DATE '1970-01-01' AS x FROM events_edit
), daily AS (
    SELECT *, count(*) AS y FROM dated WHERE wiki IS NOT NULL AND title IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT wiki, title, unnest((SELECT range(min(x), max(x) + 1) FROM dated)) AS x
    FROM (SELECT wiki, title FROM daily GROUP BY ALL HAVING count(*) >= 3)
)
SELECT wiki, title, sum(y)::BIGINT AS edits, count(y) AS active_days,
    first(day ORDER BY y DESC NULLS LAST, day) AS peak_day,
    (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope
FROM calendar LEFT JOIN daily USING (wiki, title, x) GROUP BY wiki, title
"""


def new_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new page's edit count, editor count and deletion time in its first 24 hours.

    Distinguishes pages that attract other editors from those that are ignored or deleted.
    """
    tables = (EVENTS_NEW, EVENTS_EDIT, EVENTS_LOG)
    return pages.creation_outcomes(*(read(spark, data_dir, table) for table in tables))


_ON_FIRST_DAY = """x.wiki = n.wiki AND x.title = n.title
    AND x.event_time BETWEEN n.event_time AND n.event_time + INTERVAL 24 HOUR"""

NEW_PAGE_OUTCOMES_SQL = f"""
SELECT id, wiki, title, "user", event_time AS created_at,
    (SELECT count(*) FROM events_edit x WHERE {_ON_FIRST_DAY}) AS edits,
    (SELECT count(DISTINCT x."user") FROM events_edit x WHERE {_ON_FIRST_DAY}) AS editors,
    (
        SELECT min(x.event_time) FROM events_log x
        WHERE log_type = 'delete' AND log_action = 'delete' AND {_ON_FIRST_DAY}
    ) AS deleted_at
FROM events_new n
"""


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's root and depth in its contiguous chain of captured page revisions.

    Revisions give the true edit order, and each additional root of a page indicates a missed change.
    """
    return pages.revision_chains(read(spark, data_dir, EVENTS_EDIT))


REVISION_CHAINS_SQL = """
WITH RECURSIVE revisions AS (
    SELECT wiki, title, revision_new AS revision, first(revision_old ORDER BY id) AS revision_old
    FROM events_edit WHERE wiki IS NOT NULL AND title IS NOT NULL AND revision_new IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT c.wiki, c.title, c.revision, p.revision AS parent
    FROM revisions c LEFT JOIN revisions p ON p.wiki = c.wiki AND p.title = c.title
        AND p.revision = c.revision_old AND p.revision < c.revision
), chains AS (
    SELECT wiki, title, revision, revision AS root_revision, 0::BIGINT AS depth
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT c.wiki, c.title, c.revision, p.root_revision, p.depth + 1
    FROM chains p JOIN linked c ON c.wiki = p.wiki AND c.title = p.title AND c.parent = p.revision
)
SELECT * FROM chains
"""
