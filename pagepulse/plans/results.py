"""Queries that run the batch jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pagepulse.functions.frames import union_all, union_with_label
from pagepulse.functions.stats import sum_or_zero
from pagepulse.jobs import analytics, dashboard, event_store, incremental
from pagepulse.jobs.end_to_end import run_end_to_end
from pagepulse.operators.edits import EDIT_LABELS
from pagepulse.operators.events import parse_distinct_messages
from pagepulse.plans import activity, edits, reports, users, wars
from pagepulse.plans.inputs import (
    create_stream_config,
    read,
    create_scratch_store,
    stream,
)
from pagepulse.plans.shared_sql import (
    DISTINCT_MESSAGES,
    FEED_PAYLOADS,
    SIZED_EDITS,
    UTC_DAY,
    parsed_events_sql,
)
from pagepulse.settings import EMPTY_PERIOD
from pagepulse.sources.locations import open_source
from pagepulse.sources.message_log import FileLog
from pagepulse.sources.store import Store
from pagepulse.streaming.capture import REJECTED_PAYLOADS
from pagepulse.tables import (
    EVENTS_BASE,
    EVENTS_EDIT,
    EVENTS_LOG,
    EVENTS_NEW,
    FEED_LINES,
    MESSAGES,
    Table,
)

_RESULT_ROWS = Table(
    "result_rows",
    "result string, wiki string, title string, user string, at_time timestamp, value double, "
    "extra bigint, cluster int",
)
# Maps result table columns to their names in the ``_RESULT_ROWS`` schema.
_SHOWN_AS = {
    "event_time": "at_time",
    "window_start": "at_time",
    "event_count": "value",
    "activity_count": "value",
    "size_diff": "value",
    "z_score": "value",
    "edit_count": "value",
    "total_edits": "value",
    "avg_diff": "value",
    "unique_users": "extra",
    "prev_diff": "extra",
}
_PANEL_ROWS = Table(
    "panel_rows",
    "panel string, rank int, label string, at_time timestamp, value double",
)


def _read_stored_results(store: Store) -> dict[str, DataFrame]:
    return {
        table.name.removeprefix("analytics_"): store.read(table).withColumnsRenamed(
            _SHOWN_AS
        )
        for table in analytics.RESULT_TABLES
    }


def analytics_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight analyses on the full history and return the stored results in a common schema.

    ``result`` names the analysis, and ``value`` holds its count, size or score.
    """
    store = create_scratch_store(spark)
    analytics.run_analytics(open_source(spark, data_dir), store)
    return _RESULT_ROWS.conform(union_with_label(_read_stored_results(store), "result"))


# Covers every column except ``cluster``, which depends on k-means initialization.
ANALYSIS_RESULTS_SQL = f"""
SELECT 'reverts' AS result, wiki, title, "user", event_time AS at_time,
    size_diff::DOUBLE AS value, prev_diff AS extra
FROM ({edits.REVERT_CANDIDATES_SQL})
UNION ALL SELECT 'suspicious_edits', wiki, title, "user", event_time, size_diff, NULL
FROM ({edits.SUSPICIOUS_EDITS_SQL})
UNION ALL SELECT 'anomalies', wiki, title, "user", event_time, z_score, NULL
FROM ({edits.EDIT_SIZE_ANOMALIES_SQL})
UNION ALL SELECT 'wiki_counts', wiki, NULL, NULL, NULL, event_count, NULL
FROM ({activity.WIKI_EVENT_COUNTS_SQL})
UNION ALL SELECT 'user_activity', NULL, NULL, "user", NULL, activity_count, NULL
FROM ({activity.USER_ACTIVITY_COUNTS_SQL})
UNION ALL SELECT 'trending', NULL, title, NULL, window_start, edit_count, NULL
FROM ({activity.TRENDING_PAGES_SQL})
UNION ALL SELECT 'edit_wars', NULL, title, NULL, window_start, total_edits, unique_users
FROM ({wars.EDIT_WARS_SQL})
UNION ALL SELECT 'user_clusters', NULL, NULL, "user", NULL, avg_diff, NULL
FROM ({users.USER_EDIT_FEATURES_SQL})
"""


def analytics_without_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight analyses on a store whose edits have no id and return the stored results.

    External systems write the edit table without log offsets and may have no archive to rebuild it.
    """
    store = create_scratch_store(spark)
    edit_table = analytics.EDITS_WITHOUT_IDS
    event_store.load_events(
        open_source(spark, data_dir), store, [EVENTS_BASE, edit_table]
    )
    analytics.run_analytics(store, store, edit_table=edit_table)
    return _RESULT_ROWS.conform(union_with_label(_read_stored_results(store), "result"))


ANALYSIS_RESULTS_WITHOUT_IDS_SQL = f"""
WITH renumbered AS (
    SELECT * REPLACE (row_number() OVER (
        ORDER BY revision_new, abs(new_length::BIGINT - old_length), wiki, "user") AS id)
    FROM events_edit
)
FROM (WITH events_edit AS (FROM renumbered) {ANALYSIS_RESULTS_SQL})
"""


def analytics_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyses on the last seven full days and return each result's row count and total.

    Processing a recent period is cheaper than the full history and avoids stale baseline statistics.
    """
    source = open_source(spark, data_dir)
    store = create_scratch_store(spark)
    period = analytics.last_full_days(source)
    analytics.run_analytics(source, store, period=period or EMPTY_PERIOD)
    agg_exprs = (
        lit(period and period.since).cast("timestamp").alias("since"),
        lit(period and period.until).cast("timestamp").alias("until"),
        count("*").alias("row_count"),
        sum_or_zero("value").cast("double").alias("total"),
    )
    totals = {
        name: df.agg(*agg_exprs) for name, df in _read_stored_results(store).items()
    }
    return union_with_label(totals, "result")


ANALYTICS_PERIOD_JOB_SQL = f"""
WITH period AS (
    SELECT max({UTC_DAY})::TIMESTAMP AT TIME ZONE 'UTC' AS until, until - INTERVAL 168 HOUR AS since
    FROM events_base
), period_events AS (
    SELECT * FROM events_base SEMI JOIN period ON event_time >= since AND event_time < until
), period_edits AS (
    SELECT * FROM events_edit SEMI JOIN period ON event_time >= since AND event_time < until
), results AS (
    WITH events_base AS (FROM period_events), events_edit AS (FROM period_edits)
    {ANALYSIS_RESULTS_SQL}
), expected AS (
    SELECT since, until, unnest(['wiki_counts', 'user_activity', 'suspicious_edits', 'anomalies',
        'trending', 'edit_wars', 'reverts', 'user_clusters']) AS result
    FROM period
)
SELECT result, since, until, count(value) AS row_count, coalesce(sum(value), 0) AS total
FROM expected LEFT JOIN results USING (result) GROUP BY ALL
"""


def dashboard_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytics results and derived dashboard tables; return one row per panel and rank.

    The front end then only needs to load a few small, pre-aggregated tables.
    """
    source = open_source(spark, data_dir)
    store = create_scratch_store(spark)
    analytics.run_analytics(source, store, results=dashboard.DASHBOARD_INPUTS)
    dashboard.run_dashboard(store)
    metrics = store.read(dashboard.OVERVIEW).withColumn("rank", lit(1))
    rankings = {
        table.name.removeprefix("dashboard_"): store.read(table).withColumnsRenamed(
            {**_SHOWN_AS, "title" if "title" in table.columns else "wiki": "label"}
        )
        for table in dashboard.RANKINGS
    }
    panels = [
        metrics.unpivot("rank", None, "panel", "value"),
        union_with_label(rankings, "panel"),
    ]
    return _PANEL_ROWS.conform(union_all(panels))


DASHBOARD_DATASETS_JOB_SQL = f"""
SELECT 'anomalies' AS panel, rank, title AS label, event_time AS at_time, z_score AS value
FROM ({reports.REPORT_ANOMALIES_SQL})
UNION ALL SELECT 'edit_wars', rank, title, window_start, total_edits
FROM ({reports.REPORT_EDIT_WARS_SQL})
UNION ALL SELECT 'trending_windows', rank, title, window_start, edit_count
FROM ({reports.REPORT_TRENDING_WINDOWS_SQL})
UNION ALL SELECT 'trending_titles', rank, title, NULL, edit_count
FROM ({reports.REPORT_TRENDING_TITLES_SQL})
UNION ALL SELECT 'events_per_wiki', rank, wiki, NULL, event_count
FROM ({reports.REPORT_EVENTS_PER_WIKI_SQL})
UNION ALL SELECT unnest(['total_events', 'active_users', 'wikis']), 1, NULL, NULL,
    unnest([total_events, active_users, wikis])
FROM ({reports.DASHBOARD_OVERVIEW_SQL})
"""


def feed_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from feed to dashboard, and return one row of counts.

    Each stage reads only the previous stage's stored output, as it does when run separately.
    """
    store = create_scratch_store(spark)
    lines = stream(spark, data_dir, FEED_LINES)
    run_end_to_end(lines, FileLog(store), store, create_stream_config(store).location)
    tables_to_count = {
        "rejected": REJECTED_PAYLOADS,
        "edits": EVENTS_EDIT,
        "logs": EVENTS_LOG,
        "new_pages": EVENTS_NEW,
        "suspicious_edits": analytics.SUSPICIOUS_EDITS,
        "anomalies": analytics.ANOMALIES,
        "trending": analytics.TRENDING,
        "edit_wars": analytics.EDIT_WARS,
        "reverts": analytics.REVERTS,
    }
    indicators = [
        store.read(table).select(lit(1).alias(name))
        for name, table in tables_to_count.items()
    ]
    columns = (
        "rejected total_events edits logs new_pages active_users wikis "
        "suspicious_edits anomalies trending edit_wars reverts"
    ).split()
    combined = union_all([store.read(dashboard.OVERVIEW), *indicators])
    return combined.agg(*(sum_or_zero(name).alias(name) for name in columns))


FEED_TO_DASHBOARD_JOB_SQL = f"""
WITH published AS (
    SELECT line_no AS id, received_at AS event_time, payload AS raw_json
    FROM {FEED_PAYLOADS} WHERE valid
), events_base AS {parsed_events_sql("published")}, events_edit AS (
    SELECT * FROM events_base WHERE type = 'edit'
)
SELECT (SELECT count(*) FROM {FEED_PAYLOADS} WHERE NOT valid) AS rejected, total_events,
    (SELECT count(*) FROM events_edit) AS edits,
    (SELECT count(*) FROM events_base WHERE type = 'log') AS logs,
    (SELECT count(*) FROM events_base WHERE type = 'new') AS new_pages, active_users, wikis,
    (SELECT count(*) FROM ({edits.SUSPICIOUS_EDITS_SQL})) AS suspicious_edits,
    (SELECT count(*) FROM ({edits.EDIT_SIZE_ANOMALIES_SQL})) AS anomalies,
    (SELECT count(*) FROM ({activity.TRENDING_PAGES_SQL})) AS trending,
    (SELECT count(*) FROM ({wars.EDIT_WARS_SQL})) AS edit_wars,
    (SELECT count(*) FROM ({edits.REVERT_CANDIDATES_SQL})) AS reverts
FROM ({reports.DASHBOARD_OVERVIEW_SQL})
"""


def user_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user counts from the base table, then upsert the counts from the message log.

    Counts are overwritten rather than incremented, and ``run`` identifies the run that wrote each.
    """
    store = create_scratch_store(spark)
    incoming_events = parse_distinct_messages(
        read(spark, data_dir, MESSAGES), ["user", "bot"]
    )
    incremental.upsert_user_activity(read(spark, data_dir, EVENTS_BASE), store, run=1)
    incremental.upsert_user_activity(incoming_events, store, run=2)
    return store.read(incremental.ACTIVITY_BY_RUN)


USER_ACTIVITY_UPSERT_SQL = f"""
SELECT * FROM (
    SELECT *, 1 AS run FROM ({activity.USER_ACTIVITY_COUNTS_SQL})
    UNION ALL
    SELECT "user", count(*), 2 FROM {DISTINCT_MESSAGES} WHERE NOT bot GROUP BY "user"
) QUALIFY run = max(run) OVER (PARTITION BY "user")
"""


def anomalies_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run anomaly detection week by week and return every edit flagged by any run.

    The threshold rises as edits get larger, so a full recomputation would drop earlier anomalies.
    """
    store = create_scratch_store(spark)
    incremental.record_weekly_anomalies(read(spark, data_dir, EVENTS_EDIT), store)
    history = store.read(incremental.ANOMALY_HISTORY)
    return history.select("id", *EDIT_LABELS, "z_score", "first_run", "last_run")


ANOMALIES_KEYED_APPEND_SQL = f"""
WITH runs AS (
    SELECT DISTINCT date_trunc('week', {UTC_DAY})::DATE + 7 AS run FROM events_edit
), scored AS (
    SELECT *, (size_diff - avg(size_diff) OVER seen) / nullif(stddev_samp(size_diff) OVER seen, 0)
        AS score
    FROM {SIZED_EDITS} JOIN runs ON {UTC_DAY} < run
    WINDOW seen AS (PARTITION BY run)
)
SELECT id, wiki, event_time, title, "user", arg_max(score, run) AS z_score,
    min(run) AS first_run, max(run) AS last_run
FROM scored WHERE score > 3 GROUP BY ALL
"""


def trending_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trending table, then refresh it incrementally from the message log.

    Matches a full recomputation while aggregating only the days that the messages span.
    """
    source = open_source(spark, data_dir)
    store = create_scratch_store(spark)
    analytics.run_analytics(source, store, results=[analytics.TRENDING])
    incremental.refresh_trending(source, source.read(MESSAGES), store)
    return incremental.read_refreshed_trending(store)


TRENDING_INCREMENTAL_REFRESH_SQL = f"""
SELECT title, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    count(*) AS edit_count, count(*) FILTER (added) AS added_count
FROM (
    SELECT title, event_time, false AS added FROM events_base
    UNION ALL
    SELECT title, event_time, true FROM {DISTINCT_MESSAGES}
    WHERE "partition" <> 0 OR id NOT IN (SELECT id FROM events_base)
)
GROUP BY ALL HAVING count(*) > 5
"""
