"""Subcommand handlers. Each passes its parsed options to a job."""

import inspect
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagepulse.cli.options import (
    BATCH_OPTIONS,
    FEED_OPTIONS,
    OUTPUT_OPTIONS,
    PERIOD_OPTIONS,
    SIZE_THRESHOLDS,
    STREAM_OPTIONS,
    THRESHOLDS,
    TRENDING_THRESHOLDS,
    WAR_THRESHOLDS,
    RunContext,
)
from pagepulse.cli.tables import STORED_TABLES, FULL_SCHEMA_TABLES
from pagepulse.jobs import (
    analytics,
    dashboard,
    edit_upgrade,
    end_to_end,
    event_store,
    incremental,
    retention,
    summaries,
    user_model,
    validation,
)
from pagepulse.plans.catalog import QUERIES
from pagepulse.settings import EMPTY_PERIOD
from pagepulse.sources.cassandra import CassandraStore
from pagepulse.sources.feed import stream_text_feed
from pagepulse.sources.locations import open_existing_log, open_log, open_source
from pagepulse.streaming import (
    alerts,
    capture,
    changes,
    counters,
    detectors,
    ingest,
    pages,
    reverts,
)
from pagepulse.tables import (
    EVENTS_BASE,
    EVENTS_EDIT,
    EVENTS_LOG,
    EVENTS_NEW,
    FEED_LINES,
    PARSED_TABLES,
    RAW_EVENTS,
)

Action = Callable[[RunContext], StreamingQuery | None]


class Command(NamedTuple):
    """A subcommand's handler and the options it accepts."""

    action: Action
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *options: str) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = Command(action, options)
        return action

    return register


def _read_feed_stream(run: RunContext) -> DataFrame:
    if run.options.text:
        return stream_text_feed(run.spark, run.options.feed, **run.read_options)
    feed = open_source(run.spark, run.options.feed)
    return feed.stream(FEED_LINES, run.options.progress, **run.read_options)


@_register_command("capture", *FEED_OPTIONS, "--log", "--store", *STREAM_OPTIONS)
def _capture(run: RunContext) -> StreamingQuery:
    """Publish payloads from a saved feed to the message log and quarantine invalid JSON."""
    return capture.start_capture(
        _read_feed_stream(run), run.log_to_write, run.store, run.progress
    )


@_register_command(
    "ingest",
    "--log",
    "--store",
    *STREAM_OPTIONS,
    "--from-latest",
    "--since",
    "--change-time",
)
def _ingest(run: RunContext) -> StreamingQuery:
    """Route the log's messages into the five event tables."""
    since = run.options.since
    offset_options = {"startingOffsets": "earliest"} if since else {}
    log = open_existing_log(
        run.spark, run.options.log, **offset_options | run.read_options
    )
    messages = log.stream(run.options.progress)
    if run.options.from_latest or since:
        messages = ingest.skip_backlog(messages, log.read(), run.progress, since)
    by_change_time = run.options.change_time
    return ingest.start_ingest(
        messages, run.store, run.progress, by_change_time=by_change_time
    )


@_register_command(
    "analyze",
    "--source",
    "--store",
    *PERIOD_OPTIONS,
    "--last-days",
    "--keep-earlier",
    "--without-ids",
    *THRESHOLDS,
)
def _analyze(run: RunContext) -> None:
    """Run the eight analyses and overwrite their result tables."""
    source = run.filled_source
    days = run.options.last_days
    period = (
        (analytics.last_full_days(source, days) or EMPTY_PERIOD) if days else run.period
    )
    keep_earlier = run.options.keep_earlier
    edit_table = analytics.EDITS_WITHOUT_IDS if run.options.without_ids else EVENTS_EDIT
    analytics.run_analytics(
        source,
        run.store,
        run.thresholds,
        period,
        keep_earlier=keep_earlier,
        edit_table=edit_table,
    )


@_register_command("dashboard", "--store", "--limit")
def _dashboard(run: RunContext) -> None:
    """Build the dashboard's datasets from the stored results."""
    dashboard.run_dashboard(run.store, run.options.limit)


@_register_command(
    "run-all",
    *FEED_OPTIONS,
    "--log",
    "--store",
    "--progress",
    *BATCH_OPTIONS,
    "--limit",
    *THRESHOLDS,
)
def _run_all(run: RunContext) -> None:
    """Run the capture, ingest, analyze and dashboard stages in sequence."""
    options = run.options
    log = open_log(
        run.spark, options.log, startingOffsets="earliest", **run.read_options
    )
    end_to_end.run_end_to_end(
        _read_feed_stream(run),
        log,
        run.store,
        options.progress,
        run.thresholds,
        options.limit,
    )


@_register_command("tap", "--log", *STREAM_OPTIONS, "--output", "--format")
def _inspect_messages(run: RunContext) -> StreamingQuery:
    """Print or write every parsed message without truncation."""
    messages, options = run.messages, run.options
    if options.output:
        return ingest.start_tap(
            messages, run.progress, options.format, path=options.output
        )
    return ingest.start_tap(messages, run.progress)


@_register_command("validate", "--log", "--store")
def _validate(run: RunContext) -> None:
    """Validate the log's messages and split them into accepted and quarantined tables."""
    validation.run_validation(run.log_to_read.read(), run.store)


@_register_command("load", "--source", "--store", "--day")
def _load(run: RunContext) -> None:
    """Load the base and typed event tables into a store, in full or for a single day."""
    if run.options.day is None:
        event_store.load_events(run.filled_source, run.store)
        return
    for table in PARSED_TABLES:
        event_store.reload_day(
            run.filled_source, run.file_store, table, run.options.day
        )


@_register_command("backfill", "--source", "--store", *PERIOD_OPTIONS)
def _backfill(run: RunContext) -> None:
    """Backfill missing rows in the event tables from the source's raw archive."""
    event_store.backfill(run.source.read(RAW_EVENTS, run.period), run.file_store)


@_register_command("republish", "--source", "--log", *PERIOD_OPTIONS)
def _republish(run: RunContext) -> None:
    """Republish stored edits to the message log."""
    event_store.republish_edits(run.source, run.log_to_write, run.period)


@_register_command("upsert-events", "--log", "--store")
def _upsert_events(run: RunContext) -> None:
    """Upsert the log's messages into the base table, keyed by log position."""
    event_store.upsert_base_events(run.log_to_read.read(), run.file_store)


@_register_command("widen-edits", "--source", "--log", "--store", *STREAM_OPTIONS)
def _widen_edits(run: RunContext) -> StreamingQuery:
    """Backfill four payload fields from the archive, then ingest edits with the wider schema."""
    edit_upgrade.widen_edits(run.source.read(RAW_EVENTS), run.file_store)
    return edit_upgrade.start_wide_ingest(run.messages, run.file_store, run.progress)


@_register_command("expire", "--store", "--keep-days")
def _expire(run: RunContext) -> None:
    """Replace events older than the retention period with summaries."""
    retention.expire_events(run.file_store, run.options.keep_days)


@_register_command("all-time", "--store", *OUTPUT_OPTIONS)
def _all_time(run: RunContext) -> None:
    """Show counts and mean edit sizes over both stored and expired events."""
    run.emit(retention.compute_all_time_metrics(run.file_store))


@_register_command("upsert-activity", "--source", "--store", "--run", *PERIOD_OPTIONS)
def _upsert_activity(run: RunContext) -> None:
    """Upsert per-user activity counts for a period."""
    events = run.source.read(EVENTS_BASE, run.period)
    incremental.upsert_user_activity(events, run.store, run.options.run)


@_register_command(
    "refresh-trending", "--source", "--log", "--store", *TRENDING_THRESHOLDS
)
def _refresh_trending(run: RunContext) -> None:
    """Refresh the trending table with messages that are not yet in the base table."""
    incremental.refresh_trending(
        run.source, run.log_to_read.read(), run.store, run.thresholds
    )


@_register_command("weekly-anomalies", "--source", "--store", "--since", "--anomaly-z")
def _weekly_anomalies(run: RunContext) -> None:
    """Record each week's anomalies in the anomaly history table."""
    edits = run.source.read(EVENTS_EDIT)
    since = run.options.since
    first_run_date = since.date() if since else date.min
    incremental.record_weekly_anomalies(
        edits, run.file_store, run.thresholds, first_run_date
    )


@_register_command("sketch-users", "--source", "--store", *PERIOD_OPTIONS)
def _sketch_users(run: RunContext) -> None:
    """Store a sketch of active users per wiki and day."""
    summaries.store_user_sketches(run.source, run.store, run.period)


@_register_command(
    "train-users", "--source", "--model", *PERIOD_OPTIONS, "--user-clusters"
)
def _train_users(run: RunContext) -> None:
    """Train and save a model that clusters users by edit size."""
    edits = run.source.read(EVENTS_EDIT, run.period)
    user_model.train_user_model(edits, run.options.model, run.thresholds.user_clusters)


@_register_command("score-users", "--log", "--model", *OUTPUT_OPTIONS)
def _score_users(run: RunContext) -> None:
    """Assign the users in the message log to clusters using a saved model."""
    run.emit(user_model.score_users(run.log_to_read.read(), run.options.model))


@_register_command("live-wiki-counts", "--log", "--store", *STREAM_OPTIONS)
def _live_wiki_counts(run: RunContext) -> StreamingQuery:
    """Update per-wiki event counts from the message stream."""
    return counters.start_wiki_counts(run.messages, run.file_store, run.progress)


@_register_command("live-minute-counts", "--log", "--store", *STREAM_OPTIONS)
def _live_minute_counts(run: RunContext) -> StreamingQuery:
    """Update per-minute event and edit counts from the message stream."""
    return counters.start_minute_counts(run.messages, run.file_store, run.progress)


@_register_command(
    "live-trending", "--log", "--store", *STREAM_OPTIONS, *TRENDING_THRESHOLDS
)
def _live_trending(run: RunContext) -> StreamingQuery:
    """Update trending titles from the message stream."""
    messages = run.messages
    return detectors.start_trending(
        messages, run.file_store, run.progress, run.thresholds
    )


@_register_command(
    "live-edit-wars", "--log", "--store", *STREAM_OPTIONS, *WAR_THRESHOLDS
)
def _live_edit_wars(run: RunContext) -> StreamingQuery:
    """Update detected edit wars from the message stream."""
    messages = run.messages
    return detectors.start_edit_wars(
        messages, run.file_store, run.progress, run.thresholds
    )


@_register_command(
    "live-alerts",
    "--log",
    "--store",
    *STREAM_OPTIONS,
    "--lateness",
    "--clock-skew",
    *TRENDING_THRESHOLDS,
    *WAR_THRESHOLDS,
)
def _live_alerts(run: RunContext) -> StreamingQuery:
    """Emit each trending or edit-war alert once, when its window closes."""
    lateness = run.options.lateness
    clock_skew = run.options.clock_skew
    return alerts.start_window_alerts(
        run.messages, run.file_store, run.progress, run.thresholds, lateness, clock_skew
    )


@_register_command(
    "live-edit-alerts",
    "--log",
    "--source",
    "--store",
    *STREAM_OPTIONS,
    *SIZE_THRESHOLDS,
)
def _live_edit_alerts(run: RunContext) -> StreamingQuery:
    """Alert on edits that are oversized, or anomalous relative to the source's edit history."""
    messages = run.messages
    history = run.source.read(EVENTS_EDIT)
    return detectors.start_edit_alerts(
        messages, history, run.store, run.progress, run.thresholds
    )


@_register_command("live-changes", "--log", "--store", *STREAM_OPTIONS)
def _live_changes(run: RunContext) -> StreamingQuery:
    """Maintain a deduplicated table of changes."""
    return changes.start_distinct_changes(run.messages, run.file_store, run.progress)


@_register_command(
    "live-reverts", "--source", "--store", *STREAM_OPTIONS, "--revert-tolerance"
)
def _live_reverts(run: RunContext) -> StreamingQuery:
    """Update revert candidates as edits are added to the source."""
    edits = run.source_stream(EVENTS_EDIT)
    return reverts.start_revert_candidates(
        edits, run.file_store, run.progress, run.thresholds
    )


@_register_command("live-page-state", "--source", "--store", *STREAM_OPTIONS)
def _live_page_state(run: RunContext) -> StreamingQuery:
    """Track the latest length and revision of each page."""
    edits = run.source_stream(EVENTS_EDIT)
    return pages.start_page_state(edits, run.file_store, run.progress)


@_register_command("live-quick-deletions", "--source", "--store", *STREAM_OPTIONS)
def _live_quick_deletions(run: RunContext) -> StreamingQuery:
    """Report pages that are deleted within an hour of their creation."""
    creations = run.source_stream(EVENTS_NEW)
    log_events = run.source_stream(EVENTS_LOG)
    return pages.start_quick_deletions(
        creations, log_events, run.file_store, run.progress
    )


@_register_command("queries")
def _list_queries(_run: RunContext) -> None:
    """List the predefined queries and their descriptions."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


@_register_command("query", "query", "--source", *OUTPUT_OPTIONS)
def _run_query(run: RunContext) -> None:
    """Run a predefined query."""
    run.emit(QUERIES[run.options.query](run.spark, run.options.source))


@_register_command("show", "table", "--source", *OUTPUT_OPTIONS)
def _show(run: RunContext) -> None:
    """Print a stored table, or export it as plain files."""
    run.emit(run.source.read(STORED_TABLES[run.options.table]))


@_register_command("cql", "--store")
def _print_cql(run: RunContext) -> None:
    """Print the CQL that creates the main pipeline's tables in a Cassandra keyspace."""
    store = run.store
    if not isinstance(store, CassandraStore):
        raise SystemExit("cql needs cassandra://host/keyspace as its --store")
    for table in end_to_end.MAIN_TABLES:
        print(store.definition(table))


@_register_command("compact", "tables", "--store")
def _compact(run: RunContext) -> None:
    """Compact daily partitions that repeated writes have fragmented."""
    store = run.file_store
    for name in run.options.tables or FULL_SCHEMA_TABLES:
        store.compact(FULL_SCHEMA_TABLES[name])


@_register_command("superseded", "--store")
def _list_superseded(run: RunContext) -> None:
    """List directories superseded by later writes, for cleanup by a retention policy."""
    for directory in run.file_store.superseded():
        print(directory)
