"""End-to-end pipeline: capture, ingest, analytics and dashboard."""

from pyspark.sql import DataFrame

from pagepulse.jobs.analytics import RESULT_TABLES, run_analytics
from pagepulse.jobs.dashboard import OVERVIEW, RANKINGS, run_dashboard
from pagepulse.operators.reports import REPORT_ROWS
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.sources.feed import FEED_FILES
from pagepulse.sources.message_log import MessageLog
from pagepulse.sources.store import Store
from pagepulse.streaming.capture import REJECTED_PAYLOADS, start_capture
from pagepulse.streaming.ingest import start_ingest
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENT_TABLES

MAIN_TABLES = (
    FEED_FILES,
    REJECTED_PAYLOADS,
    *EVENT_TABLES,
    *RESULT_TABLES,
    OVERVIEW,
    *RANKINGS,
)


def run_end_to_end(
    feed_lines: DataFrame,
    log: MessageLog,
    store: Store,
    checkpoint_location: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = REPORT_ROWS,
) -> None:
    """Ingest feed lines added since the last run, then rebuild the results and dashboard.

    Each stage reads the previous stage's persisted output, so a failed run is safe to retry.
    """
    start_capture(
        feed_lines, log, store, StreamConfig(f"{checkpoint_location}/capture")
    ).awaitTermination()
    ingest_config = StreamConfig(f"{checkpoint_location}/ingest")
    start_ingest(
        log.stream(ingest_config.location), store, ingest_config
    ).awaitTermination()
    run_analytics(store, store, thresholds)
    run_dashboard(store, limit)
