"""Streaming detection of trending titles, edit wars and unusual edits, matching batch results."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import window_index
from pagepulse.functions.stats import z_score
from pagepulse.operators.activity import is_trending, count_events_per_window
from pagepulse.operators.edits import size_stats, with_edit_size
from pagepulse.operators.events import parse_messages
from pagepulse.operators.wars import (
    TITLE_WINDOW,
    count_user_edits_per_window,
    detect_wars_from_counts,
)
from pagepulse.runtime import cached
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.store import Store
from pagepulse.streaming.ledger import ledger_table, start_stateful_message_stream
from pagepulse.streaming.runner import Batch, StreamConfig
from pagepulse.tables import Table, event_table, keep_last_write


def _merge_edit_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("edit_count").alias("edit_count"))


def _window_table(name: str, schema: str) -> Table:
    columns = f"title string, window_start timestamp, {schema}"
    return Table(
        name,
        columns,
        key=TITLE_WINDOW,
        time_column="window_start",
        combine=keep_last_write,
    )


def _count_table(name: str, *key: str) -> Table:
    schema = ", ".join(
        ["window_no bigint", *(f"{k} string" for k in key), "edit_count bigint"]
    )
    key = ("window_no", *TITLE_WINDOW, *key)
    return replace(
        _window_table(name, schema),
        key=key,
        combine=_merge_edit_counts,
        sort_column="window_no",
    )


LIVE_TRENDING = _window_table("live_trending", "edit_count bigint")
LIVE_EDIT_WARS = _window_table(
    "live_edit_wars", "unique_users bigint, total_edits bigint"
)
EDIT_ALERTS = event_table(
    "edit_alerts",
    "wiki string, title string, user string, size_diff bigint, z_score double, "
    "anomalous boolean, suspicious boolean",
)

_TITLE_COUNTS = _count_table("live_trending_counts")
_USER_COUNTS = _count_table("live_edit_wars_counts", "user")
_BASELINE = Table("size_baseline", "mean double, std double")

TABLES = (
    LIVE_TRENDING,
    _TITLE_COUNTS,
    ledger_table(LIVE_TRENDING),
    LIVE_EDIT_WARS,
    _USER_COUNTS,
    ledger_table(LIVE_EDIT_WARS),
    EDIT_ALERTS,
)


def start_trending(
    messages: DataFrame,
    store: FileStore,
    progress: StreamConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Write a title's window as soon as it is trending, then keep its count up to date."""
    width = thresholds.trending_window

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        counts = _with_window_number(count_events_per_window(batch.rows, width), width)
        totals = _updated_window_totals(batch, _TITLE_COUNTS, counts, width)
        return {
            _TITLE_COUNTS: counts,
            LIVE_TRENDING: totals.filter(is_trending(thresholds)),
        }

    tables = [LIVE_TRENDING, _TITLE_COUNTS]
    return start_stateful_message_stream(
        messages, ["title"], process_batch, tables, store, progress
    )


def start_edit_wars(
    messages: DataFrame,
    store: FileStore,
    progress: StreamConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Write a title's window as soon as an edit war is detected, then keep its counts up to date."""
    width = thresholds.war_window

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        counts = _with_window_number(
            count_user_edits_per_window(batch.rows, width), width
        )
        totals = _updated_window_totals(batch, _USER_COUNTS, counts, width)
        return {
            _USER_COUNTS: counts,
            LIVE_EDIT_WARS: detect_wars_from_counts(totals, thresholds),
        }

    tables = [LIVE_EDIT_WARS, _USER_COUNTS]
    return start_stateful_message_stream(
        messages, ["title", "user"], process_batch, tables, store, progress
    )


def start_edit_alerts(
    messages: DataFrame,
    history: DataFrame,
    store: Store,
    progress: StreamConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Write an alert for each incoming edit that is oversized, or anomalous against ``history``.

    Baseline statistics are computed from the edits in ``history`` on the first run and saved with
    the checkpoint, so all alerts in a stream are scored against the same baseline.
    """
    checkpoint_store = FileStore(store.spark, progress.location)
    if not checkpoint_store.exists(_BASELINE):
        checkpoint_store.replace(_BASELINE, size_stats(history))
    mean, std = (
        lit(value).cast("double") for value in checkpoint_store.read(_BASELINE).first()
    )

    fields = ["type", "wiki", "title", "user", "old_length", "new_length"]
    edits = with_edit_size(
        parse_messages(messages, fields).filter(col("type") == "edit")
    )
    score = z_score(col("size_diff"), mean, std)
    alerts = edits.withColumns(
        {
            "z_score": score,
            "anomalous": coalesce(score > thresholds.anomaly_z, lit(False)),
            "suspicious": col("size_diff") > thresholds.suspicious_bytes,
        }
    ).filter(col("anomalous") | col("suspicious"))

    def write_alerts(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch.distinct()) as rows:
            store.insert_missing(EDIT_ALERTS, rows)

    return progress.start(alerts.writeStream.foreachBatch(write_alerts))


def _with_window_number(counts: DataFrame, width: timedelta) -> DataFrame:
    return counts.withColumn("window_no", window_index("window_start", width))


def _updated_window_totals(
    batch: Batch, table: Table, counts: DataFrame, width: timedelta
) -> DataFrame:
    """Sum the batch's ``counts`` and the stored counts, for only the windows the batch affects."""
    affected_windows = counts.select("window_no", *TITLE_WINDOW)
    stored = batch.earlier_for(
        replace(table, combine=None), affected_windows, batch.days_near(table, width)
    )
    return _merge_edit_counts(counts.unionByName(stored), table.key)
