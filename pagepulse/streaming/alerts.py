"""Trending and edit-war alerts, emitted once when their window closes.

Unlike the other streaming jobs, this one evicts old state. The watermark is the maximum event time
seen minus the allowed lateness. Spark's state store holds the positions of newer messages, for
deduplication, and one count per open window, title and user. A window closes when the watermark
passes its end.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    now,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import to_interval_string, to_micros, window_index
from pagepulse.functions.frames import union_all, union_with_label
from pagepulse.operators.activity import is_trending
from pagepulse.operators.events import decode_messages, parse_events
from pagepulse.operators.wars import TITLE_WINDOW, detect_wars_from_counts
from pagepulse.runtime import cached
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import Batch, StreamConfig, start_stateful_stream
from pagepulse.tables import POSITION, Table, event_table

TRENDING, EDIT_WAR = "trending", "edit_war"
LATE, FUTURE = "late", "future"

_AQE_SETTING = "spark.sql.adaptive.enabled"


def _deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.dropDuplicates(list(key))


WINDOW_ALERTS = Table(
    "window_alerts",
    "kind string, title string, window_start timestamp, events bigint, unique_users bigint",
    key=("kind", "title", "window_start"),
    time_column="window_start",
)
QUARANTINED_MESSAGES = replace(
    event_table("window_alerts_set_aside", "reason string, raw_json string"),
    key=("reason", *POSITION),
    combine=_deduplicate_by_key,
)

# The maximum event time of each batch, excluding future-dated messages.
_MAX_EVENT_TIMES = Table(
    "window_alerts_clock", "batch bigint, latest timestamp", time_column="latest"
)

TABLES = (WINDOW_ALERTS, QUARANTINED_MESSAGES, _MAX_EVENT_TIMES)


def start_window_alerts(
    messages: DataFrame,
    store: FileStore,
    progress: StreamConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    lateness: timedelta = timedelta(minutes=10),
    clock_skew: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Emit each alert once, ``lateness`` after its window ends. Alerts are never updated.

    Two kinds of message are excluded and written to ``QUARANTINED_MESSAGES`` with a ``reason``.
    A ``late`` message arrives after the watermark has reached its event time; this includes late
    duplicates of messages already counted. A ``future`` message is dated more than ``clock_skew``
    ahead of processing time, and would otherwise advance the watermark past all valid messages.
    """
    widths = {TRENDING: thresholds.trending_window, EDIT_WAR: thresholds.war_window}
    is_future = unix_micros("event_time") > unix_micros(now()) + to_micros(clock_skew)
    decoded = decode_messages(messages)
    closed_counts = _closed_window_counts(decoded.filter(~is_future), widths, lateness)
    stream = union_all([closed_counts, decoded.withColumn("is_future", is_future)])

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        counts = {kind: batch.rows.filter(col("kind") == kind) for kind in widths}
        total = F.sum("edit_count").alias("edit_count")
        trending = (
            counts[TRENDING]
            .groupBy(*TITLE_WINDOW)
            .agg(total)
            .filter(is_trending(thresholds))
        )
        wars = detect_wars_from_counts(counts[EDIT_WAR], thresholds)
        alerts = {
            TRENDING: trending.withColumnRenamed("edit_count", "events"),
            EDIT_WAR: wars.withColumnRenamed("total_edits", "events"),
        }
        incoming = batch.rows.filter(col("kind").isNull())
        is_late = unix_micros("event_time") <= _watermark(batch, lateness)
        reason = when(col("is_future"), FUTURE).when(is_late, LATE)
        max_event_time = incoming.filter(~col("is_future")).agg(
            F.max("event_time").alias("latest")
        )
        return {
            WINDOW_ALERTS: union_with_label(alerts, "kind"),
            QUARANTINED_MESSAGES: incoming.withColumn("reason", reason).dropna(
                subset="reason"
            ),
            _MAX_EVENT_TIMES: max_event_time.dropna().withColumn(
                "batch", lit(batch.number)
            ),
        }

    return start_stateful_stream(
        stream, process_batch, TABLES, store, progress, prepare=_cached_with_aqe
    )


def _closed_window_counts(
    messages: DataFrame, widths: Mapping[str, timedelta], lateness: timedelta
) -> DataFrame:
    """Count messages per kind, window, title and user, emitting counts as each window closes."""
    deduplicated = (
        parse_events(messages, ["title", "user"])
        .drop("raw_json")
        .withWatermark("event_time", to_interval_string(lateness))
        .dropDuplicates([*POSITION, "event_time"])
    )

    def build_window(kind: str) -> Column:
        index = window_index("event_time", widths[kind])
        width_micros = to_micros(widths[kind])
        start, end = (
            timestamp_micros((index + offset) * width_micros) for offset in (0, 1)
        )
        span = struct(start.alias("start"), end.alias("end"))
        return struct(lit(kind).alias("kind"), span.alias("span"))

    # F.window supports only one width. Copy the metadata to propagate the watermark as it does.
    window = col("span").alias(
        "window", metadata=deduplicated.schema["event_time"].metadata
    )
    counts = (
        deduplicated.select("title", "user", inline(array(*map(build_window, widths))))
        .select("kind", window, "title", "user")
        .groupBy("kind", "window", "title", "user")
        .agg(count("*").alias("edit_count"))
    )
    start = col("window.start")
    return counts.withColumns({"window_start": start, "event_time": start}).drop(
        "window"
    )


@contextmanager
def _cached_with_aqe(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` with AQE on. Spark disables it for stateful streams, but the writes need it."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_AQE_SETTING)
    conf.set(_AQE_SETTING, "true")
    try:
        with cached(rows):
            yield rows
    finally:
        conf.set(_AQE_SETTING, previous_value)


def _watermark(batch: Batch, lateness: timedelta) -> Column:
    """Return the cutoff, in epoch microseconds, up to which Spark drops this batch's messages.

    This is the previous batch's watermark, computed from the batches before it. Spark tracks it
    in whole milliseconds, starting at the epoch.
    """
    # Read three day partitions, as this batch and the previous one may each have added a later one.
    max_event_times = batch.earlier(
        _MAX_EVENT_TIMES, batch.store.days(_MAX_EVENT_TIMES)[-3:]
    )
    before_previous = max_event_times.filter(col("batch") < batch.number - 1)
    max_event_millis = before_previous.agg(unix_millis(F.max("latest"))).scalar()
    return greatest(max_event_millis - to_micros(lateness) // 1000, lit(0)) * 1000
