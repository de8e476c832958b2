"""Jobs that update result tables incrementally by key instead of recomputing them."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    first,
    lit,
    sqrt,
    struct,
    try_divide,
)

from pagepulse.functions.clock import DAY, utc_week
from pagepulse.functions.frames import union_all
from pagepulse.functions.sizes import edit_size
from pagepulse.functions.stats import sum_or_zero
from pagepulse.jobs.analytics import TRENDING, USER_ACTIVITY
from pagepulse.operators.activity import (
    is_trending,
    user_activity,
    count_events_per_window,
)
from pagepulse.operators.edits import EDIT_LABELS, size_stats
from pagepulse.operators.events import parse_distinct_messages
from pagepulse.operators.wars import TITLE_WINDOW
from pagepulse.runtime import scratch_tables
from pagepulse.settings import DEFAULT_THRESHOLDS, Period, Thresholds, midnight
from pagepulse.sources.extent import compute_scan_bounds
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.store import Store, TableSource
from pagepulse.tables import EVENTS_BASE, POSITION, event_table


def _merge_detection_history(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    detections = rows.groupBy(*key).agg(
        F.max(struct("last_run", "z_score", *EDIT_LABELS)).alias("last"),
        F.min("first_run").alias("first_run"),
    )
    return detections.select(*key, "last.*", "first_run")


ACTIVITY_BY_RUN = USER_ACTIVITY.with_columns("run int")
ANOMALY_HISTORY = replace(
    event_table(
        "analytics_anomaly_history",
        "wiki string, title string, user string, z_score double, first_run date, last_run date",
    ),
    time_column=None,
    combine=_merge_detection_history,
)
REFRESHED_TRENDING = TRENDING.with_columns("added_count bigint")

_ADDED_EVENTS = event_table("analytics_trending_added", "title string")


def upsert_user_activity(events: DataFrame, store: Store, run: int) -> None:
    """Upsert a run's per-user counts. Users absent from the run are left unchanged."""
    store.upsert(ACTIVITY_BY_RUN, user_activity(events).withColumn("run", lit(run)))


class AnomalyRun(NamedTuple):
    """A run date and the baseline size statistics of all edits before that date."""

    day: date
    mean: float
    std: float


def weekly_anomaly_runs(edits: DataFrame) -> list[AnomalyRun]:
    """Return a run for the Monday after each week with edits, if cumulative variance is positive.

    A single scan serves all runs: edit sizes are aggregated per week, then pooled cumulatively.
    """
    weekly_stats = size_stats(edits, date_add(utc_week("event_time"), 7).alias("day"))
    cumulative = Window.orderBy("day")
    count = col("sized_edits")
    # Center the means on the first week's mean so that identical sizes give exactly 0 variance.
    weekly_stats = weekly_stats.withColumn(
        "origin", first("mean", ignorenulls=True).over(cumulative)
    )
    delta = col("mean") - col("origin")
    ss_within = coalesce(col("std") ** 2 * (count - 1), lit(0.0))
    total = F.sum(count).over(cumulative)
    delta_sum = F.sum(count * delta).over(cumulative)
    ss_total = F.sum(ss_within + count * delta**2).over(cumulative) - try_divide(
        delta_sum**2, total
    )
    runs = weekly_stats.select(
        "day",
        (col("origin") + try_divide(delta_sum, total)).alias("mean"),
        try_divide(ss_total, total - 1).alias("variance"),
    )
    rows = (
        runs.filter(col("variance") > 0)
        .select("day", "mean", sqrt("variance"))
        .collect()
    )
    return sorted(AnomalyRun(*row) for row in rows)


def record_anomalies(
    edits: DataFrame,
    store: FileStore,
    run: AnomalyRun,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert a run's anomalies into the history, keeping earlier ones even if the baseline moved."""
    prior_edits = edits.filter(Period(until=midnight(run.day)).contains("event_time"))
    scored = prior_edits.withColumns(
        {
            "z_score": (edit_size() - run.mean) / run.std,
            "first_run": lit(run.day),
            "last_run": lit(run.day),
        }
    )
    store.upsert(ANOMALY_HISTORY, scored.filter(col("z_score") > thresholds.anomaly_z))


def record_weekly_anomalies(
    edits: DataFrame,
    store: FileStore,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    since: date = date.min,
) -> None:
    """Execute every weekly run dated ``since`` or later, in chronological order.

    A single scan prefilters the few edits large enough for any run, and all runs reuse the result.
    """
    runs = [run for run in weekly_anomaly_runs(edits) if run.day >= since]
    if not runs:
        return
    min_threshold = min(run.mean + thresholds.anomaly_z * run.std for run in runs)
    with scratch_tables(store.spark) as materialize:
        candidates = materialize(edits.filter(edit_size() >= math.floor(min_threshold)))
        for run in runs:
            record_anomalies(candidates, store, run, thresholds)


def refresh_trending(
    source: TableSource,
    messages: DataFrame,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Update the trending table with messages missing from the base table.

    The result matches a full recomputation, but only the days the messages span are re-aggregated
    and only windows with an added event are written. Added events are persisted, so refreshes are
    cumulative and idempotent.
    """
    with scratch_tables(store.spark) as materialize:
        incoming = materialize(parse_distinct_messages(messages, ["title"]))
        days = compute_scan_bounds(incoming, _ADDED_EVENTS).days
        if not days:
            return
        store.insert_missing(_ADDED_EVENTS, incoming)

    window_size = thresholds.trending_window
    period = Period(midnight(days[0]), midnight(days[-1]) + DAY).widened_to(window_size)
    candidates = store.read(_ADDED_EVENTS, period)
    existing = source.read(EVENTS_BASE).filter(
        compute_scan_bounds(candidates, _ADDED_EVENTS).offsets
    )
    added_counts = count_events_per_window(
        candidates.join(existing, list(POSITION), "left_anti"), window_size
    )
    base_counts = count_events_per_window(source.read(EVENTS_BASE, period), window_size)
    totals = (
        union_all(
            [base_counts, added_counts.withColumn("added_count", col("edit_count"))]
        )
        .groupBy(*TITLE_WINDOW)
        .agg(*(sum_or_zero(name).alias(name) for name in ("edit_count", "added_count")))
    )
    updates = totals.filter(is_trending(thresholds) & (col("added_count") > 0))
    store.upsert(REFRESHED_TRENDING, updates)


def read_refreshed_trending(store: Store) -> DataFrame:
    """Read the trending table with ``added_count``, the events that refreshes added per window."""
    return store.read(REFRESHED_TRENDING).fillna({"added_count": 0})
