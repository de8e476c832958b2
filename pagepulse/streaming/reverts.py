"""Streaming detection of revert candidates that handles out-of-order edits.

An in-order edit needs only its title's latest edit. For a late edit, the title's stored edits are
read for the same minute and for the nearest minute with edits on either side. Every stored edit
includes the size of its predecessor, so the lookup never has to scan further back than a title's
earliest new edit.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.clock import MINUTE, utc_day, window_index
from pagepulse.functions.frames import union_all, union_with_label
from pagepulse.operators.edits import with_edit_size
from pagepulse.operators.joins import join_lookup
from pagepulse.operators.ordered import with_previous
from pagepulse.operators.reverts import edit_order, is_similar_to_previous_size
from pagepulse.runtime import scratch_tables
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import (
    Batch,
    StreamConfig,
    hash_bucket,
    start_stateful_stream,
)
from pagepulse.tables import Table, event_table, keep_last_write

_ORDER = ("event_time", "id", "partition")
_TITLE = ("lot", "title")
_EDIT_SCHEMA = (
    "title string, user string, wiki string, size_diff bigint, prev_diff bigint"
)


def _latest_edits(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(*key).agg(F.max(struct(*_ORDER, "size_diff")).alias("latest"))
    return latest.select(*key, "latest.*")


# A candidate is retracted by writing a tombstone: the same row with a null ``prev_diff``.
LIVE_REVERTS = replace(
    event_table("live_reverts", _EDIT_SCHEMA),
    combine=keep_last_write,
    standing="prev_diff IS NOT NULL",
)

_EDITS = replace(
    event_table("live_reverts_edits", f"{_EDIT_SCHEMA}, lot int, minute bigint"),
    combine=keep_last_write,
    sort_column="lot",
)
_LATEST = Table(
    "live_reverts_latest",
    "lot int, title string, event_time timestamp, id bigint, partition int, size_diff bigint",
    key=_TITLE,
    combine=_latest_edits,
    sort_column="lot",
)

TABLES = (LIVE_REVERTS, _EDITS, _LATEST)


def start_revert_candidates(
    edits: DataFrame,
    store: FileStore,
    progress: StreamConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain revert candidates; a late edit may add or retract its successor as a candidate."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        changed = batch.keep(_recompute_previous_sizes(batch))
        is_candidate = is_similar_to_previous_size(thresholds)
        was_candidate = is_similar_to_previous_size(thresholds, "stored_prev_diff")
        candidates = changed.filter(is_candidate | was_candidate).withColumn(
            "prev_diff", when(is_candidate, col("prev_diff"))
        )
        return {
            LIVE_REVERTS: candidates,
            _EDITS: changed,
            _LATEST: _latest_edits(changed, _TITLE),
        }

    edits_with_size = with_edit_size(edits).select(
        *_ORDER,
        "title",
        "user",
        "wiki",
        "size_diff",
        hash_bucket("title").alias("lot"),
        window_index("event_time", MINUTE).alias("minute"),
    )
    return start_stateful_stream(
        edits_with_size, process_batch, TABLES, store, progress
    )


def _recompute_previous_sizes(batch: Batch) -> DataFrame:
    """Return the batch's edits and any stored edits whose ``prev_diff`` the batch changes."""
    timeline = batch.rows.withColumns(
        {"source": lit("batch"), "stored_prev_diff": lit(None).cast("long")}
    )
    if batch.number:
        # Use scratch tables: each lookup builds on the last, and nested caches are slow to plan.
        materialize = batch.caches.enter_context(scratch_tables(batch.store.spark))
        latest = materialize(batch.earlier_for(_LATEST, batch.rows.select(*_TITLE)))
        stored = _neighbours_of_late_edits(batch, latest, materialize)
        context = {
            "stored": stored.withColumnRenamed("prev_diff", "stored_prev_diff"),
            "lead-in": _placeholder_predecessors(batch, stored, latest),
        }
        timeline = union_all(
            [timeline, materialize(union_with_label(context, "source"))]
        )
    lag_columns = {"prev_diff": "size_diff", "prev_source": "source"}
    prev_diff_changed = (col("prev_source") == "batch") & ~expr(
        "prev_diff <=> stored_prev_diff"
    )
    lagged = with_previous(timeline, ["title"], edit_order(timeline), lag_columns)
    return lagged.filter((col("source") == "batch") | prev_diff_changed)


def _neighbours_of_late_edits(
    batch: Batch, latest: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the stored edits surrounding the new edits, for titles with out-of-order edits."""
    earliest_edits = batch.rows.groupBy(*_TITLE).agg(
        F.min(struct(*_ORDER)).alias("first")
    )
    late_titles = materialize(
        join_lookup(earliest_edits, latest, _TITLE)
        .filter(col("first") < struct(*_ORDER))
        .select(*_TITLE, col("first.event_time").alias("since"))
    )
    (first_day,) = late_titles.agg(utc_day(F.min("since"))).first()
    if first_day is None:
        return _EDITS.empty(latest.sparkSession)

    # Every version of an edit has the same minute, so the versions need not be merged.
    days = [day for day in batch.store.days(_EDITS) if day >= first_day]
    edit_versions = batch.earlier_for(
        replace(_EDITS, combine=None), late_titles.select(*_TITLE), days
    )
    minutes = (
        join_lookup(
            union_with_label({"stored": edit_versions, "batch": batch.rows}, "source"),
            late_titles,
            _TITLE,
        )
        .filter(col("minute") >= window_index("since", MINUTE))
        .groupBy(*_TITLE, "minute", utc_day("event_time").alias("day"))
        .agg(F.max(col("source") == "batch").alias("touched"))
    )
    adjacent_window = Window.partitionBy(*_TITLE).orderBy("minute").rowsBetween(-1, 1)
    lookup_minutes = materialize(
        minutes.withColumn("near", F.max("touched").over(adjacent_window)).filter(
            "near"
        )
    )
    lookup_days = [day for (day,) in lookup_minutes.select("day").distinct().collect()]
    return materialize(
        batch.earlier_for(_EDITS, lookup_minutes.select(*_TITLE, "minute"), lookup_days)
    )


def _placeholder_predecessors(
    batch: Batch, stored: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return a placeholder edit per title that sorts before all its other edits.

    Its size is that of the last edit preceding the new and fetched ones.
    """
    size_candidates = union_all(
        [
            stored.withColumns({"rank": lit(0), "size": col("prev_diff")}),
            latest.withColumns({"rank": lit(1), "size": col("size_diff")}),
        ]
    )
    return size_candidates.groupBy("title").agg(
        min_by("size", struct("rank", *_ORDER)).alias("size_diff"),
        lit(batch.spans[0].since - MINUTE).alias("event_time"),
        lit(0).alias("id"),
        lit(0).alias("partition"),
    )
