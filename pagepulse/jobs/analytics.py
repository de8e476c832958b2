"""Batch analytics job that computes eight result tables from the event tables."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rand, sequence

from pagepulse.functions.clock import DAY, utc_day
from pagepulse.functions.frames import checksum, require_columns
from pagepulse.operators.activity import trending_pages, user_activity, wiki_counts
from pagepulse.operators.clustering import cluster_by_size
from pagepulse.operators.edits import (
    anomalous_edits,
    is_outlying,
    oversized_edits,
    collect_size_baseline,
    size_z_score,
)
from pagepulse.operators.ordered import get_sample_fraction
from pagepulse.operators.reverts import revert_candidates
from pagepulse.operators.users import mean_edit_sizes
from pagepulse.operators.wars import TITLE_WINDOW, edit_wars
from pagepulse.runtime import run_concurrently, scratch_tables
from pagepulse.settings import ALL_TIME, DEFAULT_THRESHOLDS, Period, Thresholds
from pagepulse.sources.store import Store, TableSource
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, POSITION, Table, keep_last_write

_EDIT_COLUMNS_DDL = "wiki string, event_time timestamp, title string, user string"
_POSITION_DDL = "partition int, id bigint"

# The edit table as written by systems that do not record log positions.
EDITS_WITHOUT_IDS = Table(
    EVENTS_EDIT.name,
    EVENTS_EDIT.schema.removeprefix(f"{_POSITION_DDL}, "),
    time_column="event_time",
)


def _define_result_table(name: str, schema: str, *key: str) -> Table:
    return Table(
        f"analytics_{name}", schema, key=key, combine=keep_last_write if key else None
    )


WIKI_COUNTS = _define_result_table(
    "wiki_counts", "wiki string, event_count bigint", "wiki"
)
USER_ACTIVITY = _define_result_table(
    "user_activity", "user string, activity_count bigint", "user"
)
SUSPICIOUS_EDITS = _define_result_table(
    "suspicious_edits",
    f"{_EDIT_COLUMNS_DDL}, size_diff bigint, {_POSITION_DDL}",
    *POSITION,
)
ANOMALIES = _define_result_table(
    "anomalies", f"{_EDIT_COLUMNS_DDL}, z_score double, {_POSITION_DDL}", *POSITION
)
TRENDING = _define_result_table(
    "trending", "title string, window_start timestamp, edit_count bigint", *TITLE_WINDOW
)
EDIT_WARS = _define_result_table(
    "edit_wars",
    "title string, window_start timestamp, unique_users bigint, total_edits bigint",
    *TITLE_WINDOW,
)
REVERTS = _define_result_table(
    "reverts", f"{EVENTS_EDIT.schema}, size_diff bigint, prev_diff bigint", *POSITION
)
USER_CLUSTERS = _define_result_table(
    "user_clusters", "user string, avg_diff double, cluster int, centre double", "user"
)

RESULT_TABLES = (
    WIKI_COUNTS,
    USER_ACTIVITY,
    SUSPICIOUS_EDITS,
    ANOMALIES,
    TRENDING,
    EDIT_WARS,
    REVERTS,
    USER_CLUSTERS,
)


def run_analytics(
    source: TableSource,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    period: Period = ALL_TIME,
    results: Collection[Table] = RESULT_TABLES,
    keep_earlier: bool = False,
    edit_table: Table = EVENTS_EDIT,
) -> None:
    """Analyse the events in ``period`` and overwrite the tables in ``results``.

    Only rows within the period are used, including for statistics and previous-edit lookups.
    Events are not cached: each scan reads only the columns it needs, and the three edit-level
    results share a scan where possible. With ``keep_earlier``, results are upserted by key,
    preserving other rows from earlier runs.

    If ``edit_table`` is ``EDITS_WITHOUT_IDS``, edit-level results get surrogate positions with a
    negative ``partition``, so that a keyed store does not deduplicate identical edits.
    """
    events = require_columns(source.read(EVENTS_BASE, period), *EVENTS_BASE.columns)
    edits = require_columns(source.read(edit_table, period), *edit_table.columns)
    write = store.upsert if keep_earlier else store.replace
    with scratch_tables(store.spark) as materialize:
        outliers, baseline, sample = edits, None, None
        if all(table in results for table in (SUSPICIOUS_EDITS, ANOMALIES, REVERTS)):
            baseline = collect_size_baseline(edits)
            selected_edits = materialize(
                _outliers_and_probes(edits, thresholds, baseline)
            )
            outliers, sample = selected_edits.drop("is_probe"), selected_edits.filter(
                "is_probe"
            )
        analyses: dict[Table, Callable[[], DataFrame]] = {
            WIKI_COUNTS: lambda: wiki_counts(events),
            USER_ACTIVITY: lambda: user_activity(events),
            SUSPICIOUS_EDITS: lambda: _ensure_position_columns(
                oversized_edits(outliers, thresholds)
            ),
            ANOMALIES: lambda: _ensure_position_columns(
                anomalous_edits(outliers, thresholds, baseline)
            ),
            TRENDING: lambda: trending_pages(events, thresholds),
            EDIT_WARS: lambda: edit_wars(events, thresholds),
            REVERTS: lambda: _ensure_position_columns(
                revert_candidates(edits, thresholds, probes=sample)
            ),
            USER_CLUSTERS: lambda: cluster_by_size(
                mean_edit_sizes(edits), thresholds.user_clusters
            ),
        }
        run_concurrently(
            store.spark, lambda table: write(table, analyses[table]()), results
        )


def last_full_days(source: TableSource, days: int = 7) -> Period | None:
    """Return the ``days`` UTC days before the latest event's date, or ``None`` without events."""
    latest_date = source.read(EVENTS_BASE).agg(utc_day(F.max("event_time"))).first()[0]
    return (
        None if latest_date is None else Period.of_days(latest_date - days * DAY, days)
    )


def _outliers_and_probes(
    edits: DataFrame, thresholds: Thresholds, baseline: Row
) -> DataFrame:
    """Return all oversized or anomalous edits, plus a random sample flagged as ``is_probe``.

    The sample is used to split skewed titles. It affects only how revert detection is
    partitioned, never its results.
    """
    is_sampled = rand(seed=0) < get_sample_fraction(
        edits.sparkSession, baseline.row_count
    )
    is_outlier = is_outlying(size_z_score(edits, baseline), thresholds)
    return edits.withColumn("is_probe", is_sampled).filter(is_outlier | col("is_probe"))


def _ensure_position_columns(edits: DataFrame) -> DataFrame:
    """If log positions are missing, derive surrogates from a content hash and duplicate index."""
    if "id" in edits.columns:
        return edits
    # Exclude z_score, which varies between runs, so that the key stays stable.
    content_hash = checksum(*edits.drop("z_score").columns)
    duplicate_index = explode(sequence(-col("count"), lit(-1)))
    row_counts = edits.groupBy(*edits.columns).count()
    return row_counts.select(
        "*", content_hash.alias("id"), duplicate_index.alias("partition")
    )
