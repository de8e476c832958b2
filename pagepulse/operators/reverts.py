"""Revert detection: candidates based on edit size, and reverts confirmed by revision history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    unix_millis,
)

from pagepulse.functions.clock import DAY, to_micros
from pagepulse.functions.frames import require_columns
from pagepulse.functions.sizes import length_change
from pagepulse.operators.edits import with_edit_size
from pagepulse.operators.joins import join_lookup, disable_broadcast
from pagepulse.operators.ordered import with_preceding_aggregates, with_previous
from pagepulse.operators.percentiles import exact_percentiles
from pagepulse.runtime import materialize
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds
from pagepulse.tables import PAGE

# An edit reverts another if it replaces that edit's revision and restores the previous page length.
# The reverting edit's REVERTING_JOIN_KEY therefore equals the reverted edit's REVERTED_JOIN_KEY.
REVERTING_JOIN_KEY = ("revision_old", "new_length", *PAGE)
REVERTED_JOIN_KEY = ("revision_new", "old_length", *PAGE)


def edit_order(edits: DataFrame) -> list[Column]:
    """Return the sort columns for edits: event time, with ties broken by log position."""
    log_position = [col(name) for name in ("id", "partition") if name in edits.columns]
    return [unix_micros("event_time"), *log_position]


def with_previous_size(
    edits: DataFrame,
    page_key: Sequence[str] = ("title",),
    probes: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_diff``, the ``size_diff`` of the page's previous edit, even if it is null.

    Without an ``id`` column, timestamp ties are broken by revision, size, wiki and user, with
    nulls last.
    """
    order, tiebreakers = edit_order(edits), []
    if "id" not in edits.columns:
        revision = col("revision_new")
        order += [revision.isNull().cast("int"), coalesce(revision, lit(0))]
        tiebreakers = [asc_nulls_last(name) for name in ("size_diff", "wiki", "user")]
    return with_previous(
        edits, page_key, order, {"prev_diff": "size_diff"}, tiebreakers, probes
    )


def is_similar_to_previous_size(
    thresholds: Thresholds, previous_column: str = "prev_diff"
) -> Column:
    """Check if an edit's size is within tolerance of the previous one; false if either is null."""
    is_similar = (
        F.abs(col("size_diff") - col(previous_column)) < thresholds.revert_tolerance
    )
    return coalesce(is_similar, lit(False))


def revert_candidates(
    edits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    page_key: Sequence[str] = ("title",),
    probes: DataFrame | None = None,
) -> DataFrame:
    """Return edits that are similar in size to the previous edit of the same page.

    The sign of each change is ignored, so these are only candidates; see ``confirmed_reverts``
    for the strict check. ``probes`` is an optional sample; see ``ordered.slice_hot_keys``.
    """
    lagged = with_previous_size(with_edit_size(edits), page_key, probes)
    return lagged.filter(is_similar_to_previous_size(thresholds))


def with_reverted_edit(
    edits: DataFrame, history: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``undone``, a struct with the reverted edit's id, user, time and signed ``change``.

    Multiple ``history`` rows can match if a change was stored twice. They are deduplicated to the
    lowest id before the join to prevent fan-out.
    """
    require_columns(history, "id", "event_time", "user", *PAGE)
    revertible = (
        history.filter(length_change() != 0)
        .dropna(subset=REVERTED_JOIN_KEY)
        .groupBy(*REVERTED_JOIN_KEY)
        .agg(F.min(struct("id", "user", "event_time", length_change().alias("change"))))
        .toDF(*REVERTING_JOIN_KEY, "undone")
    )
    return join_lookup(edits, disable_broadcast(revertible), REVERTING_JOIN_KEY, how)


def confirmed_reverts(edits: DataFrame) -> DataFrame:
    """Return edits that revert their parent revision, with the reverted edit and its author."""
    return with_reverted_edit(
        edits.dropna(subset=REVERTING_JOIN_KEY), edits, "inner"
    ).select(
        "id",
        *PAGE,
        "event_time",
        "user",
        col("undone.id").alias("reverted_id"),
        col("undone.user").alias("reverted_user"),
        col("undone.change").alias("undone_change"),
    )


def mutual_revert_pairs(edits: DataFrame) -> DataFrame:
    """Return pairs of users who reverted each other, with revert counts in each direction."""
    reverts = confirmed_reverts(edits).filter(col("user") != col("reverted_user"))
    is_by_user_a = col("user") < col("reverted_user")
    pairs = reverts.groupBy(
        least("user", "reverted_user").alias("user_a"),
        greatest("user", "reverted_user").alias("user_b"),
    ).agg(
        count_if(is_by_user_a).alias("a_reverts_b"),
        count_if(~is_by_user_a).alias("b_reverts_a"),
        count_distinct(*PAGE).alias("pages"),
    )
    return pairs.filter((col("a_reverts_b") > 0) & (col("b_reverts_a") > 0))


def revert_delays(edits: DataFrame) -> DataFrame:
    """Compute exact per-wiki percentiles of the time to revert, in milliseconds.

    Delays use record timestamps, so they can be negative if the reverted edit was logged late.
    """
    reverts = with_reverted_edit(
        edits.dropna(subset=REVERTING_JOIN_KEY), edits, "inner"
    )
    delay_ms = unix_millis("event_time") - unix_millis("undone.event_time")
    return exact_percentiles(
        reverts.withColumn("delay", delay_ms),
        ["wiki"],
        "delay",
        percents={"median_ms": 50, "p95_ms": 95},
        counts={"reverts": lit(True)},
    )


def revert_limit_breaches(
    edits: DataFrame, limit: int = 3, within: timedelta = DAY
) -> DataFrame:
    """Return reverts exceeding ``limit`` per user and page in a rolling window of ``within``.

    Self-reverts and null users are excluded. ``recent_reverts`` includes the current revert. It is
    a running sum that each revert increments at its event time and decrements ``within`` later.
    """
    user = col("user")
    event_us = unix_micros("event_time")
    reverts = materialize(
        confirmed_reverts(edits)
        .filter(user.isNotNull() & ~user.eqNullSafe(col("reverted_user")))
        .select("id", *PAGE, "event_time", "user")
    )
    deltas = array(
        struct(event_us.alias("at"), lit(1).alias("step")),
        struct((event_us + to_micros(within)).alias("at"), lit(-1).alias("step")),
    )
    running_totals = with_preceding_aggregates(
        reverts.select("*", inline(deltas)),
        [*PAGE, "user"],
        [col("at"), col("step"), col("id")],
        sums={"earlier": col("step")},
    )
    breaches = running_totals.filter((col("step") == 1) & (col("earlier") >= limit))
    return breaches.select(
        *reverts.columns, (col("earlier") + 1).alias("recent_reverts")
    )
