"""Page lifecycle analysis: post-creation activity, deletions, edit trends and revision chains.

A page is identified by wiki and title; rows missing either are not attributed to any page.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from pagepulse.functions.clock import DAY, HOUR, to_micros, utc_day, window_index
from pagepulse.functions.frames import require_columns, union_all
from pagepulse.operators.graph import find_roots
from pagepulse.operators.joins import join_lookup
from pagepulse.operators.moderation import filter_by_log_action
from pagepulse.operators.ordered import slice_hot_keys, with_preceding_aggregates
from pagepulse.runtime import materialize, scratch_tables
from pagepulse.tables import PAGE


def page_trends(edits: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the least-squares slope of daily edits for pages edited on ``min_days`` or more days.

    The fit spans every day from the first to the last edit across all pages. Days without edits
    contribute 0 to the sums, so no rows are generated for them. The sums are exact integers.
    """
    day_index = window_index("event_time", DAY)
    day_range = edits.agg(
        struct(F.min(day_index).alias("first"), F.max(day_index).alias("last"))
    )
    first_day = day_range.scalar()["first"]
    last_day = day_range.scalar()["last"]
    daily = (
        edits.dropna(subset=PAGE)
        .groupBy(*PAGE, utc_day("event_time").alias("day"))
        .count()
    )
    page_stats = daily.groupBy(*PAGE).agg(
        F.sum("count").alias("edits"),
        count("*").alias("active_days"),
        min_by("day", struct(-col("count"), "day")).alias("peak_day"),
        F.sum(unix_date("day") * col("count")).alias("moment"),
    )
    num_days = (last_day - first_day + 1).cast("double")
    scaled_covariance = 2 * col("moment") - (first_day + last_day) * col("edits")
    slope = try_divide(scaled_covariance * 6.0, num_days * (num_days * num_days - 1))
    return page_stats.filter(col("active_days") >= min_days).select(
        *PAGE, "edits", "active_days", "peak_day", slope.alias("slope")
    )


def creation_outcomes(
    creations: DataFrame, edits: DataFrame, logs: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Return edit count, distinct editors and first deletion up to ``within`` after each creation.

    Joining creations to edits would be quadratic for a page with many of both, so this uses a
    sweep line. Each edit and editor defines an interval of creation times it counts toward, and
    one reverse pass over the page's timeline computes the running totals at each creation.
    """
    require_columns(creations, "id", "user", *PAGE)
    require_columns(edits, "id", "user", *PAGE)
    event_us = unix_micros("event_time")
    within_us = to_micros(within)
    bucket = window_index("event_time", within)
    creation_buckets = (
        creations.dropna(subset=PAGE)
        .select(*PAGE, _explode_current_and_next_bucket(bucket))
        .distinct()
    )
    bucketed = edits.select(
        *PAGE, bucket.alias("slot"), "id", "user", event_us.alias("at")
    )
    candidate_edits = materialize(
        join_lookup(bucketed, creation_buckets, creation_buckets.columns, "left_semi")
    )

    deletions = filter_by_log_action(logs, "delete").dropna(subset=PAGE)
    timeline = union_all(
        [
            creations.select(
                *PAGE, "id", event_us.alias("at"), struct("user").alias("creation")
            ),
            deletions.select(
                *PAGE, "id", event_us.alias("at"), event_us.alias("deletion")
            ),
            candidate_edits.select(
                *PAGE,
                "id",
                _explode_interval_endpoints(
                    col("at") - within_us, col("at"), "edit_step"
                ),
            ),
            _editor_interval_endpoints(candidate_edits, within_us),
        ]
    )
    is_creation = col("creation").isNotNull()
    running_totals = with_preceding_aggregates(
        materialize(timeline),
        PAGE,
        [-col("at"), is_creation.cast("int"), col("id")],
        sums={"edits": col("edit_step"), "editors": col("editor_step")},
        lasts={"next_deletion": col("deletion")},
    )
    deletion_us = when(
        col("next_deletion") <= col("at") + within_us, col("next_deletion")
    )
    return running_totals.filter(is_creation).select(
        "id",
        *PAGE,
        "creation.user",
        timestamp_micros("at").alias("created_at"),
        "edits",
        "editors",
        timestamp_micros(deletion_us).alias("deleted_at"),
    )


def _editor_interval_endpoints(edits: DataFrame, within_us: int) -> DataFrame:
    """Return endpoints of the creation-time intervals where each non-null user counts as an editor.

    An editor's intervals are merged per time bucket and clipped against the previous bucket's
    interval, so they never overlap.
    """
    user_buckets = (
        edits.dropna(subset="user")
        .groupBy(*PAGE, "user", "slot")
        .agg(
            F.min("id").alias("id"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    previous_end = lag("last").over(Window.partitionBy(*PAGE, "user").orderBy("slot"))
    intervals = user_buckets.withColumn(
        "since", greatest(col("first") - within_us, previous_end + 1)
    )
    return intervals.select(
        *PAGE,
        "id",
        _explode_interval_endpoints(col("since"), col("last"), "editor_step"),
    )


def _explode_current_and_next_bucket(bucket: Column) -> Column:
    """Emit rows for this time bucket and the next, covering events up to one bucket width later."""
    return explode(array(bucket, bucket + 1)).alias("slot")


def _explode_interval_endpoints(start: Column, end: Column, delta_name: str) -> Column:
    """Emit +1 and -1 rows so a reverse running sum counts ``start`` through ``end``, inclusive."""
    increment = struct(end.alias("at"), lit(1).alias(delta_name))
    decrement = struct((start - 1).alias("at"), lit(-1).alias(delta_name))
    return inline(array(increment, decrement))


def quick_deletions(
    creations: DataFrame, deletions: DataFrame, within: timedelta = HOUR
) -> DataFrame:
    """Join each page creation to every deletion of that page at most ``within`` later.

    A matching deletion must fall in the creation's time bucket or the next, so adding the bucket
    to the join key avoids comparing events that are far apart in time.
    """
    bucket = window_index("event_time", within)
    created = require_columns(creations, "user").select(
        *PAGE,
        _explode_current_and_next_bucket(bucket),
        col("id").alias("creation_id"),
        col("user").alias("creator"),
        col("event_time").alias("created_at"),
    )
    deleted = require_columns(deletions, "user").select(
        *PAGE,
        bucket.alias("slot"),
        col("id").alias("deletion_id"),
        col("user").alias("deleted_by"),
        col("event_time").alias("deleted_at"),
    )
    lifetime_us = unix_micros("deleted_at") - unix_micros("created_at")
    pairs = created.join(deleted, [*PAGE, "slot"]).filter(
        lifetime_us.between(0, to_micros(within))
    )
    return pairs.select(
        "creation_id",
        "deletion_id",
        *PAGE,
        "creator",
        "created_at",
        "deleted_by",
        "deleted_at",
    )


def revision_chains(edits: DataFrame) -> DataFrame:
    """Resolve each revision's ``root_revision`` and ``depth`` by following parent revisions.

    A revision is a root if its parent was not captured or does not have a lower revision number.
    Most revisions directly follow their parent, so one ordered pass collapses them into runs, and
    only the few edges between runs need pointer jumping.
    """
    revisions = (
        edits.dropna(subset=[*PAGE, "revision_new"])
        .groupBy(*PAGE, col("revision_new").alias("revision"))
        .agg(min_by("revision_old", "id").alias("parent"))
    )
    with scratch_tables(edits.sparkSession) as write_scratch:
        runs = materialize(_collapse_runs(write_scratch(revisions)))
    parents = runs.select(*PAGE, col("revision").alias("parent"), "head", "place")
    heads = runs.filter((col("place") == 0) & (col("parent") < col("revision")))
    joined = join_lookup(
        heads.select(*PAGE, "revision", "parent"), parents, [*PAGE, "parent"]
    )
    edges = joined.select(
        *PAGE,
        col("revision").alias("node"),
        col("head").alias("parent"),
        (col("place") + 1).alias("steps"),
    )
    roots = find_roots(edges, scope=PAGE)
    resolved = join_lookup(
        runs, roots.withColumnRenamed("node", "head"), [*PAGE, "head"], "left"
    )
    return resolved.select(
        *PAGE,
        "revision",
        coalesce("root", "head").alias("root_revision"),
        (col("place") + coalesce("steps", lit(0))).alias("depth"),
    )


def _collapse_runs(revisions: DataFrame) -> DataFrame:
    """Group consecutive parent-child revisions into runs.

    Adds ``head``, the run's first revision, and ``place``, the zero-based index within the run.
    """
    slices = slice_hot_keys(revisions, PAGE, [col("revision")])
    window = slices.window
    continues_run = coalesce(col("parent") == lag("revision").over(window), lit(False))
    flagged = slices.rows.withColumns(
        {"row": row_number().over(window), "opens": ~continues_run}
    )

    def get_head_value(name: str) -> Column:
        return F.max(when(col("opens"), col(name))).over(window)

    return flagged.select(
        *revisions.columns,
        get_head_value("revision").alias("head"),
        (col("row") - get_head_value("row")).cast("bigint").alias("place"),
    )
