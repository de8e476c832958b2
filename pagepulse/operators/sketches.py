"""Bounded-size sketches that approximate metrics too expensive to compute exactly on every run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from pagepulse.functions.clock import utc_day
from pagepulse.functions.frames import require_columns
from pagepulse.operators.activity import human_events, rollup_level_label
from pagepulse.operators.edits import with_edit_size

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
_REGISTER_BITS = 14
# Number of salt buckets for pre-merging the scan's frequent-items sketches before the final merge.
_MERGE_SALT_BUCKETS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a mergeable HLL sketch of non-null human users per wiki and day."""
    user_events = human_events(require_columns(events, "user")).dropna(subset="user")
    return user_events.groupBy("wiki", utc_day("event_time").alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_agg(xxhash64("user"), _REGISTER_BITS).alias("sketch"),
    )


def distinct_user_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``users`` per wiki and day, per wiki, and overall."""
    rollup = sketches.rollup("wiki", "day").agg(
        rollup_level_label().alias("level"),
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )
    return rollup.select("level", "wiki", "day", "events", "users")


def size_percentiles(
    edits: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate edit size percentiles per wiki, with relative rank error up to 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_wiki = (
        with_edit_size(edits)
        .dropna(subset="size_diff")
        .groupBy("wiki")
        .agg(
            count("*").alias("sized_edits"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("size_diff", fractions, accuracy).alias("size_diff"),
        )
    )
    exploded = per_wiki.select(
        "wiki", "sized_edits", inline(arrays_zip("percentile", "size_diff"))
    )
    return exploded.select("wiki", "percentile", "sized_edits", "size_diff")


def heavy_hitter_titles(events: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Find titles that account for at least ``min_share`` of events with a non-null title.

    Uses a frequent-items sketch with no false negatives. Counts are never underestimated, and are
    overestimated by less than ``min_share / 2`` of the total, so no title with a true share below
    ``min_share / 2`` is reported.
    """
    # A sketch with m slots at a load factor of 0.75 has an error of at most 3.5 / m of the total.
    max_items_tracked = math.ceil(0.75 * 3.5 / (min_share / 2))
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        events.dropna(subset="title")
        .withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy("lane")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(title, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("events").alias("total_events"),
        expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    title_counts = merged.select(
        estimates.alias("title", "event_count"), "total_events"
    )
    return title_counts.filter(col("event_count") / col("total_events") >= min_share)
