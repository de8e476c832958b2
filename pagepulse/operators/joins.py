"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from pagepulse.functions.clock import to_micros
from pagepulse.functions.frames import union_all
from pagepulse.operators.ordered import with_preceding_aggregates
from pagepulse.runtime import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution only splits a skewed key across tasks if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. That does not hold when
    ``lookup`` was aggregated by the same keys, so a hash of the keys is added as an extra join key.
    The hash also sorts much faster than string keys with common prefixes.
    """
    mismatched_keys = [
        key for key in keys if df.schema[key].dataType != lookup.schema[key].dataType
    ]
    if mismatched_keys:
        raise ValueError(
            f"the two sides of a lookup differ in the type of {', '.join(mismatched_keys)}"
        )
    rename_map = {name: f"_lookup_{name}" for name in ("_hash", *keys)}
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup))
    join_condition = expr(
        " AND ".join(
            f"`{left_col}` <=> `{right_col}`"
            for left_col, right_col in rename_map.items()
        )
    )
    return left.join(right.withColumnsRenamed(rename_map), join_condition, how).drop(
        "_hash", *rename_map.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame with about as many rows as an event table.

    Spark greatly underestimates the in-memory size of a few columns from a compressed table.
    """
    return df.hint("merge")


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Forward as-of join each row to its key's first event within ``tolerance`` of ``time_col``.

    Both bounds are inclusive, ties are broken by lowest id, and null keys never match. The added
    ``next`` column is a struct of the event's non-key columns, or null if there is no match. Both
    sides are unioned and scanned in reverse time order, so the work is linear regardless of skew.
    """
    value_cols = [name for name in events.columns if name not in keys]
    # The hash is an arbitrary tie-breaker that lets rows with equal timestamps be split into slices.
    left = df.withColumns(
        {"_at": unix_micros(time_col), "_asks": lit(1), "_id": xxhash64(*df.columns)}
    )
    right = events.dropna(subset=keys).select(
        *keys,
        unix_micros("event_time").alias("_at"),
        lit(0).alias("_asks"),
        col("id").alias("_id"),
        struct(*value_cols).alias("_event"),
    )
    reverse_time_order = [-col("_at"), col("_asks"), bitwise_not("_id")]
    timeline = materialize(union_all([left, right]))
    backfilled = with_preceding_aggregates(
        timeline, keys, reverse_time_order, lasts={"next": col("_event")}
    )
    is_within_tolerance = unix_micros("next.event_time") <= col("_at") + to_micros(
        tolerance
    )
    return backfilled.filter(col("_asks") == 1).select(
        *df.columns, when(is_within_tolerance, col("next")).alias("next")
    )
