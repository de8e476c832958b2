"""Activity metrics for wikis, users and titles. Null keys form their own group in every count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    lit,
    pmod,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from pagepulse.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    utc_day,
    window_index,
    window_start,
)
from pagepulse.functions.frames import require_columns, union_all
from pagepulse.functions.stats import sum_or_zero, z_score
from pagepulse.runtime import materialize
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds

# Round scores to this many decimals so floating-point error cannot push one over its threshold.
_SCORE_DIGITS = 12


def wiki_counts(events: DataFrame) -> DataFrame:
    """Count events of all types per wiki, including bot events."""
    return events.groupBy("wiki").agg(F.count("*").alias("event_count"))


def human_events(events: DataFrame) -> DataFrame:
    """Return non-bot events, excluding rows with a null ``bot`` flag."""
    return events.filter(~col("bot"))


def human_edits(events: DataFrame) -> DataFrame:
    """Filter base events to non-bot edits."""
    return human_events(events).filter(col("type") == "edit")


def user_activity(events: DataFrame) -> DataFrame:
    """Count non-bot events per user."""
    require_columns(events, "user", "bot")
    return (
        human_events(events).groupBy("user").agg(F.count("*").alias("activity_count"))
    )


def count_events_per_window(
    events: DataFrame, width: timedelta, page_key: Sequence[str] = ("title",)
) -> DataFrame:
    """Count events per page and tumbling window, returning ``window_start`` and ``edit_count``."""
    window = window_start("event_time", width).alias("window_start")
    return events.groupBy(*page_key, window).agg(F.count("*").alias("edit_count"))


def is_trending(thresholds: Thresholds) -> Column:
    """Check whether a ``count_events_per_window`` row exceeds the trending threshold."""
    return col("edit_count") > thresholds.trending_events


def trending_pages(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    page_key: Sequence[str] = ("title",),
) -> DataFrame:
    """Return the windows in which a page's event count exceeds the trending threshold.

    By default, identical titles on different wikis count as one page. Add ``wiki`` to ``page_key``
    to count them separately.
    """
    counts = count_events_per_window(events, thresholds.trending_window, page_key)
    return counts.filter(is_trending(thresholds))


def rollup_level_label() -> Column:
    """Return the aggregation level of a row in a rollup by ``wiki`` and ``day``."""
    return (
        when(grouping("wiki") == 1, "all")
        .when(grouping("day") == 1, "wiki")
        .otherwise("wiki_day")
    )


def activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up event type, bot and distinct human user counts per wiki and day, per wiki and overall.

    Events are pre-aggregated by wiki, day and user, so the rollup only expands the aggregated rows
    across its three levels.
    """
    require_columns(events, "event_time", "type", "user", "wiki", "bot")
    count_exprs = {
        "events": F.count("*"),
        "edits": count_if(col("type") == "edit"),
        "new_pages": count_if(col("type") == "new"),
        "logs": count_if(col("type") == "log"),
        "bot_events": count_if("bot"),
    }
    user_counts = events.groupBy(
        "wiki",
        utc_day("event_time").alias("day"),
        when(~col("bot"), col("user")).alias("person"),
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    rollup_df = user_counts.rollup("wiki", "day").agg(
        rollup_level_label().alias("level"),
        *(F.sum(name).alias(name) for name in count_exprs),
        count_distinct("person").alias("human_users"),
    )
    return rollup_df.select("level", "wiki", "day", *count_exprs, "human_users")


def detect_activity_spikes(
    events: DataFrame,
    baseline_hours: int = 24,
    count_threshold: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find hours in which a wiki's event count spikes above its trailing baseline.

    Hours with no events count as 0 in the baseline. Hours whose baseline would start before the
    earliest event across all wikis are excluded. The window runs over one row per wiki and hour.
    """
    hourly_counts = count_events_per_window(events, HOUR, ["wiki"]).toDF(
        "wiki", "hour_start", "event_count"
    )
    hour = window_index("hour_start", HOUR)
    count = col("event_count")
    first_hour = events.agg(window_index(F.min("event_time"), HOUR)).scalar()
    baseline_window = (
        Window.partitionBy("wiki").orderBy(hour).rangeBetween(-baseline_hours, -1)
    )
    decimal_count = count.cast("decimal(13, 0)")
    total = coalesce(F.sum(decimal_count).over(baseline_window), lit(0))
    sum_squares = coalesce(
        F.sum(decimal_count * decimal_count).over(baseline_window), lit(0)
    )
    mean, score = _baseline_mean_and_z_score(
        count, lit(baseline_hours), total, sum_squares
    )
    scored = hourly_counts.withColumns({"baseline_mean": mean, "z_score": score})
    return scored.filter(
        (count > count_threshold)
        & (F.round("z_score", _SCORE_DIGITS) > z_threshold)
        & (hour >= first_hour + baseline_hours)
    )


def detect_seasonal_anomalies(
    events: DataFrame, count_threshold: int = 5, z_threshold: float = 3.0
) -> DataFrame:
    """Find hours in which a wiki's event count deviates from the same hour on all other days.

    Comparing by hour of day removes daily seasonality, so outages and overnight spikes are also
    detected. An hour with no events for a wiki counts as 0, unless no wiki has data for it. An hour
    is only flagged if its event count or its ``usual_count`` exceeds ``count_threshold``.
    """
    hour = window_index("event_time", HOUR).alias("hour")
    count = col("event_count")
    hourly_counts = materialize(
        events.groupBy("wiki", hour).agg(F.count("*").alias("event_count"))
    )
    # The set holds one value per hour of history, regardless of event volume.
    all_hours = hourly_counts.agg(collect_set("hour")).scalar()
    active_wikis = (
        hourly_counts.filter(count > count_threshold).select("wiki").distinct()
    )
    hour_spine = active_wikis.withColumn("hour", all_hours).withColumn(
        "hour", explode("hour")
    )
    zero_filled = (
        union_all([hourly_counts, hour_spine])
        .groupBy("wiki", "hour")
        .agg(sum_or_zero(count).alias("event_count"))
    )

    # Each window partition has one row per day. Subtract the current row from its own baseline.
    seasonal_window = Window.partitionBy("wiki", pmod("hour", lit(DAY // HOUR)))
    decimal_count = count.cast("decimal(13, 0)")
    baseline_days = F.count("*").over(seasonal_window) - 1
    total = F.sum(decimal_count).over(seasonal_window) - decimal_count
    sum_squares = (
        F.sum(decimal_count * decimal_count).over(seasonal_window)
        - decimal_count * decimal_count
    )
    mean, score = _baseline_mean_and_z_score(count, baseline_days, total, sum_squares)
    scored = zero_filled.select(
        "wiki",
        timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
        "event_count",
        mean.alias("usual_count"),
        score.alias("z_score"),
    )
    is_anomaly = F.round(F.abs("z_score"), _SCORE_DIGITS) > z_threshold
    return scored.filter(
        (greatest(count, "usual_count") > count_threshold) & is_anomaly
    )


def _baseline_mean_and_z_score(
    count: Column, sample_size: Column, total: Column, sum_squares: Column
) -> tuple[Column, Column]:
    """Compute the baseline mean and the z-score of ``count`` from the sample size and exact sums."""
    mean = try_divide(total.cast("double"), sample_size)
    variance = try_divide(
        (sum_squares * sample_size - total * total).cast("double"),
        sample_size * (sample_size - 1),
    )
    return mean, z_score(count, mean, sqrt(variance))
