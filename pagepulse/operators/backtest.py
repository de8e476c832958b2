"""Backtest the two size-based detectors against confirmed reverts at every possible threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pagepulse.functions.frames import union_all
from pagepulse.functions.sizes import length_change
from pagepulse.operators.edits import with_edit_size
from pagepulse.operators.joins import join_lookup, disable_broadcast
from pagepulse.operators.ordered import with_preceding_aggregates
from pagepulse.operators.reverts import (
    REVERTING_JOIN_KEY,
    REVERTED_JOIN_KEY,
    with_previous_size,
    with_reverted_edit,
)
from pagepulse.runtime import materialize
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds

SUSPICIOUS, REVERT = "suspicious", "revert"


def backtest_thresholds(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute ``flagged``, ``targets``, ``hits``, precision and recall per detector and threshold.

    ``suspicious`` flags sizes above the threshold and targets reverted edits. ``revert`` flags
    sizes that differ from the previous edit's by less than the threshold and targets reverting
    edits. Every observed value is evaluated, plus those in ``thresholds``. Edits are aggregated
    into a single histogram, whose cumulative sums cover all thresholds at once.
    """
    configured_thresholds = {
        SUSPICIOUS: thresholds.suspicious_bytes,
        REVERT: thresholds.revert_tolerance,
    }
    configured_cases = edits.sparkSession.range(1).select(
        inline(
            array(
                *(
                    _backtest_case_struct(name, lit(n), lit(None))
                    for name, n in configured_thresholds.items()
                )
            )
        )
    )
    histogram = materialize(
        union_all([_build_backtest_cases(edits), configured_cases])
        .groupBy("detector", "threshold")
        .agg(count("is_target").alias("rows"), count_if("is_target").alias("targets"))
    )
    has_threshold = col("threshold").isNotNull()
    totals = histogram.groupBy("detector").agg(
        F.sum("targets").alias("all_targets"),
        *(
            F.sum(when(has_threshold, col(name))).alias(f"measured_{name}")
            for name in ("rows", "targets")
        ),
    )
    sum_exprs = {f"lower_{name}": col(name) for name in ("rows", "targets")}
    cumulative_counts = with_preceding_aggregates(
        histogram.filter(has_threshold),
        ["detector"],
        [col("threshold")],
        sums=sum_exprs,
    )

    def count_flagged(name: str) -> Column:
        count_below = col(f"lower_{name}")
        count_above = col(f"measured_{name}") - count_below - col(name)
        return when(col("detector") == SUSPICIOUS, count_above).otherwise(count_below)

    flagged = count_flagged("rows")
    true_positives = count_flagged("targets")
    # Safe to broadcast: totals has one row for each of the two detectors.
    return cumulative_counts.join(broadcast(totals), "detector").select(
        "detector",
        "threshold",
        flagged.alias("flagged"),
        col("all_targets").alias("targets"),
        true_positives.alias("hits"),
        try_divide(true_positives, flagged).alias("precision"),
        try_divide(true_positives, "all_targets").alias("recall"),
    )


def _build_backtest_cases(edits: DataFrame) -> DataFrame:
    """Return one row per edit and detector, with its metric value and ground-truth label."""
    enriched_edits = with_reverted_edit(
        with_previous_size(with_edit_size(edits)), edits
    )
    revert_keys = (
        edits.select(*REVERTING_JOIN_KEY).dropna().distinct().toDF(*REVERTED_JOIN_KEY)
    )
    revert_keys = disable_broadcast(revert_keys.withColumn("matched", lit(True)))
    is_reverted = coalesce(col("matched") & (length_change() != 0), lit(False))
    size = col("size_diff")
    cases = array(
        _backtest_case_struct(SUSPICIOUS, size, is_reverted),
        _backtest_case_struct(
            REVERT, F.abs(size - col("prev_diff")), col("undone").isNotNull()
        ),
    )
    return join_lookup(enriched_edits, revert_keys, REVERTED_JOIN_KEY, "left").select(
        inline(cases)
    )


def _backtest_case_struct(detector: str, metric: Column, is_target: Column) -> Column:
    return struct(
        lit(detector).alias("detector"),
        metric.cast("long").alias("threshold"),
        is_target.cast("boolean").alias("is_target"),
    )
