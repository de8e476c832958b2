"""Outlier detection based on edit size."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, struct

from pagepulse.functions.frames import require_columns
from pagepulse.functions.sizes import edit_size
from pagepulse.functions.stats import z_score
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize
from pagepulse.settings import DEFAULT_THRESHOLDS, Thresholds

EDIT_LABELS = ("wiki", "event_time", "title", "user")


def with_edit_size(edits: DataFrame) -> DataFrame:
    """Add ``size_diff``: the bytes added or removed, or null if either length is null."""
    return edits.withColumn("size_diff", edit_size())


def oversized_edits(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return edits above the size threshold, with all input columns and ``size_diff``."""
    require_columns(edits, *EDIT_LABELS)
    return with_edit_size(edits).filter(_is_oversized(thresholds))


def suspicious_edits(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the wiki, event time, title, user and size of each oversized edit."""
    return oversized_edits(edits, thresholds).select(*EDIT_LABELS, "size_diff")


def size_stats(
    edits: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute the count, ``mean`` and sample standard deviation (``std``) of non-null edit sizes.

    Results are grouped by ``group_cols``, if given. Any ``extra_aggs`` are computed in the same pass.
    """
    return (
        with_edit_size(edits)
        .groupBy(*group_cols)
        .agg(
            count("size_diff").alias("sized_edits"),
            avg("size_diff").alias("mean"),
            stddev_samp("size_diff").alias("std"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def collect_size_baseline(edits: DataFrame) -> Row:
    """Collect the global ``size_stats`` and a ``row_count`` that includes edits with a null size."""
    return size_stats(edits, row_count=count("*")).first()


def size_z_score(history: DataFrame, baseline: Row | None = None) -> Column:
    """Return the z-score of a row's edit size relative to ``history``, using a scalar subquery.

    Pass a ``baseline`` from ``collect_size_baseline`` to skip the subquery.
    """
    if baseline is None:
        stats = size_stats(history).select(struct("mean", "std")).scalar()
    else:
        stats = {name: lit(baseline[name]).cast("double") for name in ("mean", "std")}
    return z_score(edit_size(), stats["mean"], stats["std"])


def anomalous_edits(
    edits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    baseline: Row | None = None,
) -> DataFrame:
    """Return edits whose size ``z_score`` exceeds the anomaly threshold, without shuffling them.

    If ``edits`` is a subset, pass the ``collect_size_baseline`` result for the full dataset.
    """
    scored = require_columns(edits, *EDIT_LABELS).withColumn(
        "z_score", size_z_score(edits, baseline)
    )
    return scored.filter(_is_anomalous(col("z_score"), thresholds))


def is_outlying(score: Column, thresholds: Thresholds) -> Column:
    """Check whether an edit is oversized or, given its ``size_z_score``, anomalous."""
    return _is_oversized(thresholds) | _is_anomalous(score, thresholds)


def size_anomalies(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the wiki, event time, title, user and z-score of each anomalous edit."""
    return anomalous_edits(edits, thresholds).select(*EDIT_LABELS, "z_score")


def wiki_size_anomalies(
    edits: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return edits that are anomalously large relative to their own wiki's baseline.

    The baselines are materialized first, so Spark can use their actual size to choose between a
    broadcast join and a shuffle join.
    """
    require_columns(edits, "id", *EDIT_LABELS)
    baselines = materialize(size_stats(edits, "wiki").filter(col("std") > 0))
    scored = join_lookup(with_edit_size(edits), baselines, ["wiki"]).select(
        "id",
        *EDIT_LABELS,
        "size_diff",
        col("mean").alias("wiki_mean"),
        col("std").alias("wiki_std"),
        z_score(col("size_diff"), col("mean"), col("std")).alias("z_score"),
    )
    return scored.filter(col("z_score") > thresholds.anomaly_z)


def _is_oversized(thresholds: Thresholds) -> Column:
    return edit_size() > thresholds.suspicious_bytes


def _is_anomalous(score: Column, thresholds: Thresholds) -> Column:
    return score > thresholds.anomaly_z
