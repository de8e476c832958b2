"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.jobs.summaries import USER_SKETCHES, store_user_sketches
from pagepulse.operators import sketches
from pagepulse.plans.inputs import read, create_scratch_store
from pagepulse.sources.locations import open_source
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per wiki and day, and estimate distinct users at every rollup level.

    Distinct counts are not additive, but sketches are mergeable, so totals need no event rescan.
    """
    store = create_scratch_store(spark)
    store_user_sketches(open_source(spark, data_dir), store)
    return sketches.distinct_user_estimates(store.read(USER_SKETCHES))


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 95th and 99th percentiles of edit size per wiki.

    Sizes are long-tailed, so percentiles are a better guide to thresholds than the mean.
    """
    return sketches.size_percentiles(read(spark, data_dir, EVENTS_EDIT))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles that account for at least 0.01% of events.

    A fixed-size sketch avoids shuffling a count for every title.
    """
    return sketches.heavy_hitter_titles(read(spark, data_dir, EVENTS_BASE))
