"""Test the physical plan properties that determine query performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pagepulse import Period
from pagepulse.jobs.validation import run_validation
from pagepulse.operators.joins import join_lookup
from pagepulse.plans.catalog import QUERIES
from pagepulse.sources.export import ParquetExport
from pagepulse.streaming.ingest import start_ingest
from pagepulse.tables import EVENTS_BASE, MESSAGES
from tests.support import (
    BASE_TIME,
    IncrementalExport,
    make_message,
    get_query_plan,
    session_settings,
)

_JOB_MODULES = ("ingestion", "results", "live", "learning")
BATCH_QUERIES = [
    name for name, q in QUERIES.items() if not q.__module__.endswith(_JOB_MODULES)
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, odd_dir, name):
    plan = get_query_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoopJoin", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["wiki_event_counts"](spark, sample_dir))
    assert "ReadSchema: struct<wiki:string>" in plan


def test_bot_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["user_activity_counts"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(bot), Not(EqualTo(bot,true))]" in plan


def test_period_filter_is_pushed_down(spark, sample_dir):
    period = Period.of_days(BASE_TIME.date())
    plan = get_query_plan(ParquetExport(spark, sample_dir).read(EVENTS_BASE, period))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


def test_payload_field_filter_does_not_reparse_json(spark, sample_dir):
    plan = get_query_plan(QUERIES["archive_namespace_activity"](spark, sample_dir))
    assert plan.count("from_json(") == 1


def test_schema_drift_query_parses_each_payload_once(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["payload_schema_drift"](spark, sample_dir)).count(
            "parseJson("
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("suspicious_edits", 0), ("revert_candidates", 1), ("user_edit_features", 1)],
)
def test_edit_queries_have_no_redundant_shuffles(spark, sample_dir, name, shuffles):
    assert (
        get_query_plan(QUERIES[name](spark, sample_dir), "simple").count("Exchange")
        == shuffles
    )


def test_sessionization_sorts_slot_aggregates_instead_of_edits(spark, sample_dir):
    plan = get_query_plan(QUERIES["user_edit_sessions"](spark, sample_dir), "simple")
    sort_columns = re.findall(r"windowspecdefinition\(user#\d+, (\w+)#", plan)
    assert sort_columns and set(sort_columns) == {"slot"}


@pytest.mark.parametrize("job", ["ingest", "validation"])
def test_payloads_are_shuffled_once_with_overlapping_batches(
    spark, store, progress, tmp_path, monkeypatch, job
):
    source = IncrementalExport(spark, tmp_path / "input")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    for offsets in (range(6), range(4, 12)):
        source.deliver(MESSAGES, (make_message(n, {"type": "edit"}) for n in offsets))
        if job == "ingest":
            start_ingest(source.stream(MESSAGES), store, progress).awaitTermination()
        else:
            run_validation(source.export.read(MESSAGES), store)
    assert len(plans) == {"ingest": 10, "validation": 4}[job]
    for plan in plans:
        assert set(re.findall(r"\bExchange \w+\((\w+)", plan)) == {"_lane"}


def test_top_n_limit_is_applied_per_partition(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["top_active_users"](spark, sample_dir)
    )
    hourly_plan = get_query_plan(
        QUERIES["top_pages_per_hour"](spark, sample_dir), "simple"
    )
    assert re.search("WindowGroupLimit.*Partial", hourly_plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(
    spark, as_if_large, how
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = (
        spark.range(300_000, numPartitions=8)
        .select(key, F.hash("id"))
        .toDF("key", "value")
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        )
        aggregated_df = joined_df.groupBy("key").max().where("key < 5")
        aggregated_df.collect()
        assert "skew=true" in get_query_plan(aggregated_df, "simple")
