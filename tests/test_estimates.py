"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, when

from pagepulse import Period
from pagepulse.jobs.summaries import USER_SKETCHES, store_user_sketches
from pagepulse.operators import sketches
from pagepulse.plans import estimates
from pagepulse.sources.export import ParquetExport
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    collect_sorted_rows,
    run_sql,
    collect_column_values,
)


def test_approx_distinct_users_within_tolerance_at_every_rollup_level(spark, any_dir):
    exact_sql = """
    SELECT ['wiki_day', 'wiki', NULL, 'all'][grouping(wiki, day) + 1] AS level, wiki, day,
        count(*) AS events, count(DISTINCT "user") AS users
    FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM events_base)
    WHERE NOT bot AND "user" IS NOT NULL GROUP BY ROLLUP (wiki, day) HAVING count(*) > 0
    """
    estimated = collect_sorted_rows(estimates.approx_distinct_users(spark, any_dir))
    for actual, expected in zip(
        estimated, collect_sorted_rows(run_sql(any_dir, exact_sql)), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    events = spark.range(400_000).withColumns(
        {
            "user": col("id").cast("string"),
            "wiki": lit("big"),
            "bot": lit(False),
            "event_time": lit(BASE_TIME),
        }
    )
    daily_sketches = sketches.daily_user_sketches(events)
    assert len(daily_sketches.first().sketch) < 17_000
    user_counts = collect_column_values(
        sketches.distinct_user_estimates(daily_sketches), "users"
    )
    assert user_counts == pytest.approx([400_000] * 3, rel=0.05)


def test_reprocessing_partial_day_leaves_estimates_unchanged(spark, odd_dir, store):
    source = ParquetExport(spark, odd_dir)
    store_user_sketches(source, store)
    before = sketches.distinct_user_estimates(store.read(USER_SKETCHES))
    store_user_sketches(
        source, store, Period(time_at(days=6, minutes=7), time_at(days=6, minutes=50))
    )
    assert_same_rows(
        sketches.distinct_user_estimates(store.read(USER_SKETCHES)), before
    )


def test_approx_size_percentiles_within_rank_error_bound(spark, any_dir):
    sizes = defaultdict(list)
    sizes_sql = "SELECT wiki, abs(new_length::BIGINT - old_length) AS s FROM events_edit WHERE s >= 0"
    for wiki, size in collect_sorted_rows(run_sql(any_dir, sizes_sql)):
        sizes[wiki].append(size)
    estimated = collect_sorted_rows(
        estimates.approx_edit_size_quantiles(spark, any_dir)
    )
    assert [row[:2] for row in estimated] == [
        (w, p) for w in sizes for p in (50, 90, 95, 99)
    ]
    for wiki, percentile, count, size in estimated:
        assert count == len(sizes[wiki])
        ranks = (rank for rank, value in enumerate(sizes[wiki], 1) if value == size)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def assert_heavy_titles(rows, exact_counts):
    total = exact_counts.total()
    estimated_counts = {title: count for title, count, _ in rows}
    assert len(estimated_counts) == len(rows) and all(row[2] == total for row in rows)
    assert {
        title for title, count in exact_counts.items() if count * 10_000 >= total
    } <= set(estimated_counts)
    for title, count in estimated_counts.items():
        assert exact_counts[title] * 20_000 >= total
        assert abs(count - exact_counts[title]) * 20_000 <= total


def test_heavy_hitters_within_error_bounds(spark, any_dir):
    titles = run_sql(any_dir, "SELECT title FROM events_base WHERE title IS NOT NULL")
    estimated = collect_sorted_rows(estimates.approx_heavy_titles(spark, any_dir))
    assert_heavy_titles(estimated, Counter(collect_column_values(titles, "title")))


@pytest.mark.parametrize("tasks", [1, 40])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    bucket = col("id") % 10_000
    title = (
        when(bucket < 3000, "hot")
        .when(bucket < 3200, concat(lit("on the threshold "), bucket))
        .when(bucket < 3400, concat(lit("too light "), col("id") % 30_000))
        .otherwise(col("id").cast("string"))
    )
    events = spark.range(1_000_000, numPartitions=tasks).select(title.alias("title"))
    exact_counts = Counter(events.toArrow()["title"].to_pylist())
    assert_heavy_titles(
        collect_sorted_rows(sketches.heavy_hitter_titles(events)), exact_counts
    )
