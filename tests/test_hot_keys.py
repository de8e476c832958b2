"""Test the operators that handle skewed keys against plain Python reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from pagepulse.operators.graph import connected_components, find_roots
from pagepulse.operators.joins import join_lookup, join_next_event
from pagepulse.operators.ordered import (
    SLICE,
    SLICE_ROWS_SETTING,
    slice_hot_keys,
    with_preceding_aggregates,
    with_previous,
)
from pagepulse.operators.percentiles import exact_percentiles
from tests.support import (
    time_at,
    collect_sorted_rows,
    session_settings,
    make_df_from_tuples,
    collect_column_values,
)


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_preceding_aggregates_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(slice_rows)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (
            rng.choice(keys),
            rng.randrange(-3, 3),
            n,
            rng.choice([None] * 20 + [1, 5, -2]),
        )
        for n in range(500)
    ]
    expected, sums, last_values = [], {}, {}
    for key, _, row_id, value in sorted(rows, key=lambda row: row[1:3]):
        expected.append((row_id, sums.get(key, 0), last_values.get(key)))
        if value is not None:
            sums[key], last_values[key] = sums.get(key, 0) + value, value

    source_df = make_df_from_tuples(
        spark, "key string, time int, number int, value int", rows
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = with_preceding_aggregates(
            source_df,
            ["key"],
            [col("time"), col("number")],
            sums={"total": col("value")},
            lasts={"last": col("value")},
        )
    assert collect_sorted_rows(result_df, "number", "total", "last") == sorted(expected)


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_previous_row_is_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(slice_rows)
    keys = [("hot", None)] * 4 + [(None, "hot")] * 4 + [(None, None), ("a", "b")]
    rows = [(*rng.choice(keys), rng.randrange(-3, 3), n) for n in range(500)]
    expected, latest_by_key = [], {}
    for a, b, _, row_id in sorted(rows, key=lambda row: row[2:]):
        expected.append((row_id, latest_by_key.get((a, b))))
        latest_by_key[a, b] = row_id

    source_df = make_df_from_tuples(
        spark, "a string, b string, time int, number int", rows
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        order_by = [col("time"), col("number")]
        result_df = with_previous(
            source_df, ["a", "b"], order_by, {"previous": "number"}
        )
    assert collect_sorted_rows(result_df, "number", "previous") == sorted(expected)


def test_exact_percentiles_match_nearest_rank(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        "hot": rng.choices(range(-99, 99), k=400),
        "one": [5],
        "unknown": [],
        None: [2, 1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = {"low": 1, "median": 50, "top": 100}

    def get_percentile(values, percent):
        return (
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            if values
            else None
        )

    source_df = make_df_from_tuples(spark, "key string, value int", rows)
    result_df = exact_percentiles(
        source_df, ["key"], "value", percents, {"rows": lit(True)}
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            len(values) + 1,
            *(get_percentile(values, percent) for percent in percents.values()),
        )
        for key, values in groups.items()
    ]


def test_slicing_splits_only_hot_keys_and_balances_tied_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_df = spark.range(90_000).select(key.alias("key"), lit(0).alias("time"), "id")
    with session_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        sliced_df = slice_hot_keys(skewed_df, ["key"], [col("time"), col("id")]).rows
    slice_counts_df = sliced_df.groupBy("key", SLICE).count()
    assert max(collect_column_values(slice_counts_df, "count")) < 2500
    assert collect_column_values(
        slice_counts_df.groupBy("key").count().filter("count > 1"), "key"
    ) == [-1]


def test_lookup_join_is_null_safe(spark, as_if_large):
    source_df = make_df_from_tuples(
        spark, "a string, b int", [("x", None), (None, 1), ("y", 1)]
    )
    lookup_df = make_df_from_tuples(
        spark, "a string, b int, value int", [("x", None, 1), (None, 1, 2)]
    )
    joined_df = join_lookup(source_df, lookup_df, ["a", "b"], "left")
    assert collect_sorted_rows(joined_df) == [
        ("x", None, 1),
        ("y", 1, None),
        (None, 1, 2),
    ]


def test_next_event_join_picks_earliest_within_tolerance_then_lowest_id(
    spark, as_if_large
):
    rng = random.Random(3)
    tolerance = timedelta(minutes=2)

    def make_random_rows(count):
        keys = ["hot"] * 5 + ["cold", None]
        return [
            (rng.choice(keys), n, time_at(minutes=rng.randrange(90)))
            for n in range(count)
        ]

    left_rows = make_random_rows(300)
    event_rows = make_random_rows(80)
    expected = []
    for key, row_id, time in left_rows:
        same_key_events = ((t, n) for k, n, t in event_rows if key and k == key)
        candidates = [
            (t, n) for t, n in same_key_events if time <= t <= time + tolerance
        ]
        expected.append((row_id, min(candidates)[1] if candidates else None))

    joined_df = join_next_event(
        make_df_from_tuples(
            spark, "key string, number bigint, time timestamp", left_rows
        ),
        make_df_from_tuples(
            spark, "key string, id bigint, event_time timestamp", event_rows
        ),
        ["key"],
        "time",
        tolerance,
    )
    assert collect_sorted_rows(joined_df.select("number", "next.id")) == expected


def test_next_event_join_distributes_tied_timestamps_across_partitions(spark):
    left_df = spark.range(20_000).withColumns(
        {"key": lit("hot"), "time": lit(time_at())}
    )
    events_df = make_df_from_tuples(
        spark, "key string, id bigint, event_time timestamp", [("hot", 7, time_at())]
    )
    settings = {
        SLICE_ROWS_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_next_event(left_df, events_df, ["key"], "time", timedelta(0))
        partition_event_pairs = collect_sorted_rows(
            joined_df.select(spark_partition_id(), "next.id")
        )
    assert {event_id for _, event_id in partition_event_pairs} == {7}
    assert max(Counter(partition_event_pairs).values()) < 10_000


def test_find_roots_handles_long_chain_and_high_fan_out(spark, as_if_large):
    rng = random.Random(5)
    parents = {n: n - 1 for n in range(1, 200)} | dict.fromkeys(range(200, 400), 150)
    parents |= {n: rng.randrange(n) for n in range(400, 600) if n % 7}

    def find_root_and_distance(node):
        distance = 0
        while node in parents:
            node, distance = parents[node], distance + 2
        return node, distance

    rows = [(node, parent, 2) for node, parent in parents.items()]
    edges_df = make_df_from_tuples(
        spark, "node bigint, parent bigint, steps bigint", rows
    )
    assert collect_sorted_rows(find_roots(edges_df)) == [
        (node, *find_root_and_distance(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    "shape", ["shuffled path", "star around the highest", "sparse"]
)
def test_connected_components_are_labelled_by_min_node_id(spark, shape):
    rng = random.Random(shape)
    nodes = rng.sample(range(120), 120)
    edges = {
        "shuffled path": list(zip(nodes, nodes[1:], strict=False)),
        "star around the highest": [(119, node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)],
    }[shape]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df_from_tuples(spark, "a int, b int", edges))
        )
        == expected
    )
