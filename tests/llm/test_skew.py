"""Tests for hot key detection, and for pair coverage and row replication in tiled buckets."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, greatest, lit, when

from pagepulse.llm.skew import partition_into_tiles, is_hot_key
from tests.llm.corpora import collect_multiset


def get_bucket_tiles(spark, num_rows, outsiders, block_rows):
    """Tile one bucket in which all rows except the first ``outsiders`` belong to group -1."""
    group = when(col("id") < outsiders, col("id")).otherwise(-1)
    bucket = spark.range(num_rows).withColumns({"bucket": lit(0), "group": group})
    return partition_into_tiles(bucket, ["bucket"], "group", "id", block_rows)


def test_tiles_cover_each_pair_once_except_within_largest_group(spark):
    tiles = defaultdict(list)
    for row in (
        get_bucket_tiles(spark, 100, outsiders=30, block_rows=8).orderBy("id").collect()
    ):
        tiles[row.low_block, row.high_block].append(row)
    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    pair_counts = Counter((a.id, b.id) for a, b in pairs if a.side == -b.side)
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(100), 2) if a < 30
    )


def test_largest_group_is_not_replicated_for_self_comparison(spark):
    assert get_bucket_tiles(spark, 50_000, outsiders=0, block_rows=100).isEmpty()
    tiles = get_bucket_tiles(spark, 50_000, outsiders=100, block_rows=100)
    sizes = [
        row["count"]
        for row in tiles.groupBy("low_block", "high_block").count().collect()
    ]
    assert sum(sizes) < 2 * 50_000 and max(sizes) < 300


def test_flags_hot_key_but_not_other_keys_in_same_bucket(spark):
    df = spark.range(5000).select(greatest("id", lit(999)).alias("key"))
    is_hot = is_hot_key(df, "key")
    assert collect_multiset(df.filter(is_hot)) == {(999,): 1000}
    assert collect_multiset(df.filter(~is_hot)) == collect_multiset(
        (key,) for key in range(1000, 5000)
    )
