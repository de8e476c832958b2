"""Prefix sums and pairwise comparisons for skewed groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from pagepulse.operators.graph import connected_components
from pagepulse.operators.joins import join_lookup

# Identifies a tile: the pair of blocks within a bucket whose rows are compared.
TILE_KEY = ["low_block", "high_block"]

_HASH_BINS_PER_PARTITION = 16
_MAX_HASH_BINS = 65_536


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for rows whose ``key`` has too many rows for a single task.

    Rows are counted per hash bin to keep the shuffle small, then per key in the oversized bins only.
    A key is hot if its row count exceeds twice the average bin size, so there are fewer than
    ``_MAX_HASH_BINS`` hot keys regardless of input size. ``key`` must be non-null, and ``df`` is
    scanned up to twice.
    """
    num_bins = min(
        _HASH_BINS_PER_PARTITION * get_shuffle_partitions(df), _MAX_HASH_BINS
    )
    hash_bin = pmod(F.hash(key), lit(num_bins))
    bin_sizes = dict(df.groupBy(hash_bin).count().collect())
    threshold = 2 * sum(bin_sizes.values()) / num_bins
    candidates = df.filter(
        hash_bin.isin(
            [bin_id for bin_id, size in bin_sizes.items() if size > threshold]
        )
    )
    hot_keys = candidates.groupBy(key).count().filter(col("count") > threshold)
    return col(key).isin([row[key] for row in hot_keys.collect()])


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` over rows with the same ``keys``.

    Rows are ordered by ``band``, then by ``order_cols``. Each band is summed in its own window
    partition, and only the band totals are accumulated per key. ``df`` is scanned twice.
    """
    banded = df.withColumn("_band", struct(*keys, band.alias("_number")))
    band_totals = banded.groupBy("_band").agg(F.sum(value).alias("_total"))
    key_window = Window.partitionBy(*(col("_band")[key] for key in keys)).orderBy(
        "_band._number"
    )
    band_offsets = band_totals.select(
        "_band", _exclusive_prefix_sum(col("_total"), key_window).alias("_carried")
    )
    sum_within_band = _exclusive_prefix_sum(
        value, Window.partitionBy("_band").orderBy(*order_cols)
    )
    return banded.join(band_offsets, "_band").select(
        *df.columns, (col("_carried") + sum_within_band).alias("before")
    )


def repartition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and sort each partition so rows with equal keys are adjacent."""
    return df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(*keys)


def partition_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    group_col: str,
    id_col: str,
    block_rows: int,
) -> DataFrame:
    """Partition buckets into tiles (block pairs), sorted by ``bucket_cols`` and ``TILE_KEY``.

    Every pair of rows in a bucket shares a tile, except that the blocks of its largest group (by
    ``group_col``) are not paired with each other. Rows are hashed on ``id_col`` into blocks of about
    ``block_rows``. ``side`` is -1 in a tile's low block, 1 in its high block, and 0 if they are
    the same block.
    """
    group_sizes = df.groupBy(*bucket_cols, group_col).count()
    layouts = group_sizes.groupBy(*bucket_cols).agg(
        F.max(struct("count", group_col))[group_col].alias("core"),
        ceil(F.max("count") / block_rows).alias("core_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("other_blocks"),
    )
    core_blocks = col("core_blocks")
    other_blocks = col("other_blocks")
    in_core = col(group_col) == col("core")
    row_hash = xxhash64(id_col)
    block = when(in_core, other_blocks + pmod(row_hash, core_blocks))
    num_paired_blocks = when(in_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    replicated = (
        join_lookup(df, layouts.filter(other_blocks > 0), bucket_cols)
        .withColumn("_own", block.otherwise(pmod(row_hash, other_blocks)))
        .withColumn("_other", explode(sequence(lit(0), num_paired_blocks - 1)))
    )
    own_block = col("_own")
    paired_block = col("_other")
    tiles = replicated.select(
        *df.columns,
        least(own_block, paired_block).alias("low_block"),
        greatest(own_block, paired_block).alias("high_block"),
        signum(own_block - paired_block).cast("byte").alias("side"),
    )
    return repartition_and_sort(tiles, [*bucket_cols, *TILE_KEY])


def merge_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each ``group`` with the smallest group in its connected component of ``edges``."""
    components = connected_components(edges.toDF("a", "b"))
    joined = df.join(components, col("group") == col("node"), "left")
    return joined.withColumn("group", coalesce("component", "group")).select(
        *df.columns
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
