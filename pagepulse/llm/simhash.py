"""Near-duplicate detection with SimHash, using a pivot distance table to prune candidate pairs.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any reference fingerprint (pivot). Distances to many pivots are
precomputed, a pair is pruned as soon as one pivot rules it out, and the rest are verified.

Pivots prune pairs but do not partition the work, so the table is sharded by blocks of bits on which
similar fingerprints must match. Fingerprints are deduplicated first, and each task returns a
spanning forest instead of all its matching pairs.

A hot shard is first searched one block at a time, which takes linear time and connects nearly all
of a near-duplicate cluster. Its blocks are then paired into tiles, without comparing its largest
group with itself again. Only already connected pairs are skipped, so the groups remain exact.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from pagepulse.llm.arrays import (
    union_roots,
    chunk_ranges,
    concat_ranges,
    rebatch_by_group,
)
from pagepulse.llm.documents import DOC_KEY, with_doc_key
from pagepulse.llm.hamming import BITS, block_masks, bucket_keys
from pagepulse.llm.skew import (
    TILE_KEY,
    partition_into_tiles,
    merge_groups,
    repartition_and_sort,
)
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables

_BLOCK_KEY = ["shard", "block"]
_SHINGLE_SEED = 42
_PAIR_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    block_rows: int = 2048,
) -> DataFrame:
    """Group documents into connected components of similar SimHash fingerprints.

    Word shingles are built after lowercasing A-Z, and duplicate shingles are kept. A text shorter
    than a shingle counts as one. A fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Null texts and texts without words get fingerprint 0, which is matched
    like any other. Duplicate rows, extra columns and empty tables follow the package conventions.

    Args:
        docs: The input documents.
        shingle_size: The number of words per shingle.
        max_distance: The maximum Hamming distance (inclusive) at which two fingerprints match.
        pivots: The number of reference fingerprints. Affects performance, not the result.
        block_rows: The approximate number of fingerprints per block. A task compares two blocks
            at a time.

    Returns:
        ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id, or null if it has
        none), ``is_first`` (true for the group's earliest document), ``n_rows`` (the number of
        input rows containing this same document), and ``document``.
    """
    documents = with_doc_key(docs)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_size) for text in texts), pa.int64()
        )

    with scratch_tables(docs.sparkSession) as store:
        fingerprints = store(
            documents.withColumn("fingerprint", simhash_udf(col("text").cast("binary")))
            .groupBy(*DOC_KEY, "doc_id", "fingerprint")
            .agg(count("*").alias("n_rows"))
        )
        distinct_fingerprints = store(fingerprints.select("fingerprint").distinct())
        groups = _find_connected_groups(
            distinct_fingerprints, max_distance, pivots, block_rows, store
        )
        grouped = store(fingerprints.join(groups, "fingerprint"))
        first_docs = grouped.groupBy("group").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
        labelled = materialize(
            join_lookup(grouped, first_docs, ["group"]).drop("doc_id", "group")
        )
    is_first = (col("rank") == col("first.rank")) & (
        col("variant") == col("first.variant")
    )
    return documents.join(labelled, DOC_KEY).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        is_first.alias("is_first"),
        "n_rows",
        "document",
    )


def keep_first_per_group(groups: DataFrame) -> DataFrame:
    """Return one input row for the earliest document in each ``group_near_duplicates`` group."""
    first_docs = groups.filter("is_first")
    document = col("document")
    deduplicated_docs = (
        first_docs.filter(col("n_rows") > 1)
        .groupBy("fingerprint")
        .agg(min_by(document, xxhash64(to_json(document))).alias("document"))
    )
    single_row_docs = first_docs.filter(col("n_rows") == 1)
    return single_row_docs.select("document.*").union(
        deduplicated_docs.select("document.*")
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _find_connected_groups(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    pivots: int,
    block_rows: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label each fingerprint with ``group``, the smallest fingerprint in its connected component."""
    pivot_fingerprints = np.random.default_rng(0).integers(
        2**BITS, size=pivots, dtype=np.uint64
    )

    def find_edges(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
        search = partial(
            _spanning_edges,
            keys=keys,
            pivots=pivot_fingerprints,
            max_distance=max_distance,
        )
        return tiles.mapInArrow(search, "a long, b long")

    shard = explode(
        bucket_keys(
            col("fingerprint"), block_masks(distinct_fingerprints.count(), max_distance)
        )
    )
    groups = distinct_fingerprints.withColumn("group", col("fingerprint"))
    sharded = groups.withColumn("shard", shard)
    shard_sizes = sharded.groupBy("shard").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    hot_shards = store(shard_sizes.filter(col("blocks") > 1))

    # Salt the hash with the shard so blocks differ across shards and their components overlap.
    block = pmod(xxhash64("shard", "fingerprint"), coalesce("blocks", lit(1)))
    blocks = sharded.join(hot_shards, "shard", "left").select(
        *sharded.columns, block.alias("block")
    )
    groups = store(
        merge_groups(
            groups, find_edges(repartition_and_sort(blocks, _BLOCK_KEY), _BLOCK_KEY)
        )
    )

    hot_shard_rows = join_lookup(
        groups.withColumn("shard", shard), hot_shards.select("shard"), ["shard"]
    )
    tiles = partition_into_tiles(
        hot_shard_rows, ["shard"], "group", "fingerprint", block_rows
    )
    return merge_groups(groups, find_edges(tiles, ["shard", *TILE_KEY]))


def _spanning_edges(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges between groups, from matches among rows with the same ``keys``."""
    for batch, bounds in rebatch_by_group(batches, keys):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        groups = batch["group"].to_numpy()
        tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(
            np.int8
        )
        _, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        roots = first_indices[group_indices]
        for left, right in find_candidate_pairs(
            pivot_distances, tile_ids, max_distance, roots
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots[:] = union_roots(roots, left[is_match], right[is_match])
        merged_indices = first_indices[roots[first_indices] != first_indices]
        yield pa.record_batch(
            {"a": groups[merged_indices], "b": groups[roots[merged_indices]]}
        )


def find_candidate_pairs(
    pivot_distances: np.ndarray,
    tile_ids: np.ndarray,
    max_distance: int,
    roots: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within a tile whose distances to every pivot differ by at most ``max_distance``.

    ``pivot_distances`` has one row per pivot and one column per fingerprint. Sorting by the first
    pivot prunes pairs without generating them, and the other pivots filter the rest. Pairs with
    equal ``roots`` are also skipped, and the caller may update ``roots`` between batches.
    """
    sort_keys = tile_ids * 2 * (BITS + 1) + pivot_distances[0]
    order = sort_keys.argsort()
    sort_keys = sort_keys[order]
    next_indices = np.arange(1, len(order) + 1)
    pair_counts = (
        sort_keys.searchsorted(sort_keys + max_distance, "right") - next_indices
    )
    for start, end in chunk_ranges(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(order[start:end], pair_counts[start:end])
        right = order[concat_ranges(next_indices[start:end], pair_counts[start:end])]
        if roots is not None:
            is_disconnected = roots[left] != roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        yield left, right
