"""Bucketing that guarantees a collision for 64-bit fingerprints within a given Hamming distance."""

from itertools import combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_count, lit, xxhash64

BITS = 64

# Shuffling a row costs about as much as this many comparisons within a bucket.
_COMPARISONS_PER_ROW = 100


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    The bits are split into blocks. At most ``max_distance`` blocks can contain a differing bit, so
    there is one mask for each way to exclude that many blocks. More blocks mean more masks but
    smaller buckets. The block count minimises the estimated cost for ``num_fingerprints`` and does
    not affect the results.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def estimate_cost(num_blocks: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (
            BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (_COMPARISONS_PER_ROW + bucket_rows)

    block_count = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(start, BITS, block_count))
        for start in range(block_count)
    ]
    return [sum(subset) for subset in combinations(blocks, block_count - max_distance)]


def bucket_keys(fingerprint: Column, masks: list[int]) -> Column:
    """Return an array of bucket keys for a fingerprint, one per mask."""
    signed_masks = (
        lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")
        for mask in masks
    )
    return array(
        *(xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in signed_masks)
    )
