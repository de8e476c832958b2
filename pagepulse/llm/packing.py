"""Pack tokenised documents into fixed-length sequences using best-fit bin packing.

A sequence can hold at most two pieces longer than a third of its capacity, so those are paired
first. The remaining pieces are placed by best-fit decreasing.

Pieces of equal length are interchangeable, so planning needs only a length histogram, which has
``capacity`` entries regardless of corpus size. Each piece is then mapped to a slot by its rank among
pieces of the same length. The result is as dense as packing every piece on a single machine.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagepulse.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from pagepulse.llm.documents import with_doc_key
from pagepulse.llm.skew import get_shuffle_partitions, with_prefix_sum
from pagepulse.llm.tokens import Encoder
from pagepulse.runtime import materialize

CAPACITY = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BYTES_PER_BATCH = 4 << 20


class Slots(NamedTuple):
    """``per_sequence`` adjacent slots for equal-length pieces in each of a run of sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    first_offset: int
    per_sequence: int


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are
    split; the first piece may be shorter and the rest are full length. Null or empty text yields
    only ``end_id``. Every row produces pieces, including duplicates and rows with a null id. Extra
    columns are ignored, and an empty input produces no pieces.

    Args:
        docs: Input documents.
        capacity: Maximum number of tokens per sequence.
        tokenizer_file: Path to a ``tokenizers`` definition, which only the driver needs to read.
            Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
        end_id: End-of-document token id.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document,
        ``length``, ``ids`` (little-endian uint32 values) and their checksum ``ids_crc32``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )
            pa.default_memory_pool().release_unused()
        # The Python worker outlives the task, and Arrow's pool would otherwise retain freed memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = with_doc_key(docs).select("doc_id", make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(tokenise, _PIECE_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Each row must have a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through. Duplicate rows each get their own slot.
    Ties in length are broken by content hash, so the result is independent of input partitioning.
    """
    row = struct("*")
    hashed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("long"), xxhash64(row).alias("order"), row.alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    schema = pa.schema({name: pa.int64() for name in Slots._fields})
    slots = [entry._asdict() for entry in plan_slots(counts, capacity)]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(slots, schema))

    n_buckets = get_shuffle_partitions(pieces)
    bucket = floor(col("order") / 2.0**64 * n_buckets)
    ranked = with_prefix_sum(hashed_pieces, ["length"], bucket, ["order"], lit(1))
    slot_index = col("before") - col("first_rank")
    n_sequences = col("sequences")
    # Assign round-robin so adjacent ranks, such as duplicate rows, go to different sequences.
    return (
        ranked.join(broadcast(plan), "length")
        .filter((slot_index >= 0) & (slot_index < n_sequences * col("per_sequence")))
        .select(
            "row.*",
            (col("first_sequence") + slot_index % n_sequences).alias("sequence_id"),
            (
                col("first_offset") + floor(slot_index / n_sequences) * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a packing plan for ``counts[length]`` pieces of each length.

    Sequences with the same layout are grouped into a run. Each length adds at most two runs, and a
    sequence holds fewer than sqrt(2 * capacity) distinct lengths. This bounds the broadcast plan
    to about 93,000 rows for a capacity of 1024, regardless of the counts.
    """
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        is_last_piece = plan.left(longest) == 1
        n_candidates = bisect_right(
            large_lengths, capacity - longest, hi=len(large_lengths) - is_last_piece
        )
        layout = (
            [longest, large_lengths[n_candidates - 1]] if n_candidates else [longest]
        )
        n_sequences = min(
            plan.left(length) // layout.count(length) for length in layout
        )
        first_id = plan.open(n_sequences)
        free_space = capacity
        for length in layout:
            free_space = plan.fill(first_id, n_sequences, free_space, length, 1)
            if not plan.left(length):
                large_lengths.pop(bisect_left(large_lengths, length))
        insort(plan.runs, (free_space, first_id, n_sequences))

    for length in sorted(counts, reverse=True):
        while n_remaining := plan.left(length):
            best_fit_index = bisect_left(plan.runs, (length,))
            if best_fit_index == len(plan.runs):
                n_needed = -(-n_remaining // (capacity // length))
                plan.runs.append((capacity, plan.open(n_needed), n_needed))
            free_space, first_id, n_available = plan.runs.pop(best_fit_index)
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // per_sequence)
            insort(
                plan.runs,
                (
                    plan.fill(first_id, n_used, free_space, length, per_sequence),
                    first_id,
                    n_used,
                ),
            )
            if n_used < n_available:
                insort(plan.runs, (free_space, first_id + n_used, n_available - n_used))
    return plan.slots


class _PackingPlan:
    """Allocated slots, plus sequence runs as sorted (free space, first id, count) tuples."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.slots: list[Slots] = []
        self.runs: list[tuple[int, int, int]] = []
        self._counts, self._capacity = counts, capacity
        self._placed: Counter[int] = Counter()
        self._opened = 0

    def left(self, length: int) -> int:
        return self._counts[length] - self._placed[length]

    def open(self, n_sequences: int) -> int:
        """Allocate ``n_sequences`` new sequences and return the id of the first."""
        self._opened += n_sequences
        return self._opened - n_sequences

    def fill(
        self,
        first_id: int,
        n_sequences: int,
        free_space: int,
        length: int,
        per_sequence: int,
    ) -> int:
        """Allocate slots in each sequence of a run and return the remaining space per sequence."""
        rank = self._placed[length]
        offset = self._capacity - free_space
        self.slots.append(
            Slots(length, rank, first_id, n_sequences, offset, per_sequence)
        )
        self._placed[length] += n_sequences * per_sequence
        return free_space - length * per_sequence


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(end - start) * token_ids.itemsize
            ),
        }
    )
