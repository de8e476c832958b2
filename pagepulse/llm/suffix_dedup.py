"""Byte-level substring deduplication of a corpus, using sharded suffix arrays.

A window's anchor is its minimizer, the smallest hash of its k-grams. Sharding by anchor colocates
all copies of a window, so no duplicates are missed across shards. Identical segments are
deduplicated before the shuffle. Each shard's suffix array is then built by induced sorting, and its
longest common prefix (LCP) array identifies equal windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    substring,
    transform,
)

from pagepulse.functions.frames import union_all
from pagepulse.llm.arrays import (
    split_batches_by_bytes,
    flatten_bytes,
    hash_pairs,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    rebatch_by_group,
)
from pagepulse.llm.documents import DOC_KEY, with_doc_key, bind_once
from pagepulse.llm.induced_sort import permuted_lcp_array, suffix_array
from pagepulse.llm.repeats import (
    WINDOW_RUN_COLUMNS,
    Anchors,
    concat_outside_spans,
    find_repeated_spans,
    find_candidate_segments,
)
from pagepulse.llm.skew import get_shuffle_partitions
from pagepulse.runtime import materialize, scratch_tables

_BYTES_PER_SORT = 1 << 16


def dedup_byte_strings(
    docs: DataFrame, width: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every ``width``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it is in an earlier document or at a lower offset in the same one.
    Substrings may overlap, never span documents, and are matched against the original input. Null,
    empty and shorter texts are unchanged. Null ids, duplicate rows, extra columns and empty tables
    follow the package conventions.

    Args:
        docs: The input documents. Texts are processed as UTF-8 bytes.
        width: The minimum length of a duplicate substring, in bytes.
        shard_bytes: The maximum bytes per anchor in a suffix array. Larger anchors are split into
            individual windows and partitioned by content instead. Does not affect the result.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``),
        ``kept_bytes`` (which may contain partial characters at span boundaries), and ``document``.
    """
    documents = with_doc_key(docs).withColumn("text", col("text").cast("binary"))
    with scratch_tables(docs.sparkSession) as store:
        anchor_fn = partial(_compute_minimizers, width=width)
        candidates = find_candidate_segments(
            documents, width, anchor_fn, _has_duplicates, store
        )
        segments = store(
            _keep_earliest_runs(
                _extract_segments(documents.join(candidates, DOC_KEY), width)
            )
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("bytes")
        )
        hot_anchors = store(
            anchor_sizes.filter(col("bytes") > shard_bytes).select("anchor")
        )
        regular_first_runs = (
            segments.join(hot_anchors, "anchor", "anti")
            .repartition(get_shuffle_partitions(docs), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_first_occurrences, width=width),
                segments.select(WINDOW_RUN_COLUMNS).schema,
            )
        )
        hot_first_runs = _keep_earliest_runs(
            _split_into_windows(segments.join(hot_anchors, "anchor", "semi"), width)
        )
        spans = materialize(
            find_repeated_spans(
                candidates, union_all([regular_first_runs, hot_first_runs]), width
            )
        )

    def remove_spans(text: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return substring(text, start + 1, length).cast("string")

        return concat_outside_spans(col("spans"), F.length(text), slice_text).cast(
            "binary"
        )

    return documents.join(spans, DOC_KEY, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(bind_once(col("text"), remove_spans), "text").alias("kept_bytes"),
        "document",
    )


def _compute_minimizers(texts: pa.Array, width: int) -> Anchors:
    data, offsets = flatten_bytes(texts)
    kgram_size = max(1, min(32, width // 3))
    hashes = sliding_reduce(hash_pairs, data.astype(np.uint64), kgram_size)
    minimizers = sliding_reduce(np.minimum, hashes, width - kgram_size + 1)
    # Two windows in the same segment can be equal only if its minimizer occurs again.
    return Anchors(
        minimizers, offsets, recurs=hashes[width - kgram_size :] == minimizers
    )


def _has_duplicates(peers: WindowSpec) -> Column:
    return count("*").over(peers) > 1


def _extract_segments(documents: DataFrame, width: int) -> DataFrame:
    """Return one row per candidate segment, with its bytes as ``content``."""

    def add_contents(text: Column) -> Column:
        def with_content(segment: Column) -> Column:
            content = substring(
                text, segment["start"] + 1, segment["windows"] + width - 1
            )
            return segment.withField("content", content)

        return transform("suspects", with_content)

    return documents.select(*DOC_KEY, inline(bind_once(col("text"), add_contents)))


def _split_into_windows(segments: DataFrame, width: int) -> DataFrame:
    offset = col("shift")
    exploded = segments.withColumn(
        "shift", explode(sequence(lit(0), col("windows") - 1))
    )
    return exploded.select(
        *DOC_KEY,
        (col("start") + offset).alias("start"),
        lit(1).alias("windows"),
        substring("content", offset + 1, width).alias("content"),
    )


def _keep_earliest_runs(runs: DataFrame) -> DataFrame:
    """Keep the earliest run per ``content``. Each task deduplicates locally before the shuffle."""
    content_window = Window.partitionBy("content").orderBy(*DOC_KEY, "start")
    return (
        runs.withColumn("number", row_number().over(content_window))
        .filter("number = 1")
        .drop("number")
    )


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for shard, bounds in rebatch_by_group(
        split_batches_by_bytes(batches, "content", _BYTES_PER_SORT), ["anchor"]
    ):
        needs_dedup = _can_repeat(shard, bounds, width)
        yield shard.filter(~needs_dedup).select(WINDOW_RUN_COLUMNS)
        if needs_dedup.any():
            yield _first_windows(shard.filter(needs_dedup), width)


def _can_repeat(shard: pa.RecordBatch, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of segments that share an anchor or may contain duplicate windows internally."""
    group_sizes = np.diff(bounds)
    needs_dedup = (group_sizes > 1).repeat(group_sizes)
    anchors = _compute_minimizers(shard["content"], width)
    extra_window_counts = shard["windows"].to_numpy() - 1
    minimizer_recurs = anchors.recurs[
        concat_ranges(anchors.offsets[:-1] + 1, extra_window_counts)
    ]
    needs_dedup[np.arange(len(shard)).repeat(extra_window_counts)[minimizer_recurs]] = (
        True
    )
    return needs_dedup


def _first_windows(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of windows in a shard that have no earlier occurrence."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    data, offsets = flatten_bytes(shard["content"])
    suffixes = suffix_array(data)
    # Suffixes that start with the same window are adjacent and get the same window id.
    window_ids = np.empty(len(data), np.int64)
    window_ids[suffixes] = np.cumsum(
        permuted_lcp_array(data, suffixes)[suffixes] < width
    )

    window_counts = shard["windows"].to_numpy()
    segment_ids = np.arange(len(shard)).repeat(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    first_indices = np.sort(
        np.unique(window_ids[offsets[segment_ids] + window_offsets], return_index=True)[
            1
        ]
    )
    bounds = run_bounds(
        segment_ids[first_indices], first_indices - np.arange(len(first_indices))
    )
    run_starts = first_indices[bounds[:-1]]
    runs = shard.take(segment_ids[run_starts])
    start = (runs["start"].to_numpy() + window_offsets[run_starts]).astype(np.int32)
    columns = [runs["rank"], runs["variant"], start, np.diff(bounds).astype(np.int32)]
    return pa.record_batch(columns, WINDOW_RUN_COLUMNS)
