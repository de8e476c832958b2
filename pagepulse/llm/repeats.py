"""Shared helpers for byte-level and word-level substring deduplication.

A *window* is a fixed number of consecutive bytes or words. Each window has an *anchor*, a
fingerprint of its content, and consecutive windows with the same anchor form a *segment*. Equal
windows have equal anchors, so only segments with a repeated anchor can contain a duplicate. Only
these *candidates* are extracted and compared; anchor collisions cost time but do not affect the
result. A candidate window is a duplicate unless it is identified as an *original*.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    stack,
    struct,
    when,
    zip_with,
)

from pagepulse.llm.arrays import split_batches_by_bytes, concat_ranges, run_bounds
from pagepulse.llm.documents import DOC_KEY
from pagepulse.llm.skew import is_hot_key
from pagepulse.runtime import scratch_tables

# Columns that identify a run of consecutive windows in a document.
WINDOW_RUN_COLUMNS = [*DOC_KEY, "start", "windows"]

_SEGMENTS_SCHEMA = "rank long, variant long, segments array<struct<anchor long, start int, windows int>>"
_MAX_SEGMENT_WINDOWS = 4096
# Small enough for a batch's arrays to fit in the CPU cache.
_TEXT_BYTES_PER_BATCH = 1 << 17


class Anchors(NamedTuple):
    """Anchors for a batch of texts whose bytes or words are concatenated.

    Attributes:
        values: Anchor of the window at each position. Windows crossing text boundaries are ignored.
        offsets: Boundary offsets of each text.
        recurs: Optional mask. A segment is always a candidate if any window after its first is set.
    """

    values: np.ndarray
    offsets: np.ndarray
    recurs: np.ndarray | None = None


def find_candidate_segments(
    documents: DataFrame,
    width: int,
    find_anchors: Callable[[pa.Array], Anchors],
    is_shared: Callable[[WindowSpec], Column],
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Store each document's candidates as ``suspects``: ``anchor``, ``start`` and ``windows``.

    A segment is a candidate if ``is_shared`` is true over its anchor's partition. Hot anchors skip
    this check and are always candidates, so their segments are never shuffled to a single task.
    Documents without candidates are omitted.
    """

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            segments = _build_segments(find_anchors(batch["text"]), width)
            yield batch.select(DOC_KEY).append_column("segments", segments)

    texts = documents.select(*DOC_KEY, col("text").cast("binary"))
    with scratch_tables(documents.sparkSession) as store_temp:
        segments = store_temp(
            texts.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)
        ).select(*DOC_KEY, inline("segments"))
        is_hot_anchor = is_hot_key(segments, "anchor")
        return store(
            segments.filter(~is_hot_anchor)
            .withColumn("shared", is_shared(Window.partitionBy("anchor")))
            .filter("shared")
            .drop("shared")
            .union(segments.filter(is_hot_anchor))
            .groupBy(*DOC_KEY)
            .agg(collect_set(struct("anchor", "start", "windows")).alias("suspects"))
        )


def find_repeated_spans(
    candidates: DataFrame, originals: DataFrame, width: int
) -> DataFrame:
    """Return each document's maximal ``spans`` covered by candidate windows that are not originals.

    ``originals`` contains disjoint runs of candidate windows. Uses a sweep line: each run emits
    opposite deltas at its endpoints, and a nonzero net delta starts or ends a run of duplicates.
    """
    start = col("start")
    end = col("start") + col("windows")
    delta = col("step")
    candidate_runs = candidates.select(*DOC_KEY, inline("suspects")).select(
        *WINDOW_RUN_COLUMNS, lit(1).alias("step")
    )
    runs = candidate_runs.union(originals.select(*WINDOW_RUN_COLUMNS, lit(-1)))
    events = runs.select(
        *DOC_KEY, stack(lit(2), start, delta, end, -delta).alias("at", "step")
    )
    boundaries = (
        events.groupBy(*DOC_KEY, "at")
        .agg(F.sum(delta).alias("step"))
        .filter(delta != 0)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(when(delta > 0, col("at")))).alias("starts"),
            sort_array(collect_list(when(delta < 0, col("at") + width - 1))).alias(
                "ends"
            ),
        )
    )

    def has_gap_before(i: Column) -> Column:
        return coalesce(get("ends", i - 1) < get("starts", i), lit(True))

    spans = arrays_zip(
        F.filter("starts", lambda _, i: has_gap_before(i)).alias("start"),
        F.filter("ends", lambda _, i: has_gap_before(i + 1)).alias("end"),
    )
    return boundaries.select(*DOC_KEY, spans.alias("spans"))


def concat_outside_spans(
    spans: Column, size: Column, get_slice: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate ``get_slice(start, length)`` for each range of ``[0, size)`` outside ``spans``."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size)
    return array_join(
        zip_with(starts, ends, lambda start, end: get_slice(start, end - start)), ""
    )


def total_length(spans: Column) -> Column:
    """Return the total number of bytes or words in disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _build_segments(anchors: Anchors, width: int) -> pa.Array:
    window_counts = np.maximum(np.diff(anchors.offsets) - width + 1, 0)
    positions = concat_ranges(anchors.offsets[:-1], window_counts)
    starts = concat_ranges(0, window_counts)
    values = anchors.values[positions]
    bounds = run_bounds(values, positions - starts % _MAX_SEGMENT_WINDOWS)
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds)
    if anchors.recurs is not None and len(run_starts):
        repeat_mask = anchors.recurs[positions]
        repeat_mask[run_starts] = False
        # Emit flagged segments twice so their anchors count as shared.
        n_copies = 1 + np.logical_or.reduceat(repeat_mask, run_starts)
        run_starts = run_starts.repeat(n_copies)
        run_lengths = run_lengths.repeat(n_copies)
    columns = (
        values[run_starts].view(np.int64),
        starts[run_starts].astype("i4"),
        run_lengths.astype("i4"),
    )
    segments = pa.StructArray.from_arrays(columns, ["anchor", "start", "windows"])
    list_offsets = positions[run_starts].searchsorted(anchors.offsets).astype("i4")
    return pa.ListArray.from_arrays(list_offsets, segments)
