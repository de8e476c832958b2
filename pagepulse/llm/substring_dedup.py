"""Word-level substring deduplication across documents, using recompression.

Recompression (Jeż, 2015) compresses a text in steps that replace either each run of one symbol or
each pair of a "left" and a "right" symbol. A new symbol's id is a hash of the symbols it replaces,
and its side is derived from that id. Ids are therefore globally consistent without shuffling a
dictionary at every step, and identical passages are parsed the same way except near their ends.

For each window, the interior that cannot depend on surrounding words is tracked through the steps,
and the longest symbol formed there becomes its anchor. Spark counts anchors across the corpus, and
windows that share an anchor are verified word by word.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    rank,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pagepulse.llm.arrays import flatten_bytes, hash_pairs, sliding_reduce
from pagepulse.llm.documents import (
    DOC_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_doc_key,
    bind_once,
    word_count,
    split_words,
)
from pagepulse.llm.repeats import (
    WINDOW_RUN_COLUMNS,
    Anchors,
    concat_outside_spans,
    find_repeated_spans,
    find_candidate_segments,
)
from pagepulse.llm.skew import is_hot_key, get_shuffle_partitions
from pagepulse.runtime import materialize, scratch_tables

# Run compression drops a symbol from both ends of each window's interior, so each such step is
# followed by several pair compression steps.
_STEPS_PER_CYCLE = 6
# Each step makes symbols a third longer. Stop when their average length reaches this fraction of a
# window, since longer symbols would fit inside too few windows to be useful anchors.
_SYMBOL_SHARE = 0.2


def dedup_word_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched against
    the original input. Null, empty and shorter texts are unchanged. Rows with the same id, whether
    duplicates or not, are never deduplicated against each other, and null ids sort last. Extra
    columns and empty tables follow the package conventions.

    Returns:
        ``doc_id``, ``n_words``, the maximal removed ``spans`` (``start`` and exclusive ``end``,
        in words), ``kept_text`` (each word retains its leading whitespace), and ``document``.
    """
    documents = with_doc_key(docs)
    text = col("text")
    with scratch_tables(docs.sparkSession) as store:
        anchor_fn = partial(_compute_anchors, width=width)
        candidates = find_candidate_segments(
            documents, width, anchor_fn, _has_multiple_ids, store
        )
        segment_array = _with_contents(split_words(text), col("suspects"), width)
        # An intermediate table frees the text shuffle before the segment shuffle starts.
        segments = store(
            documents.join(candidates, DOC_KEY).select(*DOC_KEY, inline(segment_array))
        )
        runs = candidates.select(*DOC_KEY, inline("suspects"))
        is_hot_anchor = is_hot_key(runs, "anchor")
        duplicate_runs = _find_duplicate_runs(segments.filter(~is_hot_anchor), width)
        # Hot anchors are deduplicated map-side, so their windows count as duplicates unless kept here.
        first_occurrences = _find_first_occurrences(
            segments.filter(is_hot_anchor), width
        )
        remaining_candidates = _merge_adjacent_runs(
            duplicate_runs.union(runs.filter(is_hot_anchor).select(WINDOW_RUN_COLUMNS))
        )
        spans = materialize(
            find_repeated_spans(remaining_candidates, first_occurrences, width)
        )

    def remove_spans(words: Column) -> Column:
        return concat_outside_spans(
            col("spans"), size(words), partial(_join_slice, words, glue="")
        )

    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    kept_text = when(col("spans").isNull(), text).otherwise(
        bind_once(words_with_whitespace, remove_spans)
    )
    return documents.join(spans, DOC_KEY, "left").select(
        "doc_id",
        word_count(text).alias("n_words"),
        coalesce("spans", array()).alias("spans"),
        kept_text.alias("kept_text"),
        "document",
    )


def window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor hash for each window of ``width`` words that depends only on those words.

    The anchor identifies the longest interior symbol. Since that may be a common word pair, the
    hash also covers the words around its midpoint, up to half a window.
    """
    window_starts = np.arange(max(len(word_hashes) - width + 1, 0))
    symbols = word_hashes
    bounds = np.arange(len(word_hashes) + 1)
    best_keys = _symbol_sort_keys(symbols, bounds)[window_starts + width // 2]
    active = window_starts
    first = window_starts
    last = window_starts + width - 1
    for step in range(1 + max(round(math.log(width * _SYMBOL_SHARE, 4 / 3)), 0)):
        if not len(active):
            break
        if step % _STEPS_PER_CYCLE == 0:
            merge_mask = symbols[:-1] == symbols[1:]
            trim_first = trim_last = 1
        else:
            is_left = hash_pairs(symbols, step) >= 2**63
            merge_mask = is_left[:-1] & ~is_left[1:]
            trim_first = ~is_left[first]
            trim_last = is_left[last]
        symbols, bounds, parents = _replace(symbols, bounds, merge_mask)
        first = parents[first] + trim_first
        last = parents[last] - trim_last
        has_interior = first <= last
        active = active[has_interior]
        first = first[has_interior]
        last = last[has_interior]
        interior_bounds = np.stack([first, last + 1], axis=1).ravel()
        sort_keys = np.append(_symbol_sort_keys(symbols, bounds), np.uint64(0))
        best_keys[active] = np.maximum(
            best_keys[active], np.maximum.reduceat(sort_keys, interior_bounds)[::2]
        )

    context_width = max(width // 2, 1)
    midpoints = best_keys.astype(np.uint32).astype(np.int64)
    context_starts = np.clip(
        midpoints - context_width // 2,
        window_starts,
        window_starts + width - context_width,
    )
    return hash_pairs(
        sliding_reduce(hash_pairs, word_hashes, context_width)[context_starts],
        best_keys >> np.uint64(32),
    )


def _replace(
    symbols: np.ndarray, bounds: np.ndarray, merge_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each symbol flagged in ``merge_mask`` with the next symbol.

    Returns:
        The new symbols, their boundaries as word offsets, and the new index of each old symbol.
    """
    is_boundary = np.concatenate([[True], ~merge_mask, [True]])
    offsets = np.flatnonzero(is_boundary)
    heads = symbols[offsets[:-1]]
    tails = symbols[offsets[1:] - 1]
    counts = np.diff(offsets)
    merged = np.where(
        counts == 1,
        heads,
        hash_pairs(hash_pairs(heads, tails), counts.astype(np.uint64)),
    )
    return merged, bounds[offsets], np.cumsum(is_boundary) - 1


def _symbol_sort_keys(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack each symbol's length (8 bits), hash (24 bits) and midpoint (32 bits) into a sort key."""
    lengths = np.minimum(np.diff(bounds), 255).astype(np.uint64)
    midpoints = ((bounds[:-1] + bounds[1:]) // 2).astype(np.uint64)
    return (
        lengths << np.uint64(56) | symbols >> np.uint64(40) << np.uint64(32) | midpoints
    )


def _compute_anchors(texts: pa.Array, width: int) -> Anchors:
    """Hash each word's length and first and last eight bytes, then recompress to get anchors."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_view[starts] << excess_bits >> excess_bits
    tail = (
        uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits >> excess_bits
    )
    word_hashes = hash_pairs(hash_pairs(head, tail), lengths.astype(np.uint64))
    return Anchors(window_anchors(word_hashes, width), starts.searchsorted(offsets))


def _find_duplicate_runs(segments: DataFrame, width: int) -> DataFrame:
    """Find runs of windows that also occur under a smaller id, using one shuffle by anchor.

    A segment that occurs in full under a smaller id is a duplicate as a whole. Other segments are
    compared window by window, but only if multiple ids share their anchor.
    """
    content_window = Window.partitionBy("anchor", "content")
    is_shared_anchor = _has_multiple_ids(Window.partitionBy("anchor"), "owner")
    whole_segment = array(
        struct("start", "windows", lit(None).cast("string").alias("content"))
    )
    runs = when(col("contested"), _split_into_windows(width)).otherwise(whole_segment)
    # Each task sorts its data twice (as segments, then as windows), so halve the partition size.
    return (
        segments.repartition(2 * get_shuffle_partitions(segments), "anchor")
        .withColumn("owner", F.min("rank").over(content_window))
        .withColumn("contested", is_shared_anchor & (col("rank") == col("owner")))
        .select(*DOC_KEY, "anchor", "owner", "contested", inline(runs))
        .withColumn(
            "window_owner", when(col("contested"), F.min("rank").over(content_window))
        )
        .filter(col("rank") > coalesce("window_owner", "owner"))
        .select(WINDOW_RUN_COLUMNS)
    )


def _find_first_occurrences(segments: DataFrame, width: int) -> DataFrame:
    """Find windows that occur under no smaller id, partitioning by content to avoid anchor skew."""
    windows = (
        _keep_earliest_runs(segments)
        .distinct()
        .select(*DOC_KEY, inline(_split_into_windows(width)))
    )
    return _keep_earliest_runs(windows).select(WINDOW_RUN_COLUMNS)


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's disjoint runs into ``suspects``, merging adjacent runs."""
    bounds = runs.groupBy(*DOC_KEY).agg(
        collect_set("start").alias("starts"),
        collect_set(col("start") + col("windows")).alias("ends"),
    )
    merged = zip_with(
        sort_array(array_except("starts", "ends")),
        sort_array(array_except("ends", "starts")),
        lambda start, end: struct(start.alias("start"), (end - start).alias("windows")),
    )
    return bounds.select(*DOC_KEY, merged.alias("suspects"))


def _split_into_windows(width: int) -> Column:
    """Split a segment into single-window runs, each with its ``content``."""
    relative_runs = transform(
        sequence(lit(0), col("windows") - 1),
        lambda offset: struct(offset.alias("start"), lit(1).alias("windows")),
    )
    return transform(
        _with_contents(split("content", " "), relative_runs, width),
        lambda window: window.withField("start", col("start") + window["start"]),
    )


def _has_multiple_ids(peers: WindowSpec, ids: str = "rank") -> Column:
    return F.min(ids).over(peers) < F.max(ids).over(peers)


def _keep_earliest_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs with the smallest id per ``content``, filtering map-side before the shuffle."""
    content_window = Window.partitionBy("content").orderBy("rank")
    return (
        runs.withColumn("place", rank().over(content_window))
        .filter("place = 1")
        .drop("place")
    )


def _with_contents(words: Column, runs: Column, width: int) -> Column:
    """Add a ``content`` field to each run of windows, containing its words joined by spaces."""

    def add_contents(bound_words: Column) -> Column:
        return transform(
            runs,
            lambda run: run.withField(
                "content",
                _join_slice(bound_words, run["start"], run["windows"] + width - 1, " "),
            ),
        )

    return bind_once(words, add_contents)


def _join_slice(strings: Column, start: Column, length: Column, glue: str) -> Column:
    """Join an array slice. Avoids ``slice``, which would copy the whole array inside a lambda."""
    elements = transform(
        array_repeat(start, length), lambda base, offset: strings[base + offset]
    )
    return array_join(elements, glue)
