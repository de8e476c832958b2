"""Linear-time suffix array and longest common prefix (LCP) array construction for one shard.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009), and LCP values are
computed in text order (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from pagepulse.llm.arrays import lengths_to_offsets, concat_ranges


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int64) + 1, 0))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order."""
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    text = [*data.tolist(), -1]
    lengths, lcp = [], 0
    for start, predecessor in enumerate(predecessors.tolist()):
        while text[start + lcp] == text[predecessor + lcp]:
            lcp += 1
        lengths.append(lcp)
        # The LCP at the next position is at least lcp - 1.
        if lcp:
            lcp -= 1
    return np.array(lengths, np.int64)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols that end in a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    # A suffix is S-type (smaller than the next suffix) if its first symbol change is an increase.
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_increase = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(is_increase.repeat(np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induce(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() < len(ranks) - 1:
        lms_order = _sort_suffixes(ranks)
    return _induce(text, is_s_type, lms_positions[lms_order])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Dense-rank the leftmost S-type (LMS) substrings, given their sort order ``lms_order``."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = lengths[:-1] != lengths[1:]
    if len(ties := np.flatnonzero(~differs)):
        sizes = lengths[ties]
        mismatches = (
            text[concat_ranges(starts[ties], sizes)]
            != text[concat_ranges(starts[ties + 1], sizes)]
        )
        differs[ties] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(sizes)[:-1]
        )
    ranks = np.empty(len(lms_positions), np.int64)
    ranks[lms_order] = lengths_to_offsets(differs)
    return ranks


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce suffix order from the LMS order: a forward L-type scan, then a reverse S-type scan."""
    bucket_bounds = lengths_to_offsets(np.bincount(text))
    # 0 also marks an empty slot. This is safe because no suffix starts before position 0.
    order = [0] * len(text)

    bucket_pointers = bucket_bounds[1:].tolist()
    for start, symbol in zip(
        lms_positions[::-1].tolist(), text[lms_positions[::-1]].tolist(), strict=True
    ):
        bucket_pointers[symbol] -= 1
        order[bucket_pointers[symbol]] = start

    bucket_pointers = bucket_bounds[:-1].tolist()
    prev_l_symbols = [0, *np.where(is_s_type, 0, text).tolist()]
    for start in order:
        if symbol := prev_l_symbols[start]:
            order[bucket_pointers[symbol]] = start - 1
            bucket_pointers[symbol] += 1

    bucket_pointers = bucket_bounds[1:].tolist()
    prev_s_symbols = [0, *np.where(is_s_type, text, 0).tolist()]
    for start in reversed(order):
        if symbol := prev_s_symbols[start]:
            bucket_pointers[symbol] -= 1
            order[bucket_pointers[symbol]] = start - 1
    return np.array(order, np.int64)
