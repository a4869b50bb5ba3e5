"""Compute capped longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT) of a passage block.

Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). The suffixes that start with a given string
form a suffix array interval, and backward search finds the intervals of that string's one-character left
extensions. In a breadth-first traversal, the first interval to end at a row gives the LCP of that row and the
next. LCP values are found in increasing order, so the search can stop at the threshold.
"""

import numpy as np

from tillcast.llm.texts import (
    Texts,
    lengths_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def find_repeated_spans(
    passages: Texts, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, start, end) for runs of ``length``-byte substrings also in a passage with a lower doc ID."""
    count = len(passages)
    offsets = passages.bounds + np.arange(count + 1)
    # Append a unique terminator to each passage so matches cannot cross passage boundaries.
    symbols = np.insert(
        passages.data.astype(np.int32) + count, passages.bounds[1:], np.arange(count)
    )
    suffixes = build_suffix_array(symbols, count)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffixes - 1], length) < length
    )

    passage_ids = offsets_to_segment_ids(offsets)
    suffix_doc_ids = doc_ids[passage_ids[suffixes]]
    min_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    is_repeat = np.zeros(len(suffixes), bool)
    is_repeat[suffixes[suffix_doc_ids > min_ids]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    span_passage_ids = passage_ids[starts]
    return (
        span_passage_ids,
        starts - offsets[span_passage_ids],
        ends - offsets[span_passage_ids] + length - 1,
    )


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each suffix array row and its predecessor, capped at ``threshold``.

    The BWT is run-length encoded, since repetitive text produces few runs. Backward search maps all
    positions in a run by the same offset, stored in ``shift``.
    """
    size = len(bwt)
    run_offsets = find_run_offsets(bwt)
    run_ids = offsets_to_segment_ids(run_offsets)
    run_starts = run_offsets[:-1]
    run_ends = run_offsets[1:]
    symbols, order = _stable_sort_with_indices(bwt[run_starts].astype(np.int64))
    shift = np.empty(len(symbols), np.int64)
    shift[order] = (
        lengths_to_offsets(np.diff(run_offsets)[order])[:-1] - run_starts[order]
    )
    prev_run = np.full(len(symbols), -1, np.int32)
    next_run = np.full(len(symbols), size, np.int32)
    same_symbol = np.flatnonzero(symbols[1:] == symbols[:-1])
    prev_run[order[same_symbol + 1]], next_run[order[same_symbol]] = (
        order[same_symbol],
        order[same_symbol + 1],
    )

    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lows, highs = np.array([0]), np.array([size])
    for depth in range(threshold):
        first, last = run_ids[lows], run_ids[highs - 1]
        interval = np.repeat(np.arange(len(lows)), last - first + 1)
        run = concat_ranges(first, last - first + 1)
        # A symbol's first and last runs in an interval give the lower and upper bounds of its extension.
        # Extensions are disjoint, so sorting the bounds independently pairs them up.
        opens = np.flatnonzero(prev_run[run] < first[interval])
        closes = np.flatnonzero(next_run[run] > last[interval])
        opening_runs = run[opens]
        closing_runs = run[closes]
        lows = np.sort(
            np.maximum(lows[interval[opens]], run_starts[opening_runs])
            + shift[opening_runs]
        )
        highs = np.sort(
            np.minimum(highs[interval[closes]], run_ends[closing_runs])
            + shift[closing_runs]
        )
        is_unvisited = lcp[highs] == threshold
        lows = lows[is_unvisited]
        highs = highs[is_unvisited]
        lcp[highs] = depth
    lcp[0] = 0
    return lcp[:-1]


def build_suffix_array(symbols: np.ndarray, num_terminators: int) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Symbols below ``num_terminators`` must each occur once, in ascending order, and the last must end the text.
    """
    size = len(symbols)
    # The first pass sorts by four-symbol prefixes. Keys stop at a terminator, and such ties are broken by position.
    codes = np.append(
        np.maximum(symbols - num_terminators + 1, 0), np.zeros(3, symbols.dtype)
    ).astype(np.int64)
    keys = np.zeros(size, np.int64)
    before_terminator = np.ones(size, bool)
    for step in range(4):
        before_terminator &= codes[step : step + size] > 0
        keys = keys << 9 | codes[step : step + size] * before_terminator
    keys, suffixes = _stable_sort_with_indices(keys)
    group_offsets = find_run_offsets(keys, np.where(keys & 511, 0, suffixes))

    rank = np.empty(size, np.int32)
    rows = np.arange(size)
    tied_suffixes = suffixes
    depth = 4
    while True:
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(rows[group_offsets[:-1]], group_sizes)
        rank[tied_suffixes] = group_ranks
        unresolved = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        if not len(unresolved):
            return suffixes
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys, order = _stable_sort_with_indices(
            group_ranks[unresolved] * size + rank[tied_suffixes + depth]
        )
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        group_offsets = find_run_offsets(keys)
        depth = 2 * depth


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers, returning the sorted keys and their original indices.

    When it fits, the index is packed into each key's spare bits, which makes the sort several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1
