"""Find duplicate substrings in a block of short strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built following Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). LCP
values are produced in increasing order, so the algorithm can stop early at the required length.
"""

from __future__ import annotations

import numpy as np

from skylift.llm.arrays import concat_ranges, run_offsets, is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into one key.
    """
    size = len(symbols)
    ranks = symbols.astype(np.uint64)
    depth = 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for step in range(1, 64 // bits):
            keys <<= bits
            keys[: max(size - step * depth, 0)] |= ranks[min(step * depth, size) :]
        order = np.argsort(keys)
        is_new_key = is_run_start(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key) - 1
        depth *= 64 // bits


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    In ``bwt``, 0 represents string terminators, which never match each other. Suffixes that share a
    prefix of length ``k`` form an interval, and a backward search step yields the intervals for
    prefixes one symbol longer. If no shorter prefix has an interval ending at the same boundary,
    the LCP there is exactly ``k``. Only those intervals are extended further.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    first_column = bwt[by_symbol]
    is_new_symbol = is_run_start(first_column)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.where(is_new_symbol, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(by_symbol, -1)
    )

    bounds = np.append(
        np.flatnonzero(is_new_symbol | (first_column == 0)), size
    ).astype(np.int32)
    left, right = bounds[:-1], bounds[1:]
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[bounds] = 0
    for length in range(1, max_lcp):
        widths = right - left
        rows = concat_ranges(left, widths)
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(left, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(right, widths))
        # Intervals for the same prefix length are disjoint, so sorting aligns their endpoints.
        left = np.sort(lf_mapping[first_rows])
        right = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp.take(right) == max_lcp
        left = left.compress(unvisited)
        right = right.compress(unvisited)
        lcp[right] = length
    return lcp[:size]


def find_min_window_owners(
    strings: np.ndarray, lengths: np.ndarray, owners: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum owner id over all occurrences of the window there.

    ``strings`` is a byte matrix in which row ``i`` has ``lengths[i]`` valid bytes and belongs to
    ``owners[i]``. Positions with fewer than ``window_size`` bytes remaining keep their row's owner.
    """
    num_strings, width = strings.shape
    padded = np.zeros((num_strings, width + 1), np.int64)
    padded[:, :width] = strings
    padded += num_strings
    padded[np.arange(num_strings), lengths] = np.arange(num_strings)
    positions = np.flatnonzero(np.arange(width + 1) <= lengths[:, None])
    symbols = padded.ravel()[positions]

    order = suffix_array(symbols)
    bwt = np.maximum(symbols[order - 1] - (num_strings - 1), 0).astype(np.uint16)
    group_ids = np.cumsum(bounded_lcp_array(bwt, window_size) < window_size) - 1

    min_owners = np.repeat(owners, width + 1)
    sorted_positions = positions[order]
    group_mins = np.minimum.reduceat(
        min_owners[sorted_positions], run_offsets(group_ids)[:-1]
    )
    min_owners[sorted_positions] = group_mins[group_ids]
    return min_owners.reshape(num_strings, width + 1)[:, :width]
