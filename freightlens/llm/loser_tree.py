"""K-way merge of sorted runs of byte strings using LCP-aware loser trees.

Each node stores the loser of its comparison and the length of its longest common prefix (LCP) with
the winner. When the winner is emitted, the next string in its run replays the same leaf-to-root
path, where every stored LCP is relative to the emitted string. The longer LCP wins without reading
any bytes. Strings are compared only when their LCPs are equal, starting at that offset (Ng and
Kakehi, "Merging String Sequences by Longest Common Prefixes", 2008).

The strings are first range-partitioned into lanes with one tree each. All trees advance in
lockstep, so comparisons are a few vectorized array operations rather than one Python call each.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freightlens.llm.batches import concat_ranges

_LANE_SIZE = 128
_SAMPLE_INTERVAL = 8

# Sentinel LCP for an exhausted run. It loses to any string.
_EXHAUSTED = -1


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view with the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


class FixedWidthStrings:
    """Fixed-width byte strings stored as matrix rows and referenced by row index in comparisons."""

    def __init__(self, rows: np.ndarray) -> None:
        self.count, self.width = rows.shape
        self._bytes = np.concatenate([rows.ravel(), np.zeros(self.width + 8, np.uint8)])
        self._words = unaligned_uint64_view(self._bytes)
        self._stretches = sliding_window_view(self._bytes, self.width)
        self.values = self._bytes[: rows.size].view(f"S{self.width}")

    def common_prefix(self, a: np.ndarray, b: np.ndarray, known_lcp=0) -> np.ndarray:
        """Return the LCP length of each pair, without reading the first ``known_lcp`` bytes."""
        a, b = a * self.width, b * self.width
        diff_bits = self._words[a + known_lcp] ^ self._words[b + known_lcp]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lcp = known_lcp + (trailing_zeros >> 3).astype(np.int16)
        unresolved = np.flatnonzero((diff_bits == 0) & (lcp < self.width))
        if len(unresolved):
            offset = lcp[unresolved]
            mismatches = (
                self._stretches[a[unresolved] + offset]
                != self._stretches[b[unresolved] + offset]
            )
            mismatches[:, -1] = True
            lcp[unresolved] = offset + mismatches.argmax(axis=1)
        return np.minimum(lcp, self.width)

    def adjacent_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the LCP length of each string with its predecessor in ``order``."""
        lcps = np.zeros(len(order), np.int16)
        lcps[1:] = self.common_prefix(order[:-1], order[1:])
        return lcps

    def precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``, given their exact LCP length."""
        offset = np.minimum(lcp, self.width - 1)
        return (
            self._bytes[a * self.width + offset] < self._bytes[b * self.width + offset]
        )


def merge_runs(
    strings: FixedWidthStrings, lcps: np.ndarray, run_sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the row indices in sorted order with their LCP array.

    The runs are stored contiguously. ``lcps`` holds the LCP length of each string with its
    predecessor in the same run, and zero for the first string of a run.
    """
    # Duplicates within a run skip the merge and are emitted right after their first occurrence.
    distinct_rows = np.flatnonzero(lcps < strings.width)
    if not len(distinct_rows):
        return distinct_rows, lcps
    counts = np.zeros(strings.count, np.int64)
    counts[distinct_rows] = np.diff(distinct_rows, append=strings.count)
    run_ids = np.repeat(np.arange(len(run_sizes)), run_sizes)

    order, distinct_lcps = _merge_with_loser_tree(
        strings, distinct_rows, lcps[distinct_rows], run_ids[distinct_rows]
    )
    merged_lcps = np.full(strings.count, strings.width, np.int16)
    merged_lcps[np.cumsum(counts[order]) - counts[order]] = distinct_lcps
    return concat_ranges(order, counts[order]), merged_lcps


def _merge_with_loser_tree(
    strings: FixedWidthStrings, rows: np.ndarray, lcps: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compare(a, a_lcp, b, b_lcp):
        """Return the winner, its known LCP, the loser, and the loser's LCP with the winner."""
        b_wins = b_lcp > a_lcp
        loser_lcp = np.minimum(a_lcp, b_lcp)
        tied = np.flatnonzero((a_lcp == b_lcp) & (a_lcp != _EXHAUSTED))
        if len(tied):
            row_a, row_b = rows[a[tied]], rows[b[tied]]
            loser_lcp[tied] = lcp = strings.common_prefix(row_a, row_b, a_lcp[tied])
            b_wins[tied] = strings.precedes(row_b, row_a, lcp)
        swap = (a ^ b) * b_wins
        return a ^ swap, np.maximum(a_lcp, b_lcp), b ^ swap, loser_lcp

    step = _LANE_SIZE // _SAMPLE_INTERVAL
    bounds = np.sort(strings.values[rows[::_SAMPLE_INTERVAL]])[step::step]
    lanes = np.searchsorted(bounds, strings.values)[rows]
    lane_sizes = np.bincount(lanes)
    lane_starts = np.cumsum(lane_sizes) - lane_sizes

    # Each (lane, run) pair feeds one leaf. Repeatedly halving a leaf index gives its ancestors.
    height = int(run_ids[-1]).bit_length()
    leaves = lanes << height | run_ids
    is_leaf_start = np.diff(leaves, prepend=-1) != 0
    next_lcp = np.roll(np.where(is_leaf_start, np.int16(_EXHAUSTED), lcps), -1)

    winner = np.zeros(len(lane_sizes) << height, np.int64)
    winner_lcp = np.full(len(winner), _EXHAUSTED, np.int16)
    winner[leaves[is_leaf_start]], winner_lcp[leaves[is_leaf_start]] = (
        np.flatnonzero(is_leaf_start),
        0,
    )
    levels = []
    for _ in range(height):
        winner, winner_lcp, *losers = compare(
            winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
        )
        levels.append(losers)

    order = np.empty_like(rows)
    merged_lcps = np.empty_like(lcps)
    out_pos = lane_starts
    while (active := winner_lcp != _EXHAUSTED).any():
        winner, out_pos = winner[active], out_pos[active]
        order[out_pos], merged_lcps[out_pos] = rows[winner], winner_lcp[active]
        node = leaves[winner]
        winner_lcp = next_lcp[winner]
        winner = winner + 1
        out_pos = out_pos + 1
        for loser, loser_lcp in levels:
            node >>= 1
            winner, winner_lcp, loser[node], loser_lcp[node] = compare(
                winner, winner_lcp, loser[node], loser_lcp[node]
            )

    lane_boundaries = lane_starts[(lane_sizes > 0) & (lane_starts > 0)]
    merged_lcps[lane_boundaries] = strings.common_prefix(
        order[lane_boundaries - 1], order[lane_boundaries]
    )
    return order, merged_lcps
