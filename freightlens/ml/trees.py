"""Task-local decision tree operations: traversal, histogram aggregation and split selection.

A tree is a level-order array of ``NODE_DTYPE`` records. An example goes to the ``left`` child, or
to the right child at ``left + 1`` if its bin for ``feature`` exceeds the ``cut`` threshold. Leaves
point to themselves. Each histogram cell is a complex number holding the sum of weights (real) and
of weighted targets (imaginary), so a single addition updates both.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

BINS = 32

NODE_DTYPE = np.dtype(
    [
        ("level", "u1"),
        ("cut", "u1"),
        ("feature", "<i2"),
        ("left", "<i4"),
        ("value", "<f8"),
        ("gain", "<f8"),
    ]
)

# Lookup table for the Poisson(1) distribution, which makes sampling ten times faster.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_TABLE_SIZE = 2**16
_POISSON_FREQUENCIES = np.diff(
    np.round(_POISSON_CDF * _POISSON_TABLE_SIZE), prepend=0
).astype(int)
_POISSON_TABLE = np.arange(len(_POISSON_FREQUENCIES), dtype=np.uint8).repeat(
    _POISSON_FREQUENCIES
)

# Bitmask traversal costs one bit per node and example, so lookups are cheaper beyond this depth.
_MASKED_LEVELS = 6
# Total traversal steps, across all trees sharing the bitmasks, needed to amortize building them.
_MIN_MASKED_STEPS = 30


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint edges for one bin per distinct value, or quantile bins above ``BINS``."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    rows_per_bin, edges = counts.sum() / BINS, []
    for midpoint, rank in zip(
        midpoints, np.cumsum(counts)[:-1] + counts[1:] / 2, strict=True
    ):
        if rank > rows_per_bin * (len(edges) + 1):
            edges.append(midpoint)
    return np.array(edges)


def to_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each example's feature values to bin indices."""
    columns = [
        np.searchsorted(col_edges, values[:, i]) for i, col_edges in enumerate(edges)
    ]
    return np.column_stack(columns).astype(np.uint8)


def make_leaves(start_id: int, level: int, values: Sequence[float]) -> np.ndarray:
    """Create leaf nodes with consecutive IDs starting at ``start_id``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["level"], nodes["cut"], nodes["value"] = level, BINS, values
    nodes["left"] = np.arange(start_id, start_id + len(values))
    return nodes


def build_bin_masks(bins: np.ndarray, steps: int) -> np.ndarray | None:
    """Build a bitmask per feature and threshold, marking the examples whose bin exceeds it.

    Return None if there are too few traversal ``steps`` to amortize the cost.
    """
    if steps < _MIN_MASKED_STEPS:
        return None
    columns = np.ascontiguousarray(bins.T)
    masks = np.zeros((len(columns), BINS + 1, math.ceil(len(bins) / 8)), np.uint8)
    # Compare bins with thresholds bit by bit; more significant bits take precedence.
    for bit in (2**position for position in range((BINS - 1).bit_length())):
        is_set = np.packbits(columns & bit, axis=1)[:, None]
        np.bitwise_and(masks[:, :bit], is_set, out=masks[:, bit : 2 * bit])
        masks[:, :bit] |= is_set
    return masks.reshape(len(columns) * (BINS + 1), -1)


class Buffers:
    """Scratch arrays reused across blocks, since allocation costs as much as the computation."""

    def __init__(self) -> None:
        self._arrays = {}

    def get(self, name: str, size: int, dtype: np.dtype | type = np.intp) -> np.ndarray:
        """Return an uninitialized buffer that is valid until ``name`` is requested again."""
        if len(self._arrays.get(name, ())) <= size:
            self._arrays[name] = np.empty(size * 5 // 4 + 1, dtype)
        return self._arrays[name][:size]

    def take(self, name: str, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Gather ``values[indices]`` into a buffer, avoiding the copy in NumPy's default mode."""
        return values.take(
            indices, out=self.get(name, len(indices), values.dtype), mode="wrap"
        )


class TreeTraversal:
    """Vectorized tree traversal. ``nodes`` maps each traversal state to its node ID.

    The first states are the paths through the bitmasked upper levels, laid out as in a complete
    tree: bit n of a path is the branch taken at level n. One state per node follows, starting at
    ``root``.
    """

    def __init__(self, tree: np.ndarray, depth: int, buffers: Buffers) -> None:
        feature = tree["feature"].astype(np.intp)
        left = tree["left"].astype(np.intp)
        cut = tree["cut"]
        frontier = np.zeros(1, np.intp)
        self._tests = []
        for _ in range(min(depth, _MASKED_LEVELS)):
            self._tests.append(feature[frontier] * (BINS + 1) + cut[frontier])
            frontier = np.concatenate(
                [left[frontier], left[frontier] + (cut[frontier] < BINS)]
            )
        self.root = len(frontier)
        self.nodes = np.concatenate([frontier, np.arange(len(tree))])
        self._feature, self._cut = feature[self.nodes], cut[self.nodes]
        self._left = left[self.nodes] + self.root
        self._depth = int(depth)
        self._buffers = buffers

    def from_root(
        self,
        bins: np.ndarray,
        masks: np.ndarray | None,
        rows: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Traverse to the configured depth and return each row's state in a shared buffer.

        ``rows`` must hold row indices in ascending order.
        """
        states = self._buffers.get("stops", len(rows))
        if masks is None:
            states.fill(self.root)
            return self.descend(bins, offsets, states, self._depth)
        paths = self._places(masks, len(bins))
        states[:] = paths if len(rows) == len(bins) else paths.take(rows, mode="wrap")
        return self.descend(bins, offsets, states, self._depth - len(self._tests))

    def descend(
        self, bins: np.ndarray, offsets: np.ndarray, stops: np.ndarray, steps: int
    ) -> np.ndarray:
        """Advance the traversal states in ``stops`` by ``steps`` levels, in place.

        ``offsets`` holds each example's start index in the flattened ``bins``.
        """
        buffers = self._buffers
        for _ in range(steps):
            feature_bins = _get_split_feature_bins(
                bins, offsets, self._feature, stops, buffers
            )
            goes_right = feature_bins > buffers.take("cuts", self._cut, stops)
            np.add(
                buffers.take("index", self._left, stops),
                goes_right.view(np.uint8),
                out=stops,
            )
        return stops

    def _places(self, masks: np.ndarray, count: int) -> np.ndarray:
        """Compute each example's path through the upper levels by splitting per-node bitsets."""
        shape = self.root, masks.shape[1]
        bitsets = self._buffers.get("members", math.prod(shape), np.uint8).reshape(
            shape
        )
        bitsets[0], paths = 0xFF, np.zeros(count, np.uint8)
        for splits in self._tests:
            left = bitsets[: len(splits)]
            right = bitsets[len(splits) : 2 * len(splits)]
            masks.take(splits, axis=0, out=right, mode="wrap")
            right &= left
            if splits is not self._tests[-1]:
                left ^= right
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=count) * np.uint8(
                len(splits)
            )
        return paths


def predict(tree: np.ndarray, bins: np.ndarray, depths: Sequence[int]) -> np.ndarray:
    """Predict with the tree truncated to each of ``depths``, which must be in ascending order."""
    walker = TreeTraversal(tree, 0, Buffers())
    offsets = np.arange(0, bins.size, bins.shape[1])
    states = np.full(len(bins), walker.root)
    values = tree["value"][walker.nodes]
    predictions = []
    for steps in np.diff([0, *depths]):
        predictions.append(values.take(walker.descend(bins, offsets, states, steps)))
    return np.array(predictions)


def votes(
    trees: Sequence[np.ndarray], blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the predictions summed over all trees for each binned block."""
    buffers = Buffers()
    depths = [int(tree["level"][-1]) for tree in trees]
    walkers = [
        TreeTraversal(tree, depth, buffers)
        for tree, depth in zip(trees, depths, strict=True)
    ]
    state_values = [
        tree["value"][walker.nodes] for tree, walker in zip(trees, walkers, strict=True)
    ]
    for bins in blocks:
        rows = np.arange(len(bins))
        masks = build_bin_masks(bins, sum(depths))
        offsets = rows * bins.shape[1]
        total = np.zeros(len(bins))
        for walker, values in zip(walkers, state_values, strict=True):
            total += buffers.take(
                "votes", values, walker.from_root(bins, masks, rows, offsets)
            )
        yield total


def get_open_nodes(tree: np.ndarray) -> range:
    """Return the IDs of the nodes at the deepest level."""
    return range(int(np.searchsorted(tree["level"], tree["level"][-1])), len(tree))


def candidates(
    tree: np.ndarray, seed: tuple | None, features: int, subset_size: int
) -> np.ndarray:
    """Sample the candidate split features for each open node, identically in every task."""
    all_features = np.tile(np.arange(features), (len(get_open_nodes(tree)), 1))
    if subset_size == features:
        return all_features
    rng = np.random.default_rng([*seed, 0, int(tree["level"][-1])])
    return rng.permuted(all_features, axis=1)[:, :subset_size]


def compute_histograms(
    tree: np.ndarray, seed: tuple | None, subsets: np.ndarray, blocks: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (block ID, bins, masks, targets) blocks by open node, candidate feature and bin.

    ``subsets`` holds each open node's candidate features. Return a packed bitmask of the non-empty
    histogram cells along with their values. If ``seed`` is set, examples get bootstrap weights that
    are the same at every level.
    """
    start_id = get_open_nodes(tree).start
    buffers = Buffers()
    node_stride = subsets.shape[1] * BINS
    walker = TreeTraversal(tree, tree["level"][-1], buffers)
    # Route examples that ended at an earlier leaf to leading padding cells to avoid filtering them.
    open_idx = np.maximum(walker.nodes - start_id, -1)
    hist = np.zeros((1 + len(subsets)) * node_stride, complex)
    cols = subsets.T.take(open_idx, axis=1)
    hist_offsets = ((1 + open_idx) * node_stride).astype(np.min_scalar_type(len(hist)))
    for block_id, bins, masks, targets in blocks:
        rows, weights = _bootstrap_sample(seed, block_id, len(bins))
        stats = buffers.get("amounts", len(rows), complex)
        stats.real = weights
        np.multiply(stats.real, buffers.take("targets", targets, rows), out=stats.imag)
        offsets = np.multiply(rows, bins.shape[1], out=buffers.get("starts", len(rows)))
        states = walker.from_root(bins, masks, rows, offsets)
        base = buffers.take("places", hist_offsets, states)
        index = buffers.get("index", len(rows))
        for slot, feature in enumerate(cols):
            if bins.shape == (len(rows), len(cols)):
                feature_bins = bins[:, slot]
            else:
                feature_bins = _get_split_feature_bins(
                    bins, offsets, feature, states, buffers
                )
            index[:] = base + feature_bins
            np.add.at(hist[slot * BINS :], index, stats)
    non_empty = hist.real[node_stride:] > 0
    return np.packbits(non_empty), hist[node_stride:][non_empty]


def split(
    tree: np.ndarray, subsets: np.ndarray, partial_hists: Iterable[tuple]
) -> np.ndarray:
    """Merge ``compute_histograms`` results and split each open node to minimize squared error."""
    hist = np.zeros(subsets.size * BINS, complex)
    for non_empty, stats in partial_hists:
        np.add.at(hist, np.flatnonzero(np.unpackbits(non_empty).view(bool)), stats)
    left = hist.reshape(*subsets.shape, BINS).cumsum(axis=2).reshape(len(subsets), -1)
    parent_stats = left[:, -1]
    right = parent_stats[:, None] - left
    gains = (_mean_target(left) - _mean_target(right)) ** 2 * (left.real * right.real)
    to_split = np.flatnonzero(gains.max(axis=1) > 0)
    best = gains.argmax(axis=1)[to_split]

    tree = tree.copy()
    nodes = tree[get_open_nodes(tree).start :]
    nodes["value"] = _mean_target(parent_stats)
    nodes["feature"][to_split], nodes["cut"][to_split] = (
        subsets[to_split, best // BINS],
        best % BINS,
    )
    nodes["left"][to_split] = len(tree) + 2 * np.arange(len(to_split))
    nodes["gain"][to_split] = gains[to_split, best] / parent_stats.real[to_split]
    children = _mean_target(
        np.column_stack([left[to_split, best], right[to_split, best]])
    ).ravel()
    return np.concatenate(
        [tree, make_leaves(len(tree), tree["level"][-1] + 1, children)]
    )


def prune_tree(tree: np.ndarray) -> np.ndarray:
    """Prune a binary classifier bottom-up by merging sibling leaves that predict the same class."""
    tree, classes = tree.copy(), tree["value"] > 0.5
    for level in reversed(range(tree["level"][-1])):
        is_leaf = tree["cut"] == BINS
        parents = np.flatnonzero((tree["level"] == level) & ~is_leaf)
        left = tree["left"][parents]
        merged = parents[
            is_leaf[left] & is_leaf[left + 1] & (classes[left] == classes[left + 1])
        ]
        tree["cut"][merged], tree["left"][merged], tree["gain"][merged] = (
            BINS,
            merged,
            0,
        )
    return tree


def _bootstrap_sample(seed: tuple | None, name: Sequence[int], count: int) -> tuple:
    """Return a block's bootstrap row indices and weights, or all rows if ``seed`` is None."""
    if seed is None:
        return np.arange(count), 1
    bits = np.random.PCG64([*seed, 1, *name]).random_raw(math.ceil(count / 4))
    draws = bits.astype("<u8", copy=False).view("<u2")[:count]
    rows = np.flatnonzero(draws >= int(_POISSON_FREQUENCIES[0]))
    return rows, _POISSON_TABLE.take(draws.take(rows, mode="wrap"), mode="wrap")


def _get_split_feature_bins(
    bins: np.ndarray,
    offsets: np.ndarray,
    feature: np.ndarray,
    stops: np.ndarray,
    buffers: Buffers,
) -> np.ndarray:
    """Return each example's bin for the split ``feature`` at its traversal state in ``stops``."""
    index = buffers.take("index", feature, stops)
    index += offsets
    return buffers.take("bins", bins, index)


def _mean_target(stats: np.ndarray) -> np.ndarray:
    return stats.imag / np.maximum(stats.real, 1)
