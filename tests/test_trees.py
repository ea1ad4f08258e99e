"""Check that a task's vectorized histograms match a per-example tree traversal."""

import numpy as np
import pytest

from freightlens.ml import trees

SEED, FEATURES, TRIED = (42, 7), 5, 2


def block(block_id, size):
    rng = np.random.default_rng(block_id)
    bins = rng.integers([32, 32, 7, 2, 1], size=(size, FEATURES)).astype(np.uint8)
    targets = np.where(bins[:, 0] < 5, 0.0, bins[:, 1] + rng.integers(9, size=size))
    return [block_id, 0], bins, targets


def find_leaf(tree, example):
    node = 0
    while tree["left"][node] != node:
        node = tree["left"][node] + (example[tree["feature"][node]] > tree["cut"][node])
    return node


def compute_totals_by_example(tree, candidate_features, blocks):
    histograms = np.zeros((*candidate_features.shape, trees.BINS), complex)
    first_open_node = trees.get_open_nodes(tree).start
    for block_key, bins, targets in blocks:
        draws = np.random.default_rng([*SEED, 1, *block_key]).integers(
            2**16, size=len(bins), dtype="u2"
        )
        weights = np.searchsorted(
            np.round(trees._POISSON_CDF * 2**16), draws, side="right"
        )
        for example, weight, target in zip(bins, weights, targets, strict=True):
            if (node := find_leaf(tree, example) - first_open_node) >= 0:
                histograms[
                    node, range(TRIED), example[candidate_features[node]]
                ] += complex(weight, weight * target)
    nonempty_mask = histograms.real > 0
    return np.packbits(nonempty_mask), histograms[nonempty_mask]


@pytest.mark.parametrize("steps", [0, 1_000], ids=["lookups", "masks"])
def test_histograms_match_per_example_totals_at_every_level(steps):
    blocks = [block(0, 3), block(1, 1_001), block(2, 64)]
    tree = trees.make_leaves(0, 0, [0.0])
    masked_blocks = [
        (key, bins, trees.build_bin_masks(bins, steps), y) for key, bins, y in blocks
    ]
    for level in range(10):
        assert tree["level"][-1] == level
        candidate_features = trees.candidates(tree, SEED, FEATURES, TRIED)
        histograms = trees.compute_histograms(
            tree, SEED, candidate_features, masked_blocks
        )
        np.testing.assert_equal(
            histograms, compute_totals_by_example(tree, candidate_features, blocks)
        )
        tree = trees.split(tree, candidate_features, [histograms])
    assert (tree["cut"][tree["level"] < 6] == trees.BINS).any()
