"""Distributed version of ``pu_learning`` for datasets too large for a single machine.

Rows stay on the executors in blocks, and each iteration sums its terms across all blocks. This
runs one Spark job per iteration and produces the same model, up to floating-point rounding.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from freightlens.llm.logistic import sigmoid
from freightlens.llm.pu_learning import (
    counts_to_soft_labels,
    select_best_top_bin,
    descend,
    estimate_prior_from_bin,
    compute_risk_terms,
    split_two_folds,
)

_MAX_NEWTON_ITERATIONS = 100
_RANKED_BATCH_ROWS = 10_000


class FeatureBlock(NamedTuple):
    """Features, stacked (positive, unlabelled) counts and start index of consecutive rows."""

    features: np.ndarray
    counts: np.ndarray
    first_row: int


def fit_blocks(
    blocks: RDD, totals: np.ndarray, num_features: int
) -> tuple[float, np.ndarray]:
    """Fit the class prior and weights on cached blocks whose counts sum to ``totals``."""
    prior = _estimate_prior_from_blocks(blocks, totals, num_features)

    def aggregate_risk_terms(weights: np.ndarray) -> np.ndarray:
        def compute_block_terms(block: FeatureBlock) -> np.ndarray:
            return compute_risk_terms(
                block.features, *(block.counts / totals[:, None]), prior, weights
            )

        return total(blocks, compute_block_terms)

    return prior, descend(aggregate_risk_terms, num_features)


def total(
    blocks: RDD | list[FeatureBlock], map_fn: Callable[[FeatureBlock], np.ndarray]
) -> np.ndarray:
    """Apply ``map_fn`` to each block and sum the results."""
    return (
        blocks.map(map_fn).sum()
        if isinstance(blocks, RDD)
        else sum(map(map_fn, blocks))
    )


def _estimate_prior_from_blocks(
    blocks: RDD, totals: np.ndarray, num_features: int
) -> float:
    out_of_fold_weights = [_fit_fold(blocks, fold, num_features) for fold in (1, 0)]

    def key_by_score(block: FeatureBlock) -> Iterator[tuple]:
        for fold, counts in enumerate(split_two_folds(block.counts, block.first_row)):
            scored_rows = zip(
                (block.features @ out_of_fold_weights[fold]).tolist(), counts.T.tolist()
            )
            for row_index, (score, count_pair) in enumerate(
                scored_rows, block.first_row
            ):
                yield (-score, fold, row_index), count_pair

    ranked_rdd = blocks.flatMap(key_by_score).sortByKey().values()
    partition_sums = ranked_rdd.mapPartitions(
        lambda count_pairs: [sum(count_pairs, np.zeros(2, np.int64))]
    ).collect()
    partition_offsets = np.cumsum(partition_sums, axis=0) - partition_sums

    def select_partition_best_bin(
        partition_index: int, count_pairs: Iterator[list[int]]
    ) -> Iterator[np.ndarray]:
        offset = partition_offsets[partition_index]
        best = []
        for batch in batched(count_pairs, _RANKED_BATCH_ROWS):
            cumulative_counts = offset + np.cumsum(batch, axis=0)
            offset = cumulative_counts[-1]
            best = [
                select_best_top_bin(np.vstack([*best, cumulative_counts]).T, totals)
            ]
        return iter(best)

    candidates = np.column_stack(
        ranked_rdd.mapPartitionsWithIndex(select_partition_best_bin).collect()
    )
    return estimate_prior_from_bin(select_best_top_bin(candidates, totals), totals)


def _fit_fold(blocks: RDD, fold: int, num_features: int) -> np.ndarray:
    """Fit a positive-vs-unlabelled classifier on one fold, equivalent to ``fit_logistic``."""

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_block_terms(block: FeatureBlock) -> np.ndarray:
            labels, counts = counts_to_soft_labels(
                split_two_folds(block.counts, block.first_row)[fold]
            )
            log_odds = block.features @ weights
            probs = sigmoid(log_odds)
            log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            gradient = block.features.T @ (counts * (probs - labels))
            hessian = (
                block.features.T * (counts * probs * (1 - probs))
            ) @ block.features
            return np.concatenate([[log_loss], gradient, hessian.ravel()])

        log_loss, gradient, hessian = np.split(
            total(blocks, compute_block_terms), [1, 1 + num_features]
        )
        step = np.linalg.solve(
            hessian.reshape(num_features, num_features) + np.eye(num_features),
            gradient + weights,
        )
        return log_loss[0] + weights @ weights / 2, step

    weights = np.zeros(num_features)
    loss, step = compute_loss_and_step(weights)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        if np.abs(step).max() < 1e-6:
            break
        while (trial := compute_loss_and_step(weights - step))[0] > loss:
            step /= 2
        weights = weights - step
        loss, step = trial
    return weights
