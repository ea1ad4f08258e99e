"""Positive-unlabelled (PU) learning for a linear classifier.

Each input row holds aggregated counts of positive and unlabelled examples. Training follows
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), with the class
prior from Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from collections.abc import Callable

import numpy as np

from freightlens.llm.logistic import fit_logistic, sigmoid

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_PRIOR_RANGE = (0.01, 0.99)
_BOUND_FAILURE_PROBABILITY = 0.1


def estimate_class_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled examples that are positive, using best bin estimation.

    Examples are split into two folds and ranked by their out-of-fold scores. A top bin of the
    ranking contains almost no negatives, so its fraction of the unlabelled examples is the prior
    times its fraction of the positives. The bin with the lowest upper bound on that ratio is used.
    """
    counts = np.stack([positive_counts, unlabelled_counts])
    folds = split_two_folds(counts)
    totals = counts.sum(axis=1)
    scores = [
        features @ fit_logistic(features, *counts_to_soft_labels(fold))
        for fold in reversed(folds)
    ]
    ranked_counts = np.hstack(folds)[
        :, np.argsort(-np.concatenate(scores), kind="stable")
    ]
    return estimate_prior_from_bin(
        select_best_top_bin(np.cumsum(ranked_counts, axis=1), totals), totals
    )


def split_two_folds(counts: np.ndarray, first_row: int = 0) -> list[np.ndarray]:
    """Split each row's counts evenly into two folds, alternating remainders by row index."""
    row_indices = first_row + np.arange(counts.shape[1])
    return [(counts + (row_indices + fold) % 2) // 2 for fold in (0, 1)]


def counts_to_soft_labels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's soft label (fraction of positives) and sample weight (example count)."""
    return counts[0] / counts.sum(axis=0).clip(1), counts.sum(axis=0)


def select_best_top_bin(bin_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the counts of the candidate top bin with the lowest upper bound on the prior."""
    positive_fractions, unlabelled_fractions = bin_counts / totals[:, None]
    confidence_margin = np.sqrt(
        np.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * totals)
    ).sum()
    return bin_counts[
        :, np.argmax(positive_fractions / (unlabelled_fractions + confidence_margin))
    ]


def estimate_prior_from_bin(bin_counts: np.ndarray, totals: np.ndarray) -> float:
    """Estimate the class prior from the counts of a bin assumed to contain no negatives."""
    positive_fraction, unlabelled_fraction = bin_counts / totals
    return float(np.clip(unlabelled_fraction / positive_fraction, *_PRIOR_RANGE))


def minimise_non_negative_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit weights with Adam to minimise the non-negative PU (nnPU) risk under the sigmoid loss.

    The negative-class risk is estimated as the risk of labelling all unlabelled examples negative,
    minus the contribution of the positives among them. An estimate below zero indicates
    overfitting, so that step performs gradient ascent on the estimate instead. The first feature
    is the intercept and is excluded from weight decay.
    """
    fractions = (
        positive_counts / positive_counts.sum(),
        unlabelled_counts / unlabelled_counts.sum(),
    )
    return descend(
        lambda weights: compute_risk_terms(features, *fractions, prior, weights),
        features.shape[1],
    )


def compute_risk_terms(
    features: np.ndarray,
    positive_fractions: np.ndarray,
    unlabelled_fractions: np.ndarray,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the negative-class risk, its gradient and the total risk gradient over these rows."""
    positive_mass = prior * positive_fractions
    negative_mass = unlabelled_fractions - positive_mass
    scores = sigmoid(features @ weights)
    masses = np.stack([negative_mass, negative_mass - positive_mass])
    return np.append(
        negative_mass @ scores, (masses * scores * (1 - scores)) @ features
    )


def descend(
    risk_terms_fn: Callable[[np.ndarray], np.ndarray], num_features: int
) -> np.ndarray:
    """Run Adam, where ``risk_terms_fn`` maps weights to ``compute_risk_terms`` over all rows."""
    weights, first_moment, second_moment = np.zeros((3, num_features))
    decay = np.append(0, np.full(len(weights) - 1, _WEIGHT_DECAY))
    for step in range(1, _TRAINING_STEPS + 1):
        terms = risk_terms_fn(weights)
        negative_risk_grad, total_risk_grad = terms[1:].reshape(2, num_features)
        gradient = (
            total_risk_grad if terms[0] >= 0 else -negative_risk_grad
        ) + decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights
